"""Check that different ways of computing the same result are consistent."""

import pytest
from pyspark.sql.functions import col

from marketscreen.functions.clock import HOUR
from marketscreen.functions.intervals import coarser_codes
from marketscreen.operators import bars, leaderboard, spikes
from marketscreen.operators.candles import (
    filter_closed_as_of,
    last_close,
    filter_valid_candles,
)
from marketscreen.operators.quality import clean_candles
from marketscreen.operators.reports import reporting_tick
from marketscreen.operators.trades import distinct_trades
from marketscreen.plans.defaults import LEADERBOARD_AS_OF, SPIKE_AS_OF
from marketscreen.sources.feeds import CANDLES, TRADES
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def history(spark, awkward_data):
    return filter_valid_candles(CANDLES.load(spark, awkward_data))


@pytest.mark.parametrize("latest", ["any_symbol", "per_symbol"])
def test_latest_and_history_cover_each_candle_exactly_once(history, latest):
    latest_keys = spikes.get_latest_keys(history, latest)
    combined = spikes.get_latest_candles(history, latest_keys).union(
        spikes.history_candles(history, latest_keys)
    )
    assert collect_sorted_rows(combined, "candle_id") == collect_sorted_rows(
        history, "candle_id"
    )


def test_spike_history_matches_point_in_time_screen(history):
    candles = clean_candles(history)
    at_tick = reporting_tick() == SPIKE_AS_OF
    screened = spikes.volume_spikes(candles, SPIKE_AS_OF, latest="per_symbol")
    expected, actual = (
        collect_sorted_rows(
            alerts.filter(at_tick),
            "candle_id",
            "baseline_count",
            "avg_volume",
            "sd_volume",
        )
        for alerts in (screened, spikes.find_spikes(candles))
    )
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("as_of", [LEADERBOARD_AS_OF, LEADERBOARD_AS_OF - 7 * HOUR])
def test_leaderboard_history_matches_hourly_snapshot_and_last_closes(history, as_of):
    snapshot = leaderboard.volume_leaderboard(history, as_of)
    historical_snapshot = leaderboard.leaderboard_history(history).filter(
        col("as_of") == as_of
    )
    assert_same_rows(
        collect_sorted_rows(historical_snapshot.drop("as_of")),
        collect_sorted_rows(snapshot),
    )
    closes = last_close(filter_closed_as_of(history, as_of))
    assert set(collect_sorted_rows(snapshot, "symbol", "close")) < set(
        collect_sorted_rows(closes, "symbol", "close")
    )


def test_rolled_up_candles_equal_those_built_from_trades(spark, awkward_data):
    trades = distinct_trades(TRADES.load(spark, awkward_data))
    intervals = coarser_codes("3m")
    rolled_up = bars.rollup_candles(bars.trade_candles(trades), intervals).drop(
        "candle_count"
    )
    from_trades = bars.build_candles(trades, intervals).drop("trade_count")
    assert_same_rows(collect_sorted_rows(rolled_up), collect_sorted_rows(from_trades))
