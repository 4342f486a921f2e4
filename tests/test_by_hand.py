"""Test named queries on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from marketscreen.functions.clock import DAY, HOUR
from marketscreen.plans.registry import named_queries
from tests import awkward
from tests.builders import (
    START_MS,
    candle,
    slot_open_time,
    make_kline_response,
    series,
    tick_time_after,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, candles=(), **feeds):
        candles_with_ids = [
            {"candle_id": candle_id} | row for candle_id, row in enumerate(candles)
        ]
        data_dir = awkward.write(tmp_path, feeds | {"candles": candles_with_ids})
        return collect_sorted_rows(named_queries()[name](spark, data_dir))

    return run_query


def make_trade(trade_id, time_ms, price, quantity=1, symbol="A"):
    return (trade_id, symbol, time_ms * 1000, Decimal(price), quantity, time_ms * 1000)


def test_ranks_and_spikes_keep_cent_precision_for_large_totals(query):
    lower = 100_000_000_000.01
    higher = 100_000_000_000.04
    ranked = query("daily_volume_shares", series(A=[lower], B=[higher]))
    assert [row[1:4] for row in ranked] == [("A", lower, 2), ("B", higher, 1)]
    [spike] = query(
        "spikes_by_interval", [candle("A", 0, lower), candle("A", 5, higher)]
    )
    assert spike[:4] == ("15m", "A", slot_open_time(5), higher)


def test_leaderboard_changes(query):
    first_hour = [candle(f"S{i}", 0, 100 - i) for i in range(10)]
    later_candles = [candle("S1", 25, 5), candle("NEW", 25, 91.5), candle("S0", 40, 0)]
    second_as_of = START_MS + 2 * HOUR - 1000
    assert query("leaderboard_changes", first_hour + later_candles) == [
        (second_as_of, "NEW", 10, None, "entered"),
        (second_as_of, "S0", 2, 1, "down"),
        (second_as_of, "S1", 1, 2, "up"),
        (second_as_of, "S9", None, 10, "left"),
    ]


def test_spike_largest_trades(query):
    top_trades = [
        make_trade(4, slot_open_time(1), 2, 3),
        make_trade(3, slot_open_time(1), 6),
        make_trade(5, slot_open_time(2) - 1, 7),
    ]
    other_trades = [
        make_trade(6, slot_open_time(1), 1),
        make_trade(7, slot_open_time(2), 99),
        make_trade(8, slot_open_time(1), 99, symbol="B"),
    ]
    assert query(
        "spike_largest_trades", series(A=[1, 9]), trades=top_trades * 2 + other_trades
    ) == [
        ("A", slot_open_time(1), 1, 5, 7.0, 4),
        ("A", slot_open_time(1), 2, 3, 6.0, 4),
        ("A", slot_open_time(1), 3, 4, 6.0, 4),
    ]


def test_snapshot_from_trades(query):
    first = START_MS + HOUR - 1000
    last = START_MS + DAY + HOUR - 1000
    trades = [
        make_trade(1, first, 2),
        make_trade(2, last - HOUR, 4),
        make_trade(3, last, 7),
        make_trade(4, last, 5, 2),
    ]
    rows = query("snapshot_from_trades", trades=trades)
    assert len(rows) == 25
    assert (rows[0], rows[-1]) == (
        (first, "A", 2, None, None, 2),
        (last, "A", 5, 0.25, 1.5, 21),
    )


def test_reconcile_trades_with_candles(query):
    trades = [
        make_trade(1, START_MS, 100),
        make_trade(2, START_MS + 5, 101, 2),
        make_trade(3, slot_open_time(1), 1),
    ]
    assert query(
        "reconcile_trades_with_candles", series(A=[40], B=[7]), trades=trades * 2
    ) == [
        ("A", date(2024, 1, 1), 3, 1, 1, 303, 40),
        ("B", date(2024, 1, 1), 0, 0, 0, 0, 7),
    ]


def test_poll_coverage(query):
    polls = [
        make_kline_response(1, "SILENT", {0: 1}, limit=499),
        make_kline_response(2, "A", {1: 1}, http_status=500),
        make_kline_response(3, "A", {1: 1}, fetched_at=tick_time_after(1) + 7000),
        make_kline_response(4, "B", {1: 1}, http_status=None),
        make_kline_response(5, "B", {2: 1}),
    ]
    assert query("poll_coverage", kline_responses=polls) == [
        (START_MS, slot_open_time(2), 3, 2, 2, 1, 12_000),
        (START_MS, slot_open_time(3), 1, 1, 0, 2, 5000),
    ]
