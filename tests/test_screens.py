"""Hand-checked test cases for the screens and their reports."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, explode, lit

from marketscreen.functions.clock import DAY, HOUR, MINUTE
from marketscreen.operators import (
    baselines,
    leaderboard,
    movers,
    reports,
    spike_studies,
    spikes,
)
from marketscreen.operators.futures import FEED_ORDER, perpetuals
from marketscreen.operators.spikes import SpikeRule
from tests.builders import (
    START_MS,
    candle,
    candles,
    make_df,
    make_futures_responses_df,
    slot_open_time,
    perpetual,
    series,
    tick_time_after,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

ALERT_COLUMNS = ("symbol", "open_time", "volume", "avg_volume")


def generate_bursty_volumes(count, seed):
    rng = random.Random(seed)
    return [round(rng.lognormvariate(5, 1.5), 1) for _ in range(count)]


def test_threshold_is_strict_and_uses_population_stddev(spark):
    rows = series(
        A=[10, 20, 31], B=[10, 20, 30], C=[5, 5, 6], D=[5, 5, 5], E=[10, 20, 0]
    )
    expected = [("A", slot_open_time(2), 31, 15), ("C", slot_open_time(2), 6, 5)]
    for latest in ("any_symbol", "per_symbol"):
        spikes_df = spikes.volume_spikes(
            candles(spark, rows), tick_time_after(2), latest=latest
        )
        assert collect_sorted_rows(spikes_df, *ALERT_COLUMNS) == expected


def test_stale_symbol_makes_old_candles_of_other_symbols_count_as_latest(spark):
    history_df = candles(spark, series(LIVE=[10, 100, 10, 10], STALE=[10, 50]))
    live_alert = ("LIVE", slot_open_time(1), 100, 10)
    stale_alert = ("STALE", slot_open_time(1), 50, 10)
    assert collect_sorted_rows(
        spikes.volume_spikes(history_df, tick_time_after(3)), *ALERT_COLUMNS
    ) == [live_alert, stale_alert]
    per_symbol_df = spikes.volume_spikes(
        history_df, tick_time_after(3), latest="per_symbol"
    )
    assert collect_sorted_rows(per_symbol_df, *ALERT_COLUMNS) == [stale_alert]


def test_baseline_covers_49_candles_and_excludes_future_candles(spark):
    history_df = candles(spark, series(A=[1_000_000, *[10] * 49, 11, 0]))
    for spikes_df in (
        spikes.volume_spikes(history_df, tick_time_after(50)),
        spikes.find_spikes(history_df),
    ):
        assert collect_sorted_rows(spikes_df, *ALERT_COLUMNS, "baseline_count") == [
            ("A", slot_open_time(50), 11, 10, 49)
        ]


def test_rounding_never_turns_a_tie_into_a_spike(spark):
    # A baseline of one value x and nine zeros has a threshold of exactly x.
    tied_volumes = {f"T{n}": [n / 10, *[0] * 9, n / 10] for n in range(1, 40)}
    history_df = candles(spark, series(FLAT=[0.1] * 120, **tied_volumes))
    assert spikes.find_spikes(history_df).isEmpty()
    assert spikes.spike_history(
        history_df.union(history_df).union(history_df)
    ).isEmpty()


def test_min_history_requires_longer_baseline(spark):
    history_df = candles(spark, series(A=[1, 5, 50, 500]))
    spikes_df = spikes.find_spikes(history_df, SpikeRule(min_history=3))
    assert collect_sorted_rows(spikes_df, "open_time") == [(slot_open_time(3),)]


def test_late_candle_is_excluded_from_baselines_of_earlier_arrivals(spark):
    late_candle = candle("A", 1, 1000, fetched_at=tick_time_after(2) + 1)
    arrivals_df = candles(spark, [*series(A=[10, None, 11, 20]), late_candle])
    spikes_df = spikes.spikes_on_arrival(arrivals_df, arrivals_df.limit(0))
    assert collect_sorted_rows(spikes_df, *ALERT_COLUMNS) == [
        ("A", slot_open_time(1), 1000, 10),
        ("A", slot_open_time(2), 11, 10),
    ]


def test_24h_volume_covers_479_candles(spark):
    history_df = candles(spark, series(A=[1] * 499))
    leaderboard_df = leaderboard.volume_leaderboard(
        history_df, START_MS + DAY + HOUR - 1000
    )
    assert collect_sorted_rows(leaderboard_df) == [(1, "A", 479, 598)]


@pytest.mark.parametrize("block", [20 * MINUTE, 2 * HOUR])
def test_cooldown_state_carries_across_blocks(spark, block):
    slots = sorted({*range(100), *random.Random(4).sample(range(100, 600), 70)})
    expected = []
    for slot in slots:
        if not expected or slot_open_time(slot) >= expected[-1][1] + 30 * MINUTE:
            expected.append(["A", slot_open_time(slot), float(slot), 0])
        else:
            expected[-1][3] += 1
    alerts_df = candles(spark, [candle("A", slot, slot) for slot in slots])
    assert_same_rows(
        collect_sorted_rows(spike_studies.apply_alert_cooldown(alerts_df, block=block)),
        expected,
    )


def test_ewma_state_carries_across_blocks(spark):
    volumes = generate_bursty_volumes(600, seed=1)
    alpha = 2 / 51
    expected = []
    mean, variance = volumes[0], 0.0
    for slot, volume in enumerate(volumes):
        if volume > mean + 3 * math.sqrt(variance):
            expected.append(
                ("A", slot_open_time(slot), volume, mean, math.sqrt(variance))
            )
        delta = volume - mean
        mean = mean + alpha * delta
        variance = (1 - alpha) * (variance + alpha * delta * delta)
    history_df = candles(spark, series(A=volumes, FLAT=[0.1] * 200))
    assert_same_rows(
        collect_sorted_rows(baselines.detect_ewma_spikes(history_df, block=HOUR)),
        expected,
    )


def test_median_screen_is_exact_for_all_baseline_sizes(spark):
    volumes_by_symbol = {
        f"S{seed}": generate_bursty_volumes(14, seed) for seed in range(60)
    } | {"F": [2, 2, 2, 2.1]}
    expected = []
    for symbol, volumes in volumes_by_symbol.items():
        for slot in range(1, len(volumes)):
            median = statistics.median(map(float, volumes[:slot]))
            mad = statistics.median(abs(volume - median) for volume in volumes[:slot])
            if volumes[slot] > median + 3 * 1.4826 * mad:
                expected.append(
                    (symbol, slot_open_time(slot), volumes[slot], median, mad)
                )
    assert_same_rows(
        collect_sorted_rows(
            baselines.detect_robust_spikes(candles(spark, series(**volumes_by_symbol)))
        ),
        expected,
    )


def test_sigma_clipping_continues_when_outliers_exceed_tail_size(spark):
    volumes_by_symbol = {
        "A": generate_bursty_volumes(300, seed=2),
        "FLAT": [0.1] * 30,
        "TWICE": [1] * 40 + [90] * 2,
    }
    expected = []
    for symbol, inliers in volumes_by_symbol.items():
        iterations, total_count = 0, len(inliers)
        while max(inliers) > (
            threshold := statistics.mean(inliers) + 3 * statistics.pstdev(inliers)
        ):
            iterations, inliers = iterations + 1, [
                volume for volume in inliers if volume <= threshold
            ]
        summary = statistics.fmean(inliers), statistics.pstdev(inliers)
        expected.append(
            (symbol, iterations, len(inliers), total_count - len(inliers), *summary)
        )
    assert expected[0][3] > 2 * 16
    baseline_df = baselines.sigma_clipped_baseline(
        candles(spark, series(**volumes_by_symbol)), tail=16
    )
    assert_same_rows(collect_sorted_rows(baseline_df), expected)


@pytest.fixture
def snapshot(spark):
    entries = [
        perpetual(
            "A", last=100, change1h=0.02, change24h=-0.1, volumeUsd24h=5e6, volume=9e9
        ),
        perpetual("DATED", change1h=0.5, volumeUsd24h=99e6) | {"perpetual": False},
        perpetual("B", last=2.5, change1h=-0.03, change24h=0.2, volumeUsd24h=9e6),
        perpetual("C", last=None, change1h=0.02, volumeUsd24h=1e6),
    ]
    return perpetuals(make_futures_responses_df(spark, (1, START_MS, entries)))


def test_movers_break_ties_by_symbol_and_do_not_filter_by_sign(snapshot):
    ranked_df = movers.top_movers(snapshot, order=FEED_ORDER)
    symbols = "".join(
        row[-1]
        for row in collect_sorted_rows(
            ranked_df, "horizon", "direction", "rank", "symbol"
        )
    )
    assert symbols == "ACB" + "BAC" + "BCA" + "ACB"


def test_invalid_arguments_are_rejected(spark, snapshot):
    with pytest.raises(ValueError, match="horizons"):
        movers.top_movers(snapshot, horizons=[2])
    with pytest.raises(ValueError, match="directions"):
        movers.top_movers(snapshot, directions=["up"])
    with pytest.raises(ValueError, match="latest"):
        spikes.volume_spikes(candles(spark, []), START_MS, latest="newest")
    with pytest.raises(ValueError, match="lookback"):
        SpikeRule(lookback=MINUTE)


def test_digest_text(spark, snapshot):
    schedule_df = make_df(spark, [(START_MS,)], "as_of bigint")
    [digest] = reports.render_market_digest(
        movers.digest_lines(snapshot, FEED_ORDER), schedule_df, "X"
    ).collect()
    assert digest.text.splitlines()[:8] == [
        "X Top 10 Volume",
        "        name         last  volume in M ",
        "           B       2.5000         9.00M ",
        "           A     100.0000         5.00M ",
        "           C       0.0000         1.00M ",
        "X Top 5 Gains 24H",
        "        name       last       1hChange%      24hChange% ",
        "           A   100.0000         2.0000%       -10.0000% ",
    ]


def test_renders_exactly_the_scheduled_reports_even_if_empty(spark):
    spikes_df = make_df(
        spark, [("AAAUSDT", 31e6, 15e6)], "symbol string, volume double, mean double"
    )
    spikes_df = spikes_df.withColumns({"open_time": lit(0), "avg_volume": col("mean")})
    spikes_df = spikes_df.withColumn("as_of", explode(lit([1, 3])))
    schedule_df = make_df(spark, [(1,), (2,)], "as_of bigint")
    heading = "Venue Unusual Volume 3*sd\n      name     3min_vol(M)    avg50_vol(M) \n"
    assert collect_sorted_rows(
        reports.render_spike_reports(spikes_df, schedule_df), "as_of", "text", "symbols"
    ) == [
        (1, heading + "   AAAUSDT        31.0000        15.0000 \n", ["AAAUSDT"]),
        (2, heading, []),
    ]
