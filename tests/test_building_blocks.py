"""Test the skew-handling operators against simple reference implementations."""

import random
import statistics
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from marketscreen.functions.clock import DAY, HOUR
from marketscreen.functions.moments import summarize
from marketscreen.operators import ranking, timeline, trailing
from marketscreen.operators.components import connected_components
from marketscreen.operators.joins import salted_join
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_timestamps():
    rng = random.Random(5)
    weights = {1: 3, HOUR - 1: 3, HOUR: 30, HOUR + 1: 3, 9 * HOUR: 2, 4 * DAY: 1}
    steps = rng.choices(list(weights), weights.values(), k=300)
    return {
        "hot": list(accumulate(steps, initial=-2 * DAY)),
        "unbroken": list(range(0, 5 * DAY, HOUR)),
        "edges": [DAY - 1, DAY, 2 * DAY - HOUR, 2 * DAY, 9 * DAY],
        "lone": [7],
    }


TIMESTAMPS = make_timestamps()


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (key, time, float(time % 101))
        for key, times in TIMESTAMPS.items()
        for time in times
    ]
    return make_df(spark, rows, "key string, time bigint, value double").repartition(4)


def test_with_previous_looks_back_across_empty_days(events):
    actual = timeline.with_previous(events, ["key"], "time", ["time"])
    expected = [
        (key, *pair)
        for key, times in TIMESTAMPS.items()
        for pair in pairwise([None, *times])
    ]
    assert_same_rows(
        collect_sorted_rows(actual, "key", "previous.time", "time"), expected
    )


def test_find_gaps_ignores_duplicates(events):
    expected = [
        (k, a, b)
        for k, times in TIMESTAMPS.items()
        for a, b in pairwise(times)
        if b - a > HOUR
    ]
    assert_same_rows(
        collect_sorted_rows(
            timeline.find_gaps(events.union(events), ["key"], "time", HOUR)
        ),
        expected,
    )


@pytest.mark.parametrize("max_gap", [HOUR, 9 * HOUR])
def test_sessions_are_merged_across_time_buckets(events, max_gap):
    sessions = []
    for key, times in TIMESTAMPS.items():
        for prev_time, time in pairwise([None, *times]):
            if prev_time is None or time - prev_time > max_gap:
                sessions.append([key, time, time, 0.0])
            sessions[-1][2:] = time, sessions[-1][3] + time % 101
    actual = timeline.sessionize(events, ["key"], "time", max_gap, {"value": F.sum})
    assert_same_rows(collect_sorted_rows(actual), sessions)


def test_trailing_aggregates_cover_exact_window_span(events):
    span, expected = 3 * HOUR, []
    for key, times in TIMESTAMPS.items():
        for time in times:
            if values := [float(t % 101) for t in times if time - span <= t < time]:
                summary = (
                    len(values),
                    statistics.mean(values),
                    statistics.pvariance(values),
                )
                expected.append((key, time, *summary))

    def build_summary_columns(window):
        return {"past": summarize("value", window.rangeBetween(-span, -1))}

    for actual in (
        trailing.with_trailing(events, ["key"], "time", span, build_summary_columns),
        trailing.with_trailing_moments(events, ["key"], "time", span, col("value")),
    ):
        assert actual.count() == events.count()
        assert_same_rows(
            collect_sorted_rows(
                actual.filter("past.count > 0"), "key", "time", "past.*"
            ),
            expected,
        )

    def build_mean_column(window):
        return {"mean": trailing.trailing_mean("value", window, span)}

    means = trailing.with_trailing(
        events, ["key"], "time", span, build_mean_column
    ).dropna()
    expected = [(key, time, mean) for key, time, _, mean, _ in expected]
    assert_same_rows(collect_sorted_rows(means, "key", "time", "mean"), expected)


def test_as_of_join_tolerance_bounds_are_inclusive(spark, events):
    offsets = (0, -1, HOUR, HOUR + 1)
    left_rows = [
        (key, time + offset)
        for key in TIMESTAMPS
        for time in TIMESTAMPS[key]
        for offset in offsets
    ]
    actual = trailing.as_of_join(
        make_df(spark, left_rows, "key string, time bigint"),
        events.withColumn("seen", col("time")),
        ["key"],
        "time",
        "seen",
        tolerance=HOUR,
        spread_by="time",
    )
    expected = [
        (
            key,
            time,
            max((t for t in TIMESTAMPS[key] if time - HOUR <= t <= time), default=None),
        )
        for key, time in left_rows
    ]
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_explode_range_fills_long_ranges_and_skips_empty_ones(spark):
    ranges = make_df(
        spark, [(0, 30_000), (5, 5), (5, 4), (None, 9)], "first bigint, last bigint"
    )
    actual = timeline.explode_range(ranges, "first", "last", 3, "step")
    assert_same_rows(
        collect_sorted_rows(actual, "step"), [(5,), *zip(range(0, 30_001, 3))]
    )


def test_running_totals_carry_over_between_partitions(spark):
    num_rows = 200_000
    df = spark.range(num_rows).select("id", least(col("id") % 10, lit(1)).alias("key"))
    totals = ranking.with_running_totals(
        df, ["key"], [desc("id")], {"total": col("id")}
    )
    assert len(totals.inputFiles()) > 2

    hot_key_ids = [row_id for row_id in reversed(range(num_rows)) if row_id % 10]
    actual = totals.filter("key = 1").toArrow().sort_by([("id", "descending")])
    assert actual["total"].to_pylist() == list(accumulate(hot_key_ids))


def test_salted_join_matches_unsalted_join(spark, events):
    lookup = make_df(
        spark, [("hot", 1), ("hot", 2), ("absent", 3)], "key string, label int"
    )
    salted = salted_join(events, lookup, ["key"], "left", spread_by="time")
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        events.join(lookup, "key", "left")
    )


def test_top_n_rejects_zero_limit(events):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_n(events, ["key"], ["time"], 0)


def test_connected_components_handles_long_chains(spark):
    chains = [random.Random(2).sample(range(first, 80, 2), 40) for first in (0, 1)]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    actual = connected_components(make_df(spark, edges, "node int, parent int"))
    assert_same_rows(
        collect_sorted_rows(actual), [(node, node % 2) for node in range(2, 80)]
    )
