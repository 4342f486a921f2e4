"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, timestamp_millis, when

from marketscreen.operators import estimates
from marketscreen.plans import statistics
from marketscreen.plans.common_sql import DISTINCT_TRADES, USABLE_CANDLES, utc_date
from tests.comparing import connect_duckdb, collect_sorted_rows

TIMED_TRADES_CTE = (
    "timed AS (SELECT *, epoch_us(ts) // 1000 AS ms FROM trades WHERE ts IS NOT NULL)"
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    return {
        key: rest for key, *rest in connect_duckdb(data_dir).execute(sql).fetchall()
    }


def assert_percentiles(sorted_values, percentiles):
    rank_tolerance = 0.002 * len(sorted_values) + 1
    for quantile, estimate in percentiles.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_approx_volume_percentiles_are_within_tolerance(spark, data):
    volumes = exact(
        data,
        f"WITH {USABLE_CANDLES} SELECT symbol, list(volume ORDER BY volume) FROM usable GROUP BY 1",
    )
    for symbol, count, *percentiles in statistics.approx_volume_percentiles(
        spark, data
    ).collect():
        [values] = volumes.pop(symbol)
        assert count == len(values)
        assert_percentiles(values, dict(zip([0.5, 0.9, 0.99], percentiles)))
    assert not volumes


def test_approx_fetch_lag_is_within_tolerance(spark, data):
    lags = exact(
        data,
        """SELECT close_time // 3600000 * 3600000, list_sort(list(fetched_at - close_time))
           FROM candles WHERE close_time IS NOT NULL GROUP BY 1""",
    )
    for hour, count, *percentiles, max_lag in statistics.approx_fetch_lag(
        spark, data
    ).collect():
        [values] = lags.pop(hour)
        assert (count, max_lag) == (len(values), values[-1])
        assert_percentiles(values, dict(zip([0.5, 0.95, 0.99], percentiles)))
    assert not lags


def test_approx_tape_activity_is_within_tolerance(spark, data):
    windows = exact(
        data,
        f"""WITH {TIMED_TRADES_CTE}
            SELECT hour_end, count(*), count(DISTINCT trade_id), count(DISTINCT symbol)
            FROM (SELECT DISTINCT (ms // 3600000 + 1) * 3600000 AS hour_end FROM timed)
            JOIN timed ON ms >= hour_end - 86400000 AND ms < hour_end GROUP BY 1""",
    )
    for hour_end, row_count, *approx_distinct in statistics.approx_tape_activity(
        spark, data
    ).collect():
        exact_row_count, *exact_distinct = windows.pop(hour_end)
        assert row_count == exact_row_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05)
    assert not windows


def test_approx_busiest_symbols_are_within_tolerance(spark, data):
    counts = exact(
        data,
        f"""WITH {TIMED_TRADES_CTE}, dated AS (SELECT {utc_date("ms")} AS day, symbol FROM timed)
            SELECT (day, symbol), count(*), sum(count(*)) OVER (PARTITION BY day)
            FROM dated GROUP BY day, symbol""",
    )
    for day, symbol, estimate, day_count in statistics.approx_busiest_symbols(
        spark, data
    ).collect():
        symbol_count, exact_day_count = counts.pop((day, symbol))
        assert day_count == exact_day_count
        assert (
            symbol_count >= 0.02 * day_count
            and abs(estimate - symbol_count) <= 0.01 * day_count
        )
    assert all(
        symbol_count < 0.03 * day_count for symbol_count, day_count in counts.values()
    )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 100
    symbol = (
        when(bucket < 33, "HOT")
        .when(bucket < 36, "")
        .when(bucket < 37, "MINOR")
        .otherwise(col("id").cast("string"))
    )
    trades_df = spark.range(100_000).select(
        symbol.alias("symbol"), timestamp_millis("id").alias("ts")
    )
    actual = {
        row.symbol: row.estimated_rows
        for row in estimates.find_frequent_symbols(trades_df).collect()
    }
    assert actual == pytest.approx({"HOT": 33_000, "": 3000}, abs=1000)


def test_sampled_trade_volume_is_within_tolerance(spark, data):
    daily_stats = exact(
        data,
        f"""WITH {DISTINCT_TRADES}
            SELECT {utc_date("ms")}, count(*), sum(notional)::DOUBLE, sqrt(sum(notional ** 2))
            FROM tape GROUP BY 1""",
    )
    for day, count, sample_count, volume in statistics.sampled_trade_volume(
        spark, data
    ).collect():
        exact_count, exact_volume, notional_l2_norm = daily_stats.pop(day)
        assert count == exact_count
        assert abs(sample_count - count / 10) <= 1.8 * math.sqrt(count) + 1
        assert abs(volume - exact_volume) <= 18 * notional_l2_norm
    assert not daily_stats


def test_sample_depends_on_seed_but_not_partitioning(spark):
    trades_df = spark.range(2000).toDF("trade_id")
    sample = collect_sorted_rows(estimates.sample_trades(trades_df, 0.1, seed=1))
    assert sample == collect_sorted_rows(
        estimates.sample_trades(trades_df.repartition(7), 0.1, seed=1)
    )
    assert sample != collect_sorted_rows(
        estimates.sample_trades(trades_df, 0.1, seed=2)
    )
