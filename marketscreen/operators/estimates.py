"""Approximate aggregations using sketches and samples, with small state for any group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from marketscreen.functions.clock import DAY, HOUR, floor_to, utc_date
from marketscreen.functions.scalars import rand63
from marketscreen.operators.trades import notional, trade_time

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_HLL_PRECISION = 14
# This many counters keep the frequency estimation error below 0.4% of the row count.
_TRACKED_SYMBOLS = 1024


def _percentiles(value: Column | str, quantiles: dict[str, float]) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), _PERCENTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _trade_date() -> Column:
    return utc_date(trade_time()).alias("trade_date")


def volume_percentiles(candles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 candle volume for each symbol."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return candles.groupBy("symbol").agg(
        count("*").alias("candle_count"), *_percentiles("volume", quantiles)
    )


def fetch_lag(candles: DataFrame) -> DataFrame:
    """Summarize the lag between close_time and fetched_at for each hour's candles."""
    lag = col("fetched_at") - col("close_time")
    quantiles = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    return (
        candles.filter(col("close_time").isNotNull())
        .groupBy(floor_to("close_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("candle_count"),
            *_percentiles(lag, quantiles),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def tape_activity(trades: DataFrame, lookback: int = DAY) -> DataFrame:
    """Count rows and estimate distinct trades and symbols over a sliding ``lookback`` window.

    One window closes at the end of each hour with trades. HLL sketches are built once per hour
    and unioned for each window.
    """

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(xxhash64(column), _HLL_PRECISION).alias(column)

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(column))

    bucket_end = col("own_end")
    return (
        trades.filter(col("ts").isNotNull())
        .groupBy((floor_to(trade_time(), HOUR) + HOUR).alias("own_end"))
        .agg(
            count("*").alias("row_count"),
            build_sketch("trade_id"),
            build_sketch("symbol"),
        )
        .withColumn(
            "hour_end",
            explode(sequence(bucket_end, bucket_end + lookback - 1, lit(HOUR))),
        )
        .groupBy("hour_end")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("trade_id").alias("distinct_trades"),
            estimate_distinct("symbol").alias("distinct_symbols"),
            F.max(bucket_end).alias("own_end"),
        )
        .filter(bucket_end == col("hour_end"))
        .drop("own_end")
    )


def find_frequent_symbols(trades: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Find symbols estimated to account for at least ``min_share`` of a day's trade rows."""
    if not 0.01 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.01 to 1")
    k = lit(int(1 / min_share) + 1)
    top_k = call_function("approx_top_k", col("symbol"), k, lit(_TRACKED_SYMBOLS))
    return (
        trades.filter(col("ts").isNotNull())
        .groupBy(_trade_date())
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "trade_date", inline("top").alias("symbol", "estimated_rows"), "day_rows"
        )
        .filter(col("estimated_rows") >= min_share * col("day_rows"))
    )


def sample_trades(trades: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each trade with probability ``fraction``, deterministically by trade_id and seed."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return trades.filter(rand63("trade_id", seed=seed) <= fraction * 2.0**63)


def estimate_volume_from_sample(
    trades: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Return exact daily counts of deduplicated ``trades`` and volume estimated from ``sample``."""
    daily_counts = trades.groupBy(_trade_date()).agg(count("*").alias("trade_count"))
    daily_estimates = sample.groupBy(_trade_date()).agg(
        count("*").alias("sample_count"),
        (F.sum(notional()).cast("double") / fraction).alias("estimated_volume"),
    )
    return daily_counts.join(daily_estimates, "trade_date", "left").fillna(0)
