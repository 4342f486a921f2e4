"""Aggregate trades or finer candles into candles. Empty buckets produce no row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
)

from marketscreen.functions.clock import DAY, MINUTE, floor_to
from marketscreen.functions.intervals import bucket, coarser_codes, spans_days
from marketscreen.operators.partitions import spread, aggregate_within_groups
from marketscreen.operators.trades import (
    distinct_trades,
    notional,
    time_ordered_price,
    trade_time,
)
from marketscreen.schemas import BAR_COLUMNS, PRICES
from marketscreen.workspace import materialize


def _aggregate_decimal_bars(
    trades: DataFrame, code: str, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    time_bucket = bucket(trade_time(), code)
    time_cols = (time_bucket[name].alias(name) for name in ("open_time", "close_time"))
    return trades.groupBy("symbol", *within, *time_cols).agg(
        F.min(time_ordered_price())["price"].alias("open"),
        F.max("price").cast("double").alias("high"),
        F.min("price").cast("double").alias("low"),
        F.max(time_ordered_price())["price"].alias("close"),
        F.sum(notional()).alias("volume"),
        count("*").alias("trade_count"),
        *extra_aggs,
    )


def _as_candles(bars: DataFrame) -> DataFrame:
    bars = bars.withColumn("volume", col("volume").cast("double"))
    return bars.select(*BAR_COLUMNS, "trade_count")


def trade_candles(trades: DataFrame, code: str = "3m") -> DataFrame:
    """Aggregate deduplicated trades into candles of one interval, including trade_count."""
    return _as_candles(_aggregate_decimal_bars(trades, code))


def recompute_affected_candles(
    new: DataFrame, existing: DataFrame, code: str = "3m"
) -> DataFrame:
    """Compute ``trade_candles`` over ``new`` and ``existing`` for buckets with a new trade."""
    trades = new.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    bars = _aggregate_decimal_bars(trades, code, bool_or("is_new").alias("is_touched"))
    return _as_candles(bars.filter("is_touched"))


def build_candles(trades: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Build candles for several intervals from raw trades, counting each valid trade once.

    Trades are aggregated once into one-minute bars, which are rolled up to the other intervals.
    Duplicate trades share a symbol and minute, so deduplication reuses the same shuffle.
    """

    def build_minute_bars(df: DataFrame) -> DataFrame:
        return _aggregate_decimal_bars(
            distinct_trades(df, within=["minute"]), "1m", within=["minute"]
        )

    bucketed = trades.withColumn("minute", floor_to(trade_time(), MINUTE))
    bars = _roll_up(
        aggregate_within_groups(bucketed, ["symbol", "minute"], build_minute_bars),
        codes,
        "trade_count",
    )
    return bars.withColumn("volume", col("volume").cast("double"))


def rollup_candles(candles: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Roll up deduplicated candles to coarser intervals, bucketing them by open time."""
    return _roll_up(candles.withColumn("candle_count", lit(1)), codes, "candle_count")


def to_partial_bars(bars: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Explode each bar into one partial bar per interval, as input to ``merge_partial_bars``.

    first_open_time and last_open_time record the partial bar's position within its bucket.
    """
    buckets = array(*(bucket("first_open_time", code) for code in codes))
    time_bounds = {
        "first_open_time": col("open_time"),
        "last_open_time": col("open_time"),
    }
    with_bounds = bars.withColumns(time_bounds).drop(
        "interval_code", "open_time", "close_time"
    )
    return with_bounds.select("*", inline(buckets))


def merge_partial_bars(
    partial_bars: DataFrame, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Merge each bucket's partial bars into one, which can itself be merged again later."""
    return partial_bars.groupBy(
        *within, "interval_code", "symbol", "open_time", "close_time"
    ).agg(
        min_by("open", "first_open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "last_open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(count_col).alias(count_col),
        F.min("first_open_time").alias("first_open_time"),
        F.max("last_open_time").alias("last_open_time"),
    )


def _intermediate_interval(code: str) -> str | None:
    """Return the interval to pre-aggregate to, so that fewer bars are exploded for ``code``."""
    if spans_days(code):
        return "1d"
    return "15m" if code in ("15m", *coarser_codes("15m")) else None


def _roll_up(bars: DataFrame, codes: Sequence[str], count_col: str) -> DataFrame:
    """Roll up bars, shuffling once by symbol and day to co-locate each bucket of up to a day.

    The bars are materialized and counted first, so a longer history gets more tasks, not larger ones.
    """
    if not codes:
        raise ValueError("name at least one interval")
    bars = materialize(bars.select("symbol", "open_time", *PRICES, "volume", count_col))
    partitioned = spread(
        bars.withColumn("day", floor_to("open_time", DAY)),
        bars.count(),
        "symbol",
        "day",
    )

    def resample(source_bars: DataFrame, target_codes: Sequence[str]) -> DataFrame:
        within = [] if any(map(spans_days, target_codes)) else ["day"]
        return merge_partial_bars(
            to_partial_bars(source_bars, target_codes), count_col, within
        )

    def roll_up_via(intermediate: str | None) -> DataFrame:
        target_codes = [
            code
            for code in dict.fromkeys(codes)
            if _intermediate_interval(code) == intermediate
        ]
        merged = resample(
            resample(partitioned, [intermediate]) if intermediate else partitioned,
            target_codes,
        )
        return merged.select("interval_code", *BAR_COLUMNS, count_col)

    return reduce(
        DataFrame.unionByName,
        map(roll_up_via, dict.fromkeys(map(_intermediate_interval, codes))),
    )
