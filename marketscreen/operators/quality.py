"""Data quality checks: invalid candles, gaps, missed polls and reconciliation against trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    try_subtract,
    when,
)

from marketscreen.functions.clock import CANDLE_LENGTH, floor_to, utc_date
from marketscreen.functions.columns import all_of, any_of
from marketscreen.functions.numbers import is_finite
from marketscreen.operators.joins import salted_join
from marketscreen.operators.klines import POLL_DEPTH, matches_request_depth
from marketscreen.operators.candles import candle_identity
from marketscreen.operators.ranking import deduplicate_by_lowest_id
from marketscreen.operators.timeline import find_gaps
from marketscreen.operators.trades import notional, trade_time
from marketscreen.schemas import BAR_COLUMNS, CANDLE_KEY, PRICES


def _is_interval_aligned(interval_ms: int) -> Column:
    return col("open_time") % interval_ms == 0


def _rejection_reason(interval_ms: int) -> Column:
    spans_interval = try_subtract("close_time", "open_time").eqNullSafe(interval_ms - 1)
    range_checks = (
        col(name).between(col("low"), col("high")) for name in ("open", "close")
    )
    return (
        when(any_of(col(name).isNull() for name in BAR_COLUMNS), "missing")
        .when(~all_of(is_finite(name) for name in (*PRICES, "volume")), "not_finite")
        .when(~(_is_interval_aligned(interval_ms) & spans_interval), "bad_time")
        .when((least(*PRICES) <= 0) | ~all_of(range_checks), "bad_price")
        .when(col("volume") < 0, "negative_volume")
    )


def clean_candles(candles: DataFrame, interval_ms: int = CANDLE_LENGTH) -> DataFrame:
    """Drop invalid candles and deduplicate by symbol and open time, keeping the first stored."""
    return deduplicate_by_lowest_id(
        candles.filter(_rejection_reason(interval_ms).isNull()),
        CANDLE_KEY,
        candle_identity(candles),
    )


def rejected_candles(
    candles: DataFrame, cleaned: DataFrame, interval_ms: int = CANDLE_LENGTH
) -> DataFrame:
    """Return the candles not in ``cleaned``, with the first failed check as their ``reason``."""
    labeled = candles.withColumn(
        "reason", coalesce(_rejection_reason(interval_ms), lit("repeat"))
    )
    accepted_keys = cleaned.select(
        *CANDLE_KEY, "candle_id", lit("repeat").alias("reason")
    )
    return labeled.join(accepted_keys, accepted_keys.columns, "left_anti").select(
        *labeled.columns
    )


def find_candle_gaps(candles: DataFrame, interval_ms: int = CANDLE_LENGTH) -> DataFrame:
    """Find ranges of intervals with no usable candle within each symbol's history."""
    return find_gaps(
        candles.filter(_is_interval_aligned(interval_ms)),
        ["symbol"],
        "open_time",
        interval_ms,
    ).select(
        "symbol",
        (col("before") + interval_ms).alias("first_missing"),
        (col("after") - interval_ms).alias("last_missing"),
        ((col("after") - col("before")) / interval_ms - 1)
        .cast("bigint")
        .alias("missing_count"),
    )


def poll_coverage(responses: DataFrame) -> DataFrame:
    """Summarize polling duration, failed requests and missed symbols per run and tick."""
    tick = floor_to("fetched_at", CANDLE_LENGTH).alias("tick")
    tick_stats = (
        responses.filter(matches_request_depth(POLL_DEPTH))
        .groupBy("started_at", tick)
        .agg(
            count("*").alias("request_count"),
            count_distinct("symbol").alias("symbol_count"),
            count_if(~col("http_status").eqNullSafe(200)).alias("failed_count"),
            F.max("fetched_at").alias("finished_at"),
        )
    )
    run_stats = responses.groupBy("started_at").agg(
        count_distinct("symbol").alias("watched")
    )
    return salted_join(tick_stats, run_stats, ["started_at"], spread_by="tick").select(
        "started_at",
        "tick",
        "request_count",
        "symbol_count",
        "failed_count",
        (col("watched") - col("symbol_count")).alias("missed_count"),
        (col("finished_at") - col("tick")).alias("finish_ms"),
    )


def reconcile(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Reconcile deduplicated trades against deduplicated candles, per symbol and day."""
    price = col("price").cast("double")
    joined = salted_join(
        trades.withColumn("open_time", floor_to(trade_time(), CANDLE_LENGTH)),
        candles.select(*CANDLE_KEY, "low", "high"),
        CANDLE_KEY,
        "left",
        spread_by="trade_id",
        salts=2,
    )
    trade_date = utc_date("open_time").alias("trade_date")
    trade_stats = joined.groupBy("symbol", trade_date).agg(
        count("*").alias("trade_count"),
        count_if(col("low").isNull()).alias("unmatched_count"),
        count_if((price < col("low")) | (price > col("high"))).alias("outside_count"),
        F.sum(notional()).cast("double").alias("tape_volume"),
    )
    candle_stats = candles.groupBy("symbol", trade_date).agg(
        F.sum("volume").alias("candle_volume")
    )
    return trade_stats.join(candle_stats, ["symbol", "trade_date"], "full").fillna(0)
