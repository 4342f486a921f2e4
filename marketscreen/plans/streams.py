"""Streaming jobs replayed over a recorded feed. Each returns the job's final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketscreen.plans.defaults import CHAT_ID
from marketscreen.schemas import BAR_COLUMNS
from marketscreen.sources.feeds import (
    CANDLES,
    FUTURES_RESPONSES,
    KLINE_RESPONSES,
    TRADES,
)
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.streaming import candles, reports
from marketscreen.streaming.runner import replay


def stream_candles(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Parse incoming responses into a deduplicated candle table."""
    store = Store.scratch(spark)
    job = partial(candles.stream_candles, store=store)
    replay(spark, KLINE_RESPONSES, data_dir, job, deliveries)
    return store.candles.read().select(*BAR_COLUMNS, "fetched_at")


def stream_candle_rollups(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Maintain 15-minute, hourly and daily rollups, accepting arbitrarily late candles."""
    store = Store.scratch(spark)
    job = partial(candles.stream_rollups, store=store)
    replay(spark, CANDLES, data_dir, job, deliveries)
    return store.rollups.read().select("interval_code", *BAR_COLUMNS, "candle_count")


def stream_last_close(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Maintain the latest close price for each symbol."""
    store = Store.scratch(spark)
    job = partial(candles.stream_last_close, store=store)
    replay(spark, CANDLES, data_dir, job, deliveries)
    return store.last_closes.read()


def stream_feed_silences(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Record gaps of over ten minutes in each symbol's feed, and when the feed resumes."""
    store = Store.scratch(spark)
    job = partial(candles.stream_silences, store=store)
    replay(spark, CANDLES, data_dir, job, deliveries)
    return store.silences.read().select("symbol", "last_seen_at", "resumed_at")


def stream_trade_candles(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Aggregate live trades into three-minute candles, routing late trades to a separate table."""
    store = Store.scratch(spark)
    job = partial(candles.stream_trade_candles, store=store)
    replay(spark, TRADES, data_dir, job, deliveries)
    return store.trade_candles.read().select(*BAR_COLUMNS, "trade_count")


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Check each candle for a volume spike on arrival and store the alerts."""
    store = Store.scratch(spark)
    job = partial(reports.stream_spikes, store=store, chat=Chat(store.outbox, CHAT_ID))
    replay(spark, CANDLES, data_dir, job, deliveries)
    return store.alerts.read().drop("as_of", "report_date")


def stream_leaderboard(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Store the point-in-time top ten for each completed hour."""
    store = Store.scratch(spark)
    job = partial(
        reports.stream_leaderboard, store=store, chat=Chat(store.outbox, CHAT_ID)
    )
    replay(spark, CANDLES, data_dir, job, deliveries)
    return store.boards.read().drop("report_date")


def stream_market_digest(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Maintain the current snapshot and store the lines of each hourly digest."""
    store = Store.scratch(spark)
    job = partial(reports.stream_digest, store=store, chat=Chat(store.outbox, CHAT_ID))
    replay(spark, FUTURES_RESPONSES, data_dir, job, deliveries)
    return store.digest_lines.read().drop("report_date")
