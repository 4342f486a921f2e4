"""Reports and the jobs that post them."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketscreen.jobs import alerts, delivery
from marketscreen.operators import reports
from marketscreen.operators.candles import deduplicate_candles, filter_valid_candles
from marketscreen.operators.leaderboard import leaderboard_history
from marketscreen.operators.messages import MESSAGE_LIMIT, split_messages, with_text
from marketscreen.operators.movers import digest_lines, with_zero_defaults
from marketscreen.operators.ranking import keep_first_per_key
from marketscreen.operators.reports import DEFAULT_VENUE
from marketscreen.operators.spikes import find_spikes
from marketscreen.plans.defaults import LEADERBOARD_AS_OF, CHAT_ID
from marketscreen.sources.chat import recorded_chat
from marketscreen.sources.feeds import (
    CANDLES,
    CHAT_RESPONSES,
    FUTURES_RESPONSES,
    FUTURES_SNAPSHOTS,
    KLINE_RESPONSES,
    QUEUED_MESSAGES,
)
from marketscreen.sources.outbox import Chat, queue_messages, write_outbox
from marketscreen.sources.store import Store
from marketscreen.streaming.reports import stream_digest
from marketscreen.streaming.runner import replay
from marketscreen.streaming.service import Notifier

_NOTICE_KEY = ("report", "as_of", "chat_id")


def _read_posted_messages(chat: Chat) -> DataFrame:
    return chat.messages().select("report", "as_of", "text")


def _replay_notifier(
    spark: SparkSession, data_dir: str, store: Store, chat: Chat
) -> None:
    notifier = Notifier(store.candle_log, store, chat)
    job = partial(notifier.follow, checkpoint=store.checkpoint("notifier"))
    replay(spark, KLINE_RESPONSES, data_dir, job)


def spike_alert_job(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Store the latest run's candles, detect volume spikes and post the alert."""
    store = Store.scratch(spark)
    chat = Chat(store.outbox, CHAT_ID)
    responses = KLINE_RESPONSES.load(spark, data_dir)
    alerts.alert_on_newest_run(responses, store.candle_log, chat, venue=venue)
    return _read_posted_messages(chat)


def hourly_leaderboard_job(
    spark: SparkSession,
    data_dir: str,
    as_of: int = LEADERBOARD_AS_OF,
    venue: str = DEFAULT_VENUE,
) -> DataFrame:
    """Post the hourly report of the top 10 symbols by volume at ``as_of``."""
    chat = Chat(Store.scratch(spark).outbox, CHAT_ID)
    alerts.post_leaderboard(CANDLES.load(spark, data_dir), chat, as_of, venue)
    return _read_posted_messages(chat)


def market_digest_job(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Store the latest futures snapshot and post its volume leaders, gainers and losers."""
    store = Store.scratch(spark)
    chat = Chat(store.outbox, CHAT_ID)
    alerts.post_digest(
        FUTURES_RESPONSES.load(spark, data_dir), store.snapshot, chat, venue
    )
    return _read_posted_messages(chat)


def write_message_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert queued messages into the outbox, so corrections replace earlier versions."""
    store = Store.scratch(spark)
    queue_messages(
        QUEUED_MESSAGES.load(spark, data_dir), store.outbox, store.unaddressed
    )
    return store.outbox.read().select(*_NOTICE_KEY, "message_id", "markdown", "text")


def deliver_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts from three delivery runs against recorded chat responses.

    Corrections are written to the outbox after the first run.
    """
    store = Store.scratch(spark)
    source = recorded_chat(CHAT_RESPONSES.load(spark, data_dir))
    send = partial(delivery.deliver, store.outbox, store.receipts, source, limit=None)
    messages = QUEUED_MESSAGES.load(spark, data_dir).dropna(subset="chat_id")
    write_outbox(
        keep_first_per_key(messages, _NOTICE_KEY, store.outbox.newest), store.outbox
    )
    send(run=1)
    write_outbox(messages, store.outbox)
    send(run=2)
    send(run=3)
    return store.receipts.read().select(
        *_NOTICE_KEY, "delivery_run", "message_id", "text", "http_status", "outcome"
    )


def notifier_service_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs through the notifier, with a restart, and list each message's symbols."""
    store = Store.scratch(spark)
    _replay_notifier(spark, data_dir, store, Chat(store.outbox, CHAT_ID))
    return store.journal.read().select(*store.journal.key, "symbols")


def shared_chat_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the notifier and digest jobs concurrently and return their shared chat's messages."""
    store = Store.scratch(spark)
    chat = Chat(store.outbox, CHAT_ID)
    digest_job = partial(stream_digest, store=store, chat=chat)
    with ThreadPoolExecutor(1) as executor:
        digest_future = executor.submit(
            replay, spark, FUTURES_RESPONSES, data_dir, digest_job
        )
        _replay_notifier(spark, data_dir, store, chat)
        digest_future.result()
    return chat.messages().select("started_at", "report", "as_of", "text")


def spike_report_history(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Render the volume spike report for every historical tick, including ticks with no spikes."""
    candles = CANDLES.load(spark, data_dir)
    spikes = find_spikes(deduplicate_candles(candles)).withColumn(
        "as_of", reports.reporting_tick()
    )
    report_times = reports.covered_ticks(filter_valid_candles(candles))
    return reports.render_spike_reports(spikes, report_times, venue=venue).select(
        "as_of", "text"
    )


def daily_movers_reports(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Render the 24-hour gainers and losers reports for each stored snapshot."""
    snapshots = with_zero_defaults(FUTURES_SNAPSHOTS.load(spark, data_dir))
    return reports.render_movers_reports(snapshots, horizon=24, venue=venue).drop(
        "symbols"
    )


def leaderboard_report_history(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Render the top 10 report for every historical hour, including hours with no trading."""
    candles = filter_valid_candles(CANDLES.load(spark, data_dir))
    leaderboards = leaderboard_history(candles)
    report_times = reports.covered_hours(candles)
    return reports.render_leaderboard_reports(
        leaderboards, report_times, venue=venue
    ).select("as_of", "text")


def market_digest_history(
    spark: SparkSession, data_dir: str, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Render the market digest for each stored snapshot."""
    snapshots = with_zero_defaults(FUTURES_SNAPSHOTS.load(spark, data_dir))
    report_times = snapshots.select("snapshot_time").toDF("as_of")
    return reports.render_market_digest(
        digest_lines(snapshots), report_times, venue
    ).select("as_of", "text")


def chat_message_parts(
    spark: SparkSession, data_dir: str, limit: int = MESSAGE_LIMIT
) -> DataFrame:
    """Split each queued message at line breaks into parts that fit the chat length limit."""
    messages = with_text(QUEUED_MESSAGES.load(spark, data_dir).distinct())
    return split_messages(messages, limit).select("message_id", "part", "text")
