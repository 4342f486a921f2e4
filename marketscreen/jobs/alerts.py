"""Screen, render and post reports. Retries upsert the message instead of duplicating it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from marketscreen.functions.clock import floor_to
from marketscreen.jobs.ingest import append_candles, reload_candles
from marketscreen.jobs.snapshots import load_newest_snapshot
from marketscreen.operators import reports
from marketscreen.operators.candles import filter_valid_candles
from marketscreen.operators.klines import POLL_DEPTH, matches_request_depth
from marketscreen.operators.leaderboard import volume_leaderboard
from marketscreen.operators.movers import digest_lines
from marketscreen.operators.reports import DEFAULT_VENUE, generate_ticks
from marketscreen.operators.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    latest_keys_at_ticks,
    screen_latest,
    spikes_at_ticks,
    with_first_tick,
)
from marketscreen.sources.outbox import Chat
from marketscreen.sources.tables import Table
from marketscreen.workspace import materialize


def post_spikes(
    candles: DataFrame,
    chat: Chat,
    as_of: int,
    rule: SpikeRule = DEFAULT_RULE,
    venue: str = DEFAULT_VENUE,
) -> None:
    """Post the volume spike report from a candle table that is up to date at ``as_of``."""
    spikes = screen_latest(filter_valid_candles(candles), as_of, rule).withColumn(
        "as_of", lit(as_of)
    )
    ticks = generate_ticks(candles.sparkSession, as_of, as_of)
    chat.for_job("spike-alert").post(
        reports.render_spike_reports(spikes, ticks, rule, venue)
    )


def post_leaderboard(
    candles: DataFrame, chat: Chat, as_of: int, venue: str = DEFAULT_VENUE
) -> None:
    """Post the top ten symbols by 24-hour volume at ``as_of`` from a stored candle table."""
    leaderboard = volume_leaderboard(filter_valid_candles(candles), as_of).withColumn(
        "as_of", lit(as_of)
    )
    ticks = generate_ticks(candles.sparkSession, as_of, as_of)
    chat.for_job("hourly-board").post(
        reports.render_leaderboard_reports(leaderboard, ticks, venue=venue)
    )


def alert_on_newest_run(
    responses: DataFrame,
    table: Table,
    chat: Chat,
    rule: SpikeRule = DEFAULT_RULE,
    venue: str = DEFAULT_VENUE,
) -> None:
    """Store the latest run's candles and post its spike report as of its last response."""
    latest = responses.agg(F.max(struct("started_at", "fetched_at"))).first()[0]
    if latest is not None:
        reload_candles(responses.filter(col("started_at") == latest.started_at), table)
        post_spikes(table.read(), chat, latest.fetched_at, rule, venue)


def alert_at_every_poll(
    responses: DataFrame,
    table: Table,
    chat: Chat,
    started_at: int,
    rule: SpikeRule = DEFAULT_RULE,
    venue: str = DEFAULT_VENUE,
) -> DataFrame:
    """Ingest one run's landed responses and post a spike report for each polled tick.

    Returns the alerts, one per stored copy of a candle. Reruns do not ingest a response twice.
    """
    run_responses = responses.filter(col("started_at") == started_at)
    append_candles(run_responses.dropDuplicates(["response_id"]), table)
    tick = (floor_to("fetched_at", rule.interval) + rule.ticks.offset).alias("as_of")
    ticks = materialize(
        run_responses.filter(matches_request_depth(POLL_DEPTH))
        .select("started_at", tick)
        .distinct()
    )
    last_tick = ticks.agg(F.max("as_of")).first()[0]
    bounds = {
        "since": lit(started_at).cast("bigint"),
        "until": lit(last_tick).cast("bigint"),
    }

    candles = table.read().filter(col("started_at") == started_at).withColumns(bounds)
    key_updates = (
        with_first_tick(candles, rule)
        .groupBy("started_at", "symbol", "seen_from")
        .agg(F.max("open_time").alias("open_time"))
    )
    latest_keys = latest_keys_at_ticks(
        key_updates, ticks.select("started_at").distinct().withColumns(bounds), rule
    )
    latest_keys = materialize(latest_keys.join(ticks, ticks.columns, "left_semi"))
    spikes = materialize(spikes_at_ticks(candles, latest_keys, started_at, rule))
    chat.for_job("polls").post(reports.render_spike_reports(spikes, ticks, rule, venue))
    return spikes


def post_digest(
    responses: DataFrame, snapshot: Table, chat: Chat, venue: str = DEFAULT_VENUE
) -> None:
    """Overwrite the snapshot with the latest futures list and post its digest."""
    as_of = load_newest_snapshot(responses, snapshot)
    if as_of is not None:
        lines = digest_lines(snapshot.read(), order=["id"])
        ticks = generate_ticks(responses.sparkSession, as_of, as_of)
        chat.for_job("hourly-digest").post(
            reports.render_market_digest(lines, ticks, venue)
        )
