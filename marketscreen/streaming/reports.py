"""Streaming jobs that post reports.

The outbox is written last in each micro-batch, so it also serves as the job's progress marker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from marketscreen.functions.clock import HOURLY_TICKS, daily_times
from marketscreen.jobs.snapshots import replace_snapshot
from marketscreen.operators import reports
from marketscreen.operators.candles import deduplicate_by_arrival
from marketscreen.operators.futures import FEED_ORDER, perpetuals
from marketscreen.operators.joins import salted_join
from marketscreen.operators.leaderboard import board_shares, rank_hourly_leaderboards
from marketscreen.operators.movers import digest_lines
from marketscreen.operators.reports import DEFAULT_VENUE, generate_ticks, reporting_tick
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule, spikes_on_arrival
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.streaming.runner import start
from marketscreen.workspace import cached


def stream_spikes(
    candles: DataFrame,
    store: Store,
    chat: Chat,
    rule: SpikeRule = DEFAULT_RULE,
    venue: str = DEFAULT_VENUE,
    every: str | None = None,
) -> StreamingQuery:
    """Detect spikes, append them to ``store.alerts`` and post a report for every tick.

    Each candle is evaluated once, on arrival, however late it is. A late candle corrects the report
    for its own tick but never changes the result for a candle that arrived before it. A micro-batch
    reads only the day partitions covering its candles and their lookback windows.
    """
    chat = chat.for_job("spikes")
    tick = reporting_tick(rule.interval)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_candles_df = store.seen_by_spikes.insert_missing(
            deduplicate_by_arrival(batch_df), label
        )
        arrival_tick = rule.ticks.at_or_before("fetched_at")
        first_tick, last_tick = new_candles_df.agg(
            F.min(arrival_tick), F.max(arrival_tick)
        ).first()
        if first_tick is None:
            return
        lookback_times = daily_times(col("open_time") - rule.span, "open_time")
        lookback_df = new_candles_df.select(explode(lookback_times).alias("open_time"))
        history_df = store.seen_by_spikes.around(lookback_df, before=label)
        spikes_df = spikes_on_arrival(new_candles_df, history_df, rule)
        store.alerts.append(spikes_df.withColumn("as_of", tick), label)

        first_tick = chat.last_posted(until=first_tick) or first_tick
        elapsed_ticks_df = generate_ticks(
            batch_df.sparkSession, first_tick, last_tick, rule.interval
        )
        due_ticks_df = elapsed_ticks_df.union(new_candles_df.select(tick).distinct())
        chat.post(
            reports.render_spike_reports(
                store.alerts.around(due_ticks_df), due_ticks_df, rule, venue
            )
        )

    return start(candles, process_batch, store.checkpoint("spikes"), every)


def stream_leaderboard(
    candles: DataFrame,
    store: Store,
    chat: Chat,
    venue: str = DEFAULT_VENUE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``store.boards`` and post each hour's top ten from the data available at HH:59:59.

    An hour is finalized once a candle arrives after it. Late candles affect only later leaderboards.
    """
    chat = chat.for_job("leaderboard")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_candles_df = store.seen_by_leaderboard.insert_missing(
            deduplicate_by_arrival(batch_df), label
        )
        last_tick = new_candles_df.agg(
            HOURLY_TICKS.at_or_before(F.max("fetched_at") - 1)
        ).first()[0]
        if last_tick is None:
            return
        store.board_shares.append(
            board_shares(new_candles_df, known_at="fetched_at"), label
        )

        if (last_posted := chat.last_posted()) is not None:
            first_tick = last_posted + HOURLY_TICKS.every
        else:
            first_tick = store.board_shares.read().agg(F.min("first_board")).first()[0]
        if first_tick <= last_tick:
            leaderboards_df = rank_hourly_leaderboards(
                store.board_shares.read(since=first_tick), first_tick, last_tick
            )
            leaderboards_df = store.boards.append(leaderboards_df, label)
            due_ticks_df = generate_ticks(
                batch_df.sparkSession, first_tick, last_tick, HOURLY_TICKS.every
            )
            chat.post(
                reports.render_leaderboard_reports(
                    leaderboards_df, due_ticks_df, venue=venue
                )
            )

    return start(candles, process_batch, store.checkpoint("leaderboard"), every)


def stream_digest(
    responses: DataFrame,
    store: Store,
    chat: Chat,
    venue: str = DEFAULT_VENUE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``store.snapshot`` and ``store.digest_lines``, and post a digest for every snapshot.

    A late response corrects the digest for its own hour and never overwrites a newer snapshot.
    """
    chat = chat.for_job("digest")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df.select("snapshot_time").distinct()) as snapshot_times_df:
            latest_time = snapshot_times_df.agg(F.max("snapshot_time")).first()[0]
            if latest_time is None:
                return
            store.snapshot_history.insert_missing(
                perpetuals(batch_df).distinct(), label
            )
            history_df = store.snapshot_history.around(snapshot_times_df)
            snapshots_df = salted_join(
                history_df,
                snapshot_times_df,
                ["snapshot_time"],
                "left_semi",
                spread_by="pos",
            )

            last_posted = chat.last_posted()
            if last_posted is None or latest_time >= last_posted:
                replace_snapshot(
                    snapshots_df.filter(col("snapshot_time") == latest_time),
                    store.snapshot,
                )
            with cached(digest_lines(snapshots_df, FEED_ORDER)) as lines_df:
                store.digest_lines.upsert(lines_df, label)
                chat.post(
                    reports.render_market_digest(
                        lines_df, snapshot_times_df.toDF("as_of"), venue
                    )
                )

    return start(responses, process_batch, store.checkpoint("digest"), every)
