"""Notifier that turns landed candle responses into start notices, spike alerts and leaderboards."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketscreen.functions.clock import (
    DAY,
    HOURLY_TICKS,
    TickSchedule,
    daily_times,
    floor_to,
    utc_date,
)
from marketscreen.jobs.ingest import ingest
from marketscreen.operators import reports
from marketscreen.operators.candles import filter_trailing_window
from marketscreen.operators.joins import salted_join
from marketscreen.operators.leaderboard import board_shares, rank_hourly_leaderboards
from marketscreen.operators.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    latest_keys_at_ticks,
    spikes_at_ticks,
    with_first_tick,
)
from marketscreen.operators.timeline import explode_range
from marketscreen.sources import feeds
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.sources.tables import Table
from marketscreen.streaming.runner import start
from marketscreen.workspace import materialize

# Chat subscribers are used to this wording.
START_NOTICE = "starting program from computer!!!"
# A response up to this many ticks late is processed without rereading its entire run.
RETAINED_TICKS = 20


@dataclass(frozen=True)
class Notifier:
    """Posts to ``chat`` from a candle ``table``, and records every message in ``store.journal``.

    A run consists of all responses with the same started_at. A new run overwrites the table with
    its backfill and posts a start notice. It then produces a spike report at every rule interval
    and a leaderboard every hour, using only its own candles that were available at that time.

    Earlier runs are archived to ``store.retired_candles`` and continue to be updated there, so runs
    may overlap. A late response corrects its run's reports from its own tick onward. Results are
    independent of batch boundaries, and a batch reads only the day partitions its reports need.
    """

    table: Table
    store: Store
    chat: Chat
    rule: SpikeRule = DEFAULT_RULE
    venue: str = reports.DEFAULT_VENUE

    def serve(
        self,
        spark: SparkSession,
        landing_path: str,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Process the responses that arrive in ``landing_path``, resuming from ``checkpoint``."""
        return self.follow(
            feeds.KLINE_RESPONSES.stream(spark, landing_path), checkpoint, every
        )

    def follow(
        self, responses: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Like ``serve``, for responses from any streaming source."""
        return start(responses, self._handle, checkpoint, every)

    def _handle(self, batch_df: DataFrame, label: str) -> None:
        all_runs_df = self.store.runs.replace(self._progress(batch_df, label), label)
        affected_runs_df = all_runs_df.filter(col("since").isNotNull())
        latest_run, oldest_affected_start, min_since, any_rewound = all_runs_df.agg(
            F.max(struct("started_at", "is_new")),
            F.min(when(col("since").isNotNull(), col("started_at"))),
            F.min("since"),
            bool_or("is_rewound"),
        ).first()
        if min_since is None:
            return
        tables = [self.table]
        if oldest_affected_start < latest_run.started_at:
            tables.append(self.store.retired_candles)

        def process_candles(candles_df: DataFrame) -> None:
            is_current = col("started_at") == latest_run.started_at
            if latest_run.is_new:
                self._restock(candles_df.filter(is_current), label)
            else:
                self.table.append(candles_df.filter(is_current), label)
            for archive_table in tables[1:]:
                archive_table.append(candles_df.filter(~is_current), label)
            state_df = self._steps(
                candles_df, all_runs_df, tables if any_rewound else [], label
            )
            messages_df = self._messages(tables, state_df, affected_runs_df, min_since)
            journaled_df = self.store.journal.put(messages_df, label)
            self.chat.for_job("notifier").post(journaled_df, markdown=col("markdown"))

        ingest(batch_df, process_candles)

    def _progress(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return each run's high-water mark and earliest affected report time (``since``)."""
        previous_df = self.store.runs.read(before=label).select("started_at", "until")
        arrivals_df = batch_df.select("started_at", "fetched_at")
        combined_df = previous_df.unionByName(arrivals_df, allowMissingColumns=True)
        first_arrival = F.min("fetched_at")
        previous_until = F.max("until")
        resume_from = greatest(
            least(floor_to(first_arrival, self.rule.interval), previous_until),
            "started_at",
        )
        since = when(previous_until.isNull(), col("started_at")).when(
            first_arrival.isNotNull(), resume_from
        )
        return combined_df.groupBy("started_at").agg(
            greatest(previous_until, F.max("fetched_at")).alias("until"),
            since.alias("since"),
            previous_until.isNull().alias("is_new"),
            (since < previous_until - self._memory).alias("is_rewound"),
        )

    @property
    def _memory(self) -> int:
        return RETAINED_TICKS * self.rule.interval

    def _restock(self, candles_df: DataFrame, label: str) -> None:
        if self.table.version():
            self.store.retired_candles.append(
                self.table.read(before=label), f"{label}-retired"
            )
        self.table.replace(candles_df, label)

    def _steps(
        self,
        candles_df: DataFrame,
        runs_df: DataFrame,
        tables_to_reread: list[Table],
        label: str,
    ) -> DataFrame:
        """Store each symbol's latest open time per recent tick, collapsing older ticks into one.

        Candles are looked up in the day partitions around their open time, so ``stray_close`` also
        records the close time of a candle that closes outside its expected interval.
        """
        columns = ["started_at", "symbol", "open_time", "close_time", "fetched_at"]
        rewound_runs_df = runs_df.filter("is_rewound").select("started_at")
        candles_df = candles_df.select(*columns)
        for table in tables_to_reread:
            candles_df = candles_df.union(
                _join_runs(table.read(), rewound_runs_df).select(*columns)
            )
        duration = try_subtract("close_time", "open_time")
        out_of_range_close = when(
            duration.between(0, self.rule.interval), None
        ).otherwise(col("close_time"))
        updates_df = with_first_tick(candles_df, self.rule).withColumn(
            "stray_close", out_of_range_close
        )
        previous_df = self.store.open_time_steps.read(before=label)
        state_df = _join_runs(
            previous_df.union(updates_df.select(*previous_df.columns)), runs_df
        )

        retention_cutoff = self.rule.ticks.at_or_after(
            least("since", col("until") - self._memory)
        )
        compacted_df = (
            state_df.withColumn("seen_from", greatest("seen_from", retention_cutoff))
            .groupBy(
                "started_at",
                "symbol",
                "seen_from",
                utc_date("stray_close").alias("day"),
            )
            .agg(
                F.max("open_time").alias("open_time"),
                F.max("stray_close").alias("stray_close"),
            )
        )
        return self.store.open_time_steps.replace(compacted_df, label)

    def _messages(
        self,
        tables: list[Table],
        state_df: DataFrame,
        runs_df: DataFrame,
        min_since: int,
    ) -> DataFrame:
        """Build all messages for each run from its ``since`` through its ``until``."""

        def get_due_ticks(schedule: TickSchedule) -> DataFrame:
            ticks_df = explode_range(
                runs_df, schedule.at_or_after("since"), "until", schedule.every, "as_of"
            )
            return ticks_df.select("started_at", "as_of")

        rule, venue = self.rule, self.venue
        latest_keys_df = materialize(latest_keys_at_ticks(state_df, runs_df, rule))
        close_times_df = self._needed_closes(latest_keys_df, state_df, runs_df)
        candle_dfs = (table.around(close_times_df, whole_days=True) for table in tables)
        candles_df = _join_runs(reduce(DataFrame.union, candle_dfs), runs_df).filter(
            "close_time <= until"
        )

        spikes_df = spikes_at_ticks(candles_df, latest_keys_df, min_since, rule)
        recent_df = filter_trailing_window(candles_df, min_since, DAY)
        contributions_df = board_shares(
            recent_df, known_at="fetched_at", keys=["started_at", "since", "until"]
        )
        leaderboards_df = rank_hourly_leaderboards(
            materialize(contributions_df), "since", "until", keys=["started_at"]
        )
        return (
            reports.render_spike_reports(
                spikes_df, get_due_ticks(rule.ticks), rule, venue
            )
            .unionByName(
                reports.render_leaderboard_reports(
                    leaderboards_df, get_due_ticks(HOURLY_TICKS), venue=venue
                )
            )
            .withColumn("markdown", lit(True))
            .unionByName(_build_start_notices(runs_df.filter("is_new")))
        )

    def _needed_closes(
        self, latest_keys_df: DataFrame, state_df: DataFrame, runs_df: DataFrame
    ) -> DataFrame:
        """Return a close_time for every day needed by a lookback window or a stale candle key."""
        lookback_start = col("since") - max(DAY, self.rule.lookback)
        candle_times = daily_times(
            "open_time", try_add("open_time", lit(self.rule.interval))
        )
        return (
            runs_df.select(
                explode(daily_times(lookback_start, "until")).alias("close_time")
            )
            .union(latest_keys_df.select(explode(candle_times)))
            .union(state_df.select("stray_close").dropna())
        )


def _join_runs(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    return salted_join(df, runs_df, ["started_at"], spread_by="symbol")


def _build_start_notices(runs_df: DataFrame) -> DataFrame:
    return runs_df.select(
        "started_at",
        lit("start").alias("report"),
        col("started_at").alias("as_of"),
        array().alias("symbols"),
        lit(START_NOTICE).alias("text"),
        lit(False).alias("markdown"),
    )
