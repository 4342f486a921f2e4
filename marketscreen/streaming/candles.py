"""Streaming jobs that keep candle tables up to date.

These jobs accept arbitrarily late candles, so a watermark cannot bound their state. History is
stored in tables instead, and each micro-batch reads only the day partitions it affects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from marketscreen.functions.clock import CANDLE_LENGTH, MINUTE, SETTLING_DELAY, floor_to
from marketscreen.jobs.ingest import merge_new_candles
from marketscreen.operators.bars import (
    to_partial_bars,
    merge_partial_bars,
    recompute_affected_candles,
)
from marketscreen.operators.candles import (
    deduplicate_by_arrival,
    last_close,
    filter_valid_candles,
)
from marketscreen.operators.ranking import scalar_aggregate
from marketscreen.operators.timeline import find_gaps
from marketscreen.operators.trades import trade_time, usable_trades
from marketscreen.sources.store import Store
from marketscreen.streaming.runner import start
from marketscreen.workspace import cached

ROLLUP_CODES = ("15m", "1h", "1d")


def stream_candles(
    responses: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Write the first arrival of each closed candle in ``responses`` to ``store.candles``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        merge_new_candles(batch_df, store.candles, label)

    return start(responses, process_batch, store.checkpoint("candles"), every)


def stream_rollups(
    candles: DataFrame,
    store: Store,
    codes: Sequence[str] = ROLLUP_CODES,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each new candle exactly once into the longer-interval candles in ``store.rollups``."""

    def merge_rollups(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return merge_partial_bars(existing_df.unionByName(incoming_df), "candle_count")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_candles_df = store.seen_by_rollups.insert_missing(
            deduplicate_by_arrival(batch_df), label
        )
        partial_bars_df = to_partial_bars(
            new_candles_df.withColumn("candle_count", lit(1)), codes
        )
        store.rollups.merge(
            merge_partial_bars(partial_bars_df, "candle_count"), merge_rollups, label
        )

    return start(candles, process_batch, store.checkpoint("rollups"), every)


def stream_last_close(
    candles: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``store.last_closes``. Late or replayed candles never overwrite a newer close."""

    def process_batch(updates_df: DataFrame, label: str) -> None:
        store.last_closes.upsert(
            updates_df, newest=("close_time", "fetched_at", "candle_id")
        )

    closes_df = last_close(filter_valid_candles(candles))
    return start(
        closes_df,
        process_batch,
        store.checkpoint("last_close"),
        every,
        output_mode="update",
    )


def stream_silences(
    candles: DataFrame,
    store: Store,
    longer_than: int = 10 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Record the start and end of gaps in each symbol's feed in ``store.silences``.

    Rows must arrive in fetched_at order. The latest arrival across all symbols is used as the
    current time, so an ongoing gap is also recorded, with a null resumed_at.
    """

    def is_overdue(last_seen_df: DataFrame) -> Column:
        current_time = greatest(
            "fetched_at", scalar_aggregate(last_seen_df, F.max("fetched_at"))
        )
        return current_time - col("fetched_at") > longer_than

    def process_batch(batch_df: DataFrame, label: str) -> None:
        previous_df = store.last_seen.read(before=label)
        arrivals_df = batch_df.select("symbol", "fetched_at").unionByName(previous_df)
        latest_arrivals_df = arrivals_df.groupBy("symbol").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        current_df = store.last_seen.replace(latest_arrivals_df, label)

        new_gaps_df = current_df.filter(
            is_overdue(current_df) & ~is_overdue(previous_df)
        ).toDF("symbol", "before")
        closed_gaps_df = find_gaps(arrivals_df, ["symbol"], "fetched_at", longer_than)
        gaps_df = closed_gaps_df.unionByName(new_gaps_df, allowMissingColumns=True)
        store.silences.upsert(
            gaps_df.toDF("symbol", "last_seen_at", "resumed_at"), label
        )

    return start(candles, process_batch, store.checkpoint("silences"), every)


def stream_trade_candles(
    trades: DataFrame,
    store: Store,
    grace: int = SETTLING_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate trades into three-minute candles in ``store.trade_candles``.

    A candle is final ``grace`` after it ends; trades received later go to ``store.late_trades``.
    Lateness depends only on the trade itself, not on a watermark or file order: each micro-batch
    recomputes the affected candles from all of their on-time trades.
    """
    open_time = floor_to(trade_time(), CANDLE_LENGTH)
    is_late = col("received_at") > timestamp_millis(open_time + (CANDLE_LENGTH + grace))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(usable_trades(batch_df).distinct()) as deduplicated_df:
            windowed_df = deduplicated_df.withColumn("open_time", open_time)
            late_df = windowed_df.filter(is_late)
            on_time_df = windowed_df.filter(~is_late)
            store.late_trades.insert_missing(
                late_df, label, nearby=store.late_trades.around(late_df)
            )
            existing_df = store.timely_trades.around(on_time_df, before=label)
            new_trades_df = store.timely_trades.insert_missing(
                on_time_df, label, nearby=existing_df
            )
        store.trade_candles.put(
            recompute_affected_candles(new_trades_df, existing_df), label
        )

    return start(trades, process_batch, store.checkpoint("trade_candles"), every)
