"""Helpers for starting streaming jobs and replaying recorded feeds through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketscreen.sources.feeds import Feed, write_to_landing
from marketscreen.workspace import new_temp_path

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, label)`` for each micro-batch.

    Spark may retry a batch after a failure. The retry gets the same label, so labeled table writes
    happen exactly once. ``every`` is a trigger interval such as "10 seconds"; if omitted, the query
    processes all available data and stops.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to make the label unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_with_label)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def replay(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    job: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay an entire recorded feed through a streaming job in arrival order.

    The recording is split into at most ``deliveries`` time ranges. The job stops after each one and
    resumes from its checkpoint for the next.
    """
    recorded_df = feed.load(spark, data_dir)
    landing_path = new_temp_path(spark, "inbox")
    arrival_time = col(feed.arrival).cast("bigint")
    min_time, max_time = recorded_df.agg(
        F.min(arrival_time), F.max(arrival_time)
    ).first()
    if min_time is None:
        return
    interval = (max_time - min_time) // deliveries + 1
    for start_time in range(min_time, max_time + 1, interval):
        write_to_landing(
            recorded_df.filter(
                arrival_time.between(start_time, start_time + interval - 1)
            ),
            landing_path,
        )
        job(feed.stream(spark, landing_path)).awaitTermination()
