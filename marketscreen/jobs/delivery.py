"""Deliver outbox messages to chats and record a receipt for each attempt."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when, xxhash64

from marketscreen.operators.messages import MESSAGE_LIMIT, split_messages
from marketscreen.sources.ledger import UpsertTable
from marketscreen.sources.tables import Table
from marketscreen.sources.venue import Source


def _classify_outcome() -> Column:
    status = col("http_status")
    is_non_retryable = status.between(400, 499) & (status != 429)
    return (
        when(status == 200, "delivered")
        .when(is_non_retryable, "rejected")
        .otherwise("retry")
    )


def deliver(
    outbox: UpsertTable,
    receipts: Table,
    source: Source,
    *,
    run: int | None = None,
    since: int | None = None,
    limit: int | None = MESSAGE_LIMIT,
) -> DataFrame:
    """Send pending messages from ``since`` onward and return the new receipts.

    Messages are split into parts of at most ``limit`` characters, if set. A part is pending if it
    has no receipt, its message text has changed, or an earlier ``run`` hit a retryable error. A
    permanently rejected part blocks the rest of its message until the text is updated. Messages
    never block each other. ``run`` defaults to the next run number; see ``sources.chat`` for
    ``source``.

    Delivery is at-least-once: a part is resent if a task or the job fails between sending it and
    writing its receipt.
    """
    existing_receipts = receipts.read(since=since)
    if run is None:
        run = (existing_receipts.agg(F.max("delivery_run")).first()[0] or 0) + 1
    messages = outbox.read(since=since).withColumn("text_hash", xxhash64("text"))
    parts = (
        split_messages(messages, limit)
        if limit
        else messages.withColumn("part", lit(1))
    )
    latest_receipts = existing_receipts.groupBy(*outbox.key, "part").agg(
        F.max(struct("delivery_run", "text_hash", "outcome")).alias("last")
    )

    sent_in_this_run = col("last.delivery_run") >= run
    is_unchanged = col("last.text_hash") == col("text_hash")
    is_processed = sent_in_this_run | (is_unchanged & (col("last.outcome") != "retry"))
    part_window = Window.partitionBy(*outbox.key).orderBy("part")
    is_blocked = bool_or(is_processed & (col("last.outcome") != "delivered")).over(
        part_window
    )
    pending_parts = (
        parts.join(latest_receipts, [*outbox.key, "part"], "left")
        .withColumn("waits", coalesce(is_processed | is_blocked, lit(False)))
        .filter(~col("waits"))
        .select(*outbox.key, "part", "message_id", "markdown", "text", "text_hash")
    )
    responses = source(pending_parts.withColumn("delivery_run", lit(run)))
    new_receipts = responses.withColumn("outcome", _classify_outcome())
    return receipts.append(new_receipts.withColumnRenamed("fetched_at", "sent_at"))
