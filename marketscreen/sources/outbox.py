"""Outbox of chat messages ready to send, keyed by run, report, as-of time and chat."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketscreen.functions.scalars import rand63
from marketscreen.operators.messages import with_text
from marketscreen.sources.ledger import DEFAULT_WRITER, UpsertTable
from marketscreen.sources.tables import Table

# Sentinel started_at for messages that are not part of a notifier run.
NO_RUN = 0


def _with_default_run(messages: DataFrame) -> DataFrame:
    if "started_at" in messages.columns:
        return messages
    return messages.withColumn("started_at", lit(NO_RUN).cast("bigint"))


def write_outbox(
    messages: DataFrame, outbox: UpsertTable, writer: str = DEFAULT_WRITER
) -> None:
    """Upsert addressed messages, keeping the latest queued per key regardless of write order."""
    outbox.put(with_text(_with_default_run(messages)), writer=writer)


def queue_messages(
    messages: DataFrame, outbox: UpsertTable, dead_letter_table: Table
) -> None:
    """Queue messages in the outbox, routing those without a chat_id to ``dead_letter_table``."""
    has_chat_id = col("chat_id").isNotNull()
    dead_letter_table.insert_missing(messages.filter(~has_chat_id).distinct())
    write_outbox(messages.filter(has_chat_id), outbox)


@dataclass(frozen=True)
class Chat:
    """A chat that receives reports through an outbox. Different jobs may post concurrently."""

    outbox: UpsertTable
    chat_id: int
    job: str = "manual"

    def for_job(self, job: str) -> "Chat":
        return replace(self, job=job)

    def post(self, reports: DataFrame, markdown: Column | bool = True) -> None:
        """Queue rendered reports. Reposting a report updates its message without duplicating it."""
        messages = _with_default_run(reports).select(
            "started_at",
            "report",
            "as_of",
            lit(self.chat_id).cast("bigint").alias("chat_id"),
            col("as_of").alias("queued_at"),
            lit(markdown).alias("markdown"),
            col("text").alias("body"),
        )
        messages_with_id = messages.withColumn("message_id", rand63(*self.outbox.key))
        write_outbox(messages_with_id, self.outbox, self._writer)

    def messages(self) -> DataFrame:
        """Return the messages posted to this chat by all jobs."""
        return self.outbox.read().filter(col("chat_id") == self.chat_id)

    def last_posted(self, until: int | None = None) -> int | None:
        """Return the latest as_of posted by this job, up to ``until``."""
        return self.outbox.table_of(self._writer).last_time(until)

    @property
    def _writer(self) -> str:
        return f"{self.job}_{self.chat_id}"
