"""Sources that deliver chat messages.

Each takes one row per message part and adds fetched_at and http_status to the parts it sent.
Once a part is rejected, the remaining parts of that message must be skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    max_by,
    struct,
    url_encode,
    when,
)

from marketscreen.operators.joins import salted_join
from marketscreen.sources.venue import Source, http_source


def chat_service(url: str, connections: int = 8, **http_options: object) -> Source:
    """Build a source that POSTs each part to ``url`` as form data, in time order per chat."""
    post = http_source(connections, prefix=url, lane="chat_id", **http_options)

    def send_parts(parts: DataFrame) -> DataFrame:
        message_key = struct("chat_id", "as_of", "report", "started_at").alias("series")
        parse_mode = when(col("markdown"), "&parse_mode=MarkdownV2").otherwise("")
        body = format_string(
            "chat_id=%d&text=%s%s", "chat_id", url_encode("text"), parse_mode
        )
        keyed_parts = parts.select(message_key, "part", *parts.drop("part").columns)
        return post(keyed_parts.withColumns({"url": lit(""), "body": body}))

    return send_parts


def recorded_chat(recorded_responses: DataFrame) -> Source:
    """Replay the latest recorded response per chat, text and delivery_run, or null if none."""
    join_keys = ["chat_id", "text", "delivery_run"]
    latest_responses = recorded_responses.groupBy(*join_keys).agg(
        max_by("http_status", "response_id").alias("http_status"),
        lit(None).cast("bigint").alias("fetched_at"),
    )
    return lambda parts: salted_join(
        parts, latest_responses, join_keys, "left", spread_by="message_id", salts=2
    )
