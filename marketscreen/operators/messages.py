"""Format queued notifications as chat messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from marketscreen.functions.text import FENCE_CLOSE, FENCE_OPEN, code_fence

# Maximum length of a chat message, in characters.
MESSAGE_LIMIT = 4096


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text``: the unmodified body, wrapped in a code block if ``markdown`` is set."""
    markdown = coalesce("markdown", lit(False))
    body = coalesce("body", lit(""))
    return messages.withColumns(
        {"markdown": markdown, "text": when(markdown, code_fence(body)).otherwise(body)}
    )


def split_messages(messages: DataFrame, limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Split each ``text`` into parts of at most ``limit`` characters, numbered from 1 in ``part``.

    Splits follow line breaks unless a single line is too long, and each part of a code block gets
    its own fence. All content is preserved. An empty body, which a chat would reject, has no parts.
    """
    fence_length = len(FENCE_OPEN + FENCE_CLOSE)
    if limit <= fence_length:
        raise ValueError(
            f"the limit must leave room beside the {fence_length} characters of a fence"
        )

    def build_chunk_pattern(max_length: int) -> str:
        return rf"(?s).{{1,{max_length}}}\z|.{{0,{max_length - 1}}}\n|.{{{max_length}}}"

    body = substring("text", len(FENCE_OPEN) + 1, length("text") - fence_length)
    fenced = transform(
        regexp_extract_all(body, lit(build_chunk_pattern(limit - fence_length)), 0),
        code_fence,
    )
    plain = regexp_extract_all("text", lit(build_chunk_pattern(limit)), 0)
    parts = posexplode(when(col("markdown"), fenced).otherwise(plain)).alias(
        "part", "text"
    )
    passthrough_cols = [name for name in messages.columns if name != "text"]
    return messages.select(*passthrough_cols, parts).withColumn("part", col("part") + 1)
