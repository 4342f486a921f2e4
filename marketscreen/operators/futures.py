"""Parse the second venue's futures listing payloads into snapshot rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, posexplode

from marketscreen.functions.clock import utc_date
from marketscreen.functions.numbers import finite_or_zero, relative_change
from marketscreen.functions.payloads import (
    extract_json_entries,
    parse_entry,
    text_or_empty,
)
from marketscreen.operators.ranking import keep_first_per_key

# Maps numeric payload fields to output column names.
METRIC_COLUMNS = {
    "last": "last",
    "index": "index_price",
    "mark": "mark_price",
    "change1h": "change_1h",
    "change24h": "change_24h",
    "changeBod": "change_bod",
    "volumeUsd24h": "volume_usd_24h",
    "volume": "volume",
    "openInterest": "open_interest",
    "openInterestUsd": "open_interest_usd",
}
_ENTRY_SCHEMA = "name variant, perpetual boolean, " + ", ".join(
    f"{field} double" for field in METRIC_COLUMNS
)

# Sort key for entries in a listing that spans multiple responses.
FEED_ORDER = ("response_id", "pos")


def decode_futures(responses: DataFrame) -> DataFrame:
    """Return one row per listed contract.

    Missing or mistyped fields default to 0, false or an empty string.
    """
    entries = responses.select(
        "response_id",
        "snapshot_time",
        posexplode(extract_json_entries("payload", "result")).alias("pos", "entry"),
    ).withColumn("entry", parse_entry("entry", _ENTRY_SCHEMA))
    return entries.select(
        *FEED_ORDER,
        "snapshot_time",
        text_or_empty("entry.name").alias("name"),
        coalesce("entry.perpetual", lit(False)).alias("perpetual"),
        *(
            finite_or_zero(f"entry.{field}").alias(name)
            for field, name in METRIC_COLUMNS.items()
        ),
    )


def filter_perpetual(futures: DataFrame) -> DataFrame:
    return futures.filter("perpetual")


def project_snapshot(futures: DataFrame) -> DataFrame:
    """Select the snapshot columns. Volume and open interest are in USD, not contract units."""
    return futures.select(
        "snapshot_time",
        *FEED_ORDER,
        col("name").alias("symbol"),
        "last",
        "change_1h",
        "change_24h",
        col("volume_usd_24h").alias("volume"),
        col("open_interest_usd").alias("open_interest"),
    )


def perpetuals(responses: DataFrame) -> DataFrame:
    """Return snapshot rows for the perpetual contracts in all responses."""
    return project_snapshot(filter_perpetual(decode_futures(responses)))


def compute_daily_premiums(futures: DataFrame) -> DataFrame:
    """Summarize each contract's premium of mark price over index price, per day."""
    premiums = futures.withColumn(
        "premium", relative_change("mark_price", "index_price")
    ).filter((col("name") != "") & col("premium").isNotNull())
    return (
        keep_first_per_key(premiums, ["snapshot_time", "name"], FEED_ORDER)
        .groupBy("name", utc_date("snapshot_time").alias("snapshot_date"))
        .agg(
            count("*").alias("snapshot_count"),
            avg("premium").alias("avg_premium"),
            F.min("premium").alias("min_premium"),
            F.max("premium").alias("max_premium"),
        )
    )
