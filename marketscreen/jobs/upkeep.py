"""Table maintenance jobs: compaction, archiving and data quality validation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from marketscreen.functions.clock import DAY, lookback_cutoff
from marketscreen.operators.candles import (
    filter_closed_as_of,
    deduplicate_candles,
    candle_identity,
    filter_valid_candles,
)
from marketscreen.operators.klines import audit_responses
from marketscreen.operators.quality import clean_candles, rejected_candles
from marketscreen.operators.spikes import get_latest_candles, get_latest_keys
from marketscreen.sources.tables import Table
from marketscreen.workspace import cached, materialize

log = logging.getLogger(__name__)


def compact_candles(candle_log: Table) -> DataFrame:
    """Compact the log into a few files per day, dropping duplicate and invalid rows.

    The old files stay in use until the new ones are complete. Returns daily summary statistics.
    """
    compacted = candle_log.replace(deduplicate_candles(candle_log.read()))
    return compacted.groupBy("close_date").agg(
        count("*").alias("candle_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.sum("volume").alias("sum_volume"),
        F.min("close_time").alias("first_close_time"),
        F.max("close_time").alias("last_close_time"),
    )


def archive_candles(
    live: Table, archive: Table, as_of: int, lookback: int = DAY
) -> None:
    """Move the rows that neither screen needs at ``as_of`` to the archive, unchanged.

    Rows are retained if their close time (or fetch time, when that is null) is within ``lookback``.
    Older rows that still count as latest because of a stale symbol are also retained. The archive
    write runs first and is idempotent, so a run that fails between the two writes is safe to retry.
    """
    candles = live.read()
    is_recent = coalesce("close_time", "fetched_at") >= lookback_cutoff(as_of, lookback)
    expired = candles.filter(~is_recent)
    latest_keys = get_latest_keys(
        filter_closed_as_of(filter_valid_candles(candles), as_of)
    )
    retained = materialize(
        get_latest_candles(filter_valid_candles(expired), latest_keys)
    )

    excluded = retained.unionByName(archive.around(expired, whole_days=True))
    row_id = candle_identity(candles).alias("row_id")
    archive.append(
        expired.select("*", row_id).join(excluded.select(row_id), "row_id", "left_anti")
    )
    live.replace(candles.filter(is_recent).unionByName(retained))


def validate_candles(
    candles: DataFrame, clean: Table, quarantine: Table
) -> dict[str, int]:
    """Split candles into the clean and quarantine tables and return rejection counts by reason."""
    accepted = clean.replace(clean_candles(candles))
    rejected = quarantine.replace(rejected_candles(candles, accepted))
    counts = dict(rejected.groupBy("reason").count().collect())
    log.info("rejected candles by reason: %s", counts)
    return counts


def audit_kline_responses(
    responses: DataFrame, audit: Table, quarantine: Table
) -> None:
    """Record the outcome of every response and quarantine non-ok responses with their payload."""
    should_quarantine = col("outcome") != "ok"
    audited = audit_responses(responses).withColumn(
        "payload", when(should_quarantine, col("payload"))
    )
    with cached(audited):
        audit.replace(audited)
        quarantine.replace(audited.filter(should_quarantine))
