"""Ingest raw API responses into the symbol list and candle tables."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when, xxhash64

from marketscreen.functions.columns import any_of
from marketscreen.operators.candles import last_n_candles
from marketscreen.operators.catalog import get_universes
from marketscreen.operators.klines import (
    ARRIVAL_ORDER,
    BACKFILL_DEPTH,
    matches_request_depth,
    extract_closed_candles,
)
from marketscreen.operators.ranking import keep_first_per_key
from marketscreen.schemas import CANDLE_KEY, PRICES
from marketscreen.sources.tables import Table
from marketscreen.workspace import cached

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    """Counts of closed candles that passed and failed validation during ingestion."""

    usable: int
    dropped: int


def _candle_id() -> Column:
    """Return a 64-bit hash identifying a fetched candle; see ``candles.candle_identity``."""
    return xxhash64("response_id", "pos")


def ingest(responses: DataFrame, store: Callable[[DataFrame], object]) -> IngestCounts:
    """Decode the responses once, pass valid candles to ``store`` and return validation counts."""
    with cached(extract_closed_candles(responses)) as candles:
        is_usable = col("usable")
        counts = IngestCounts(
            *candles.agg(count_if(is_usable), count_if(~is_usable)).first()
        )
        store(candles.filter(is_usable).withColumn("candle_id", _candle_id()))
    log.info("decoded %d usable candles and dropped %d", *counts)
    return counts


def to_candle_table_schema(candles: DataFrame) -> DataFrame:
    """Conform historical candles to the candle table schema, with null response metadata."""
    null_bigint = lit(None).cast("bigint")
    return candles.withColumns(
        {"response_id": null_bigint, "pos": null_bigint, "started_at": null_bigint}
    )


def refresh_symbol_list(catalogs: DataFrame, symbol_list: Table) -> int | None:
    """Overwrite the symbol list with the latest run's universe, even if it is empty.

    Returns that run's ``started_at``.
    """
    started_at = catalogs.agg(F.max("started_at")).first()[0]
    symbol_list.replace(get_universes(catalogs.filter(col("started_at") == started_at)))
    return started_at


def bootstrap_tables(
    catalogs: DataFrame,
    responses: DataFrame,
    symbol_list: Table,
    table: Table,
    depth: int = BACKFILL_DEPTH,
) -> IngestCounts:
    """Refresh the symbol list and rebuild the candle table from the latest run's backfill."""
    started_at = refresh_symbol_list(catalogs, symbol_list)
    backfill = responses.filter(
        (col("started_at") == started_at) & matches_request_depth(depth)
    )
    return backfill_candles(
        backfill.join(symbol_list.read(), "symbol", "left_semi"), table, depth
    )


def backfill_candles(
    responses: DataFrame, table: Table, depth: int = BACKFILL_DEPTH
) -> IngestCounts:
    """Overwrite the table with the latest ``depth`` candles per symbol, keeping first arrivals."""

    def store(candles: DataFrame) -> None:
        table.replace(
            last_n_candles(
                keep_first_per_key(candles, CANDLE_KEY, ARRIVAL_ORDER), depth
            )
        )

    return ingest(responses, store)


def reload_candles(responses: DataFrame, table: Table) -> IngestCounts:
    """Overwrite the table with all valid closed candles in the responses, including duplicates."""
    return ingest(responses, table.replace)


def append_candles(responses: DataFrame, table: Table) -> IngestCounts:
    """Append candles from responses that have not been ingested yet.

    Deduplication is by response only, so a candle present in two responses is stored twice.
    """

    def store(candles: DataFrame) -> None:
        ingested_ids = table.around(candles).select("response_id").dropna().distinct()
        table.append(candles.join(ingested_ids, "response_id", "left_anti"))

    return ingest(responses, store)


def merge_new_candles(
    responses: DataFrame, table: Table, label: str | None = None
) -> IngestCounts:
    """Insert the first candle received for each new key. Existing rows are never updated."""

    def store(candles: DataFrame) -> None:
        table.insert_missing(
            keep_first_per_key(candles, CANDLE_KEY, ARRIVAL_ORDER), label
        )

    return ingest(responses, store)


def upsert_revised_candles(
    responses: DataFrame, table: Table, change_log: Table
) -> IngestCounts:
    """Insert new candles and update existing ones whose values changed in a later response.

    The change log is written first. If a run fails between the two writes, a retry detects the
    same changes without logging them twice.
    """

    def store(candles: DataFrame) -> None:
        incoming = keep_first_per_key(
            candles, CANDLE_KEY, [desc(name) for name in ARRIVAL_ORDER]
        )
        with cached(_detect_changes(incoming, table.around(candles))) as changes:
            change_log.insert_missing(changes)
            table.upsert(changes)

    return ingest(responses, store)


def _detect_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    value_columns = (*PRICES, "volume", "close_time")
    old = col("old")
    is_revised = (col("fetched_at") > old["fetched_at"]) & any_of(
        col(name) != old[name] for name in value_columns
    )
    old_values = existing.select(
        *CANDLE_KEY, struct(*value_columns, "fetched_at").alias("old")
    )
    return (
        incoming.join(old_values, list(CANDLE_KEY), "left")
        .filter(old.isNull() | is_revised)
        .withColumn("action", when(old.isNull(), "insert").otherwise("update"))
        .withColumn("old_volume", old["volume"])
        .drop("old")
    )
