"""Maintain the futures snapshot and the table of last known quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from marketscreen.operators.futures import FEED_ORDER, perpetuals
from marketscreen.operators.movers import number_snapshot_rows
from marketscreen.operators.ranking import keep_first_per_key, scalar_aggregate
from marketscreen.schemas import QUOTE_METRICS
from marketscreen.sources.tables import Table
from marketscreen.workspace import cached


def replace_snapshot(contracts: DataFrame, snapshot: Table) -> None:
    """Overwrite the table with a single snapshot's perpetuals, numbered in feed order."""
    snapshot.replace(number_snapshot_rows(contracts, FEED_ORDER))


def load_newest_snapshot(responses: DataFrame, snapshot: Table) -> int | None:
    """Store the latest snapshot in the responses, even if it is empty, and return its timestamp."""
    latest_time = responses.agg(F.max("snapshot_time")).first()[0]
    with cached(
        perpetuals(responses.filter(col("snapshot_time") == latest_time))
    ) as contracts:
        replace_snapshot(contracts, snapshot)
    return latest_time


def upsert_quotes(contracts: DataFrame, quotes: Table, order: Sequence[str]) -> None:
    """Upsert each perpetual's latest quote and flag those in the latest snapshot as current.

    ``order`` lists the columns that sort rows within a snapshot; for duplicate symbols, the last
    row is kept. Contracts missing from the latest snapshot retain their last known quote.
    """
    columns = ["symbol", "snapshot_time", *QUOTE_METRICS]
    incoming = contracts.filter(col("symbol") != "").select(*columns, *order)
    combined = incoming.unionByName(
        quotes.read().select(*columns), allowMissingColumns=True
    )
    latest_first = [desc_nulls_last(name) for name in ("snapshot_time", *order)]
    with cached(keep_first_per_key(combined, ["symbol"], latest_first)) as latest:
        is_current = col("snapshot_time") == scalar_aggregate(
            latest, F.max("snapshot_time")
        )
        quotes.replace(latest.withColumn("is_current", is_current))
