"""Parse the instrument catalogue and derive the universe of tracked symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, posexplode, when

from marketscreen.functions.payloads import (
    extract_json_entries,
    parse_entry,
    text_or_empty,
)
from marketscreen.operators.joins import salted_join
from marketscreen.operators.ranking import filter_to_max
from marketscreen.operators.timeline import with_previous
from marketscreen.workspace import materialize

QUOTE_ASSET = "USDT"

_ENTRY_SCHEMA = "symbol variant, status variant"


def decode_instruments(responses: DataFrame) -> DataFrame:
    """Return one row per catalogue entry. A non-string symbol or status becomes an empty string."""
    entries = responses.select(
        "response_id",
        "started_at",
        posexplode(extract_json_entries("payload", "symbols")).alias("pos", "entry"),
    ).withColumn("entry", parse_entry("entry", _ENTRY_SCHEMA))
    return entries.select(
        "response_id",
        "pos",
        "started_at",
        text_or_empty("entry.symbol").alias("symbol"),
        text_or_empty("entry.status").alias("status"),
    )


def filter_quote_suffix(instruments: DataFrame, suffix: str = QUOTE_ASSET) -> DataFrame:
    """Keep symbols that end in ``suffix`` (case-sensitive), regardless of trading status.

    Symbols containing line breaks are dropped because the symbol list has one symbol per line.
    """
    symbol = col("symbol")
    return instruments.filter(symbol.endswith(suffix) & ~symbol.rlike(r"[\r\n]"))


def get_universes(responses: DataFrame, suffix: str = QUOTE_ASSET) -> DataFrame:
    """Return the distinct tracked symbols for each run, identified by started_at."""
    tracked = filter_quote_suffix(decode_instruments(responses), suffix)
    return tracked.select("started_at", "symbol").distinct()


def get_latest_universe(responses: DataFrame, suffix: str = QUOTE_ASSET) -> DataFrame:
    """Return the latest run's universe, which is empty if its catalogue fetch failed."""
    return get_universes(filter_to_max(responses, "started_at"), suffix)


def detect_universe_changes(
    responses: DataFrame, suffix: str = QUOTE_ASSET
) -> DataFrame:
    """Find symbols that were listed or delisted between consecutive runs.

    Runs with an empty universe are skipped, so a failed fetch does not delist everything.
    """
    universes = materialize(get_universes(responses, suffix))
    run_pairs = (
        with_previous(
            universes.select("started_at").distinct(), [], "started_at", ["started_at"]
        )
        .select(
            col("previous.started_at").alias("earlier"),
            col("started_at").alias("later"),
        )
        .filter(col("earlier").isNotNull())
        .withColumn("started_at", explode(array("earlier", "later")))
    )
    return (
        salted_join(universes, run_pairs, ["started_at"], spread_by="symbol")
        .groupBy("earlier", "later", "symbol")
        .agg(count("*").alias("listings"), F.max("started_at").alias("listed_at"))
        .filter(col("listings") == 1)
        .select(
            col("later").alias("started_at"),
            "symbol",
            when(col("listed_at") == col("later"), "listed")
            .otherwise("delisted")
            .alias("change"),
            col("earlier").alias("previous_started_at"),
        )
    )
