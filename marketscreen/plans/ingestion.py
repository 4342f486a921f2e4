"""Decode responses and load tables. Each job writes to a scratch store and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketscreen.jobs import fetching, ingest, snapshots, upkeep
from marketscreen.operators import catalog, futures, klines
from marketscreen.operators.candles import deduplicate_candles, filter_valid_candles
from marketscreen.operators.movers import with_zero_defaults
from marketscreen.plans.defaults import BASE_URL, SPIKE_AS_OF
from marketscreen.schemas import BAR_COLUMNS, QUOTE_METRICS
from marketscreen.sources.feeds import (
    CANDLES,
    CATALOG_RESPONSES,
    FUTURES_RESPONSES,
    FUTURES_SNAPSHOTS,
    KLINE_ANSWERS,
    KLINE_RESPONSES,
)
from marketscreen.sources.store import Store
from marketscreen.sources.venue import recorded_source
from marketscreen.workspace import new_temp_path


def decode_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog response into one row per instrument."""
    instruments = catalog.decode_instruments(CATALOG_RESPONSES.load(spark, data_dir))
    return instruments.withColumn(
        "is_usdt", col("symbol").endswith(catalog.QUOTE_ASSET)
    )


def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all candle fields from each kline payload, including open and malformed candles."""
    decoded = klines.decode_klines(KLINE_RESPONSES.load(spark, data_dir))
    return decoded.select(
        "response_id", "pos", "symbol", "is_closed", *klines.KLINE_FIELDS
    )


def decode_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each futures response into one row per contract, perpetual or dated."""
    return futures.decode_futures(FUTURES_RESPONSES.load(spark, data_dir))


def refresh_symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the symbol universe from the latest run's catalog."""
    symbol_list = Store.scratch(spark).symbol_list
    ingest.refresh_symbol_list(CATALOG_RESPONSES.load(spark, data_dir), symbol_list)
    return symbol_list.read()


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listings and delistings between consecutive runs."""
    return catalog.detect_universe_changes(CATALOG_RESPONSES.load(spark, data_dir))


def fetch_kline_payloads(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Fetch a backfill and a poll payload for each listed symbol from recorded responses."""
    symbol_list = Store.scratch(spark).symbol_list
    landing_path = new_temp_path(spark, "inbox")
    started_at = ingest.refresh_symbol_list(
        CATALOG_RESPONSES.load(spark, data_dir), symbol_list
    )
    fetching.fetch_klines(
        symbol_list,
        recorded_source(KLINE_RESPONSES.load(spark, data_dir)),
        landing_path,
        base_url=base_url,
        depths=(klines.BACKFILL_DEPTH, klines.POLL_DEPTH),
        started_at=started_at,
    )
    responses = KLINE_ANSWERS.read(spark, landing_path)
    return responses.select(
        "symbol", "request_limit", "url", "fetched_at", "http_status", "payload"
    )


def catch_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests to backfill the gap between stored history and the latest run's start."""
    universe = catalog.get_latest_universe(CATALOG_RESPONSES.load(spark, data_dir))
    return klines.build_catch_up_requests(
        universe, filter_valid_candles(CANDLES.load(spark, data_dir))
    )


def startup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the symbol list and candle table from the latest run's startup responses."""
    store = Store.scratch(spark)
    catalogs = CATALOG_RESPONSES.load(spark, data_dir)
    responses = KLINE_RESPONSES.load(spark, data_dir)
    ingest.bootstrap_tables(catalogs, responses, store.symbol_list, store.candle_log)
    return store.candle_log.read().select(*BAR_COLUMNS, "fetched_at")


def append_polled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history and append the closed candle from each poll."""
    table = Store.scratch(spark).candle_log
    table.replace(ingest.to_candle_table_schema(CANDLES.load(spark, data_dir)))
    polls = KLINE_RESPONSES.load(spark, data_dir).filter(
        klines.matches_request_depth(klines.POLL_DEPTH)
    )
    ingest.append_candles(polls, table)
    is_appended = col("response_id").isNotNull().alias("appended")
    return table.read().select(*BAR_COLUMNS, "fetched_at", is_appended)


def merge_new_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated history and insert fetched candles that are not already stored."""
    table = Store.scratch(spark).candles
    table.replace(
        ingest.to_candle_table_schema(
            deduplicate_candles(CANDLES.load(spark, data_dir))
        )
    )
    ingest.merge_new_candles(KLINE_RESPONSES.load(spark, data_dir), table)
    is_inserted = col("response_id").isNotNull().alias("inserted")
    return table.read().select(*BAR_COLUMNS, "fetched_at", is_inserted)


def upsert_revised_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated history, upsert the latest revisions and return the change log."""
    store = Store.scratch(spark)
    store.candles.replace(
        ingest.to_candle_table_schema(
            deduplicate_candles(CANDLES.load(spark, data_dir))
        )
    )
    responses = KLINE_RESPONSES.load(spark, data_dir)
    ingest.upsert_revised_candles(responses, store.candles, store.candle_changes)
    return store.candle_changes.read().select(
        *BAR_COLUMNS, "fetched_at", "action", "old_volume"
    )


def compact_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw history, compact it and return daily totals."""
    table = Store.scratch(spark).candle_log
    table.append(ingest.to_candle_table_schema(CANDLES.load(spark, data_dir)))
    return upkeep.compact_candles(table)


def archive_old_candles(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Load the history, archive rows the screens no longer need and return each row's location."""
    store = Store.scratch(spark)
    history = CANDLES.load(spark, data_dir)
    store.candle_log.append(ingest.to_candle_table_schema(history))
    upkeep.archive_candles(store.candle_log, store.candle_archive, as_of)
    live = store.candle_log.read().withColumn("place", lit("live"))
    archived = store.candle_archive.read().withColumn("place", lit("archive"))
    return live.union(archived).select(*history.columns, "place")


def replace_futures_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot with the perpetuals from the latest futures response."""
    snapshot = Store.scratch(spark).snapshot
    snapshots.load_newest_snapshot(FUTURES_RESPONSES.load(spark, data_dir), snapshot)
    return snapshot.read().drop(*futures.FEED_ORDER)


def upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored snapshots, then fetched responses, and return each perpetual's latest quote."""
    quotes = Store.scratch(spark).quotes
    stored_quotes = with_zero_defaults(FUTURES_SNAPSHOTS.load(spark, data_dir))
    snapshots.upsert_quotes(stored_quotes, quotes, order=["row_id"])
    fetched_quotes = futures.perpetuals(FUTURES_RESPONSES.load(spark, data_dir))
    snapshots.upsert_quotes(fetched_quotes, quotes, order=futures.FEED_ORDER)
    return quotes.read().select("symbol", "snapshot_time", *QUOTE_METRICS, "is_current")
