"""Fetch venue data and write raw responses to the landing zone so decoding can be replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from marketscreen.functions.scalars import rand63
from marketscreen.operators.klines import (
    build_catch_up_requests,
    build_kline_requests,
    build_kline_url,
)
from marketscreen.sources.feeds import write_to_landing
from marketscreen.sources.tables import Table
from marketscreen.sources.venue import Source


def fetch(requests: DataFrame, source: Source, landing_dir: str) -> None:
    """Write one response per request to ``landing_dir``, preserving the request columns."""
    write_to_landing(
        source(requests).withColumn("response_id", rand63("url", "fetched_at")),
        landing_dir,
    )


def fetch_klines(
    symbol_list: Table,
    source: Source,
    landing_dir: str,
    *,
    base_url: str,
    depths: Sequence[int],
    started_at: int | None,
    interval: str = "3m",
) -> None:
    """Fetch ``depths`` closed candles per listed symbol, tagged with the run's start time."""
    requests = build_kline_requests(symbol_list.read(), base_url, interval, *depths)
    fetch(
        requests.withColumn("started_at", lit(started_at).cast("bigint")),
        source,
        landing_dir,
    )


def fetch_missed_klines(
    symbol_list: Table,
    candle_table: Table,
    source: Source,
    landing_dir: str,
    *,
    base_url: str,
    started_at: int,
    interval: str = "3m",
) -> None:
    """Fetch candles that have closed since each symbol's latest candle in ``candle_table``."""
    run_start = lit(started_at).cast("bigint")
    symbols = symbol_list.read().withColumn("started_at", run_start)
    requests = build_catch_up_requests(symbols, candle_table.read(), interval=interval)
    url = format_string(
        "%s&startTime=%d", build_kline_url(base_url, interval), "start_time"
    )
    fetch(
        requests.withColumns({"url": url, "started_at": run_start}), source, landing_dir
    )


def fetch_catalog(
    spark: SparkSession, source: Source, landing_dir: str, *, url: str, started_at: int
) -> None:
    """Fetch the instrument catalog for a run."""
    request = spark.createDataFrame(
        [(url, started_at)], "url string, started_at bigint"
    )
    fetch(request, source, landing_dir)


def fetch_futures(
    spark: SparkSession,
    source: Source,
    landing_dir: str,
    *,
    url: str,
    snapshot_time: int,
) -> None:
    """Fetch the futures list for an hourly snapshot."""
    request = spark.createDataFrame(
        [(url, snapshot_time)], "url string, snapshot_time bigint"
    )
    fetch(request, source, landing_dir)
