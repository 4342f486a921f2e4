"""Filter, deduplicate and query a candle history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from marketscreen.functions.clock import Time, lookback_cutoff, utc_date
from marketscreen.functions.columns import all_of
from marketscreen.functions.numbers import is_finite
from marketscreen.operators.ranking import (
    keep_first_per_key,
    deduplicate_by_lowest_id,
    top_n,
)
from marketscreen.schemas import CANDLE_KEY, PRICES


def filter_valid_candles(candles: DataFrame) -> DataFrame:
    """Keep candles with non-null times and finite prices and volume. Does not deduplicate."""
    not_null_checks = (col(name).isNotNull() for name in ("open_time", "close_time"))
    finite_checks = (is_finite(name) for name in (*PRICES, "volume"))
    return candles.filter(all_of([*not_null_checks, *finite_checks]))


def candle_identity(candles: DataFrame) -> Column:
    """Return a key that uniquely identifies a stored candle and sorts in ingestion order.

    Imported candles are identified by candle_id. Fetched candles sort after them, and are
    identified by their response_id and position in that response.
    """
    if "response_id" not in candles.columns:
        return col("candle_id")
    arrival_time = when(col("response_id").isNotNull(), col("fetched_at"))
    return struct(arrival_time.alias("arrival"), "response_id", "pos", "candle_id")


def deduplicate_candles(candles: DataFrame) -> DataFrame:
    """Keep the first valid candle ingested for each symbol and open time."""
    return deduplicate_by_lowest_id(
        filter_valid_candles(candles), CANDLE_KEY, candle_identity(candles)
    )


def deduplicate_by_arrival(candles: DataFrame) -> DataFrame:
    """Keep the valid candle with the earliest fetched_at for each symbol and open time."""
    return keep_first_per_key(
        filter_valid_candles(candles),
        CANDLE_KEY,
        ["fetched_at", candle_identity(candles)],
    )


def drop_negative_volume(candles: DataFrame) -> DataFrame:
    return candles.filter(col("volume") >= 0)


def filter_closed_as_of(candles: DataFrame, as_of: int) -> DataFrame:
    """Keep candles that closed at or before ``as_of``."""
    return candles.filter(col("close_time") <= as_of)


def closes_within(as_of: Time, lookback: int) -> Column:
    return col("close_time") >= lookback_cutoff(as_of, lookback)


def filter_trailing_window(candles: DataFrame, as_of: Time, lookback: int) -> DataFrame:
    """Keep candles that close less than ``lookback`` before ``as_of``, with no upper bound.

    The filter is pushed down to the Parquet scan, and prunes partitions if close_date is present.
    """
    if "close_date" in candles.columns:
        candles = candles.filter(
            col("close_date") >= utc_date(lookback_cutoff(as_of, lookback))
        )
    return candles.filter(closes_within(as_of, lookback))


def get_latest_open_times(candles: DataFrame) -> DataFrame:
    """Return the latest open_time for each symbol."""
    return candles.groupBy("symbol").agg(F.max("open_time").alias("open_time"))


def latest_candle(candles: DataFrame) -> Column:
    """Return an aggregate selecting the latest revision of the last candle to close, as a struct."""
    source_cols = ["response_id", "pos"] if "response_id" in candles.columns else []
    return F.max(struct("close_time", "fetched_at", *source_cols, "candle_id", "close"))


def last_close(candles: DataFrame) -> DataFrame:
    """Return the latest close for each symbol. Also supports streaming DataFrames."""
    latest = candles.groupBy("symbol").agg(latest_candle(candles).alias("newest"))
    return latest.select(
        "symbol",
        "newest.candle_id",
        "newest.close_time",
        "newest.close",
        "newest.fetched_at",
    )


def last_n_candles(candles: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` candles per symbol, ranked by ``recency`` (1 is the latest)."""
    return top_n(candles, ["symbol"], [desc("open_time")], n, rank="recency")
