"""Trade filtering, deduplication and hourly snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from marketscreen.functions.clock import DAY, HOUR, HOURLY_TICKS
from marketscreen.functions.numbers import relative_change
from marketscreen.operators.ranking import scalar_aggregate
from marketscreen.operators.timeline import with_previous
from marketscreen.workspace import materialize


def trade_time() -> Column:
    """Return the trade timestamp in whole epoch milliseconds."""
    return unix_millis("ts")


def notional() -> Column:
    """Return the trade value as an exact decimal, so totals do not depend on summation order."""
    return col("price") * col("quantity")


def time_ordered_price() -> Column:
    """Return the trade price in a struct that sorts by timestamp, then trade ID."""
    return struct("ts", "trade_id", col("price").cast("double").alias("price"))


def usable_trades(trades: DataFrame) -> DataFrame:
    """Filter to trades with a timestamp and a positive price and quantity, keeping duplicates."""
    return trades.filter(
        col("ts").isNotNull() & (col("price") > 0) & (col("quantity") > 0)
    )


def distinct_trades(trades: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate valid trades, assuming rows that share a trade_id are exact duplicates.

    The ``within`` columns are also retained and must be equal across a trade's duplicates.
    """
    columns = [*within, "trade_id", "symbol", "ts", "price", "quantity"]
    return usable_trades(trades).select(*columns).distinct()


def build_hourly_snapshots(trades: DataFrame) -> DataFrame:
    """Compute each active symbol's last price, price changes and 24-hour volume at every HH:59:59.

    ``trades`` holds raw trades. They are pre-aggregated to one row per symbol and hour before
    each row is exploded into the 24 snapshots it contributes to.
    """
    ceil_time_ms = trade_time() + (unix_micros("ts") % 1000 != 0).cast("int")
    hourly_stats = (
        distinct_trades(trades)
        .groupBy("symbol", HOURLY_TICKS.at_or_after(ceil_time_ms).alias("tick"))
        .agg(
            F.sum(notional()).alias("volume"),
            F.max(time_ordered_price())["price"].alias("price"),
            F.max(trade_time()).alias("last_time"),
        )
        .transform(materialize)
    )
    snapshot_times = sequence("tick", col("tick") + (DAY - HOUR), lit(HOUR))
    windows = (
        with_previous(hourly_stats, ["symbol"], "tick", ["price"])
        .withColumn("snapshot_time", explode(snapshot_times))
        .filter(
            col("snapshot_time") <= scalar_aggregate(hourly_stats, F.max("last_time"))
        )
    )
    in_last_hour = col("tick") == col("snapshot_time")
    price_1h_ago = when(in_last_hour, col("previous.price")).otherwise(col("price"))
    last_price = max_by("price", "tick")
    return windows.groupBy("snapshot_time", "symbol").agg(
        last_price.alias("last"),
        relative_change(last_price, max_by(price_1h_ago, "tick")).alias("change_1h"),
        relative_change(last_price, min_by("previous.price", "tick")).alias(
            "change_24h"
        ),
        F.sum("volume").cast("double").alias("volume"),
    )
