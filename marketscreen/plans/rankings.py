"""Queries for candle volume leaderboards, futures rankings and price comparisons."""

from pyspark.sql import DataFrame, SparkSession

from marketscreen.operators import futures, leaderboard, movers, trades
from marketscreen.operators.candles import (
    deduplicate_candles,
    filter_valid_candles,
    drop_negative_volume,
)
from marketscreen.plans.defaults import LEADERBOARD_AS_OF, SPIKE_AS_OF
from marketscreen.schemas import QUOTE_METRICS
from marketscreen.sources.feeds import (
    CANDLES,
    FUTURES_RESPONSES,
    FUTURES_SNAPSHOTS,
    TRADES,
)


def _load_usable_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_candles(CANDLES.load(spark, data_dir))


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return movers.with_zero_defaults(FUTURES_SNAPSHOTS.load(spark, data_dir))


def volume_leaderboard(
    spark: SparkSession, data_dir: str, as_of: int = LEADERBOARD_AS_OF
) -> DataFrame:
    """Return the top 10 symbols by 24-hour notional volume, with their last close."""
    return leaderboard.volume_leaderboard(_load_usable_candles(spark, data_dir), as_of)


def symbol_overview(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Return each symbol's latest candle time, last close, 24-hour volume and staleness flag."""
    return leaderboard.symbol_overview(_load_usable_candles(spark, data_dir), as_of)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 leaderboard for every hour in the history."""
    return leaderboard.leaderboard_history(_load_usable_candles(spark, data_dir))


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-over-hour entries, exits and rank changes in the top 10."""
    return leaderboard.leaderboard_changes(_load_usable_candles(spark, data_dir))


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive hours in the top 10."""
    return leaderboard.leaderboard_streaks(_load_usable_candles(spark, data_dir))


def daily_volume_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rank and share of total volume per day."""
    candles = deduplicate_candles(drop_negative_volume(CANDLES.load(spark, data_dir)))
    return leaderboard.daily_volume_shares(candles)


def candle_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 5 gainers and losers over 1 and 24 hours, using candle closes."""
    return movers.candle_movers(deduplicate_candles(CANDLES.load(spark, data_dir)))


def list_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each stored snapshot, numbered in the venue's order."""
    numbered_rows = movers.number_snapshot_rows(_load_snapshots(spark, data_dir))
    return numbered_rows.select("snapshot_time", "id", "symbol", *QUOTE_METRICS)


def top_snapshot_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 perpetuals by notional volume in each snapshot."""
    top_by_volume = movers.top_snapshot_volume(_load_snapshots(spark, data_dir))
    return top_by_volume.select("snapshot_time", "rank", "symbol", "last", "volume")


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top 5 gainers and losers over 1 and 24 hours."""
    return movers.top_movers(_load_snapshots(spark, data_dir)).select(
        "snapshot_time",
        "horizon",
        "direction",
        "rank",
        "symbol",
        "last",
        "change_1h",
        "change_24h",
    )


def open_interest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 perpetuals by absolute change in open interest in each snapshot."""
    return movers.open_interest_movers(FUTURES_SNAPSHOTS.load(spark, data_dir))


def cross_venue_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each perpetual's price with the same asset's close on the other venue."""
    candles = deduplicate_candles(CANDLES.load(spark, data_dir))
    return movers.cross_venue_prices(FUTURES_SNAPSHOTS.load(spark, data_dir), candles)


def futures_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's daily premium of mark price over index price."""
    return futures.compute_daily_premiums(
        futures.decode_futures(FUTURES_RESPONSES.load(spark, data_dir))
    )


def snapshot_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly snapshot metrics for the candle venue from its trades."""
    return trades.build_hourly_snapshots(TRADES.load(spark, data_dir))
