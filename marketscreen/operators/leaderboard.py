"""Rank symbols by quote volume, breaking ties by symbol.

The functions expect usable candles; see ``operators.candles``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from marketscreen.functions.clock import (
    DAY,
    HOUR,
    HOURLY_TICKS,
    Time,
    floor_to,
    lookback_expiry,
    utc_date,
)
from marketscreen.functions.columns import as_column
from marketscreen.functions.numbers import sum_to_subtotal, total, sum_subtotals
from marketscreen.operators.candles import (
    filter_closed_as_of,
    closes_within,
    latest_candle,
    filter_trailing_window,
)
from marketscreen.operators.joins import salted_join
from marketscreen.operators.partitions import spread
from marketscreen.operators.ranking import scalar_aggregate, with_running_totals, top_n
from marketscreen.operators.timeline import sessionize
from marketscreen.workspace import materialize

LEADERBOARD_SIZE = 10


def _total_volume_order() -> list[Column]:
    return [desc("sum_volume"), col("symbol")]


def top_n_by_volume(
    totals: DataFrame, n: int = LEADERBOARD_SIZE, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` symbols by ``sum_volume``, overall or grouped by ``keys``."""
    return top_n(totals, keys, _total_volume_order(), n)


def compute_trailing_volume(
    candles: DataFrame, as_of: int, lookback: int = DAY
) -> DataFrame:
    """Compute each symbol's total volume and last close over the ``lookback`` up to ``as_of``.

    If a symbol has any candle in the window, its latest is there too, so the close needs no join.
    """
    return (
        filter_trailing_window(filter_closed_as_of(candles, as_of), as_of, lookback)
        .groupBy("symbol")
        .agg(
            total("volume").alias("sum_volume"),
            latest_candle(candles)["close"].alias("close"),
        )
    )


def volume_leaderboard(
    candles: DataFrame, as_of: int, lookback: int = DAY, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` symbols by trailing volume at ``as_of``, each with its last close."""
    leaderboard = top_n_by_volume(compute_trailing_volume(candles, as_of, lookback), n)
    return leaderboard.select("rank", "symbol", "sum_volume", "close")


def symbol_overview(candles: DataFrame, as_of: int, lookback: int = DAY) -> DataFrame:
    """Summarize each symbol's latest candle and trailing volume, flagging any that lag the rest."""
    closed_candles = filter_closed_as_of(candles, as_of)
    in_window = closes_within(as_of, lookback)
    summary = closed_candles.groupBy("symbol").agg(
        F.max("open_time").alias("last_open_time"),
        latest_candle(candles)["close"].alias("close"),
        total(when(in_window, col("volume")).otherwise(0.0)).alias("sum_volume"),
        count_if(in_window).alias("candle_count"),
    )
    summary = materialize(summary)
    max_open_time = scalar_aggregate(summary, F.max("last_open_time"))
    return summary.withColumn("is_stale", col("last_open_time") < max_open_time)


def board_shares(
    candles: DataFrame,
    lookback: int = DAY,
    *,
    known_at: Time = "close_time",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate each symbol's candles by the range of hourly leaderboards they contribute to.

    A candle contributes from the first HH:59:59 at which it is both closed and known. This step
    leaves about one row per symbol and hour to explode into 24 leaderboards, not one per candle.
    """
    first_tick = HOURLY_TICKS.at_or_after(greatest("close_time", as_column(known_at)))
    last_tick = HOURLY_TICKS.at_or_before(lookback_expiry("close_time", lookback))
    return candles.groupBy(
        *keys, "symbol", first_tick.alias("first_board"), last_tick.alias("last_board")
    ).agg(
        sum_to_subtotal("volume").alias("volume"),
        latest_candle(candles).alias("newest"),
    )


def rank_hourly_leaderboards(
    subtotals: DataFrame,
    since: Time,
    until: Time,
    n: int = LEADERBOARD_SIZE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build hourly leaderboards from ``since`` through ``until`` using stored ``board_shares``.

    The subtotals are read twice: to compute the exploded row count, and to repartition by symbol
    and day based on that count. The hourly explode comes afterwards, so its rows are not shuffled.
    """
    first_tick = col("first_board")
    last_tick = col("last_board")
    day = col("day")
    clipped_bounds = {
        "first_board": greatest(first_tick, HOURLY_TICKS.at_or_after(since)),
        "last_board": least(last_tick, as_column(until)),
    }
    in_range = subtotals.withColumns(clipped_bounds).filter(first_tick <= last_tick)
    exploded_count = (
        in_range.agg(F.sum(floor((last_tick - first_tick) / HOUR) + 1)).first()[0] or 0
    )
    daily = in_range.withColumn(
        "day", explode(sequence(floor_to(first_tick, DAY), last_tick, lit(DAY)))
    )
    day_first_tick = greatest(first_tick, HOURLY_TICKS.at_or_after(day))
    day_last_tick = least(last_tick, day + (DAY - 1))
    totals = (
        spread(
            daily.filter(day_first_tick <= day_last_tick),
            exploded_count,
            *keys,
            "symbol",
            "day",
        )
        .withColumn(
            "as_of", explode(sequence(day_first_tick, day_last_tick, lit(HOUR)))
        )
        .groupBy(*keys, "as_of", "symbol", "day")
        .agg(
            sum_subtotals("volume").alias("sum_volume"),
            F.max("newest")["close"].alias("close"),
        )
    )
    leaderboards = top_n_by_volume(totals, n, [*keys, "as_of"])
    return leaderboards.select(*keys, "as_of", "rank", "symbol", "sum_volume", "close")


class _LeaderboardHistory(NamedTuple):
    boards: DataFrame
    first_board: Column
    last_board: Column


def _build_leaderboard_history(
    candles: DataFrame, lookback: int, n: int
) -> _LeaderboardHistory:
    """Build the history and its time bounds from materialized subtotals, scanning candles once."""
    subtotals = materialize(board_shares(candles, lookback))
    first_tick = scalar_aggregate(subtotals, F.min("first_board"))
    last_tick = scalar_aggregate(
        subtotals, HOURLY_TICKS.at_or_before(F.max("newest.close_time"))
    )
    return _LeaderboardHistory(
        rank_hourly_leaderboards(subtotals, "first_board", last_tick, n),
        first_tick,
        last_tick,
    )


def leaderboard_history(
    candles: DataFrame, lookback: int = DAY, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``volume_leaderboard`` at every HH:59:59 covered by the candle history."""
    return _build_leaderboard_history(candles, lookback, n).boards


def leaderboard_changes(
    candles: DataFrame, lookback: int = DAY, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return symbols that entered, left or changed rank between consecutive hourly leaderboards."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    leaderboards, first_tick, last_tick = _build_leaderboard_history(
        candles, lookback, n
    )
    ranks = (
        leaderboards.withColumn("age", explode(array(lit(0), lit(HOUR))))
        .groupBy((col("as_of") + col("age")).alias("as_of"), "symbol")
        .agg(
            F.max(when(col("age") == 0, rank)).alias("rank"),
            F.max(when(col("age") == HOUR, rank)).alias("previous_rank"),
        )
    )
    change = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .otherwise("down")
    )
    is_comparable = (col("as_of") > first_tick) & (col("as_of") <= last_tick)
    return ranks.filter(is_comparable & ~rank.eqNullSafe(previous_rank)).withColumn(
        "change", change
    )


def leaderboard_streaks(
    candles: DataFrame, lookback: int = DAY, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each symbol's streaks of consecutive hours on the leaderboard."""
    leaderboards, _, last_tick = _build_leaderboard_history(candles, lookback, n)
    appearances = leaderboards.select(
        "symbol", "as_of", lit(1).alias("board_count"), col("rank").alias("best_rank")
    )
    aggregations = {"board_count": F.sum, "best_rank": F.min}
    return sessionize(appearances, ["symbol"], "as_of", HOUR, aggregations).select(
        "symbol",
        col("run_start").alias("first_as_of"),
        col("run_end").alias("last_as_of"),
        *aggregations,
        (col("run_end") == last_tick).alias("is_current"),
    )


def daily_volume_shares(candles: DataFrame) -> DataFrame:
    """Rank all symbols by volume per day, with individual and cumulative shares of the total."""
    symbol_totals = materialize(
        candles.groupBy(utc_date("close_time").alias("close_date"), "symbol").agg(
            total("volume").alias("sum_volume")
        )
    )
    daily_totals = symbol_totals.groupBy("close_date").agg(
        F.sum("sum_volume").alias("day_volume")
    )
    ranked = with_running_totals(
        symbol_totals,
        ["close_date"],
        _total_volume_order(),
        {"rank": lit(1), "so_far": col("sum_volume")},
    )
    return salted_join(ranked, daily_totals, ["close_date"], spread_by="symbol").select(
        "close_date",
        "symbol",
        "sum_volume",
        col("rank").cast("int").alias("rank"),
        try_divide("sum_volume", "day_volume").alias("volume_share"),
        try_divide("so_far", "day_volume").alias("cumulative_share"),
    )
