"""Time-based trailing windows.

A window partitioned by symbol alone would sort a symbol's whole history in one task. Instead, each
history is partitioned into time blocks, each overlapping the end of the previous one for context.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketscreen.functions.clock import floor_to
from marketscreen.functions.columns import with_pushdown_barrier
from marketscreen.functions.moments import merge_moments, summarize
from marketscreen.operators.joins import salted_join

WindowStep = Callable[[WindowSpec], dict[str, Column]]


def with_trailing(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: int,
    *steps: WindowStep,
    spans_per_block: int = 10,
) -> DataFrame:
    """Add window columns that look back at most ``span``.

    Each step receives a window ordered by ``time_col``, defines its own frames and may use columns
    from earlier steps. One row in ``spans_per_block`` is replicated to the next block as context.
    Pre-aggregate rows with the same keys and time, since they cannot be split across blocks.
    """
    block_size = span * spans_per_block
    block = floor_to(time_col, block_size)
    overlap = floor_to(col(time_col) + span, block_size)
    blocks = when(block == overlap, array(block)).otherwise(array(block, overlap))
    df = df.withColumn("_block", explode(blocks))
    for step in steps:
        df = df.withColumns(step(Window.partitionBy(*keys, "_block").orderBy(time_col)))
    return df.filter(col("_block") == block).drop("_block")


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span: int,
    value: Column,
    *steps: WindowStep,
    aggregate: Callable[[Column, WindowSpec], Column] = summarize,
) -> DataFrame:
    """Apply ``steps``, then add ``past``: the moments of ``value`` in prior rows within ``span``.

    Spark would recompute a sliding frame for every row. With blocks of one span, each frame is a
    prefix of the row's own block plus a suffix of the previous block. Both are running aggregates,
    so the cost per row is independent of the frame size.
    """
    in_own_block = col(time_col) >= col("_block")

    def agg_prefix(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        return {"_start": aggregate(when(in_own_block, value), preceding_window)}

    def agg_suffix(window: WindowSpec) -> dict[str, Column]:
        reverse_window = window.orderBy(pmod(time_col, lit(span)).desc())
        return {"_end": aggregate(when(~in_own_block, value), reverse_window)}

    partials = with_trailing(
        df, keys, time_col, span, *steps, agg_prefix, agg_suffix, spans_per_block=1
    )
    moments = merge_moments(col("_end"), col("_start"))
    return partials.withColumn("past", with_pushdown_barrier(moments)).drop(
        "_start", "_end"
    )


def trailing_mean(value_col: str, window: WindowSpec, span: int) -> Column:
    """Return the mean over prior rows within ``span``, using differences of running sums.

    This is the cheapest method, but it only suits values of similar magnitude, such as logarithms.
    """
    prior, expired = (
        window.rangeBetween(Window.unboundedPreceding, -1 - n) for n in (0, span)
    )
    total = F.sum(value_col).over(prior) - zeroifnull(F.sum(value_col).over(expired))
    return try_divide(
        total, count(value_col).over(prior) - count(value_col).over(expired)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    tolerance: int,
    spread_by: str,
) -> DataFrame:
    """Join each row to the latest ``value_col`` in ``history`` that is at most ``tolerance`` older.

    Both sides are unioned and forward-filled, which avoids generating candidate row pairs. Ties on
    time resolve to the greatest value. The value is null when there is no match.
    """
    lookup_keys = df.select(*keys, time_col).distinct()
    observations = history.select(
        *keys, time_col, struct(time_col, value_col).alias("_entry")
    )
    timeline = lookup_keys.unionByName(observations, allowMissingColumns=True)
    latest = col("_newest")
    matched_value = when(
        latest[time_col] >= col(time_col) - tolerance, latest[value_col]
    )

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        return {"_newest": F.max("_entry").over(window)}

    matches = (
        with_trailing(timeline, keys, time_col, tolerance, forward_fill)
        .filter(col("_entry").isNull())
        .select(*keys, time_col, matched_value.alias(value_col))
    )
    return salted_join(
        df, matches, [*keys, time_col], "left", spread_by=spread_by, salts=2
    )
