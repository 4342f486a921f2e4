"""Order-dependent operators for time series of any length.

Each operator runs in two phases. The first processes each key's time blocks in parallel. The
second combines results across a key's blocks, using only one or two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from marketscreen.functions.clock import DAY, Time, floor_to
from marketscreen.functions.columns import as_column, scan
from marketscreen.workspace import materialize

_STEPS_PER_CHUNK = 4096


def explode_range(
    df: DataFrame, start: Time, end: Time, step: int, output_col: str
) -> DataFrame:
    """Explode each row over ``start``, ``start + step``, ... through ``end``, inclusive.

    Empty ranges yield no rows. Long ranges are chunked and repartitioned before being expanded.
    """
    start = as_column(start)
    end = as_column(end)
    chunk_size = step * _STEPS_PER_CHUNK
    chunk_end = least(end, col("_chunk") + (chunk_size - step))
    return (
        df.withColumn(
            "_chunk", explode(when(start <= end, sequence(start, end, lit(chunk_size))))
        )
        .repartition(*df.columns, "_chunk")
        .withColumn(output_col, explode(sequence("_chunk", chunk_end, lit(step))))
        .drop("_chunk")
    )


def _lag_within_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    return df.withColumn("_block", floor_to(time_col, DAY)).withColumns(
        {
            "previous": lag(value).over(window),
            "_edge": lag(time_col).over(window).isNull()
            | lead(time_col).over(window).isNull(),
        }
    )


def _boundary_partition_columns(keys: Sequence[str]) -> list[Column | str]:
    """Return columns that partition boundary rows by key, and all other rows by key and block."""
    return [*keys, when(~col("_edge"), col("_block"))]


def _lag_across_blocks(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column
) -> DataFrame:
    previous = lag(value).over(
        Window.partitionBy(*_boundary_partition_columns(keys)).orderBy(time_col)
    )
    return df.withColumn("previous", coalesce("previous", previous)).drop(
        "_block", "_edge"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, regardless of age.

    Rows must be unique by ``keys`` and ``time_col``.
    """
    value = struct(*columns)
    return _lag_across_blocks(
        _lag_within_blocks(df, keys, time_col, value), keys, time_col, value
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: int
) -> DataFrame:
    """Return each key's consecutive times (``before``, ``after``) more than ``threshold`` apart.

    No such gap fits in a bucket of that width, so buckets are pre-aggregated to min and max time.
    """
    buckets = df.groupBy(*keys, floor_to(time_col, threshold).alias("_cell")).agg(
        F.min(time_col).alias(time_col), F.max(time_col).alias("_last")
    )
    is_gap = col(time_col) - col("previous") > threshold
    lagged = _lag_within_blocks(buckets, keys, time_col, col("_last"))
    return (
        _lag_across_blocks(
            lagged.filter(is_gap | col("_edge")), keys, time_col, col("_last")
        )
        .filter(is_gap)
        .select(*keys, col("previous").alias("before"), col(time_col).alias("after"))
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge rows at most ``max_gap`` apart into sessions from ``run_start`` to ``run_end``.

    ``aggregations`` maps each column to min, max or sum. The function is applied in both phases.
    """

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, "_block").orderBy("run_start")
        is_new_session = col("run_start") - lag("run_end").over(window) > max_gap
        return (
            sessions.withColumn("_breaks", is_new_session)
            .withColumn("_run", count_if("_breaks").over(window))
            .groupBy(*keys, "_block", "_run")
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
            .drop("_run")
        )

    block_size = max(DAY, 4 * max_gap)
    events = df.withColumns(
        {
            "run_start": col(time_col),
            "run_end": col(time_col),
            "_block": floor_to(time_col, block_size),
        }
    )
    is_interior = (col("run_start") - max_gap >= col("_block")) & (
        col("run_end") + max_gap < col("_block") + block_size
    )
    partial = merge_sessions(events).withColumn(
        "_block", when(is_interior, col("_block"))
    )
    return merge_sessions(partial).drop("_block")


def collect_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Group by key and time ``block``, collecting time and ``columns`` into sorted ``items``."""
    return df.groupBy(*keys, floor_to(time_col, block_size).alias("block")).agg(
        sort_array(collect_list(struct(time_col, *columns))).alias("items")
    )


def with_entry_state(
    blocks: DataFrame,
    keys: Sequence[str],
    transition: Column,
    initial: Column,
    update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``state``: a recurrence's state at the start of each block from ``collect_blocks``.

    ``transition`` compactly describes how a block changes any state, and ``update(state,
    transition)`` returns the state after it. Only a key's transitions are collected in one task.
    """
    blocks = materialize(blocks)
    transitions = sort_array(collect_list(struct("block", transition.alias("effect"))))
    states = (
        blocks.groupBy(*keys)
        .agg(transitions.alias("chain"))
        .select(
            *keys,
            "chain.block",
            scan(col("chain.effect"), initial, update).alias("state"),
        )
        .select(*keys, inline(arrays_zip("block", "state")))
    )
    # Without the hint, Spark may broadcast the blocks and process them in the few state partitions.
    return blocks.join(states.hint("shuffle_hash"), [*keys, "block"])
