"""Ranking, deduplication and running totals within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, spark_partition_id, struct

from marketscreen.workspace import materialize

Order = Sequence[Column | str]


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in any expression."""
    return df.agg(agg_expr).scalar()


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its maximum."""
    return df.filter(col(column) == scalar_aggregate(df, F.max(column)))


def deduplicate_by_lowest_id(
    df: DataFrame, keys: Sequence[str], unique_id: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``unique_id``.

    Aggregating column by column avoids a sort, combines duplicates before the shuffle and lets
    the optimizer prune unused columns.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(min_by(name, unique_id).alias(name) for name in value_cols)
    )


def top_n(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank: str = "rank"
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1 in the column named by ``rank``.

    Spark applies the limit in each task before the shuffle, so no task receives all of a hot key.
    This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n(df, keys, order, 1, rank="_place").drop("_place")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's running total, from the start of the group through the current row.

    Rows are range-partitioned so that a large group spans many tasks. Each partition computes its
    own running totals, then adds the totals of preceding partitions. The partitioned data is
    materialized because range boundaries are sampled and would differ between the two reads.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_keys,
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in measures)
            ).alias("_before"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: coalesce(col("_before")[name], lit(0))
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(totals)
        .drop("_slice", "_before")
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1; see ``with_running_totals``."""
    return with_running_totals(df, keys, order, {output_col: lit(1)})
