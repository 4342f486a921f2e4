"""Split rows into contiguous shards of roughly equal byte size using global prefix sums.

Each partition computes a local running sum, offset by the total of the preceding partitions. A
task therefore processes at most one partition's rows, or one summary row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from marketscreen.llm.corpus import text_or_empty
from marketscreen.workspace import materialize

ID_BYTES = 8


def record_bytes() -> Column:
    """Return a document's size in bytes: its ID plus its UTF-8 text. Null text counts as empty."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame,
    shards: int,
    order_by: Sequence[Column | str] = (),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a zero-based ``slot`` within that shard.

    Rows are sorted ascending by ``order_by``, or left in input order, and split into equal byte
    ranges. Each row is assigned by its midpoint offset, so every shard is within one row of the
    target size. A shard can be empty if a row exceeds that target. ``size`` defaults to
    ``record_bytes``.

    Nulls sort first, and a null size counts as zero. Ties and duplicate rows keep their input
    order and get separate slots. Input columns are preserved, unless overwritten by a new column
    of the same name. Empty input produces no rows.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    indexed = _assign_row_positions(
        df, order_by, record_bytes() if size is None else size
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = indexed.join(_partition_offsets(indexed), "part").withColumns(
        {
            "end": col("bytes_before") + F.sum("size").over(running_window),
            "rank": col("rows_before") + row_number().over(running_window),
        }
    )
    twice_midpoint = (2 * col("end") - col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * shards, 2 * greatest("all_bytes", lit(1))
    )
    sharded = prefix_sums.withColumn("shard", least(shard, lit(shards - 1)).cast("int"))
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    output_row = (
        col("row")
        .withField("size", col("size"))
        .withField("shard", col("shard"))
        .withField("slot", col("rank") - col("first_rank"))
    )
    joined = sharded.join(broadcast(first_ranks), "shard")
    return joined.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Multiple tasks can write files for the same shard. Each file is sorted by ``slot``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_row_positions(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Materialize partition IDs and row positions so that totals and running sums agree."""
    if order_by:
        df = df.sort(*order_by, monotonically_increasing_id())
    return materialize(
        df.select(
            struct("*").alias("row"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("position"),
        )
    )


def _partition_offsets(indexed: DataFrame) -> DataFrame:
    totals = indexed.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    running_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        totals.select(
            "part",
            (F.sum("bytes").over(running_window) - col("bytes")).alias("bytes_before"),
            (F.sum("rows").over(running_window) - col("rows")).alias("rows_before"),
            F.sum("bytes").over(full_window).alias("all_bytes"),
        )
    )
