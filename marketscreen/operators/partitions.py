"""Repartitioning helpers that derive the partition count from the row count."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

ROWS_PER_TASK = 250_000
# Number of hash buckets used to detect skew, regardless of key cardinality.
_LOTS = 1024


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to process ``row_count`` rows.

    Adaptive query execution sizes partitions by compressed input bytes. That makes them far too
    large for tasks that then explode and aggregate their rows, so the count is set explicitly.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(row_count / ROWS_PER_TASK)), *keys)


def aggregate_within_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)`` with one shuffle. Each step must group by at least ``keys``.

    That shuffle sends a whole group to one task. Hash buckets with skewed keys bypass it and are
    aggregated step by step instead, with map-side partial aggregation before each shuffle.
    """
    bucket = pmod(F.hash(*keys), lit(_LOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = row_count / _LOTS + ROWS_PER_TASK
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    repartitioned = spread(df.filter(~is_skewed), row_count, *keys)
    return aggregate(repartitioned).unionByName(aggregate(df.filter(is_skewed)))
