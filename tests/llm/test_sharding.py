from collections import Counter
from itertools import accumulate
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from marketscreen.llm import queries
from marketscreen.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, numbered


def reference_shard_assignments(texts, shards):
    sizes = [len((text or "").encode()) + 8 for text in texts]
    row_counts, assignments = Counter(), []
    for size, end in zip(sizes, accumulate(sizes)):
        shard = (2 * end - size) * shards // (2 * sum(sizes))
        assignments.append((size, shard, row_counts[shard]))
        row_counts[shard] += 1
    return assignments


def get_shard_assignments(rows):
    return [(row.size, row.shard, row.slot) for row in rows]


def test_query_matches_reference_and_balances_shards(spark, small_data, sample_docs):
    texts = [row.text for row in sorted(sample_docs)]
    rows = sorted(queries.balanced_shards(spark, small_data).collect())
    assert get_shard_assignments(rows) == reference_shard_assignments(texts, 24)
    assert [row.text_crc32 for row in rows] == [crc32(text.encode()) for text in texts]

    sizes = [row.size for row in rows]
    totals = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert all(abs(total - sum(sizes) / 24) <= max(sizes) for total in totals)


def test_preserves_row_order_across_partitions(spark):
    texts = ["x" * (doc_id * 37 % 101) for doc_id in range(300)]
    text = repeat(lit("x"), (col("id") * 37 % 101).cast("int"))
    docs = spark.range(300, numPartitions=9).select("id", text).toDF("doc_id", "text")
    assert docs.select(spark_partition_id()).distinct().count() > 1
    for sharded in (
        assign_shards(docs, 7),
        assign_shards(docs.repartition(5), 7, ["doc_id"]),
    ):
        assert get_shard_assignments(
            sorted(sharded.collect())
        ) == reference_shard_assignments(texts, 7)


def test_duplicate_rows_are_distributed_evenly(spark):
    sharded = assign_shards(make_corpus(spark, [(1, "same")] * 120), 6, ["doc_id"])
    assert sorted(
        get_shard_assignments(sharded.collect())
    ) == reference_shard_assignments(["same"] * 120, 6)


def test_sharded_edge_case_rows_round_trip_through_parquet(spark, odd_docs, tmp_path):
    sharded = assign_shards(odd_docs, 4)
    assert sharded.columns == odd_docs.columns
    write_shards(sharded, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).sort("shard", "slot").collect()
    assert [row[:3] for row in rows] == EDGE_CASE_ROWS
    assert get_shard_assignments(rows) == reference_shard_assignments(
        [text for _, text, _ in EDGE_CASE_ROWS], 4
    )


def test_rows_with_null_size_are_assigned_to_first_shard(spark):
    sharded = assign_shards(numbered(spark, "ab"), 3, size=lit(None))
    assert get_shard_assignments(sorted(sharded.collect())) == [(0, 0, 0), (0, 0, 1)]


def test_empty_input_returns_no_rows_and_zero_shards_raises(no_docs):
    assert assign_shards(no_docs, 3, ["doc_id"]).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)
