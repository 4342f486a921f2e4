"""Test that tasks load only a few MB of text or postings at a time, regardless of partition size."""

from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketscreen.llm.postings import build_index
from marketscreen.workspace import materialize

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def docs(spark):
    """Yield 13 MB of synthetic text in one partition, with the session's batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text_expr = "array_join(transform(sequence(1, 100), n -> md5(string(id * 100 + n))), ' ') AS text"
    yield spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", text_expr)
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def measure_batch_sizes(df):
    def measure(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    return df.mapInArrow(measure, "bytes long")


def test_materialize_limits_arrow_batch_size(spark, docs):
    sizes = [row.bytes for row in materialize(measure_batch_sizes(docs)).collect()]
    assert sum(sizes) > 12 << 20 and max(sizes) < 3 << 20
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


@pytest.mark.parametrize("own_limit, megabytes", [(None, 2), ("6m", 6)])
def test_toxicity_stage_sets_batch_limit_unless_already_configured(
    spark, docs, small_data, own_limit, megabytes
):
    if own_limit:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    filtered_df = corpus_pipeline.remove_toxic(spark, docs, small_data)
    assert (
        round(
            max(row.bytes for row in measure_batch_sizes(filtered_df).collect()) / 2**20
        )
        == megabytes
    )


def test_index_is_written_in_small_row_groups(docs):
    (file_uri,) = build_index(docs).inputFiles()
    metadata = pq.read_metadata(urlparse(file_uri).path)
    assert (
        max(
            metadata.row_group(n).total_byte_size
            for n in range(metadata.num_row_groups)
        )
        < 8 << 20
    )
