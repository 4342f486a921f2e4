from collections import Counter

import pytest

import corpus_pipeline
from marketscreen.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    benchmark,
    make_corpus,
    labels,
    generate_text,
)

CLEAN = range(100, 200)
TOXIC = range(200, 230)
COPIES = (300, 301)
LEAKED = (400,)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus with toxic (made-up insult), duplicate and contaminated documents."""
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {doc_id: generate_text(doc_id) for doc_id in CLEAN}
    texts |= {doc_id: f"{generate_text(doc_id)} grobnak" for doc_id in TOXIC}
    texts |= {
        300: generate_text(100),
        301: generate_text(101).upper().replace(" ", "\t "),
    }
    texts |= {400: f"{generate_text(400)} {generate_text('item', 20)}"}
    rows = [(doc_id, text, "abbbcccccc"[doc_id % 10]) for doc_id, text in texts.items()]
    label_rows = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 4]
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, "toxic", label_rows).write.parquet(f"{data_dir}/labels.parquet")
    benchmark(spark, [(1, generate_text("item", 20))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        assert name == "sharding" or result_df.dtypes == docs_df.dtypes
        docs_df, results[name] = result_df, result_df.collect()
    return results


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_removes_expected_documents(spark, planted):
    results = run_stages(
        spark, spark.read.parquet(f"{planted}/documents.parquet"), planted
    )
    assert count_doc_ids(results["toxicity"]) == Counter([*CLEAN, *COPIES, *LEAKED])
    assert count_doc_ids(results["near_dedup"]) == Counter([*CLEAN, *LEAKED])
    assert count_doc_ids(results["decontamination"]) == Counter(CLEAN)
    assert Counter(row.source for row in results["mixing"]) == {
        "a": 30,
        "b": 47,
        "c": 23,
    }
    assert count_doc_ids(results["sharding"]) == count_doc_ids(results["mixing"])
    assert set(Counter(row.shard for row in results["sharding"]).values()) == {4, 5}
    assert sorted(corpus_pipeline.run(spark, planted).collect()) == sorted(
        results["sharding"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, planted, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, planted)
    assert result_df.columns == odd_docs.columns
    expected = {
        "near_dedup": [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 6, 9, 10)],
        "mixing": [*EDGE_CASE_ROWS[3:6], *EDGE_CASE_ROWS[6:] * 3],
    }
    assert Counter(row[:3] for row in result_df.collect()) == Counter(
        expected.get(name, EDGE_CASE_ROWS)
    )


def test_each_stage_handles_empty_input(spark, planted, no_docs):
    assert not any(run_stages(spark, no_docs, planted).values())
