from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketscreen.llm import quality, queries
from marketscreen.llm.quality import (
    FourierMap,
    KernelRidgeConfig,
    fit_isotonic_curve,
    score_quality,
    text_statistics,
    train_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, labels, numbered, generate_text


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    config = KernelRidgeConfig(features=20_000, bandwidth=2)
    features = FourierMap.draw(np.zeros(3), np.ones(3), config)(
        pa.array(points.tolist())
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    curve = fit_isotonic_curve(np.array([[0, 2, 0], [1, 1, 1], [2, 3, 0], [3, 1, 1]]))
    assert np.interp([-1, 1, 1.5, 2, 2.5, 9], *curve).tolist() == [
        0,
        0.25,
        0.25,
        0.25,
        0.625,
        1,
    ]


def test_distributed_ridge_fit_matches_direct_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 40)
    # Only medium-length documents are positive, so the classes are not linearly separable by length.
    docs = numbered(spark, [generate_text(n, round(1.03**n) + 2) for n in range(240)])
    label = col("doc_id").between(80, 160).cast("int").alias("label")
    examples = docs.select(text_statistics().alias("statistics"), label)
    model = train_quality(examples)

    table = examples.distinct().toArrow()
    features = model.fourier(table["statistics"].combine_chunks())
    gram = features.T @ features + KernelRidgeConfig.ridge * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(gram, features.T @ table["label"].to_numpy())
    assert model.weights == pytest.approx(expected_weights)
    assert examples.filter(F.round(model.score()) == col("label")).count() >= 0.95 * 240


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    true_labels = dict(
        spark.read.parquet(f"{medium_data}/labels.parquet").drop("toxic").collect()
    )
    held_out = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in true_labels.items()
    ]
    labels(spark, "quality", flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")

    rows = sorted(queries.quality_scores(spark, medium_data).collect())
    flipped_rows = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in flipped_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-6
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert predictions.keys() == held_out
    assert len(predictions.items() & true_labels.items()) >= 0.98 * len(predictions)


def test_edge_case_scores_depend_only_on_text(spark, odd_docs):
    train_labels = labels(
        spark, "quality", [(2, 0), (4, 1), (4, 1), (5, 1), (6, None), (None, 0)]
    )
    rows = score_quality(odd_docs, train_labels).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert dict(rows)[1] == dict(rows)[2] == dict(rows)[3]


@pytest.mark.parametrize(
    "given, score", [([], 0.5), ([(4, 1), (5, 1)], 1), ([(4, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, odd_docs, given, score):
    rows = score_quality(odd_docs, labels(spark, "quality", given)).collect()
    assert {row.score for row in rows} == {score}


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_quality(no_docs, labels(spark, "quality", [(1, 1)])).collect() == []
