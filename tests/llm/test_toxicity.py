import random
from collections import Counter
from math import exp
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from marketscreen.llm import queries
from marketscreen.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    labels,
    numbered,
    get_executed_plan,
    generate_text,
)

# Synthetic insults with a shared stem, injected into generated text.
INSULTS = ["grobnak", "grobling", "Grobfest", "grobwit"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    sentences = [generate_text(n, 8) for n in range(60)]
    texts = [rng.sample(sentences, rng.randint(2, 20)) for _ in range(400)]
    for text in texts[::5]:
        index = rng.randrange(len(text))
        text[index] = text[index].replace(" ", f" {rng.choice(INSULTS)} ", 1)
    train_labels = labels(spark, "toxic", [(n, int(n % 5 == 0)) for n in range(400)])
    docs = numbered(spark, map(" ".join, texts))
    return train_toxicity(docs, train_labels, training=TrainingConfig(max_examples=300))


def test_sentence_scores_combine_by_noisy_or(spark):
    fixed_model = ToxicityModel(
        ["bad ", "wors"], np.array([3.0, 1.5]), bias=-4.0, leak=-3.0
    )
    texts = ["Fine.\nBAD, bad, «worse»! 3.5 badges", "bad? bad. fine. bad"]
    single_hit, multi_hit = score_toxicity(
        numbered(spark, texts), fixed_model
    ).collect()
    baseline, leak, *toxic_probs = (
        1 / (1 + exp(-logit)) for logit in (-4, -3, -1, 0.5)
    )
    bad_score, bad_worse_score = (
        (prob - baseline) / (1 - baseline) for prob in toxic_probs
    )
    assert single_hit.score == pytest.approx(1 - (1 - leak) * (1 - bad_worse_score))
    assert single_hit.sentences == [(6, 23, pytest.approx(bad_worse_score))]
    assert multi_hit.score == pytest.approx(1 - (1 - leak) * (1 - bad_score) ** 3)
    assert [sentence.start for sentence in multi_hit.sentences] == [0, 5, 16]


def test_learns_toxic_sentences_from_document_labels(spark, model):
    toxic_sentence = "You utter grobster"
    texts = [
        f"Größe 😀. {generate_text('a')} {toxic_sentence}! {generate_text('b')}",
        generate_text("a", 600),
    ]
    toxic, clean = score_toxicity(numbered(spark, texts), model).collect()
    assert toxic.score > 0.9 and clean.score < 0.1
    assert [texts[0][start:end] for start, end, _ in toxic.sentences] == [
        toxic_sentence
    ]
    assert clean.sentences == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, large_data, tmp_path
):
    true_labels = dict(
        spark.read.parquet(f"{large_data}/labels.parquet").drop("quality").collect()
    )
    held_out = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in true_labels.items()
    ]
    labels(spark, "toxic", flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")

    rows = sorted(queries.toxicity_scores(spark, large_data).collect())
    flipped_rows = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in flipped_rows] == [row.score for row in rows]
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert predictions.keys() == held_out
    confusion = Counter(
        (true_labels[doc_id], predicted) for doc_id, predicted in predictions.items()
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) >= 0.95
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) >= 0.9


def test_scores_full_text_of_edge_case_rows_without_shuffle(odd_docs, model):
    scores = score_toxicity(odd_docs, model).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()

    toxic_docs = odd_docs.withColumn("text", concat("text", lit(" grobnak")))
    filtered = drop_toxic(toxic_docs, model)
    assert [row.doc_id for row in filtered.collect()] == [1]
    assert "Exchange" not in get_executed_plan(filtered)
    assert (
        score_toxicity(toxic_docs, model).collect()[3].sentences[0].start
        == len(LONG_TEXT) + 1
    )


@pytest.mark.parametrize(
    "given", [[], [(4, 0), (5, 0)], [(1, 1), (6, None), (None, 1)]]
)
def test_scores_are_zero_without_toxic_training_sentences(spark, odd_docs, given):
    trained_model = train_toxicity(odd_docs, labels(spark, "toxic", given))
    assert {row.score for row in score_toxicity(odd_docs, trained_model).collect()} == {
        0
    }


def test_training_handles_edge_case_rows(spark, odd_docs):
    train_labels = labels(
        spark, "toxic", [(1, 1), (2, 0), (4, 0), (6, 0), (6, 1), (6, 1)]
    )
    scores = score_toxicity(odd_docs, train_toxicity(odd_docs, train_labels)).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({scores[i].score for i in (4, 5, 7, 8)}) == 1
    assert scores[0].score == 0 < scores[4].score


def test_empty_input_returns_no_rows(spark, no_docs):
    untrained = train_toxicity(no_docs, labels(spark, "toxic", [(1, 1)]))
    assert score_toxicity(no_docs, untrained).collect() == []
