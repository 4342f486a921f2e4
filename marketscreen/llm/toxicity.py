"""Toxicity detection with multiple-instance learning: a document is toxic if any sentence is.

Sentence probability is a logistic function of word and stem features, shifted to be zero when none
are present. Document probability is the noisy-OR of the sentence probabilities and a leak term for
unmodelled causes, so length alone does not raise the score. Labels are document-level only.
Maximising their likelihood attributes toxicity to individual sentences, which can then be reported.

Weights are non-negative, so benign text cannot offset toxic text. Each weight is regularised
towards a prior that increases with the feature's association with toxic examples. Without this, a
toxic term that always co-occurs with others would be redundant and never learned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    xxhash64,
)

from marketscreen.functions.columns import with_pushdown_barrier
from marketscreen.llm.batches import (
    TokenizedBatch,
    map_chunks,
    split_words,
    chunk_texts,
    utf8,
)
from marketscreen.llm.corpus import binary_labels
from marketscreen.workspace import materialize

STEM_LENGTHS = range(3, 9)
# Low enough that weak signals across thousands of sentences do not add up to a toxic prediction.
MAX_BIAS = -8.0
# Non-ASCII punctuation to trim from words.
UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„–—…"

_SKETCH_SENTENCES = 16
_PREDICTION_SCHEMA = (
    "struct<score double, sentences array<struct<start int, end int, score double>>>"
)
_FEATURE_BAG_SCHEMA = "struct<sentence array<int>, feature array<int>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training uses a deterministic sample of at most ``max_examples`` labelled documents and selects
    the ``max_features`` words and stems most associated with toxic examples.
    """

    max_examples: int = 20_000
    max_features: int = 1024
    lasso: float = 0.2
    ridge: float = 0.2
    steps: int = 300
    step_size: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR toxicity classifier.

    ``features`` holds stems and whole words, the latter with a trailing space. ``leak`` is a logit.
    """

    features: list[str]
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, text: Column | str = "text", threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its ``sentences`` at or above ``threshold``.

        Each sentence has a ``score`` and code point offsets ``start`` and ``end`` (exclusive). If
        the text meets the threshold but no sentence does, the top-scoring sentences are returned.
        """
        return map_chunks(
            text,
            partial(_score_texts, model=self, threshold=threshold),
            _PREDICTION_SCHEMA,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and flagged ``sentences`` per row; see ``ToxicityModel.judge``.

    Scores depend only on the text, so identical texts score the same. Duplicate rows are preserved.
    Null, empty and wordless texts score 0; long texts are not truncated. A null ``doc_id`` is
    passed through, other columns are ignored, and empty input produces no rows.
    """
    predictions = docs.select("doc_id", model.judge("text", threshold).alias("judged"))
    return predictions.select("doc_id", "judged.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Does not shuffle."""
    return docs.filter(model.judge("text", threshold)["score"] < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a sentence-level model from document labels, deduplicating the examples first.

    Null labels and IDs are ignored. If there are no toxic examples, the model scores every text 0.
    """
    sample = (
        binary_labels(labels, label)
        .sort(xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = _drop_toxic_near_duplicates(
        materialize(labelled.select("label", "text").distinct())
    )
    toxic_rates = _select_toxic_features(examples, training.max_features)
    if not (features := list(toxic_rates)):
        return ToxicityModel([], np.zeros(0), 0.0, -np.inf)
    bag = map_chunks(
        "text", partial(_build_feature_bags, features=features), _FEATURE_BAG_SCHEMA
    )
    bags = examples.select("label", bag.alias("bag")).select("label", "bag.*").toArrow()
    weights, bias, leak = _fit(bags, np.array([*toxic_rates.values()]), training)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        [features[i] for i in nonzero_idx], weights[nonzero_idx], bias, leak
    )


class _Sentences(NamedTuple):
    of_word: np.ndarray
    text: np.ndarray  # Index of the text containing each sentence
    starts: np.ndarray  # Byte offsets; a sentence spans its first word through its last
    ends: np.ndarray


def _split_sentences(words: TokenizedBatch) -> _Sentences:
    """Split sentences at a newline, or at any of ``.!?`` followed by whitespace."""
    chars = np.frombuffer(words.joined, np.uint8)
    is_terminator = (chars == ord(".")) | (chars == ord("!")) | (chars == ord("?"))
    breaks = np.flatnonzero(
        (chars == ord("\n")) | is_terminator & (np.roll(chars, -1) <= ord(" "))
    )
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[0] = is_start[np.searchsorted(words.starts, breaks)] = True
    bounds = np.flatnonzero(is_start)
    starts = words.starts[bounds[:-1]]
    ends = words.ends[bounds[1:] - 1]
    text_idx = np.searchsorted(words.text_starts, starts, "right") - 1
    return _Sentences(is_start[:-1].cumsum() - 1, text_idx, starts, ends)


def _expand_word_forms(vocabulary: pa.Array) -> pa.Array:
    """Return all whole-word features, followed by all stems for each of ``STEM_LENGTHS``."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), UNICODE_PUNCTUATION)
    words = pc.binary_join_element_wise(normalized, "", " ")
    return pa.concat_arrays(
        [words, *(pc.utf8_slice_codeunits(words, 0, n) for n in STEM_LENGTHS)]
    )


def _distinct_feature_pairs(
    words: TokenizedBatch, group_idx: np.ndarray, form_features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted, distinct (group, feature) index pairs as two arrays.

    ``group_idx`` maps each word to its sentence or text. In ``form_features``, -1 means no feature.
    """
    term_features = form_features.reshape(1 + len(STEM_LENGTHS), len(words.vocabulary))
    has_feature = (term_features >= 0).any(axis=0)[words.codes]
    feature_idx = term_features[:, words.codes[has_feature]]
    pairs = np.sort((group_idx[has_feature] << 32 | feature_idx)[feature_idx >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _sentence_features(
    words: TokenizedBatch, sentences: _Sentences, features: list[str]
) -> tuple[np.ndarray, ...]:
    feature_idx = pc.index_in(
        _expand_word_forms(words.vocabulary), pa.array(features, pa.string())
    )
    return _distinct_feature_pairs(
        words, sentences.of_word, feature_idx.fill_null(-1).to_numpy()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], 4 << 20):
            words = split_words(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            forms = _expand_word_forms(words.vocabulary).dictionary_encode()
            word_to_text = np.repeat(np.arange(len(labels)), words.counts())
            text_idx, feature_idx = _distinct_feature_pairs(
                words, word_to_text, forms.indices.to_numpy()
            )
            toxic_counts = np.bincount(
                feature_idx[labels[text_idx] == 1], minlength=len(forms.dictionary)
            )
            yield pa.record_batch(
                {
                    "feature": forms.dictionary,
                    "holders": np.bincount(feature_idx),
                    "toxic": toxic_counts,
                }
            )


def _drop_toxic_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop toxic examples that share most of their sentences with a single earlier example.

    Otherwise, every rare word in a heavily duplicated toxic document would appear toxic.
    """
    hashes = transform(split("text", r"[.!?\n]"), lambda sentence: xxhash64(sentence))
    sketch = F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SENTENCES)
    keyed = examples.withColumn("example", xxhash64("label", "text"))
    sentence_hashes = (
        keyed.filter(col("label") == 1)
        .withColumn("sketch", with_pushdown_barrier(sketch))
        .select(
            "example", size("sketch").alias("size"), explode("sketch").alias("sentence")
        )
    )
    first_examples = sentence_hashes.groupBy("sentence").agg(
        F.min("example").alias("first")
    )
    duplicates = (
        sentence_hashes.join(broadcast(first_examples), "sentence")
        .groupBy("example", "first", "size")
        .count()
        .filter((col("first") != col("example")) & (2 * col("count") > col("size")))
    )
    return keyed.join(broadcast(materialize(duplicates)), "example", "left_anti")


def _select_toxic_features(examples: DataFrame, limit: int) -> dict[str, float]:
    """Return the top ``limit`` features by the Wilson lower bound of their toxic document rate."""
    counts = (
        examples.select("label", utf8().alias("text"))
        .mapInArrow(_count_features, "feature string, holders long, toxic long")
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
    )
    num_docs = col("holders")
    num_toxic = col("toxic")
    z = 3
    margin = z * sqrt(num_toxic * (num_docs - num_toxic) / num_docs + z**2 / 4)
    lower_bound = (num_toxic + z**2 / 2 - margin) / (num_docs + z**2)
    toxic_rates = counts.filter(num_toxic > 0).select(
        "feature", lower_bound.alias("share")
    )
    return dict(toxic_rates.sort(desc("share"), "feature").limit(limit).collect())


def _build_feature_bags(texts: pa.Array, features: list[str]) -> list[tuple]:
    """Return parallel lists of sentence indices and feature indices for each text."""
    words = split_words(texts)
    sentences = _split_sentences(words)
    sentence_idx, feature_idx = _sentence_features(words, sentences, features)
    sentence_offsets = np.searchsorted(sentences.text, np.arange(len(texts) + 1))
    bounds = np.searchsorted(sentence_idx, sentence_offsets)
    return [
        ((sentence_idx[start:end] - offset).tolist(), feature_idx[start:end].tolist())
        for offset, start, end in zip(sentence_offsets, bounds, bounds[1:])
    ]


def _hazard(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Return each sentence's hazard, ``-log(1 - p)``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


def _logistic(logit: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _fit(
    bags: pa.Table, toxic_rates: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, float, float]:
    """Fit weights, bias and leak using projected Adam on the bags' negative log-likelihood."""
    labels = bags["label"].to_numpy()
    feature_idx = pc.list_flatten(bags["feature"]).to_numpy()
    bag_prefix = pc.list_parent_indices(bags["sentence"]).to_numpy() << 32
    sentence_keys, sentence_idx = np.unique_inverse(
        bag_prefix | pc.list_flatten(bags["sentence"]).to_numpy()
    )
    bag_idx = sentence_keys >> 32

    base_rate = labels.sum() / (len(labels) + 1)
    # Scale the prior so that an always-toxic feature still offsets the bias after L1 shrinkage.
    max_prior = training.lasso / training.ridge - MAX_BIAS
    prior = max_prior * np.maximum(toxic_rates - base_rate, 0) / (1 - base_rate)
    params = np.append(prior, [MAX_BIAS, np.log(base_rate)])
    weights, moment1, moment2 = params[:-2], 0.0, 0.0
    for step in range(1, training.steps + 1):
        bias, leak = params[-2:]
        weight_sums = np.bincount(sentence_idx, weights[feature_idx])
        hazard = np.bincount(
            bag_idx, _hazard(weight_sums, bias), len(labels)
        ) + np.logaddexp(0, leak)
        hazard_grad = 1 - labels - labels / np.expm1(np.clip(hazard, 1e-12, 50))
        logit_grad = hazard_grad[bag_idx] * _logistic(bias + weight_sums)
        penalty_grad = training.lasso + training.ridge * (weights - prior)
        grad = np.append(
            np.bincount(feature_idx, logit_grad[sentence_idx], len(prior))
            + penalty_grad,
            [
                logit_grad.sum() - hazard_grad[bag_idx].sum() * _logistic(bias),
                hazard_grad.sum() * _logistic(leak),
            ],
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        learning_rate = training.step_size * min(1, 2 * (1 - step / training.steps))
        params -= learning_rate * moment1 / (np.sqrt(moment2) + 1e-3)
        np.maximum(weights, 0, out=weights)
        params[-2] = min(params[-2], MAX_BIAS)
    return weights, *params[-2:].tolist()


def _score_texts(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> list[tuple]:
    words = split_words(texts)
    sentences = _split_sentences(words)
    sentence_idx, feature_idx = _sentence_features(words, sentences, model.features)
    weight_sums = np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.text)
    )
    hazards = _hazard(weight_sums, model.bias)
    sentence_probs = -np.expm1(-hazards)
    leak_hazards = np.where(words.counts() > 0, np.logaddexp(0, model.leak), 0)
    scores = -np.expm1(
        -(leak_hazards + np.bincount(sentences.text, hazards, len(texts)))
    )

    max_probs = np.zeros(len(texts))
    np.maximum.at(max_probs, sentences.text, sentence_probs)
    cutoffs = np.where(
        (scores >= threshold) & (max_probs > 0),
        np.minimum(max_probs, threshold),
        np.inf,
    )
    flagged = np.flatnonzero(sentence_probs >= cutoffs[sentences.text])
    text_idx = sentences.text[flagged]
    byte_offsets = np.stack(
        [
            words.text_starts[text_idx],
            sentences.starts[flagged],
            sentences.ends[flagged],
        ]
    )
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.joined, np.uint8) >> 6 == 0b10
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )

    predictions = [(score, []) for score in scores.tolist()]
    for i, *span in zip(
        text_idx, start - text_start, end - text_start, sentence_probs[flagged]
    ):
        predictions[i][1].append(tuple(span))
    return predictions
