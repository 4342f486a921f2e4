"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training
to fixed-size linear normal equations. Each partition computes partial sums, so all labelled rows
are used. The sums are kept per fold to give each row an out-of-fold score, and isotonic regression
on those scores calibrates the model's output to probabilities.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log1p, sqrt
from operator import eq
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from marketscreen.llm.batches import map_texts
from marketscreen.llm.corpus import binary_labels
from marketscreen.workspace import materialize

# The fraction of a text's bytes in each of these classes is used as a statistic.
BYTE_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "distinct_line_share",
    "finished_line_share",
)
CALIBRATION_BINS = 1000
ROWS_PER_TASK = 20_000
_CLASS_OF_BYTE = np.float64(
    [np.isin(range(256), list(byte_class)) for byte_class in BYTE_CLASSES.values()]
)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Kernel ridge hyperparameters. ``bandwidth`` is in standard deviations of the statistics."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    folds: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2 or min(self.features, self.bandwidth, self.ridge) <= 0:
            raise ValueError(
                f"it takes two folds or more and positive settings: {self}"
            )


@dataclass(frozen=True)
class FourierMap:
    """Map statistics to random Fourier features that approximate the kernel, plus an intercept."""

    center: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, scale: np.ndarray, config: KernelRidgeConfig
    ) -> "FourierMap":
        rng = np.random.default_rng(config.seed)
        frequencies = rng.normal(
            0, 1 / config.bandwidth, (len(center), config.features)
        )
        return cls(
            center, scale, frequencies, rng.uniform(0, 2 * np.pi, config.features)
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        raw = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        # Clip so that a single outlier cannot push a text outside the kernel's effective range.
        standardized = np.clip((raw - self.center) / self.scale, -4, 4)
        features = np.cos(standardized @ self.frequencies + self.phases) * sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``curve`` holds the calibration knots: ridge scores and probabilities."""

    fourier: FourierMap
    weights: np.ndarray
    curve: np.ndarray

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability of label 1 given a ``text_statistics`` column."""

        @arrow_udf("double")
        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.fourier(values) @ self.weights, *self.curve))

        return predict_proba(statistics)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` array over the full text; all zeros for null or empty text."""
    return map_texts(text, _compute_statistics, "array<double>")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: KernelRidgeConfig = KernelRidgeConfig(),
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` and ``score``, scanning texts once.

    Scores depend only on the text, so identical texts score equally. Duplicate rows are preserved.
    Null texts are scored as empty, and long texts are not truncated. Rows with a null ``doc_id``
    or label are scored but excluded from training. If the labels have only one class, all scores
    equal that class; with no labels, all scores are 0.5. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_stats = materialize(
        docs.select("doc_id", text_statistics().alias("statistics"))
    )
    model = train_quality(
        doc_stats.join(binary_labels(labels, label_col), "doc_id"), config
    )
    return doc_stats.select("doc_id", model.score().alias("score"))


def train_quality(
    examples: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Fit a quality model on deduplicated rows of ``statistics`` and ``label``."""
    fold = pmod(xxhash64("statistics"), lit(config.folds)).alias("fold")
    examples = materialize(examples.select("statistics", "label", fold).distinct())
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    num_examples, means, stddevs = examples.agg(
        F.count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
    ).first()
    if not num_examples:
        default_map = FourierMap.draw(
            np.zeros(len(columns)), np.ones(len(columns)), config
        )
        return QualityModel(
            default_map, np.zeros(config.features + 1), np.array([[0.0], [0.5]])
        )

    fourier = FourierMap.draw(np.array(means), np.maximum(stddevs, 0.01), config)
    fold_sums = _build_normal_equations(
        examples.coalesce(num_examples // ROWS_PER_TASK + 1), fourier, config
    )
    total = fold_sums.sum(axis=0)
    out_of_fold_weights = np.stack(
        [_solve_ridge(total - fold_sum, config.ridge) for fold_sum in fold_sums]
    )
    curve = _fit_calibration(examples, fourier, out_of_fold_weights)
    return QualityModel(fourier, _solve_ridge(total, config.ridge), curve)


def fit_isotonic_curve(bins: np.ndarray) -> np.ndarray:
    """Run pool adjacent violators on ascending ``bins`` of (score, row count, positive count)."""
    pools: list[tuple[float, float, float, float]] = []
    for score, count, positives in bins:
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, score, count, positives))
    return np.array(
        [
            (bound, positives / count)
            for *bounds, count, positives in pools
            for bound in bounds
        ]
    ).T


def _compute_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    if not words:
        return [0.0] * len(STATISTICS)
    word_counts = Counter(words)
    return [
        *_CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        log1p(len(words)),
        log1p(len(text) / len(words)),
        log1p(len(words) / len(lines)),
        log1p(len(word_counts)) / log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]


def _build_normal_equations(
    examples: DataFrame, fourier: FourierMap, config: KernelRidgeConfig
) -> np.ndarray:
    """Build each fold's augmented matrix ``[Z'Z | Z'y]`` by aggregating partition sums in Spark."""
    shape = (config.folds, config.features + 1, config.features + 2)
    partial_sums = examples.mapInArrow(
        partial(_partition_sums, fourier=fourier, shape=shape),
        "cell long, value double",
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(shape)


def _partition_sums(
    batches: Iterator[pa.RecordBatch], fourier: FourierMap, shape: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(shape)
    for batch in batches:
        rows = np.column_stack(
            [fourier(batch["statistics"]), batch["label"].to_numpy()]
        )
        for fold, fold_sum in enumerate(sums):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            fold_sum += fold_rows[:, :-1].T @ fold_rows
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame, fourier: FourierMap, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (fourier(statistics) * out_of_fold_weights[fold.to_numpy()]).sum(
            axis=1
        )
        return pa.array(np.clip(scores, -1, 2))

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins = scored.groupBy(floor(col("score") * CALIBRATION_BINS)).agg(
        avg("score"), F.count("*"), F.sum("label")
    )
    return fit_isotonic_curve(np.array(sorted(bins.collect()))[:, 1:])
