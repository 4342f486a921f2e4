"""Unsupervised multivariate anomaly detection on candle volume, range and return."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    cbrt,
    col,
    covar_pop,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketscreen.operators.joins import salted_join
from marketscreen.schemas import CANDLE_KEY, PRICES
from marketscreen.workspace import materialize

SIGNALS = ("volume_z", "range_z", "return_z")

# Width of the central 90% of a normal distribution, in standard deviations. The interquartile
# range would be too narrow for a symbol that is flat half of the time.
_LEVELS, _NORMAL_WIDTH = [0.05, 0.5, 0.95], 3.29
# Mahalanobis distance that covers 99% of a three-dimensional normal distribution.
_INLIER_DISTANCE = 3.368
# Keeps the covariance matrix invertible when a signal has zero variance.
_RIDGE = 1e-3


def _standardize_signals(candles: DataFrame) -> DataFrame:
    """Standardize the three signals per symbol, so that one model fits all symbols.

    Root transforms make volume and range roughly symmetric and, unlike logs, are defined at zero.
    """
    raw_signals = (
        cbrt("volume").alias("volume_z"),
        sqrt(log("high") - log("low")).alias("range_z"),
        (log("close") - log("open")).alias("return_z"),
    )
    is_valid = (least(*PRICES) > 0) & (col("high") >= col("low")) & (col("volume") >= 0)
    signals = materialize(
        candles.filter(is_valid).select("candle_id", *CANDLE_KEY, *raw_signals)
    )

    def estimate_scale(name: str) -> Column:
        quantiles = percentile_approx(name, _LEVELS, 1000)
        robust_stddev = (quantiles[2] - quantiles[0]) / _NORMAL_WIDTH
        stddev = when(robust_stddev > 0, robust_stddev).otherwise(stddev_pop(name))
        return struct(quantiles[1].alias("centre"), stddev.alias("spread")).alias(
            f"{name}_scale"
        )

    def standardize(name: str) -> Column:
        scale = col(f"{name}_scale")
        return zeroifnull(
            try_divide(col(name) - scale["centre"], scale["spread"])
        ).alias(name)

    scales = materialize(signals.groupBy("symbol").agg(*map(estimate_scale, SIGNALS)))
    joined = salted_join(signals, scales, ["symbol"], spread_by="open_time")
    return materialize(
        joined.select("candle_id", *CANDLE_KEY, *map(standardize, SIGNALS))
    )


def _fit_mahalanobis(signals: DataFrame) -> Column:
    """Fit a multivariate normal to the signals and return a Mahalanobis distance expression."""
    dim = len(SIGNALS)
    pairs = combinations_with_replacement(SIGNALS, 2)
    stats = signals.agg(
        *map(avg, SIGNALS), *(covar_pop(*pair) for pair in pairs)
    ).first()
    moments = np.array([value or 0.0 for value in stats])
    covariance = np.zeros((dim, dim))
    covariance[np.triu_indices(dim)] = moments[dim:]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance.T + _RIDGE * np.eye(dim)))
    centred = [col(name) - mean for name, mean in zip(SIGNALS, moments.tolist())]
    whitened = (
        sum(x * weight for x, weight in zip(centred, row)) for row in whitening.tolist()
    )
    return sqrt(sum(component**2 for component in whitened))


def anomaly_scores(
    candles: DataFrame, refits: int = 2, contamination: float = 0.01
) -> DataFrame:
    """Compute ``anomaly_score`` for each distinct candle and flag the highest as ``is_anomaly``.

    The score is the Mahalanobis distance from typical candles, which accounts for correlation
    between signals: a wide range scores higher on low volume than on high volume. Each refit
    excludes the previous fit's outliers so that they do not inflate the covariance estimate.
    Candles with invalid prices or volume are dropped.
    """
    signals = _standardize_signals(candles)
    distance = _fit_mahalanobis(signals)
    for _ in range(refits):
        distance = _fit_mahalanobis(signals.filter(distance <= _INLIER_DISTANCE))
    scored = signals.withColumn("anomaly_score", distance)
    cutoff = scored.agg(percentile_approx("anomaly_score", 1 - contamination)).first()[
        0
    ]
    return scored.withColumn("is_anomaly", col("anomaly_score") > lit(cutoff))
