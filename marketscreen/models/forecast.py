"""Predict a candle's volume and spike probability from the preceding candles.

Both models are trained on candles that open before ``split`` and evaluated on the rest.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
)

from marketscreen.models.features import LAGS, volume_features
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule
from marketscreen.schemas import CANDLE_KEY

log = logging.getLogger(__name__)

# L2 regularization keeps the fit solvable when a short history makes features collinear.
_RIDGE = 1e-4
# Cap on log volume, so that exp() does not overflow a double.
_MAX_LOG_VOLUME = 709.0


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and evaluation metrics for the held-out candles."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def _clip(value: Column, limit: float) -> Column:
    return greatest(lit(-limit), least(lit(limit), value))


def _momentum_features() -> list[Column]:
    """Build features from recent log volumes and the time of day.

    Clipped copies let the model weight ordinary fluctuations differently from bursts. Unchanged
    consecutive volumes get their own indicator and interaction terms.
    """
    last, recent = col("lag_1"), col("recent")
    clipped = (
        _clip(delta, 0.6) for delta in (recent, *(col(lag) - recent for lag in LAGS))
    )
    is_unchanged = (last == col("lag_2")).cast("double")
    base_features = map(col, ("recent", "lag_1", "lag_2", "day_sin", "day_cos"))
    return [
        *base_features,
        *clipped,
        _clip(last - recent, 3.0),
        is_unchanged,
        is_unchanged * last,
    ]


def _spike_features(rule: SpikeRule) -> list[Column]:
    """Extend the momentum features with the threshold distance and inverse baseline count."""
    headroom = log1p(col("avg_volume") + rule.k * col("sd_volume")) - col("level")
    lag_margins = (_clip(col(lag) - headroom, 0.5) for lag in LAGS[:2])
    features = [
        *_momentum_features(),
        headroom,
        _clip(headroom, 1.2),
        *lag_margins,
        1 / col("baseline_count"),
    ]
    return [_clip(feature, 3.0) for feature in features]


def _train_test_split(df: DataFrame, split: int) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("open_time") < split), df.filter(col("open_time") >= split)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: list[Column],
    label: Column,
) -> Column:
    """Fit a linear model and return it as a Column, which is cheaper than ``transform``."""
    vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.alias("label"))
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def forecast_volume(
    candles: DataFrame, split: int, rule: SpikeRule = DEFAULT_RULE
) -> EvaluationResult:
    """Forecast volume with a linear regression on log volume.

    The metrics are the RMSE of ln(1 + volume) for the model and for two baselines: the trailing
    mean and the previous candle's volume.
    """
    train_df, test_df = _train_test_split(volume_features(candles, rule), split)
    level = col("level")
    if train_df.isEmpty():
        deviation = (col("recent") + col("lag_1")) / 2
    else:
        features = [*_momentum_features(), log1p("avg_volume") - level]
        estimator = LinearRegression(solver="normal", regParam=_RIDGE)
        deviation = _fit(estimator, train_df, features, col("log_volume") - level)

    log_predictions = {
        "model": greatest(_clip(level + deviation, _MAX_LOG_VOLUME), lit(0.0)),
        "trailing_mean": log1p("avg_volume"),
        "previous_volume": level + col("lag_1"),
    }
    rmse_cols = (
        sqrt(avg((prediction - col("log_volume")) ** 2)).alias(name)
        for name, prediction in log_predictions.items()
    )
    metrics = test_df.agg(*rmse_cols).first().asDict()
    log.info("errors of the volume forecast: %s", metrics)
    predicted = expm1(log_predictions["model"]).alias("predicted_volume")
    return EvaluationResult(
        test_df.select(*CANDLE_KEY, "volume", "avg_volume", predicted), metrics
    )


def predict_spikes(
    candles: DataFrame, split: int, rule: SpikeRule = DEFAULT_RULE
) -> EvaluationResult:
    """Predict the spike rule's label with logistic regression. The metric is ROC AUC."""
    labelled = volume_features(candles, rule).withColumn("is_spike", rule.is_spike())
    train_df, test_df = _train_test_split(
        labelled.withColumn("label", col("is_spike").cast("double")), split
    )

    spike_count, total_count = train_df.agg(count_if("is_spike"), count("*")).first()
    if 0 < spike_count < total_count:
        estimator = LogisticRegression(regParam=_RIDGE, maxIter=25, tol=1e-4)
        log_odds = _fit(estimator, train_df, _spike_features(rule), col("label"))
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((spike_count + 1) / (total_count + 2))
    test_df = test_df.withColumn("probability", probability)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics = {
        "area_under_roc": None if test_df.isEmpty() else evaluator.evaluate(test_df)
    }
    log.info("quality of the spike prediction: %s", metrics)
    return EvaluationResult(
        test_df.select(*CANDLE_KEY, "is_spike", "probability"), metrics
    )
