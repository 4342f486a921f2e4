"""Calibrate each symbol's z-score threshold to a target alert rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, desc, percentile_approx

from marketscreen.operators.joins import salted_join
from marketscreen.operators.ranking import with_row_numbers
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule, with_baseline
from marketscreen.workspace import materialize

# The approximate percentile has a rank error of at most 0.1%, well within the margin.
_SKETCH_ACCURACY = 1000
_SKETCH_MARGIN = 0.01
# Treat scores this close as equal: baselines can differ due to floating-point summation order.
_SCORE_TOLERANCE = 1e-10


def calibrate_thresholds(
    candles: DataFrame,
    split_time: int,
    percentile: int = 99,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Fit ``k`` as an exact percentile of scores before ``split_time`` and evaluate on the rest.

    Each distinct candle's score is its volume z-score relative to its baseline. An approximate
    percentile gives a safe lower bound on the exact one, so only scores at or above that bound
    need sorting.
    """
    z_score = (col("volume") - col("avg_volume")) / col("sd_volume")
    scores = materialize(
        with_baseline(candles, rule)
        .filter(col("sd_volume") > 0)
        .select("symbol", "open_time", z_score.alias("score"))
    )
    train = scores.filter(col("open_time") < split_time)
    lower_quantile = max(percentile / 100 - _SKETCH_MARGIN, 0.0)
    lower_bound = percentile_approx("score", lower_quantile, _SKETCH_ACCURACY)
    bounds = train.groupBy("symbol").agg(
        count("*").alias("train_count"), lower_bound.alias("floor")
    )
    upper_tail = salted_join(
        train, materialize(bounds), ["symbol"], spread_by="open_time"
    ).filter(col("score") >= col("floor"))
    target_rank = ceil(col("train_count") * percentile / 100)
    thresholds = (
        with_row_numbers(
            upper_tail, ["symbol"], [desc("score"), "open_time"], "from_top"
        )
        .filter(col("from_top") == col("train_count") - target_rank + 1)
        .select("symbol", "train_count", col("score").alias("k"))
    )
    is_test = col("open_time") >= split_time
    exceeds_threshold = col("score") - col("k") > _SCORE_TOLERANCE * (1 + F.abs("k"))
    return (
        salted_join(scores, materialize(thresholds), ["symbol"], spread_by="open_time")
        .groupBy("symbol", "train_count", "k")
        .agg(
            count_if(is_test).alias("test_count"),
            count_if(is_test & exceeds_threshold).alias("alert_count"),
        )
    )
