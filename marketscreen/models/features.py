"""Point-in-time features that use only data available before a candle opens."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, cos, lag, lit, log1p, pmod, sin, when, zeroifnull

from marketscreen.functions.clock import DAY, Time
from marketscreen.functions.columns import as_column
from marketscreen.operators.spikes import SpikeRule, unpack_baseline
from marketscreen.operators.trailing import trailing_mean, with_trailing_moments
from marketscreen.schemas import CANDLE_KEY
from marketscreen.workspace import materialize

LAGS = ("lag_1", "lag_2", "lag_3")
_RECENT_CANDLES = 12


def day_angle(time: Time) -> Column:
    """Encode the UTC time of day as an angle from 0 to 2 pi."""
    return pmod(as_column(time), lit(DAY)) * (2 * math.pi / DAY)


def volume_features(candles: DataFrame, rule: SpikeRule) -> DataFrame:
    """Compute trailing volume features for distinct, non-negative ``candles`` with a baseline.

    ``level`` is the baseline's mean log volume. ``recent`` and the lags are log volumes relative
    to it, so that one model works across symbols of any volume. The result is materialized because
    it is reused for training, evaluation and prediction.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        recent_span = min(rule.span, _RECENT_CANDLES * rule.interval)
        columns = {
            "level": trailing_mean("log_volume", window, rule.span),
            "recent": trailing_mean("log_volume", window, recent_span),
        }
        for offset, name in enumerate(LAGS, start=1):
            in_baseline = (
                lag("open_time", offset).over(window) >= col("open_time") - rule.span
            )
            columns[name] = when(in_baseline, lag("log_volume", offset).over(window))
        return columns

    volumes = candles.select(*CANDLE_KEY, "volume", log1p("volume").alias("log_volume"))
    features = unpack_baseline(
        with_trailing_moments(
            volumes, ["symbol"], "open_time", rule.span, col("volume"), build_features
        )
    )
    relative_cols = {
        name: zeroifnull(col(name) - col("level")) for name in ("recent", *LAGS)
    }
    angle = day_angle("open_time")
    return materialize(
        features.filter(rule.has_baseline()).withColumns(
            {**relative_cols, "day_sin": sin(angle), "day_cos": cos(angle)}
        )
    )
