"""Estimates and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from marketscreen.models import anomalies, calibration, daily_cycle, forecast
from marketscreen.operators import estimates
from marketscreen.operators.candles import (
    deduplicate_candles,
    filter_valid_candles,
    drop_negative_volume,
)
from marketscreen.operators.comovement import find_correlated_groups
from marketscreen.operators.trades import distinct_trades
from marketscreen.plans.defaults import SEED, TRAINING_END
from marketscreen.sources.feeds import CANDLES, TRADES
from marketscreen.sources.store import Store


def _load_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_candles(CANDLES.load(spark, data_dir))


def _load_non_negative_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_candles(drop_negative_volume(CANDLES.load(spark, data_dir)))


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of candle volume per symbol."""
    return estimates.volume_percentiles(
        filter_valid_candles(CANDLES.load(spark, data_dir))
    )


def approx_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between a candle's close and its arrival."""
    return estimates.fetch_lag(CANDLES.load(spark, data_dir))


def approx_tape_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and active symbol counts over each trailing 24-hour window."""
    return estimates.tape_activity(TRADES.load(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequently traded symbols."""
    return estimates.find_frequent_symbols(TRADES.load(spark, data_dir))


def sampled_trade_volume(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Store a reproducible sample of the trades and estimate daily volume from it."""
    trades = distinct_trades(TRADES.load(spark, data_dir))
    table = Store.scratch(spark).trade_sample
    table.replace(estimates.sample_trades(trades, fraction, seed))
    return estimates.estimate_volume_from_sample(trades, table.read(), fraction)


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of symbols with correlated returns."""
    return find_correlated_groups(_load_distinct_candles(spark, data_dir))


def calibrate_spike_thresholds(
    spark: SparkSession, data_dir: str, split: int = TRAINING_END
) -> DataFrame:
    """Fit each symbol's threshold multiplier to a 1% alert rate and evaluate on held-out data."""
    return calibration.calibrate_thresholds(
        _load_distinct_candles(spark, data_dir), split
    )


def seasonal_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted log volume per symbol and hour of day."""
    return daily_cycle.seasonal_baseline(_load_non_negative_candles(spark, data_dir))


def cluster_symbols_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters by their hourly activity profile."""
    return daily_cycle.cluster_by_hours(_load_non_negative_candles(spark, data_dir))


def forecast_next_volume(
    spark: SparkSession, data_dir: str, split: int = TRAINING_END
) -> DataFrame:
    """Predict the volume of each held-out candle and log the error metrics."""
    return forecast.forecast_volume(
        _load_non_negative_candles(spark, data_dir), split
    ).predictions


def predict_next_spike(
    spark: SparkSession, data_dir: str, split: int = TRAINING_END
) -> DataFrame:
    """Predict the spike probability of each held-out candle and log the AUC."""
    return forecast.predict_spikes(
        _load_non_negative_candles(spark, data_dir), split
    ).predictions


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each candle's volume, range and return."""
    return anomalies.anomaly_scores(_load_distinct_candles(spark, data_dir))
