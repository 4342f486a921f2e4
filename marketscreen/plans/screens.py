"""Point-in-time and historical volume spike screens, with their variants and analyses."""

from pyspark.sql import DataFrame, SparkSession

from marketscreen.functions.clock import DAY, HOUR
from marketscreen.operators import baselines, spike_studies, spikes
from marketscreen.operators.bars import trade_candles
from marketscreen.operators.candles import (
    filter_closed_as_of,
    deduplicate_candles,
    filter_valid_candles,
)
from marketscreen.operators.trades import distinct_trades
from marketscreen.plans.defaults import SPIKE_AS_OF
from marketscreen.schemas import CANDLE_KEY
from marketscreen.sources.feeds import CANDLES, TRADES

_ALERT = ("candle_id", *CANDLE_KEY, "volume", "avg_volume")


def _load_usable_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_candles(CANDLES.load(spark, data_dir))


def _load_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_candles(CANDLES.load(spark, data_dir))


def volume_spikes(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Return the latest candles with volume over 3 sigma above their symbol's 150-minute mean."""
    return spikes.volume_spikes(_load_usable_candles(spark, data_dir), as_of).select(
        *_ALERT
    )


def volume_spikes_per_symbol(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Run the spike screen on each symbol's own latest candle, unaffected by stale symbols."""
    spikes_df = spikes.volume_spikes(
        _load_usable_candles(spark, data_dir), as_of, latest="per_symbol"
    )
    return spikes_df.select(*_ALERT)


def volume_baseline(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Return each symbol's mean volume, standard deviation and spike threshold."""
    return spikes.volume_baseline(_load_usable_candles(spark, data_dir), as_of)


def latest_candles(
    spark: SparkSession, data_dir: str, as_of: int = SPIKE_AS_OF
) -> DataFrame:
    """Return the screen's candidate candles, marking those included only due to a stale symbol."""
    candidates = spikes.get_candidate_candles(
        filter_closed_as_of(_load_usable_candles(spark, data_dir), as_of)
    )
    return candidates.select("candle_id", *CANDLE_KEY, "volume", "is_own_newest")


def spike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that spike against the preceding 49 intervals, including duplicates."""
    spikes_df = spikes.spike_history(_load_usable_candles(spark, data_dir))
    return spikes_df.select(*_ALERT, "sd_volume", "baseline_count")


def trade_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in candles aggregated from trades instead of the venue's candles."""
    candles = trade_candles(distinct_trades(TRADES.load(spark, data_dir)))
    return spikes.find_spikes(candles).select(
        *CANDLE_KEY, "volume", "trade_count", "avg_volume"
    )


def spikes_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in 15-minute, hourly and daily volume."""
    spikes_df = spike_studies.spikes_by_interval(
        _load_distinct_candles(spark, data_dir), ["15m", "1h", "1d"]
    )
    return spikes_df.select(
        "interval_code", *CANDLE_KEY, "volume", "avg_volume", "baseline_count"
    )


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts for each combination of three lookbacks and four threshold multipliers."""
    return spike_studies.sweep_thresholds(
        _load_distinct_candles(spark, data_dir), [60, 150, 1440], [2, 3, 4, 5]
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's spikes into episodes, with a maximum gap of 15 minutes."""
    return spike_studies.merge_spike_episodes(
        spikes.find_spikes(_load_distinct_candles(spark, data_dir))
    )


def spike_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-hour and 24-hour forward returns for each spike."""
    candles = _load_distinct_candles(spark, data_dir)
    horizons = {"return_1h": HOUR, "return_24h": DAY}
    return spike_studies.compute_forward_returns(
        spikes.find_spikes(candles), candles, horizons
    )


def spike_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of symbols that spike at each open time."""
    return spike_studies.compute_spike_breadth(_load_distinct_candles(spark, data_dir))


def spike_largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest trades in each spike candle."""
    spikes_df = spikes.find_spikes(_load_distinct_candles(spark, data_dir))
    return spike_studies.find_largest_trades(spikes_df, TRADES.load(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that remain after applying a 30-minute cooldown per symbol."""
    return spike_studies.apply_alert_cooldown(
        spikes.find_spikes(_load_distinct_candles(spark, data_dir))
    )


def robust_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes with a median-based threshold that is robust to earlier outliers."""
    return baselines.detect_robust_spikes(_load_distinct_candles(spark, data_dir))


def exponential_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against an exponentially weighted moving average (EWMA) baseline."""
    return baselines.detect_ewma_spikes(_load_distinct_candles(spark, data_dir))


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline volume after removing spikes by iterative sigma clipping."""
    return baselines.sigma_clipped_baseline(_load_distinct_candles(spark, data_dir))
