"""Test models against held-out data, known synthetic patterns and brute-force search."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketscreen.models import anomalies, calibration, daily_cycle, forecast
from marketscreen.operators.candles import deduplicate_candles, drop_negative_volume
from marketscreen.operators.comovement import _build_tile_pairs, find_correlated_groups
from marketscreen.plans.defaults import TRAINING_END
from marketscreen.sources.feeds import CANDLES
from tests.builders import START_MS, candle, candles, slot_open_time, series
from tests.comparing import collect_sorted_rows


def load_candle_history(spark, data_dir):
    return deduplicate_candles(drop_negative_volume(CANDLES.load(spark, data_dir)))


def test_forecast_outperforms_trailing_mean_and_previous_candle_baselines(
    spark, medium_data
):
    history_df = load_candle_history(spark, medium_data)
    result = forecast.forecast_volume(history_df, TRAINING_END)
    pdf = (
        history_df.select("symbol", "open_time", "volume")
        .toPandas()
        .sort_values("open_time")
    )
    pdf["previous"] = pdf.groupby("symbol").volume.shift()
    pdf = pdf.merge(result.predictions.toPandas())
    rmsle_scores = [
        math.sqrt(np.mean((np.log1p(predicted) - np.log1p(pdf.volume)) ** 2))
        for predicted in (pdf.predicted_volume, pdf.avg_volume, pdf.previous)
    ]
    assert len(pdf) >= 1000 and pdf.open_time.min() >= TRAINING_END
    assert rmsle_scores[0] < min(rmsle_scores[1:])
    assert list(result.metrics.values()) == pytest.approx(rmsle_scores)


def test_spike_probabilities_meet_auc_threshold_and_are_calibrated(spark, medium_data):
    result = forecast.predict_spikes(
        load_candle_history(spark, medium_data), TRAINING_END
    )
    pdf = result.predictions.toPandas()
    positive_probs, negative_probs = (
        pdf.probability[pdf.is_spike == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(np.sign(positive_probs[:, None] - negative_probs)) / 2 + 0.5
    assert auc >= 0.7
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert 0.5 < pdf.probability.mean() / pdf.is_spike.mean() < 2


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecast.forecast_volume, "predicted_volume"),
        (forecast.predict_spikes, "probability"),
    ],
)
def test_predictions_have_no_leakage_from_current_or_future_candles(
    spark, small_data, model, output
):
    history_df = load_candle_history(spark, small_data)
    cutoff = TRAINING_END + 3_600_000
    factor = when(col("open_time") >= cutoff, 50).otherwise(1)
    baseline_df, perturbed_df = (
        model(df, TRAINING_END).predictions.where(col("open_time") == cutoff)
        for df in (history_df, history_df.withColumn("volume", col("volume") * factor))
    )
    expected = dict(collect_sorted_rows(baseline_df, "symbol", output))
    assert expected and dict(
        collect_sorted_rows(perturbed_df, "symbol", output)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "split",
    [START_MS, slot_open_time(2), slot_open_time(30)],
    ids=["none", "one", "flat"],
)
def test_models_handle_degenerate_training_data(spark, split):
    candles_df = candles(spark, series(A=[0] * 40 + [5, 1]))
    volumes = (
        forecast.forecast_volume(candles_df, split)
        .predictions.toPandas()
        .predicted_volume
    )
    probabilities = (
        forecast.predict_spikes(candles_df, split).predictions.toPandas().probability
    )
    assert len(volumes) == len(probabilities) >= 12
    assert volumes.between(0, 100).all() and probabilities.between(0, 1).all()


def test_score_equal_to_calibrated_threshold_does_not_alert(spark):
    # Every full baseline window is a permutation of the same volumes, so the peak scores tie.
    volumes = [0.9, 0.1, 0.3, 0.7, 0.2, 0.6, 0.4] * 60 + [0.91]
    actual = calibration.calibrate_thresholds(
        candles(spark, series(A=volumes)), slot_open_time(210)
    ).first()
    assert actual.k == pytest.approx((0.9 - np.mean(volumes[:7])) / np.std(volumes[:7]))
    assert (actual.train_count, actual.test_count, actual.alert_count) == (208, 211, 1)


def test_seasonal_baseline_recovers_known_cycle_from_partial_day(spark):
    def true_log_volume(hour):
        return 5 + 2 * math.sin(hour * math.pi / 12) - math.cos(hour * math.pi / 12)

    volumes = [math.expm1(true_log_volume(slot / 20)) for slot in range(50)]
    fitted_df = daily_cycle.seasonal_baseline(
        candles(spark, series(A=volumes, SHORT=volumes[:49]))
    )
    assert collect_sorted_rows(fitted_df.select("symbol").distinct()) == [("A",)]
    actual = dict(collect_sorted_rows(fitted_df, "hour_of_day", "log_volume"))
    assert actual == pytest.approx(
        {hour: true_log_volume(hour) for hour in range(24)}, rel=1e-9
    )


def min_clustering_cost(points):
    """Return the minimum within-cluster sum of squares for up to three clusters, by brute force."""
    assignments = np.array(
        [(0, *rest) for rest in product(range(3), repeat=len(points) - 1)]
    )
    explained_ss = 0
    for mask in (assignments == cluster for cluster in range(3)):
        explained_ss += ((mask @ points) ** 2).sum(axis=1) / np.maximum(
            mask.sum(axis=1), 1
        )
    return (points**2).sum() - explained_ss.max()


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_clustering_cost_is_near_optimal(spark, request, data):
    history_df = load_candle_history(spark, request.getfixturevalue(data))
    profiles_pdf = daily_cycle.hourly_profiles(history_df).toPandas()
    clusters_pdf = (
        daily_cycle.cluster_by_hours(history_df).toPandas().merge(profiles_pdf)
    )
    points = np.stack(clusters_pdf.profile)
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )

    assert len(clusters_pdf) == len(profiles_pdf) and set(clusters_pdf.cluster) == {
        0,
        1,
        2,
    }
    assert np.allclose(np.linalg.norm(points, axis=1), 1) and np.allclose(
        points.sum(axis=1), 0
    )
    assert np.allclose(
        clusters_pdf.distance,
        np.linalg.norm(points - centroids[clusters_pdf.cluster], axis=1),
    )
    assert (clusters_pdf.distance**2).sum() <= 1.2 * min_clustering_cost(points)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rising = [1] * 20 + [9] * 20
    falling = [9] * 20 + [1] * 20
    candles_df = candles(spark, series(A=rising, B=rising, C=falling, FLAT=[3] * 40))
    clusters = dict(
        collect_sorted_rows(
            daily_cycle.cluster_by_hours(candles_df), "symbol", "cluster"
        )
    )
    assert (
        clusters.keys() == {"A", "B", "C"}
        and clusters["A"] == clusters["B"] != clusters["C"]
    )


def test_injected_anomalies_score_highest_regardless_of_volume_scale(spark):
    rng, rows = random.Random(6), []
    for symbol, base_volume in {"SMALL": 1e2, "LARGE": 1e8}.items():
        for slot in range(400):
            activity = rng.lognormvariate(0, 0.3)
            volume = base_volume * activity
            spread = 0.01 * activity * rng.uniform(0.9, 1.1)
            if slot == 100:
                volume *= 40
            if slot == 200:
                volume, spread = base_volume * 0.6, 0.017
            prices = {"open": 1.0, "close": 1 + rng.uniform(-0.4, 0.4) * spread}
            rows.append(
                candle(symbol, slot, volume, high=1 + spread, low=1 - spread, **prices)
            )
    top_scores_pdf = (
        anomalies.anomaly_scores(candles(spark, rows))
        .toPandas()
        .nlargest(4, "anomaly_score")
    )
    assert (
        sorted(top_scores_pdf.open_time)
        == [slot_open_time(100)] * 2 + [slot_open_time(200)] * 2
    )
    assert top_scores_pdf.is_anomaly.all()


def test_z_scores_stay_bounded_for_mostly_constant_volume(spark):
    rng = random.Random(7)
    volumes = [1000 + rng.random() for _ in range(300)] + [
        rng.uniform(1, 2000) for _ in range(99)
    ]
    scores_pdf = anomalies.anomaly_scores(candles(spark, series(A=volumes))).toPandas()
    assert scores_pdf.volume_z.abs().max() < 10


def test_correlated_groups_are_transitive_across_tiles_and_stripes(spark):
    noise = np.random.default_rng(8).normal(0, 0.01, (20, 300))
    returns = {f"C{index}": noise[index : index + 4].sum(axis=0) for index in range(9)}
    returns |= {
        "INVERSE": -returns["C0"],
        "BRIEF": returns["C0"][:49],
        "ALONE": noise[-1],
    }
    returns |= {"CONSTANT": [0.003] * 300, "CONSTANT2": [0.007] * 300}
    rows = [
        candle(symbol, slot, 1, open=1.0, close=math.exp(value))
        for symbol, values in returns.items()
        for slot, value in enumerate(values)
    ]
    groups_df = find_correlated_groups(
        candles(spark, rows), tile_size=4, stripe_size=100
    )
    expected_group = [(f"C{index}", "C0", 9) for index in range(9)]
    assert collect_sorted_rows(groups_df) == sorted(
        expected_group + [(name, name, 1) for name in list(returns)[9:]]
    )


def test_tile_pairs_split_long_history_into_bounded_chunks_without_data_loss(spark):
    returns_df = spark.range(4000).selectExpr(
        "'A' AS symbol", "id AS open_time", "1d AS value"
    )
    chunks = [row.open_time for row in _build_tile_pairs(returns_df, 1, 1).collect()]
    assert max(map(len, chunks)) <= 64
    assert [open_time for chunk in chunks for open_time in chunk] == list(range(4000))


def test_overlapping_timestamps_are_counted_once_in_sparse_history(spark):
    close_prices = np.exp(np.random.default_rng(9).normal(0, 0.01, 1000))
    slots_by_symbol = {
        "ALL": range(1000),
        "ENOUGH": range(0, 1000, 20),
        "ONE_SHORT": range(29, 1000, 20),
    }
    rows = [
        candle(symbol, slot, 1, open=1.0, close=close_prices[slot])
        for symbol, slots in slots_by_symbol.items()
        for slot in slots
    ]
    actual = collect_sorted_rows(find_correlated_groups(candles(spark, rows)))
    assert actual == [
        ("ALL", "ALL", 2),
        ("ENOUGH", "ALL", 2),
        ("ONE_SHORT", "ONE_SHORT", 1),
    ]
