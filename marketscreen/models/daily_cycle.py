"""Intraday volume seasonality. Input candles must be deduplicated and non-negative."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from marketscreen.functions.clock import DAY, HOUR, hour_of_day
from marketscreen.functions.columns import with_pushdown_barrier
from marketscreen.models.features import day_angle
from marketscreen.workspace import materialize

HOURS = range(24)

_FLAT_PROFILE_TOLERANCE = 1e-6


def seasonal_baseline(candles: DataFrame, min_times_of_day: int = 50) -> DataFrame:
    """Fit ``ln(1 + volume) = a + b sin(x) + c cos(x)`` per symbol and evaluate it at each hour.

    Least squares with two regressors has a closed-form solution in terms of sums, so all symbols
    are fitted using only aggregations.
    """
    count, total = col("size"), col("total")
    sin = F.sin(day_angle("time_of_day"))
    cos = F.cos(day_angle("time_of_day"))

    def mean(weighted: Column) -> Column:
        return F.sum(weighted) / F.sum(count)

    def covariance(weighted: Column, other: Column) -> Column:
        return mean(weighted * other) - mean(weighted) * mean(count * other)

    moments = (
        candles.groupBy("symbol", pmod("open_time", lit(DAY)).alias("time_of_day"))
        .agg(F.count("*").alias("size"), F.sum(log1p("volume")).alias("total"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("times_of_day"),
            F.sum(count).alias("candle_count"),
            mean(total).alias("y"),
            mean(count * sin).alias("s"),
            mean(count * cos).alias("c"),
            covariance(count * sin, sin).alias("ss"),
            covariance(count * cos, cos).alias("cc"),
            covariance(count * sin, cos).alias("sc"),
            covariance(total, sin).alias("sy"),
            covariance(total, cos).alias("cy"),
        )
        .filter(col("times_of_day") >= min_times_of_day)
    )
    y, s, c, ss, cc, sc, sy, cy = map(
        col, ("y", "s", "c", "ss", "cc", "sc", "sy", "cy")
    )
    angle = day_angle(col("hour_of_day") * HOUR)
    numerator = (sy * cc - cy * sc) * (F.sin(angle) - s) + (cy * ss - sy * sc) * (
        F.cos(angle) - c
    )
    fitted = y + zeroifnull(try_divide(numerator, ss * cc - sc * sc))
    return moments.withColumn("hour_of_day", explode(lit(list(HOURS)))).select(
        "symbol", "hour_of_day", fitted.alias("log_volume"), "candle_count"
    )


def _l2_norm(vector: Column | str) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def hourly_profiles(candles: DataFrame) -> DataFrame:
    """Return each symbol's mean log volume by hour of day, centred and L2-normalized.

    Missing hours are imputed with the mean. Symbols with a flat profile are dropped.
    """
    centred = transform(
        lit(list(HOURS)), lambda hour: zeroifnull(col("by_hour")[hour] - col("level"))
    )
    return (
        candles.groupBy("symbol", hour_of_day("open_time").alias("hour"))
        .agg(avg(log1p("volume")).alias("log_volume"))
        .groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct("hour", "log_volume"))).alias(
                "by_hour"
            ),
            avg("log_volume").alias("level"),
        )
        .select("symbol", centred.alias("shape"))
        .withColumn("length", with_pushdown_barrier(_l2_norm("shape")))
        .filter(col("length") >= _FLAT_PROFILE_TOLERANCE)
        .select(
            "symbol", transform("shape", lambda x: x / col("length")).alias("profile")
        )
    )


def cluster_by_hours(
    candles: DataFrame, num_clusters: int = 3, restarts: int = 8
) -> DataFrame:
    """Cluster the ``hourly_profiles`` and return each symbol's distance from its centroid.

    k-means can converge to a poor local optimum, so the lowest-cost of several seeded fits is used.
    """
    profiles = materialize(hourly_profiles(candles))
    points = profiles.withColumn("features", array_to_vector("profile"))

    @inheritable_thread_target(candles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, solver="row", predictionCol="cluster"
        ).fit(points)

    if profiles.isEmpty():
        assigned = points.withColumn("cluster", lit(0))
    else:
        with ThreadPoolExecutor(restarts) as pool:
            models = pool.map(fit, range(restarts))
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS))
    # Safe to broadcast: one row per cluster, regardless of the number of symbols.
    centroids = broadcast(assigned.groupBy("cluster").agg(centroid.alias("centre")))
    residual = zip_with("profile", "centre", lambda x, y: x - y)
    return assigned.join(centroids, "cluster").select(
        "symbol", "cluster", _l2_norm(residual).alias("distance")
    )
