"""A SparkSession tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "marketscreen",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Payload parsing and rolling baselines cost much more per byte than Spark assumes, so
    # partition small inputs across all cores. Large inputs are unaffected.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Allow AQE to coalesce the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A stream generates the same code for every micro-batch; caching it avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding ``DEFAULTS``."""
    return SparkSession.builder.config(map=DEFAULTS | (settings or {})).getOrCreate()
