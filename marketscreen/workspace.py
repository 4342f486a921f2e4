"""Helpers for materializing intermediate results so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketscreen.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"

_materialized_paths: ContextVar[list[str]] = ContextVar("stored_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketscreen-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the shared directory with the Parquet ``options`` and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so it can choose
    between broadcasting and shuffling the result. The write's shuffle files are never reused, so
    Spark is configured to clean them up immediately.

    Arrow batches sent to Python are kept small. The JVM and the Python worker hold several off-heap
    copies of each batch, and neither releases that memory promptly.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "stage")
    _materialized_paths.get([]).append(path)
    with (
        _temporary_conf_default(spark, SHUFFLE_CLEANUP_SETTING, "true"),
        _temporary_conf_default(spark, ARROW_BATCH_SETTING, ARROW_BATCH_SIZE),
    ):
        rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the Arrow batch limit used by ``materialize`` session-wide, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def materialize_and_clean_up(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of ``job``, then delete the intermediate results it materialized."""
    intermediate_paths: list[str] = []
    token = _materialized_paths.set(intermediate_paths)
    try:
        df = job()
    finally:
        _materialized_paths.reset(token)
    result_df = materialize(df)
    for path in intermediate_paths:
        Folder(df.sparkSession, path).remove()
    return result_df


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
