"""Read a corpus and build keys that identify rows even when ``doc_id`` is null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

# Fields are nullable to match the schema read from Parquet; a cast in a join would add a shuffle.
ROW_KEY_SCHEMA = "struct<doc_id long, digest long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def row_key() -> Column:
    """Build a non-null key from ``doc_id`` and a full-row ``digest``, shared only by duplicates.

    Operators work on narrow projections and use this as the join key to recover the text.
    """
    digest = xxhash64("text", to_json(struct("*").dropFields("text")))
    return struct("doc_id", digest).cast(ROW_KEY_SCHEMA)


def key_order(key: str = "key") -> Column:
    """Return an expression that sorts row keys by ``doc_id`` (nulls last), then by digest."""
    return struct(col(key)["doc_id"].isNull().alias("unnamed"), col(key).alias("key"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, nesting the row in a ``document`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("document"))


def to_distinct_keyed_rows(docs: DataFrame) -> DataFrame:
    """Like ``to_keyed_rows``, but deduplicated by key. A later join on the key reuses the shuffle."""
    return to_keyed_rows(docs).dropDuplicates(["key"])


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
