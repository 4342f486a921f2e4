"""Batch and streaming Parquet readers for the feeds, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketscreen import schemas

# Approximate micro-batch size when processing a backlog.
BATCH_BYTES = 1 << 30
# One task reads a whole row group, so small row groups let a batch split evenly across tasks.
ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class Feed:
    """A dataset with a fixed ``schema`` whose rows arrive ordered by the ``arrival`` column."""

    name: str
    schema: str
    arrival: str = "fetched_at"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all Parquet data at ``path`` as a batch."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the recorded feed from a directory containing one ``NAME.parquet`` per feed."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, landing_dir: str, **options: str | int
    ) -> DataFrame:
        """Stream files from ``landing_dir``, oldest first, with Spark file source ``options``."""
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(landing_dir)
        )


def write_to_landing(df: DataFrame, landing_dir: str) -> None:
    """Append rows to a landing directory unchanged."""
    df.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        landing_dir
    )


CATALOG_RESPONSES = Feed("catalog_responses", schemas.CATALOG_RESPONSES)
KLINE_RESPONSES = Feed("kline_responses", schemas.KLINE_RESPONSES)
KLINE_ANSWERS = Feed("kline_answers", f"{schemas.KLINE_RESPONSES}, url string")
FUTURES_RESPONSES = Feed("futures_responses", schemas.FUTURES_RESPONSES)
CANDLES = Feed("candles", schemas.CANDLES)
FUTURES_SNAPSHOTS = Feed(
    "futures_snapshots", schemas.FUTURES_SNAPSHOTS, "snapshot_time"
)
TRADES = Feed("trades", schemas.TRADES, "received_at")
QUEUED_MESSAGES = Feed("queued_messages", schemas.QUEUED_MESSAGES, "queued_at")
CHAT_RESPONSES = Feed("chat_responses", schemas.CHAT_RESPONSES, "response_id")
