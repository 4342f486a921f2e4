"""Queries that build candles and run data quality checks on candle history and polling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from marketscreen.functions.intervals import ALL_CODES, coarser_codes
from marketscreen.functions.scalars import rand63, register_sql_functions
from marketscreen.jobs import upkeep
from marketscreen.operators import bars, candles, quality
from marketscreen.operators.candles import deduplicate_candles, filter_valid_candles
from marketscreen.operators.klines import BACKFILL_DEPTH
from marketscreen.operators.trades import distinct_trades
from marketscreen.plans.defaults import SEED
from marketscreen.schemas import BAR_COLUMNS
from marketscreen.sources.feeds import CANDLES, KLINE_RESPONSES, TRADES
from marketscreen.sources.store import Store


def build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into candles for all 15 intervals."""
    return bars.build_candles(TRADES.load(spark, data_dir), ALL_CODES)


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored three-minute candles into every compatible coarser interval."""
    return bars.rollup_candles(
        deduplicate_candles(CANDLES.load(spark, data_dir)), coarser_codes("3m")
    )


def last_n_candles(
    spark: SparkSession, data_dir: str, n: int = BACKFILL_DEPTH
) -> DataFrame:
    """Return the latest ``n`` candles for each symbol."""
    latest_candles = candles.last_n_candles(
        deduplicate_candles(CANDLES.load(spark, data_dir)), n
    )
    return latest_candles.select(*BAR_COLUMNS, "recency")


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split candles into clean and quarantine tables and return each rejection reason."""
    store = Store.scratch(spark)
    history = CANDLES.load(spark, data_dir)
    upkeep.validate_candles(history, store.clean_candles, store.rejected_candles)
    return store.rejected_candles.read().select("candle_id", "symbol", "reason")


def audit_kline_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each kline response and quarantine those that ingestion fully or partly drops."""
    store = Store.scratch(spark)
    responses = KLINE_RESPONSES.load(spark, data_dir)
    upkeep.audit_kline_responses(
        responses, store.response_audit, store.rejected_responses
    )
    return store.response_audit.read()


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's candle history."""
    return quality.find_candle_gaps(filter_valid_candles(CANDLES.load(spark, data_dir)))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize polling duration, failures and missed symbols per tick."""
    return quality.poll_coverage(KLINE_RESPONSES.load(spark, data_dir))


def reconcile_trades_with_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trades against the venue's candles, per symbol and day."""
    trades = distinct_trades(TRADES.load(spark, data_dir))
    return quality.reconcile(trades, deduplicate_candles(CANDLES.load(spark, data_dir)))


def integer_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SQL ``int_pow`` to traded quantities, covering fractional and 64-bit overflow cases."""
    register_sql_functions(spark)
    bases = (
        TRADES.load(spark, data_dir)
        .select(col("quantity").alias("base"))
        .dropna()
        .distinct()
    )
    exponents = lit([-1, 0, 2, 3, 39]).cast("array<bigint>")
    operands = bases.withColumn("exponent", explode(exponents))
    return operands.withColumn("result", expr("int_pow(base, exponent)"))


def random_row_numbers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each stored candle a deterministic pseudorandom number for shuffling or sampling."""
    random_value = rand63("candle_id", seed=seed).alias("random_value")
    return CANDLES.load(spark, data_dir).select("candle_id", random_value)
