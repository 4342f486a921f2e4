"""Build candle ("kline") requests and parse their response payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from marketscreen.functions.clock import floor_to
from marketscreen.functions.columns import all_of, evaluate_once, with_pushdown_barrier
from marketscreen.functions.intervals import validate_code, fixed_length
from marketscreen.functions.numbers import parse_integer, parse_number
from marketscreen.functions.payloads import is_json, parse_payload
from marketscreen.operators.candles import get_latest_open_times
from marketscreen.operators.timeline import explode_range
from marketscreen.schemas import BAR_COLUMNS

# Closed candles to fetch per symbol. Requests add one because the last candle is still open.
BACKFILL_DEPTH = 498
POLL_DEPTH = 1

# Kline fields in payload order. "volume" is in the quote asset, not the base asset.
KLINE_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "base_volume",
    "close_time",
    "volume",
    "trade_count",
    "buy_base_volume",
    "buy_volume",
)
_INTEGER_FIELDS = ("open_time", "close_time", "trade_count")
_STORED_FIELDS = tuple(name for name in KLINE_FIELDS if name in BAR_COLUMNS)

ARRIVAL_ORDER = ("fetched_at", "response_id", "pos")


def matches_request_depth(depth: int) -> Column:
    """Return whether a response belongs to a request for ``depth`` closed candles."""
    return col("request_limit") == depth + 1


def build_kline_url(base_url: str, interval: str) -> Column:
    """Build the request URL from the ``symbol`` and ``request_limit`` columns."""
    return format_string(
        "%s/klines?symbol=%s&interval=%s&limit=%d",
        lit(base_url.rstrip("/")),
        "symbol",
        lit(validate_code(interval)),
        "request_limit",
    )


def build_kline_requests(
    symbols: DataFrame, base_url: str, interval: str, *depths: int
) -> DataFrame:
    """Build one request per symbol and depth, with its ``request_limit`` and ``url``."""
    limits = explode(lit([depth + 1 for depth in depths])).alias("request_limit")
    return symbols.select("symbol", limits).withColumn(
        "url", build_kline_url(base_url, interval)
    )


def build_catch_up_requests(
    universe: DataFrame,
    candles: DataFrame,
    depth: int = BACKFILL_DEPTH,
    interval: str = "3m",
) -> DataFrame:
    """Build the requests that extend each symbol's history up to ``started_at``.

    Each covers at most ``depth`` closed candles. A symbol with no history gets a single backfill.
    """
    interval_ms = fixed_length(interval)
    last_closed = floor_to("started_at", interval_ms) - interval_ms
    first_missing = coalesce(
        floor_to("open_time", interval_ms) + interval_ms,
        last_closed - (depth - 1) * interval_ms,
    )
    watermarks = universe.join(get_latest_open_times(candles), "symbol", "left")
    pages = explode_range(
        watermarks, first_missing, last_closed, depth * interval_ms, "start_time"
    )
    remaining = (last_closed - col("start_time")) / interval_ms + 1
    limit = least(remaining, lit(depth)).cast("int") + 1
    return pages.select("symbol", "start_time", limit.alias("request_limit"))


def _parse_kline_arrays(payload_col: str) -> Column:
    """Parse a payload into string arrays, or null if it is not a JSON array of arrays."""
    return evaluate_once(
        parse_payload(payload_col, "array<array<string>>"),
        lambda klines: when(forall(klines, lambda kline: kline.isNotNull()), klines),
    )


def _parse_field(kline: Column, name: str) -> Column:
    parse = parse_integer if name in _INTEGER_FIELDS else parse_number
    return parse(get(kline, KLINE_FIELDS.index(name)))


def decode_klines(responses: DataFrame) -> DataFrame:
    """Explode payloads into one row per kline, adding ``pos``, ``is_closed`` and all kline fields.

    Missing, non-numeric and non-finite fields become null. The last kline in a payload is always
    treated as open, regardless of its timestamps.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    exploded = (
        responses.select(
            *passthrough_cols,
            with_pushdown_barrier(_parse_kline_arrays("payload")).alias("elements"),
        )
        .withColumn("length", array_size("elements"))
        .select(
            *passthrough_cols, "length", posexplode("elements").alias("pos", "slots")
        )
    )
    return exploded.select(
        *passthrough_cols,
        "pos",
        (col("pos") < col("length") - 1).alias("is_closed"),
        *(_parse_field(col("slots"), name).alias(name) for name in KLINE_FIELDS),
    )


def drop_open_candle(decoded: DataFrame) -> DataFrame:
    return decoded.filter("is_closed").drop("is_closed")


def project_candles(decoded: DataFrame) -> DataFrame:
    """Keep the kline fields stored in the candle table, and set ``usable`` if none is null."""
    is_valid = all_of(col(name).isNotNull() for name in _STORED_FIELDS)
    return decoded.drop(*set(KLINE_FIELDS).difference(_STORED_FIELDS)).withColumn(
        "usable", is_valid
    )


def extract_closed_candles(responses: DataFrame) -> DataFrame:
    """Return the closed candles from all responses, each with a ``usable`` flag."""
    return project_candles(drop_open_candle(decode_klines(responses)))


def audit_responses(responses: DataFrame) -> DataFrame:
    """Add each response's outcome and its counts of usable and dropped closed candles."""

    def is_valid_candle(kline: Column) -> Column:
        return all_of(_parse_field(kline, name).isNotNull() for name in _STORED_FIELDS)

    closed_count = greatest(array_size("elements") - 1, lit(0))
    valid_candles = F.filter(F.slice("elements", 1, closed_count), is_valid_candle)
    outcome = (
        when(col("payload").isNull() | (col("payload") == ""), "no_body")
        .when(
            col("elements").isNull(),
            when(is_json("payload"), "wrong_shape").otherwise("not_json"),
        )
        .when(closed_count == 0, "too_short")
        .when(col("dropped_count") > 0, "bad_candles")
        .otherwise("ok")
    )
    return (
        responses.withColumn("elements", _parse_kline_arrays("payload"))
        .withColumn(
            "usable_count", coalesce(array_size(valid_candles), lit(0)).cast("bigint")
        )
        .withColumn("dropped_count", closed_count - col("usable_count"))
        .withColumn("outcome", outcome)
        .drop("elements")
    )
