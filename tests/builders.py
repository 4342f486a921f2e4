"""Builders for small test inputs."""

import json

import pyarrow as pa

from marketscreen.sources import feeds

START_MS = 1_704_067_200_000  # 2024-01-01 00:00 UTC
SLOT_MS = 180_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Timestamps are given in epoch microseconds."""
    fields = [field.split() for field in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in fields)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def slot_open_time(slot):
    return START_MS + slot * SLOT_MS


def tick_time_after(slot):
    return slot_open_time(slot + 1) + 5000


def candle(symbol, slot, volume, **overrides):
    price = 100.0 + slot
    return {
        "symbol": symbol,
        "open_time": slot_open_time(slot),
        "open": price,
        "high": price,
        "low": price,
        "close": price,
        "volume": volume,
        "close_time": slot_open_time(slot + 1) - 1,
        "fetched_at": tick_time_after(slot),
    } | overrides


def series(**volumes):
    """Build candles from each symbol's volumes, starting at slot 0. None leaves a gap."""
    return [
        candle(symbol, slot, volume)
        for symbol, values in volumes.items()
        for slot, volume in enumerate(values)
        if volume is not None
    ]


def candles(spark, rows, first_id=1):
    rows_with_ids = [
        {"candle_id": candle_id} | row for candle_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, rows_with_ids, feeds.CANDLES.schema)


def make_kline(open_time, volume, close="11.0"):
    """Build a kline in API format, with a dummy base volume that must not be read as ``volume``."""
    prices = ["10.0", "12.0", "9.0", close]
    return [
        open_time,
        *prices,
        "77",
        open_time + SLOT_MS - 1,
        str(volume),
        7,
        "1",
        "2",
        "0",
    ]


def make_kline_response(response_id, symbol, volumes, *, limit=2, **overrides):
    """Build a response with the closed candles ``{slot: volume}`` followed by one open candle."""
    latest_slot = max(volumes)
    klines = [
        make_kline(slot_open_time(slot), volume) for slot, volume in volumes.items()
    ]
    return {
        "response_id": response_id,
        "started_at": START_MS,
        "symbol": symbol,
        "request_limit": limit,
        "fetched_at": tick_time_after(latest_slot),
        "http_status": 200,
        "payload": json.dumps(
            [*klines, make_kline(slot_open_time(latest_slot + 1), 1)]
        ),
    } | overrides


def make_kline_responses_df(spark, rows):
    return make_df(spark, rows, feeds.KLINE_RESPONSES.schema)


def make_catalog_responses_df(spark, *catalogs):
    """Build a DataFrame with one catalog response per ``(started_at, symbols)``."""
    rows = [
        (
            response_id,
            started_at,
            started_at,
            200,
            json.dumps({"symbols": [{"symbol": name} for name in symbols]}),
        )
        for response_id, (started_at, symbols) in enumerate(catalogs)
    ]
    return make_df(spark, rows, feeds.CATALOG_RESPONSES.schema)


def perpetual(name, **fields):
    return {"name": name, "perpetual": True} | fields


def make_futures_responses_df(spark, *responses):
    """Build a DataFrame with one futures response per ``(response_id, snapshot_time, entries)``."""
    rows = [
        (
            response_id,
            snapshot_time,
            snapshot_time + response_id,
            200,
            json.dumps({"result": entries}),
        )
        for response_id, snapshot_time, entries in responses
    ]
    return make_df(spark, rows, feeds.FUTURES_RESPONSES.schema)
