"""Fuzz the decoders with randomly corrupted synthetic payloads and compare with Python's JSON parser."""

import json
import math
import random

from marketscreen.operators import catalog, futures, klines
from marketscreen.sources import feeds
from tests.builders import (
    START_MS,
    make_df,
    make_kline,
    make_kline_response,
    make_kline_responses_df,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

NOT_JSON = object()


def generate_corrupted_payloads(value, count=1500):
    rng, text = random.Random(11), json.dumps(value)
    for _ in range(count):
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 1, 1, 2, 9, rng.randrange(len(text))])
        yield text[:start] + rng.choice(["", "", "null", *'[]{},:"-. \\e0\n']) + text[
            end:
        ]


def try_parse_json(payload):
    try:
        return json.loads(payload)
    except ValueError:
        return NOT_JSON


def extract_entries(payload, field):
    value = try_parse_json(payload)
    entries = value.get(field) if isinstance(value, dict) else None
    return (
        [e if isinstance(e, dict) else {} for e in entries]
        if isinstance(entries, list)
        else []
    )


def typed_or_default(value, default):
    if type(default) is float:
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else default
        )
    return value if type(value) is type(default) else default


def is_valid_candle(kline):
    try:
        numbers = [float(kline[i]) for i in (0, 6, 1, 2, 3, 4, 7)]
    except (IndexError, TypeError, ValueError):
        return False
    timestamps_valid = all(
        time.is_integer() and abs(time) < 2**63 for time in numbers[:2]
    )
    return timestamps_valid and all(map(math.isfinite, numbers))


def audit_payload(payload):
    value = try_parse_json(payload)
    if value is NOT_JSON:
        return "not_json" if payload else "no_body", 0, 0
    if not (
        isinstance(value, list) and all(isinstance(kline, list) for kline in value)
    ):
        return "wrong_shape", 0, 0
    if len(value) < 2:
        return "too_short", 0, 0
    valid_flags = [is_valid_candle(kline) for kline in value[:-1]]
    return (
        "ok" if all(valid_flags) else "bad_candles",
        sum(valid_flags),
        valid_flags.count(False),
    )


def test_extracts_quote_volume_and_excludes_open_candle(spark):
    closed = klines.extract_closed_candles(
        make_kline_responses_df(
            spark, [make_kline_response(1, "A", {0: 1050, 1: 2400})]
        )
    )
    assert collect_sorted_rows(closed, "pos", "volume", "usable") == [
        (0, 1050, True),
        (1, 2400, True),
    ]


def test_corrupted_candle_payloads_match_reference(spark):
    payloads = list(
        generate_corrupted_payloads(
            [make_kline(START_MS, 5), make_kline(START_MS, 6), [1]]
        )
    )
    rows = [
        make_kline_response(response_id, "A", {0: 1}, payload=text)
        for response_id, text in enumerate(payloads)
    ]
    audited = klines.audit_responses(make_kline_responses_df(spark, rows))
    actual = collect_sorted_rows(
        audited, "payload", "outcome", "usable_count", "dropped_count"
    )
    assert_same_rows(
        actual, [(payload, *audit_payload(payload)) for payload in payloads]
    )


def test_corrupted_futures_payloads_match_reference(spark):
    entry = {
        "name": "A",
        "perpetual": True,
        "last": 1.5,
        "extra": {"last": [2]},
        "mark": 20,
    }
    payloads = list(
        generate_corrupted_payloads(
            {"success": True, "result": [entry, entry], "more": [0]}
        )
    )
    rows = [
        (response_id, START_MS, START_MS, 200, text)
        for response_id, text in enumerate(payloads)
    ]
    decoded = futures.decode_futures(
        make_df(spark, rows, feeds.FUTURES_RESPONSES.schema)
    )
    defaults = {"name": "", "perpetual": False, "last": 0.0, "mark": 0.0}
    expected = [
        (
            response_id,
            pos,
            *(
                typed_or_default(entry.get(field), default)
                for field, default in defaults.items()
            ),
        )
        for response_id, payload in enumerate(payloads)
        for pos, entry in enumerate(extract_entries(payload, "result"))
    ]
    actual = collect_sorted_rows(
        decoded, "response_id", "pos", "name", "perpetual", "last", "mark_price"
    )
    assert_same_rows(actual, expected)


def test_corrupted_catalog_payloads_match_reference(spark):
    payloads = list(
        generate_corrupted_payloads(
            {"symbols": [{"symbol": "AUSDT", "status": "ON"}, {"a": [1]}]}
        )
    )
    rows = [
        (response_id, START_MS, START_MS, 200, text)
        for response_id, text in enumerate(payloads)
    ]
    decoded = catalog.decode_instruments(
        make_df(spark, rows, feeds.CATALOG_RESPONSES.schema)
    )
    expected = [
        (
            response_id,
            pos,
            typed_or_default(entry.get("symbol"), ""),
            typed_or_default(entry.get("status"), ""),
        )
        for response_id, payload in enumerate(payloads)
        for pos, entry in enumerate(extract_entries(payload, "symbols"))
    ]
    assert_same_rows(collect_sorted_rows(decoded.drop("started_at")), expected)


def test_non_object_entries_decode_to_defaults(spark):
    fields = {"symbol": "GHOSTUSDT", "name": "GHOST-PERP", "perpetual": True}
    fields_json = json.dumps(fields)
    entries = [
        fields_json,
        f" \n{fields_json}",
        7,
        [fields],
        None,
        {"symbol": ',"{', "name": "{,"},
    ]
    entries_json = json.dumps(entries).replace("\\n{", "\\n\\u007B")
    payload = f'{{"symbols": {entries_json}, "result": {entries_json}}}'
    rows = [{"response_id": 1, "payload": payload}]

    instruments = catalog.decode_instruments(
        make_df(spark, rows, feeds.CATALOG_RESPONSES.schema)
    )
    assert collect_sorted_rows(instruments, "pos", "symbol") == list(
        enumerate([""] * 5 + [',"{'])
    )
    contracts = futures.decode_futures(
        make_df(spark, rows, feeds.FUTURES_RESPONSES.schema)
    )
    assert collect_sorted_rows(contracts, "pos", "name") == list(
        enumerate([""] * 5 + ["{,"])
    )
    assert contracts.filter("perpetual").isEmpty()
