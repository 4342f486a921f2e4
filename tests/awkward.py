"""Edge-case feeds that conform to their schemas but contain dirty data.

All data is synthetic, including the corrupted payloads and the chat messages.
"""

import json
import math
import random
from decimal import Decimal

import pyarrow.parquet as pq

from marketscreen.functions.clock import DAY, HOUR, MINUTE
from marketscreen.plans.defaults import SPIKE_AS_OF
from tests.builders import SLOT_MS, make_arrow_table, make_kline
from tests.comparing import FEEDS

END = SPIKE_AS_OF - 5000 + 10 * SLOT_MS
ASSETS = ["HOT", "TWIN", "twin", "FLAT", "HALT", "GAP", "🚀", "Ｚ", "A" * 20, *"BCDE"]
SYMBOLS = [f"{asset}USDT" for asset in ASSETS]
STARTS = [END - 2 * HOUR + 5000, END - 70 * MINUTE + 17, END + 20 * MINUTE]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]


def write(data_dir, tables):
    """Write every feed as Parquet. Feeds missing from ``tables`` are written as empty tables."""
    for feed in FEEDS:
        table = make_arrow_table(tables.get(feed.name, []), feed.schema)
        pq.write_table(table, data_dir / f"{feed.name}.parquet")
    return str(data_dir)


def feeds(seed=1):
    rng = random.Random(seed)
    tables = {
        "catalog_responses": _assign_ids(rng, "response_id", _generate_catalogs(rng)),
        "kline_responses": _assign_ids(
            rng, "response_id", _generate_kline_responses(rng)
        ),
        "futures_responses": _assign_ids(
            rng, "response_id", _generate_futures_responses(rng)
        ),
        "candles": _assign_ids(rng, "candle_id", _generate_candles(rng)),
        "futures_snapshots": _assign_ids(
            rng, "row_id", _generate_futures_snapshots(rng)
        ),
        "trades": _with_duplicates(
            rng, _assign_ids(rng, "trade_id", _generate_trades(rng))
        ),
        "queued_messages": _with_duplicates(
            rng, _assign_ids(rng, "message_id", _messages(rng))
        ),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    chat_responses = _generate_chat_responses(rng, tables["queued_messages"])
    return shuffled | {
        "chat_responses": _assign_ids(rng, "response_id", chat_responses)
    }


def _assign_ids(rng, id_column, rows):
    rows = list(rows)
    ids = rng.sample(range(-(2**40), 2**60), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_malformed_payloads(text):
    yield from (None, "", " ", "null", "7", "{}", "[]", "<html></html>", '{"code": -1}')
    yield from (
        text[:-1],
        text[1:],
        text + " x",
        text + "]",
        text + text,
        f"{text},{text}",
    )
    yield text.replace('"', "'")


def _generate_candles(rng):
    market_returns = [rng.gauss(0, 0.01) for _ in range(1100)]
    for symbol_index, symbol in enumerate(SYMBOLS):
        symbol_rng = random.Random(symbol.upper())
        skip_faults = symbol.upper() == "TWINUSDT"
        for age in range(1100 if symbol in ("HOTUSDT", "GAPUSDT") else 220, 0, -1):
            volume = round(
                symbol_rng.lognormvariate(10, 0.5)
                * symbol_rng.choices([1, 9], [20, 1])[0],
                2,
            )
            if symbol == "FLATUSDT":
                volume = 0.1 if age != 40 else 0.11
            elif age in (11, 31):
                volume *= 8
            if (symbol == "HALTUSDT" and age < 31) or (
                symbol == "GAPUSDT" and 150 < age < 1000
            ):
                continue
            close = round(
                50
                * math.exp(
                    market_returns[-age] * (symbol_index % 3)
                    + symbol_rng.gauss(0, 0.006)
                ),
                2,
            )
            open_time = END - age * SLOT_MS
            row = {
                "symbol": symbol,
                "open_time": open_time,
                "close_time": open_time + SLOT_MS - 1,
            }
            row |= {
                "open": 50.0,
                "high": max(close, 51.0),
                "low": min(close, 49.0),
                "close": close,
            }
            row |= {"volume": volume, "fetched_at": open_time + SLOT_MS + 5000}
            yield from [row] if skip_faults else _inject_faults(rng, row)
    yield from ({**row, "volume": 100.0 + i % 7} for i in range(1500))


def _inject_faults(rng, row):
    random_value = rng.random()
    if random_value < 0.02:
        return []
    if random_value < 0.05:
        return [
            row,
            row | {"volume": row["volume"] * 4, "fetched_at": row["fetched_at"] - 9},
        ]
    if random_value < 0.08:
        return [row | {"fetched_at": row["fetched_at"] + rng.randrange(3 * HOUR)}]
    if random_value < 0.11:
        column = rng.choice(["open", "high", "low", "close", "volume"])
        return [row | {column: rng.choice(BAD_NUMBERS)}, row][: rng.choice([1, 2])]
    if random_value < 0.13:
        column = rng.choice(["open_time", "close_time"])
        shifted_times = [
            row[column] + offset for offset in (1, -999, SLOT_MS, -DAY, 2 * HOUR)
        ]
        return [row | {column: rng.choice([None, *shifted_times])}]
    return [row]


def _generate_trades(rng):
    for i in range(2500):
        time_ms = (
            END - rng.choice([4 * HOUR, 4 * HOUR, 3 * DAY, 9 * DAY]) * rng.random()
        )
        step_ms = rng.choice([1, 1, MINUTE, HOUR])
        time_us = int(time_ms // step_ms * step_ms) * 1000 + rng.choice(
            [0, 0, -1, 500, -999_999, -(10**6)]
        )
        deadline_us = (time_us // 1000 // SLOT_MS * SLOT_MS + SLOT_MS + 5000) * 1000
        invalid_fields = [
            {"ts": None},
            {"price": 0},
            {"price": None},
            {"quantity": 0},
            {"quantity": -1},
        ]
        yield {
            "symbol": rng.choice(SYMBOLS + SYMBOLS[:1] * 7),
            "ts": time_us,
            "price": Decimal(rng.randrange(48_000_000, 52_000_000)) / 10**6,
            "quantity": rng.choice([1, 2, 3, 10, 2_097_151, 2_097_152, 3_037_000_500]),
            "received_at": rng.choice(
                [time_us, time_us, time_us - 10**9, deadline_us, deadline_us + 1]
            ),
        } | (rng.choice(invalid_fields) if i % 25 == 24 else {})


def _generate_catalogs(rng):
    invalid_entries = [
        {},
        None,
        5,
        {"symbol": None},
        {"symbol": 7},
        {"symbol": ["AUSDT"], "status": 1},
    ]
    edge_case_symbols = [
        "USDT",
        "a\nUSDT",
        "b\rUSDT",
        " PADUSDT",
        "PADUSDT ",
        "xusdt",
        'Q"USDT',
        "NEWUSDT",
    ]
    for started_at in (END - 3 * DAY, END - 2 * DAY, *STARTS):
        entries = [
            {"symbol": name, "status": "ON"}
            for name in rng.sample(SYMBOLS + edge_case_symbols, 18)
        ]
        text = json.dumps(
            {"time": 1, "symbols": invalid_entries + entries + entries[:2]}
        )
        sentinel_payload = json.dumps({"symbols": [{"symbol": "NEVERUSDT"}]})
        valid_payloads = [] if started_at == END - 2 * DAY else [text, f"\n{text} "]
        for payload in (
            *valid_payloads,
            *_generate_malformed_payloads(sentinel_payload),
            f"[{sentinel_payload}]",
            '{"symbols": 5}',
        ):
            yield {
                "started_at": started_at,
                "fetched_at": started_at,
                "payload": payload,
            }


def _generate_kline_payload(rng, now, count):
    klines = []
    for age in range(count - 1, -1, -1):
        volume = round(rng.lognormvariate(13, 0.4) * rng.choices([1, 9], [9, 1])[0], 2)
        fields = make_kline(now // SLOT_MS * SLOT_MS - age * SLOT_MS, volume)
        if rng.random() < 0.06:
            invalid_values = [
                None,
                "x",
                "NaN",
                "-Infinity",
                "",
                "1d",
                "0x1p3",
                True,
                [1],
                {"a": 1},
                "1e999",
            ]
            fields[rng.randrange(12)] = rng.choice(invalid_values)
        elif rng.random() < 0.06:
            fields[0], fields[6], fields[7] = str(fields[0]), float(fields[6]), volume
        klines.append(fields[: rng.choices([12, 8, 7, 0], [40, 1, 1, 1])[0]])
    return json.dumps(klines, indent=rng.choice([None, 1]))


def _generate_kline_responses(rng):
    for started_at in STARTS:
        for symbol in SYMBOLS:
            request = {"started_at": started_at, "symbol": symbol, "http_status": 200}
            for retry in range(rng.choice([1, 2])):
                num_candles = 520 if symbol == "HOTUSDT" else 55
                payload = _generate_kline_payload(rng, started_at, num_candles)
                backfill = {
                    "request_limit": 499,
                    "fetched_at": started_at + 2000 * retry,
                }
                yield request | backfill | {"payload": payload}
            for tick in range(1, 15):
                boundary = started_at // SLOT_MS * SLOT_MS + tick * SLOT_MS
                fetched_at = boundary + rng.choice(
                    [0, 5000, 9000, 9000, 179_000, 179_999]
                )
                now = (
                    started_at
                    if symbol == "HALTUSDT"
                    else boundary + rng.choice([0, 0, 0, SLOT_MS])
                )
                payload = _generate_kline_payload(
                    rng, now, rng.choice([2, 2, 2, 2, 1, 3])
                )
                if rng.random() < 0.15:
                    mixed_type_payloads = [
                        payload[:-1] + f",{element}]" for element in ("null", "5", "{}")
                    ]
                    payload = rng.choice(
                        [*_generate_malformed_payloads(payload), *mixed_type_payloads]
                    )
                status = rng.choice([200, 200, 200, 429, None])
                poll = {
                    "request_limit": 2,
                    "fetched_at": fetched_at,
                    "http_status": status,
                }
                yield request | poll | {"payload": payload}


def _generate_futures_metrics(rng):
    return {
        "last": rng.choice([0.00005, 1.00005, 12.5, 123456789012.5]),
        "change_1h": rng.choice([0.0123455, -0.0123455, 0.0, -1e-9, 0.02]),
        "change_24h": rng.randrange(-3, 3) / 8,
        "volume": rng.choice([5000.0, 1_005_000.0, 2.5e9]),
        "open_interest": float(rng.randrange(5)),
    }


def _generate_futures_responses(rng):
    for hour in range(-3, 27, 4):
        snapshot_time = END // HOUR * HOUR + hour * HOUR - 1000
        for _ in range(3):
            entries = [None, 5, [], {}]
            for asset in rng.choices(ASSETS, k=8):
                fields = (
                    "last",
                    "change1h",
                    "change24h",
                    "volumeUsd24h",
                    "openInterestUsd",
                )
                entry = dict(zip(fields, _generate_futures_metrics(rng).values()))
                entry |= {
                    "name": f"{asset}-PERP",
                    "perpetual": rng.random() < 0.8,
                    "volume": 3,
                }
                entry |= {"mark": rng.randrange(99, 102), "index": 100, "Last": 9}
                entry[rng.choice(list(entry))] = rng.choice(
                    [None, "1", "true", 1, [2], {"a": 3}]
                )
                entries.insert(rng.randrange(len(entries)), entry)
            text = json.dumps({"success": False, "result": entries})
            for payload in (
                text,
                rng.choice([text, *_generate_malformed_payloads(text)]),
            ):
                fetched_at = snapshot_time + rng.choice([500, 500, DAY])
                yield {
                    "snapshot_time": snapshot_time,
                    "fetched_at": fetched_at,
                    "payload": payload,
                }


def _generate_futures_snapshots(rng):
    times = [
        END // HOUR * HOUR - hours * HOUR - 1000 for hours in (0, 1, 2, 5, 30, 31, 80)
    ]
    for snapshot_time in (*times, END - 1, END - 40 * SLOT_MS - 1):
        for asset in rng.choices(ASSETS, k=90 if snapshot_time == times[1] else 14):
            row = {
                "snapshot_time": snapshot_time,
                "pos": rng.randrange(9),
                **_generate_futures_metrics(rng),
            }
            row["symbol"] = rng.choices(
                [f"{asset}-PERP", f"{asset}-1227", ""], [15, 1, 1]
            )[0]
            if rng.random() < 0.3:
                row[rng.choice(list(_generate_futures_metrics(rng)))] = rng.choice(
                    BAD_NUMBERS
                )
            yield row


def _messages(rng):
    for _ in range(80):
        yield {
            "chat_id": rng.choice([1, -2, None]),
            "report": rng.choice(["notice", "Notice", "", "a/b=c"]),
            "as_of": rng.choice([END, END - 5 * DAY, -1]),
            "markdown": rng.choice([True, False, None]),
            "body": rng.choice([None, "", " ", "``` x", "two\r\nlines", "é 🚀 é"]),
            "queued_at": END + rng.randrange(3),
        }


def _generate_chat_responses(rng, messages):
    for message in messages:
        body = message["body"]
        yield {
            "chat_id": message["chat_id"] or 1,
            "text": rng.choice([body, f"``` {body or ''} ```"]),
            "delivery_run": rng.randint(1, 3),
            "http_status": rng.choice([200, 200, 399, 400, 429, 499, 500, None]),
        }
