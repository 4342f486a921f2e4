"""Test that extreme numeric values in synthetic payloads do not crash or hang a job."""

import json
from itertools import product

import pytest

from marketscreen.plans.registry import named_queries
from tests import awkward
from tests.builders import START_MS, make_kline, slot_open_time, make_kline_response

EXTREME_VALUES = [
    "1e-2000000000",
    "1e-10000000",
    "0e-2000000000",
    str(-(2**63)),
    str(2**63 - 1),
]


def generate_extreme_responses():
    cases = product(EXTREME_VALUES, ['"{}"', "{}"], [[0], [6], [8], [0, 6]], [2, 499])
    for response_id, (literal, template, indices, limit) in enumerate(cases, 1):
        kline = [
            "?" if index in indices else value
            for index, value in enumerate(make_kline(START_MS, 1))
        ]
        payload = json.dumps([kline, make_kline(slot_open_time(1), 1)]).replace(
            '"?"', template.format(literal)
        )
        yield make_kline_response(
            response_id, f"S{response_id % 7}USDT", {0: 1}, limit=limit, payload=payload
        )


@pytest.fixture(scope="module")
def results(spark, started, tmp_path_factory):
    catalog_payload = json.dumps(
        {"symbols": [{"symbol": f"S{index}USDT"} for index in range(7)]}
    )
    feeds = {
        "kline_responses": list(generate_extreme_responses()),
        "catalog_responses": [(1, START_MS, START_MS, 200, catalog_payload)],
    }
    data_dir = awkward.write(tmp_path_factory.mktemp("extreme"), feeds)
    return started(lambda name: named_queries()[name](spark, data_dir).collect())


@pytest.mark.parametrize(
    "name",
    [
        "notifier_service_runs",
        "stream_candles",
        "spike_alert_job",
        "upsert_revised_candles",
        "merge_new_candles",
        "append_polled_candles",
        "startup_backfill",
        "audit_kline_responses",
        "decode_klines",
    ],
)
def test_job_completes_and_returns_rows(name, results, request):
    rows = results[request.node.name].result()
    assert rows
    if name == "decode_klines":
        open_times = {row.open_time for row in rows if row.pos == 0}
        assert open_times == {None, 0, START_MS, -(2**63), 2**63 - 1}
