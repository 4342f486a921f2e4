"""Test fetching and the CLI against a fake venue backed by local files."""

import io
import json
import time
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from marketscreen import cli
from marketscreen.plans.registry import named_queries
from marketscreen.sources import feeds
from marketscreen.sources.venue import http_source
from tests.builders import START_MS, make_df, slot_open_time, make_kline_response
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_retries_transient_errors_and_records_failures_as_responses(spark):
    attempts = []

    def fake_open_url(url, timeout):
        attempts.append(url)
        body = io.BytesIO(f"{url} {attempts.count(url)}".encode())
        if url == "down":
            raise URLError("no route")
        if url == "gone" or (url == "busy" and attempts.count(url) < 3):
            raise HTTPError(url, 404 if url == "gone" else 429, "refused", {}, body)
        return addinfourl(body, {}, url, 200)

    requests_df = make_df(spark, zip(["busy", "down", "gone", "星"]), "url string")
    responses_df = http_source(2, pause=0, open_url=fake_open_url)(requests_df)
    assert collect_sorted_rows(responses_df, "url", "http_status", "payload") == [
        ("busy", 200, "busy 3"),
        ("down", None, None),
        ("gone", 404, "gone 1"),
        ("星", 200, "%E6%98%9F 1"),
    ]


def test_cli_ingests_candles_end_to_end(run, store, tmp_path, capsys):
    (tmp_path / "catalog").write_text(json.dumps({"symbols": [{"symbol": "AUSDT"}]}))
    volumes_by_request = {
        "499": {0: 1, 1: 2},
        "2": {2: 3},
        f"3&startTime={slot_open_time(3)}": {3: 4, 4: 5},
    }
    for query_suffix, volumes in volumes_by_request.items():
        payload = make_kline_response(0, "AUSDT", volumes)["payload"]
        (tmp_path / f"klines?symbol=AUSDT&interval=3m&limit={query_suffix}").write_text(
            payload
        )
    path_args = ["--store", store.root, "--inbox", tmp_path / "inbox"]
    venue_args = ["--base-url", tmp_path.as_uri(), "--started-at", START_MS]

    run(
        "begin",
        *path_args,
        *venue_args,
        "--catalog-url",
        (tmp_path / "catalog").as_uri(),
    )
    run("poll", *path_args, *venue_args)
    run("maintain", "candles", *path_args)
    assert collect_sorted_rows(store.candles.read(), "symbol", "volume") == [
        ("AUSDT", n) for n in (1, 2, 3)
    ]

    run("catch-up", *path_args, *venue_args[:-1], slot_open_time(5))
    run("maintain", "candles", *path_args)
    assert collect_sorted_rows(store.candles.read(), "volume") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]

    run("tidy", "--store", store.root)
    unused_paths = capsys.readouterr().out
    assert (
        unused_paths.count("/write="),
        unused_paths.count("/_manifests/"),
        unused_paths.count("\n"),
    ) == (2, 2, 4)
    assert (store.candles.read().count(), len(store.candles.read().inputFiles())) == (
        5,
        1,
    )


def test_non_default_interval_works_from_request_to_alert(run, store, chat, tmp_path):
    interval_ms = 15 * 60_000
    now = time.time_ns() // 10**6 // interval_ms * interval_ms

    def write_kline_payload(limit, volumes):
        """Write a payload of closed candles up to now, followed by the current open candle."""
        open_times = range(now - len(volumes) * interval_ms, now + 1, interval_ms)
        klines = [
            [t, 1, 1, 1, 1, 0, t + interval_ms - 1, v]
            for t, v in zip(open_times, [*volumes, 0])
        ]
        (tmp_path / f"klines?symbol=AUSDT&interval=15m&limit={limit}").write_text(
            json.dumps(klines)
        )

    (tmp_path / "catalog").write_text(json.dumps({"symbols": [{"symbol": "AUSDT"}]}))
    write_kline_payload(499, [1e9, *[1e6] * 49, 5e6, 1e6])
    common_args = [
        "--store",
        store.root,
        "--inbox",
        tmp_path / "inbox",
        "--interval",
        "15m",
    ]
    venue_args = ["--base-url", tmp_path.as_uri(), "--started-at", now - interval_ms]
    run(
        "begin",
        *common_args,
        *venue_args,
        "--catalog-url",
        (tmp_path / "catalog").as_uri(),
    )

    # Backdate the response so the result does not depend on when the test runs.
    responses_df = feeds.KLINE_RESPONSES.read(
        store.candles.spark, str(tmp_path / "inbox")
    )
    feeds.write_to_landing(
        responses_df.withColumn("fetched_at", responses_df.started_at + 6000),
        str(tmp_path / "dated"),
    )
    run("notify", *common_args, "--inbox", tmp_path / "dated", "--chat", chat.chat_id)
    [(text,)] = collect_sorted_rows(chat.messages().filter("report = 'spikes'"), "text")
    assert text.split()[-6:] == [
        "15min_vol(M)",
        "avg50_vol(M)",
        "AUSDT",
        "5.0000",
        "1.0000",
        "```",
    ]


def test_query_command_validates_arguments_and_writes_output(
    run, spark, small_data, tmp_path
):
    run(
        "query",
        "last_n_candles",
        "--data",
        small_data,
        "--set",
        "n=2",
        "--out",
        tmp_path / "out",
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "recency")
    ) == {(1,), (2,)}
    with pytest.raises(SystemExit, match="does not take"):
        run("query", "last_n_candles", "--data", small_data, "--set", "m=2")


def test_list_command_prints_every_query_with_description(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
