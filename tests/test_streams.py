"""Test the output of the streaming jobs between micro-batches."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from marketscreen.functions.clock import DAY, HOUR
from marketscreen.sources import feeds
from marketscreen.sources.ledger import UpsertTable
from marketscreen.streaming import candles as tables
from marketscreen.streaming import reports
from marketscreen.streaming.service import START_NOTICE, Notifier
from tests.builders import (
    SLOT_MS,
    START_MS,
    candle,
    candles,
    make_df,
    make_futures_responses_df,
    make_kline,
    slot_open_time,
    perpetual,
    make_kline_response,
    make_kline_responses_df,
    series,
    tick_time_after,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a batch to the landing directory and runs a job on it."""

    def write_and_process(batch_df, job, *args):
        landing_dir = str(tmp_path / "inbox")
        feeds.write_to_landing(batch_df, landing_dir)
        job(
            spark.readStream.schema(batch_df.schema).parquet(landing_dir), *args
        ).awaitTermination()

    return write_and_process


def test_silence_is_recorded_before_symbol_resumes(spark, store, deliver):
    deliver(
        candles(spark, series(LIVE=[1] * 6, QUIET=[1])), tables.stream_silences, store
    )
    assert collect_sorted_rows(store.silences.read(), "symbol", "resumed_at") == [
        ("QUIET", None)
    ]
    files_before = store.silences.read().inputFiles()
    deliver(candles(spark, [candle("LIVE", 6, 1)]), tables.stream_silences, store)
    assert store.silences.read().inputFiles() == files_before
    deliver(candles(spark, [candle("QUIET", 6, None)]), tables.stream_silences, store)
    assert collect_sorted_rows(store.silences.read(), "symbol", "resumed_at") == [
        ("QUIET", tick_time_after(6))
    ]


def test_every_tick_is_reported_and_late_spike_updates_its_report(
    spark, store, chat, deliver
):
    def count_alerts_per_tick():
        return [
            text.count("\n") - 2
            for _, text in collect_sorted_rows(chat.messages(), "as_of", "text")
        ]

    deliver(
        candles(spark, series(A=[1, None, None, 1])), reports.stream_spikes, store, chat
    )
    assert count_alerts_per_tick() == [0, 0, 0, 0]
    late_candle = candle("A", 1, 50, fetched_at=tick_time_after(3) + 60_000)
    deliver(
        candles(spark, [late_candle], first_id=9), reports.stream_spikes, store, chat
    )
    assert count_alerts_per_tick() == [0, 1, 0, 0]
    epoch_candle = candle("A", 4, 1, open_time=0)
    deliver(
        candles(spark, [epoch_candle], first_id=10), reports.stream_spikes, store, chat
    )
    assert count_alerts_per_tick() == [0, 0, 1, 0, 0, 0]


def test_month_old_candle_does_not_scan_intervening_partitions(
    spark, store, chat, deliver
):
    slots_per_day = DAY // SLOT_MS
    history = [
        candle("A", slot, 1)
        for slot in (100, 15 * slots_per_day, 30 * slots_per_day + 100)
    ]
    deliver(candles(spark, history), reports.stream_spikes, store, chat)
    [intervening_file] = Path(store.seen_by_spikes.path).glob(
        "*/open_date=2024-01-16/*.parquet"
    )
    intervening_file.write_text("deliberately corrupted")

    now = tick_time_after(30 * slots_per_day + 101)
    batch = [
        candle("A", slot, 9, fetched_at=now) for slot in (101, 30 * slots_per_day + 101)
    ]
    deliver(candles(spark, batch, first_id=9), reports.stream_spikes, store, chat)
    assert collect_sorted_rows(store.alerts.read(), "as_of") == [
        (tick_time_after(101),),
        (now,),
    ]


def test_leaderboard_is_posted_once_a_candle_arrives_after_the_hour(
    spark, store, chat, deliver
):
    deliver(candles(spark, series(A=[1] * 19)), reports.stream_leaderboard, store, chat)
    assert chat.messages().isEmpty()
    deliver(
        candles(spark, [candle("A", 19, 1)]), reports.stream_leaderboard, store, chat
    )
    assert collect_sorted_rows(store.boards.read(), "as_of", "sum_volume") == [
        (START_MS + HOUR - 1000, 19)
    ]
    assert collect_sorted_rows(chat.messages(), "report", "as_of") == [
        ("leaderboard", START_MS + HOUR - 1000)
    ]


def test_late_futures_response_updates_its_digest_but_not_the_snapshot(
    spark, store, chat, deliver
):
    on_time_responses = (1, START_MS, [perpetual("OLD")]), (
        2,
        START_MS + HOUR,
        [perpetual("NEW")],
    )
    deliver(
        make_futures_responses_df(spark, *on_time_responses),
        reports.stream_digest,
        store,
        chat,
    )
    late_df = make_futures_responses_df(spark, (3, START_MS, [perpetual("LATE")]))
    deliver(late_df, reports.stream_digest, store, chat)

    assert collect_sorted_rows(store.snapshot.read(), "symbol") == [("NEW",)]
    (_, corrected_text), (_, latest_text) = collect_sorted_rows(
        chat.messages(), "as_of", "text"
    )
    assert (
        "OLD" in corrected_text
        and "LATE" in corrected_text
        and "LATE" not in latest_text
    )


def test_late_trades_are_quarantined_and_duplicates_ignored(spark, store, deliver):
    deadline = tick_time_after(0) * 1000
    on_time_trade = (1, "A", START_MS * 1000, Decimal(2), 3, deadline)
    late_trade = (2, "A", START_MS * 1000, Decimal(5), 3, deadline + 1)
    for batch in ([on_time_trade], [on_time_trade, late_trade, late_trade]):
        deliver(
            make_df(spark, batch, feeds.TRADES.schema),
            tables.stream_trade_candles,
            store,
        )
    assert collect_sorted_rows(store.trade_candles.read(), "volume", "trade_count") == [
        (6, 1)
    ]
    assert collect_sorted_rows(store.late_trades.read(), "trade_id") == [(2,)]


def test_trade_candles_do_not_depend_on_file_order(spark, store, deliver):
    def make_trade(trade_id, time_ms):
        return (trade_id, "A", time_ms * 1000, Decimal(2), 1, (time_ms + 2) * 1000)

    for batch in (
        [make_trade(1, START_MS), make_trade(3, START_MS + HOUR)],
        [make_trade(2, START_MS), make_trade(1, START_MS)],
    ):
        deliver(
            make_df(spark, batch, feeds.TRADES.schema),
            tables.stream_trade_candles,
            store,
        )
    counts = collect_sorted_rows(store.trade_candles.read(), "open_time", "trade_count")
    assert counts == [(START_MS, 2), (START_MS + HOUR, 1)]
    assert store.late_trades.read().isEmpty()


def test_trade_batch_is_read_once(spark, store, tmp_path):
    landing_dir = str(tmp_path / "inbox")
    deadline = tick_time_after(0) * 1000
    for first_id in (1, 3):
        rows = [
            (first_id + n, "A", START_MS * 1000, Decimal(2), 1, deadline + n)
            for n in (0, 1)
        ]
        feeds.write_to_landing(make_df(spark, rows, feeds.TRADES.schema), landing_dir)
        query = tables.stream_trade_candles(
            feeds.TRADES.stream(spark, landing_dir), store
        )
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )
    assert collect_sorted_rows(store.timely_trades.read(), "trade_id") == [(1,), (3,)]
    assert collect_sorted_rows(store.late_trades.read(), "trade_id") == [(2,), (4,)]


def test_handles_malformed_trades_and_batches_without_new_trades(spark, store, deliver):
    # Synthetic malformed trades.
    time_us = START_MS * 1000
    null_symbol_trade = (1, None, time_us, Decimal(2), 1, time_us)
    duplicate_id_trades = [
        (2, "A", time_us, Decimal(price), 1, time_us) for price in (3, 4)
    ]
    null_arrival_trade = (3, "A", time_us, Decimal(9), 1, None)
    invalid_trades = [
        (4, "A", None, Decimal(9), 1, time_us),
        (5, "A", time_us, None, 1, time_us),
    ]
    for batch in (
        [
            null_symbol_trade,
            null_symbol_trade,
            *duplicate_id_trades,
            null_arrival_trade,
        ],
        invalid_trades,
        duplicate_id_trades,
    ):
        deliver(
            make_df(spark, batch, feeds.TRADES.schema),
            tables.stream_trade_candles,
            store,
        )
    written_df = store.trade_candles.table_of("main").read().orderBy("symbol")
    actual = written_df.select("symbol", "volume", "trade_count").collect()
    assert actual == [(None, 2, 1), ("A", 7, 2)]
    assert store.late_trades.read().isEmpty()


def test_rebuilds_only_affected_candles_with_one_shuffle(
    spark, store, deliver, monkeypatch, capsys
):
    original_put = UpsertTable.put

    def explain_and_put(table, df, label):
        df.explain()
        return original_put(table, df, label)

    monkeypatch.setattr(UpsertTable, "put", explain_and_put)
    for batch in ([(1, "A"), (2, "B")], [(3, "A"), (2, "B")]):
        rows = [
            (*trade, START_MS * 1000, Decimal(2), 1, START_MS * 1000) for trade in batch
        ]
        deliver(
            make_df(spark, rows, feeds.TRADES.schema),
            tables.stream_trade_candles,
            store,
        )
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Join" not in plan
    written_df = store.trade_candles.table_of("main").read()
    assert collect_sorted_rows(written_df, "symbol", "trade_count") == [
        ("A", 1),
        ("A", 2),
        ("B", 1),
    ]


def test_restart_truncates_candle_log_and_preserves_outbox(spark, store, chat, deliver):
    notifier = Notifier(store.candle_log, store, chat)
    first_run, second_run = (
        {"started_at": slot_open_time(slot) + 60_000} for slot in (2, 5)
    )
    backfill = make_kline_response(
        1,
        "A",
        {0: 1, 1: 1},
        limit=499,
        fetched_at=slot_open_time(2) + 61_000,
        **first_run,
    )
    batches = [
        [backfill, make_kline_response(2, "B", {2: 1}, **first_run)],
        [
            make_kline_response(
                3, "A", {2: 9}, fetched_at=tick_time_after(2) + 9000, **first_run
            )
        ],
        [make_kline_response(4, "A", {5: 99}, **second_run)],
    ]
    for rows in batches:
        deliver(
            make_kline_responses_df(spark, rows),
            notifier.follow,
            store.checkpoint("notifier"),
        )

    assert collect_sorted_rows(store.candle_log.read(), "volume") == [(99,)]
    assert collect_sorted_rows(store.journal.read(), "as_of", "report", "symbols") == [
        (first_run["started_at"], "start", []),
        (tick_time_after(2), "spikes", ["A"]),
        (second_run["started_at"], "start", []),
        (tick_time_after(5), "spikes", []),
    ]
    texts = [text for _, text in collect_sorted_rows(chat.messages(), "as_of", "text")]
    assert texts[::2] == [START_NOTICE] * 2
    assert [text[:4] + text[-4:] for text in texts[1::2]] == ["```  ```"] * 2


def test_out_of_range_payload_timestamp_does_not_crash_notifier(
    spark, store, chat, deliver
):
    # Synthetic candle whose close time is at the upper limit of the int64 range.
    out_of_range_payload = json.dumps([make_kline(2**63 - 180_000, 1)] * 2)
    rows = [
        make_kline_response(1, "A", {0: 1, 1: 5}),
        make_kline_response(2, "A", {1: 1}, payload=out_of_range_payload),
    ]
    notifier = Notifier(store.candle_log, store, chat)
    deliver(
        make_kline_responses_df(spark, rows),
        notifier.follow,
        store.checkpoint("notifier"),
    )
    assert collect_sorted_rows(store.journal.read(), "as_of", "symbols")[-1] == (
        tick_time_after(1),
        ["A"],
    )
