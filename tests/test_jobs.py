"""Test how batch jobs update their tables, with a focus on idempotency."""

import pytest

from marketscreen.functions.clock import DAY, HOUR
from marketscreen.jobs import alerts, ingest, snapshots, upkeep
from marketscreen.operators.futures import FEED_ORDER, perpetuals
from marketscreen.sources import feeds
from marketscreen.sources.outbox import queue_messages
from marketscreen.sources.tables import Table
from tests.builders import (
    START_MS,
    candle,
    candles,
    make_catalog_responses_df,
    make_df,
    make_futures_responses_df,
    slot_open_time,
    perpetual,
    make_kline_response,
    make_kline_responses_df,
    series,
    tick_time_after,
)
from tests.comparing import collect_sorted_rows


def test_each_startup_replaces_symbol_list(spark, store):
    mixed_symbols = ["星USDT", "AUSDT", "AUSDT", "AUSDT ", "USDTA", "ausdt"]
    catalogs = [(1, ["OLDUSDT"]), (2, mixed_symbols), (3, [])]
    symbol_lists = []
    for count in (1, 2, 3):
        ingest.refresh_symbol_list(
            make_catalog_responses_df(spark, *catalogs[:count]), store.symbol_list
        )
        symbol_lists.append(collect_sorted_rows(store.symbol_list.read()))
    assert symbol_lists == [[("OLDUSDT",)], [("AUSDT",), ("星USDT",)], []]


def test_bootstrap_overwrites_existing_data_and_counts_dropped_rows(spark, store):
    store.candle_log.append(
        ingest.to_candle_table_schema(candles(spark, series(OLDUSDT=[1])))
    )
    backfill = [
        make_kline_response(1, "AUSDT", {0: 10, 1: 11, 2: "NaN", 3: 13}, limit=3),
        make_kline_response(2, "AUSDT", {3: 99}, limit=3),
        make_kline_response(3, "UNLISTEDUSDT", {3: 1}, limit=3),
        make_kline_response(4, "AUSDT", {4: 14}),
    ]
    input_dfs = make_catalog_responses_df(
        spark, (START_MS, ["AUSDT"])
    ), make_kline_responses_df(spark, backfill)
    for _ in range(2):
        counts = ingest.bootstrap_tables(
            *input_dfs, store.symbol_list, store.candle_log, depth=2
        )
        assert counts == ingest.IngestCounts(usable=4, dropped=1)
        assert collect_sorted_rows(store.candle_log.read(), "volume") == [(11,), (13,)]


def test_append_keeps_duplicate_candles_but_skips_ingested_responses(spark, store):
    responses = [
        make_kline_response(1, "A", {0: 5}),
        make_kline_response(2, "A", {0: 5}),
    ]
    for count in (1, 2, 2):
        ingest.append_candles(
            make_kline_responses_df(spark, responses[:count]), store.candle_log
        )
    assert collect_sorted_rows(store.candle_log.read(), "response_id", "volume") == [
        (1, 5),
        (2, 5),
    ]


def test_merge_inserts_missing_candles_without_updating_existing_rows(spark, store):
    store.candles.replace(
        ingest.to_candle_table_schema(candles(spark, series(A=[1, None, 3])))
    )
    for _ in range(2):
        ingest.merge_new_candles(
            make_kline_responses_df(spark, [make_kline_response(1, "A", {0: 9, 1: 2})]),
            store.candles,
        )
    assert collect_sorted_rows(store.candles.read(), "volume") == [(1,), (2,), (3,)]


def test_upsert_retry_after_partial_failure_logs_each_change_once(
    spark, store, monkeypatch
):
    store.candles.replace(
        ingest.to_candle_table_schema(candles(spark, series(A=[1, 2, 3])))
    )
    stale_response = make_kline_response(2, "A", {2: 30}, fetched_at=tick_time_after(2))
    incoming_df = make_kline_responses_df(
        spark, [make_kline_response(1, "A", {1: 20, 3: 40}), stale_response]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *_: 1 / 0)
        ingest.upsert_revised_candles(incoming_df, store.candles, store.candle_changes)
    for _ in range(2):
        ingest.upsert_revised_candles(incoming_df, store.candles, store.candle_changes)

    assert collect_sorted_rows(store.candles.read(), "volume") == [
        (1,),
        (3,),
        (20,),
        (40,),
    ]
    changes = collect_sorted_rows(
        store.candle_changes.read(), "open_time", "action", "old_volume"
    )
    assert changes == [
        (slot_open_time(1), "update", 2),
        (slot_open_time(3), "insert", None),
    ]


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, store):
    rows = [candle("A", 0, 1), candle("A", 480, 2), candle("A", 1, None)]
    for first_id in (10, 20):
        store.candle_log.append(
            ingest.to_candle_table_schema(candles(spark, rows, first_id))
        )
    first_run, second_run = (
        collect_sorted_rows(upkeep.compact_candles(store.candle_log)) for _ in range(2)
    )
    assert first_run == second_run
    assert collect_sorted_rows(store.candle_log.read(), "candle_id") == [(10,), (11,)]
    assert len(store.candle_log.read().inputFiles()) == 2


def test_validation_routes_each_candle_unchanged_to_clean_or_quarantine_table(
    spark, store
):
    rows = [
        candle("A", 0, -1),
        candle("A", 0, 0),
        candle("A", 0, 5),
        candle("A", 1, 5, low=999.0),
    ]
    candles_df = candles(spark, rows)
    rejection_counts = upkeep.validate_candles(
        candles_df, store.clean_candles, store.rejected_candles
    )
    assert rejection_counts == {"negative_volume": 1, "repeat": 1, "bad_price": 1}
    clean_rows, rejected_rows = (
        collect_sorted_rows(table.read(), *candles_df.columns)
        for table in (store.clean_candles, store.rejected_candles)
    )
    assert [row[0] for row in clean_rows] == [2]
    assert sorted(clean_rows + rejected_rows) == collect_sorted_rows(candles_df)


def test_audit_quarantines_invalid_payloads(spark, store):
    # The second response has a synthetic truncated payload.
    responses = [
        make_kline_response(1, "A", {0: 1}),
        make_kline_response(2, "A", {0: 1}, payload="[[17"),
    ]
    upkeep.audit_kline_responses(
        make_kline_responses_df(spark, responses),
        store.response_audit,
        store.rejected_responses,
    )
    quarantined = collect_sorted_rows(
        store.rejected_responses.read(), "response_id", "payload", "outcome"
    )
    assert quarantined == [(2, "[[17", "not_json")]


def test_empty_contract_list_clears_snapshot_and_still_posts_digest(spark, store, chat):
    older = (1, START_MS, [perpetual("A")])
    newer = (2, START_MS + HOUR, [])
    alerts.post_digest(make_futures_responses_df(spark, older), store.snapshot, chat)
    assert collect_sorted_rows(store.snapshot.read(), "id", "symbol") == [(1, "A")]
    for _ in range(2):
        alerts.post_digest(
            make_futures_responses_df(spark, older, newer), store.snapshot, chat
        )
    assert store.snapshot.read().isEmpty()
    assert collect_sorted_rows(chat.messages(), "as_of") == [
        (START_MS,),
        (START_MS + HOUR,),
    ]


def test_delisted_contracts_retain_last_quote(spark, store):
    older = (1, START_MS, [perpetual("A", last=1), perpetual("GONE", last=2)])
    newer = (2, START_MS + HOUR, [perpetual("A", last=3)])
    for response in (older, newer, older):
        snapshots.upsert_quotes(
            perpetuals(make_futures_responses_df(spark, response)),
            store.quotes,
            FEED_ORDER,
        )
    quotes = collect_sorted_rows(store.quotes.read(), "symbol", "last", "is_current")
    assert quotes == [("A", 3, True), ("GONE", 2, False)]


def test_report_retry_replaces_existing_message(spark, store, chat):
    responses = [
        make_kline_response(1, "A", {0: 1}),
        make_kline_response(2, "A", {1: 1}),
    ]
    alerts.alert_on_newest_run(
        make_kline_responses_df(spark, responses), store.candle_log, chat
    )
    alerts.post_leaderboard(store.candle_log.read().limit(0), chat, START_MS + HOUR)
    assert [
        text.count("\n") for (text,) in collect_sorted_rows(chat.messages(), "text")
    ] == [2, 2]

    responses.append(make_kline_response(3, "A", {1: 9}))
    alerts.alert_on_newest_run(
        make_kline_responses_df(spark, responses), store.candle_log, chat
    )
    alerts.post_leaderboard(store.candle_log.read(), chat, START_MS + HOUR)
    assert [
        text.count("\n") for (text,) in collect_sorted_rows(chat.messages(), "text")
    ] == [3, 3]


def test_correction_supersedes_original_regardless_of_write_order(spark, store):
    # Synthetic chat messages.
    original = (1, 7, "notice", DAY, False, "original", 10)
    correction = (2, 7, "notice", DAY, True, "fixed", 11)
    unaddressed = (3, None, "notice", DAY, None, "lost", 12)
    for batch in ([correction, unaddressed], [original, unaddressed, unaddressed]):
        messages_df = make_df(spark, batch, feeds.QUEUED_MESSAGES.schema)
        queue_messages(messages_df, store.outbox, store.unaddressed)
    assert collect_sorted_rows(store.outbox.read(), "message_id", "text") == [
        (2, "``` fixed ```")
    ]
    assert collect_sorted_rows(store.unaddressed.read(), "body") == [("lost",)]


def test_each_fetched_candle_gets_unique_id(spark, store):
    volumes = dict.fromkeys(range(498), 1)
    simultaneous_responses = [
        make_kline_response(i, "AB"[i % 2], volumes) for i in range(12)
    ]
    ingest.append_candles(
        make_kline_responses_df(spark, simultaneous_responses), store.candle_log
    )
    log_df = store.candle_log.read()
    assert log_df.select("candle_id").distinct().count() == 12 * 498
    assert upkeep.validate_candles(
        log_df, store.clean_candles, store.rejected_candles
    ) == {"repeat": 10 * 498}
    upkeep.compact_candles(store.candle_log)
    assert set(collect_sorted_rows(store.candle_log.read(), "response_id")) == {
        (0,),
        (1,),
    }


def test_archiving_recovers_from_failure_between_writes(spark, store, monkeypatch):
    live_table = store.candle_log
    archive_table = store.candle_archive
    rows = [
        *series(A=[1, 2, 3], HALTED=[1, 2]),
        candle("A", 600, 4),
        candle("A", 1, None),
    ]
    live_table.append(ingest.to_candle_table_schema(candles(spark, rows)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        upkeep.archive_candles(live_table, archive_table, tick_time_after(600))
    for _ in range(2):
        upkeep.archive_candles(live_table, archive_table, tick_time_after(600))
        assert collect_sorted_rows(live_table.read(), "candle_id") == [(2,), (5,), (6,)]
        assert collect_sorted_rows(archive_table.read(), "candle_id") == [
            (1,),
            (3,),
            (4,),
            (7,),
        ]
