"""Test the notifier with overlapping runs, long runs and out-of-order responses."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from marketscreen.functions.clock import DAY
from marketscreen.jobs.alerts import alert_on_newest_run
from marketscreen.sources import feeds
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.streaming.service import Notifier
from tests.builders import (
    SLOT_MS,
    START_MS,
    slot_open_time,
    make_kline_response,
    make_kline_responses_df,
    tick_time_after,
)
from tests.comparing import collect_sorted_rows


def notify(spark, store, *batches):
    """Run the notifier on each batch in order and return the journal."""
    inbox_path = f"{store.root}/inbox"
    notifier = Notifier(store.candle_log, store, Chat(store.outbox, 7))
    for batch in batches:
        feeds.write_to_landing(
            make_kline_responses_df(spark, batch).coalesce(1), inbox_path
        )
        notifier.serve(
            spark, inbox_path, store.checkpoint("notifier")
        ).awaitTermination()
    return store.journal.read()


def collect_alerts(journal_df):
    alerts_df = journal_df.filter("report = 'spikes' AND size(symbols) > 0")
    return collect_sorted_rows(alerts_df, "started_at", "as_of", "symbols")


def test_overlapping_runs_produce_same_journal_regardless_of_batch_boundaries(spark):
    second_run = {"started_at": slot_open_time(3) + 1000}
    rows = [
        make_kline_response(1, "A", {0: 1, 1: 1}, limit=499),
        make_kline_response(
            2,
            "B",
            {1: 5, 2: 5},
            limit=499,
            fetched_at=slot_open_time(3) + 2000,
            **second_run,
        ),
        make_kline_response(3, "A", {2: 9}),
        make_kline_response(4, "B", {3: 8}, **second_run),
        make_kline_response(5, "A", {3: 1}),
    ]
    batch_splits = [[rows], [rows[:2], rows[2:]], [[row] for row in rows]]
    stores = [Store.scratch(spark) for _ in batch_splits]
    with ThreadPoolExecutor(len(batch_splits)) as pool:
        single_batch_df, *multi_batch_dfs = pool.map(
            lambda store, batches: notify(spark, store, *batches), stores, batch_splits
        )

    assert collect_alerts(single_batch_df) == [
        (START_MS, tick_time_after(2), ["A"]),
        (second_run["started_at"], tick_time_after(3), ["B"]),
    ]
    assert all(
        collect_sorted_rows(df) == collect_sorted_rows(single_batch_df)
        for df in multi_batch_dfs
    )
    assert {store.outbox.read().count() for store in stores} == {
        single_batch_df.count()
    }


def test_long_run_tick_reads_only_lookback_window_and_stale_mark_partitions(
    spark, store
):
    last_slot = 4 * DAY // SLOT_MS + 18
    volumes = dict.fromkeys(range(last_slot + 1), 1) | {5: 7}
    backfill = [
        make_kline_response(1, "A", volumes),
        make_kline_response(2, "HALTED", {5: 1}),
    ]
    run = {
        "started_at": slot_open_time(last_slot + 1),
        "fetched_at": tick_time_after(last_slot),
    }
    notify(spark, store, [row | run for row in backfill])
    [pruned_file] = Path(store.candle_log.path).glob(
        "*/close_date=2024-01-02/*.parquet"
    )
    pruned_file.write_text("deliberately corrupted")

    journal_df = notify(
        spark,
        store,
        [make_kline_response(3, "A", {last_slot + 1: 1}, started_at=run["started_at"])],
    )
    assert collect_alerts(journal_df) == [
        (run["started_at"], tick_time_after(n), ["A"])
        for n in (last_slot, last_slot + 1)
    ]
    [(leaderboard_text,)] = collect_sorted_rows(
        journal_df.filter("report = 'leaderboard'"), "text"
    )
    assert leaderboard_text.split()[-3:] == ["A", "0.0005", "11.0000"]


def test_late_arriving_file_recomputes_subsequent_ticks(spark, store):
    older = make_kline_response(1, "A", {0: 1, 1: 1})
    newer = make_kline_response(3, "A", {60: 1})
    journal_df = notify(
        spark, store, [older, newer], [make_kline_response(4, "A", {61: 1})]
    )
    assert collect_alerts(journal_df) == []
    journal_df = notify(spark, store, [make_kline_response(2, "A", {2: 9})])
    assert collect_alerts(journal_df) == [
        (START_MS, tick_time_after(slot), ["A"]) for slot in range(2, 51)
    ]


def test_streaming_alert_matches_batch_alert_for_duplicate_candles(spark, store, chat):
    rows = [
        make_kline_response(1, "A", {0: 1, 1: 1}),
        make_kline_response(2, "A", {2: 9}),
        make_kline_response(3, "A", {2: 9}),
    ]
    alert_on_newest_run(make_kline_responses_df(spark, rows), store.candle_log, chat)
    [expected] = collect_sorted_rows(chat.messages(), "as_of", "text")
    streaming_store = Store.scratch(spark)
    notify(spark, streaming_store, rows)
    assert (
        collect_sorted_rows(streaming_store.outbox.read(), "as_of", "text")[-1]
        == expected
    )
    assert expected[1].count(" A ") == 2
