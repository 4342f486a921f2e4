"""Test that streaming job output is independent of batch boundaries and failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from marketscreen.sources import feeds
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.sources.tables import Table
from marketscreen.streaming import candles, reports
from marketscreen.streaming.runner import replay
from marketscreen.streaming.service import Notifier
from tests.comparing import assert_same_rows, collect_sorted_rows


def with_chat(job):
    return lambda stream_df, store: job(stream_df, store, Chat(store.outbox, 7))


def notify(responses, store, chat):
    notifier = Notifier(store.candle_log, store, chat)
    return notifier.follow(responses, store.checkpoint("notifier"))


# Job name -> (job, input feed, output tables in write order).
JOBS = {
    "notifier": (
        with_chat(notify),
        feeds.KLINE_RESPONSES,
        ["candle_log", "journal", "outbox"],
    ),
    "spikes": (with_chat(reports.stream_spikes), feeds.CANDLES, ["alerts", "outbox"]),
    "leaderboard": (
        with_chat(reports.stream_leaderboard),
        feeds.CANDLES,
        ["boards", "outbox"],
    ),
    "digest": (
        with_chat(reports.stream_digest),
        feeds.FUTURES_RESPONSES,
        ["snapshot", "digest_lines", "outbox"],
    ),
    "trades": (
        candles.stream_trade_candles,
        feeds.TRADES,
        ["late_trades", "timely_trades", "trade_candles"],
    ),
    "candles": (candles.stream_candles, feeds.KLINE_RESPONSES, ["candles"]),
    "rollups": (candles.stream_rollups, feeds.CANDLES, ["rollups"]),
    "last_close": (candles.stream_last_close, feeds.CANDLES, ["last_closes"]),
    "silences": (candles.stream_silences, feeds.CANDLES, ["last_seen", "silences"]),
}


@pytest.fixture(scope="module")
def fail_after():
    """Yield a function that injects a failure right after a table's nth write commits."""
    countdowns, original_commit = {}, Table._commit

    def failing_commit(table, *args, **kwargs):
        manifest = original_commit(table, *args, **kwargs)
        for path, countdown in list(countdowns.items()):
            if f"{table.path}/".startswith(path) and next(countdown) == 1:
                raise RuntimeError("injected failure")
        return manifest

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", failing_commit)
        yield lambda table, num_writes: countdowns.update(
            {f"{table.path}/": count(num_writes, -1)}
        )


@pytest.fixture(scope="module")
def outcomes(spark, fail_after, started, awkward_data):
    def check_recovery(name):
        job, feed, table_names = JOBS[name]
        reference_store = Store.scratch(spark)
        recovery_store = Store.scratch(spark)
        failures = []
        replay(
            spark,
            feed,
            awkward_data,
            lambda stream_df: job(stream_df, reference_store),
            deliveries=1,
        )

        for table_name, num_writes in {table_names[-1]: 1, table_names[0]: 2}.items():
            fail_after(getattr(recovery_store, table_name), num_writes)

        def restart_until_done(stream_df):
            while True:
                query = job(stream_df, recovery_store)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as exc:
                    assert "injected failure" in str(exc)
                    failures.append(exc)

        replay(spark, feed, awkward_data, restart_until_done, deliveries=5)
        assert failures
        for table_name in table_names:
            expected = collect_sorted_rows(getattr(reference_store, table_name).read())
            assert expected
            assert_same_rows(
                collect_sorted_rows(getattr(recovery_store, table_name).read()),
                expected,
            )

    return started(check_recovery)


@pytest.mark.parametrize("name", JOBS)
def test_multiple_batches_with_failures_match_single_batch(name, outcomes, request):
    outcomes[request.node.name].result()
