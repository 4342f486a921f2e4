"""Screen markets on Spark: run a named query, fetch from a venue, or run a streaming job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from marketscreen.functions.intervals import LENGTHS
from marketscreen.jobs import delivery, fetching, ingest, upkeep
from marketscreen.operators.klines import BACKFILL_DEPTH, POLL_DEPTH
from marketscreen.operators.reports import DEFAULT_VENUE
from marketscreen.operators.spikes import SpikeRule
from marketscreen.plans.registry import named_queries
from marketscreen.session import build_session
from marketscreen.sources import feeds
from marketscreen.sources.chat import chat_service
from marketscreen.sources.outbox import Chat
from marketscreen.sources.store import Store
from marketscreen.sources.venue import http_source
from marketscreen.streaming import candles, reports
from marketscreen.streaming.service import Notifier

# The URL contains the bot token, so it is not passed on the command line.
SEND_URL_VARIABLE = "MARKETSCREEN_SEND_URL"

TABLE_STREAMS = {
    "candles": (feeds.KLINE_RESPONSES, candles.stream_candles),
    "rollups": (feeds.CANDLES, candles.stream_rollups),
    "last-close": (feeds.CANDLES, candles.stream_last_close),
    "silences": (feeds.CANDLES, candles.stream_silences),
    "trade-candles": (feeds.TRADES, candles.stream_trade_candles),
}
REPORT_STREAMS = {
    "spikes": (feeds.CANDLES, reports.stream_spikes),
    "leaderboard": (feeds.CANDLES, reports.stream_leaderboard),
    "digest": (feeds.FUTURES_RESPONSES, reports.stream_digest),
}


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {param.name: param.annotation for param in params}
    if unknown := dict(args.set).keys() - param_types.keys():
        raise SystemExit(
            f"{args.name} does not take {sorted(unknown)}, only {sorted(param_types)}"
        )
    options = {name: param_types[name](value) for name, value in args.set}
    result = query(_create_session(args), args.data, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _fetch_klines(store: Store, args: argparse.Namespace, depth: int) -> None:
    fetching.fetch_klines(
        store.symbol_list,
        http_source(args.connections),
        args.inbox,
        base_url=args.base_url,
        depths=[depth],
        started_at=args.started_at,
        interval=args.interval,
    )


def _run_startup(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    store = Store(spark, args.store)
    catalog_dir = f"{store.root}/{feeds.CATALOG_RESPONSES.name}"
    fetching.fetch_catalog(
        spark,
        http_source(1),
        catalog_dir,
        url=args.catalog_url,
        started_at=args.started_at,
    )
    ingest.refresh_symbol_list(
        feeds.CATALOG_RESPONSES.read(spark, catalog_dir), store.symbol_list
    )
    _fetch_klines(store, args, BACKFILL_DEPTH)


def _poll_klines(args: argparse.Namespace) -> None:
    _fetch_klines(Store(_create_session(args), args.store), args, POLL_DEPTH)


def _fetch_missed_klines(args: argparse.Namespace) -> None:
    store = Store(_create_session(args), args.store)
    fetching.fetch_missed_klines(
        store.symbol_list,
        store.candles,
        http_source(args.connections),
        args.inbox,
        base_url=args.base_url,
        started_at=args.started_at,
        interval=args.interval,
    )


def _poll_futures(args: argparse.Namespace) -> None:
    fetching.fetch_futures(
        _create_session(args),
        http_source(1),
        args.inbox,
        url=args.url,
        snapshot_time=args.snapshot_time,
    )


def _run_notifier(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    store = Store(spark, args.store)
    chat = Chat(store.outbox, args.chat)
    rule = SpikeRule.for_interval(args.interval)
    notifier = Notifier(store.candle_log, store, chat, rule, args.venue)
    notifier.serve(
        spark, args.inbox, store.checkpoint("notifier"), args.every
    ).awaitTermination()


def _run_table_stream(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    feed, job = TABLE_STREAMS[args.job]
    store = Store(spark, args.store)
    job(feed.stream(spark, args.inbox), store, every=args.every).awaitTermination()


def _run_report_stream(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    feed, job = REPORT_STREAMS[args.job]
    store = Store(spark, args.store)
    stream = feed.stream(spark, args.inbox)
    chat = Chat(store.outbox, args.chat)
    job_kwargs = (
        {"rule": SpikeRule.for_interval(args.interval)} if args.job == "spikes" else {}
    )
    job(
        stream, store, chat, venue=args.venue, every=args.every, **job_kwargs
    ).awaitTermination()


def _deliver(args: argparse.Namespace) -> None:
    if SEND_URL_VARIABLE not in os.environ:
        raise SystemExit(
            f"set {SEND_URL_VARIABLE} to the address that takes chat messages"
        )
    store = Store(_create_session(args), args.store)
    source = chat_service(os.environ[SEND_URL_VARIABLE], args.connections)
    receipts = delivery.deliver(store.outbox, store.receipts, source, since=args.since)
    receipts.groupBy("outcome").count().show()


def _archive(args: argparse.Namespace) -> None:
    store = Store(_create_session(args), args.store)
    lookback = max(LENGTHS["1d"], SpikeRule.for_interval(args.interval).lookback)
    upkeep.archive_candles(store.candle_log, store.candle_archive, args.as_of, lookback)


def _compact(args: argparse.Namespace) -> None:
    upkeep.compact_candles(Store(_create_session(args), args.store).candle_log).show(
        truncate=False
    )


def _clean_up_tables(args: argparse.Namespace) -> None:
    for table in Store(_create_session(args), args.store).tables():
        table.gather()
        for directory in table.superseded():
            print(directory)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_ASSIGNMENTS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "data": {"required": True, "help": "folder with one NAME.parquet per feed"},
    "out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "set": {**_ASSIGNMENTS, "help": "an argument of the query, such as as_of"},
    "store": {"required": True, "help": "root folder of the tables"},
    "inbox": {"required": True, "help": "folder in which the feed's files land"},
    "chat": {"required": True, "type": int, "help": "id of the chat to post to"},
    "venue": {"default": DEFAULT_VENUE, "help": "the venue's name in report titles"},
    "every": {
        "help": "trigger interval, such as '10 seconds'; without it, stop when caught up"
    },
    "base-url": {
        "required": True,
        "help": "address under which the venue serves /klines",
    },
    "catalog-url": {"required": True, "help": "address of the instrument catalogue"},
    "url": {"required": True, "help": "address of the list of futures"},
    "started-at": {
        "required": True,
        "type": int,
        "help": "the run's start, in epoch ms",
    },
    "snapshot-time": {
        "required": True,
        "type": int,
        "help": "the hour's tick, in epoch ms",
    },
    "interval": {
        "default": "3m",
        "choices": LENGTHS,
        "help": "the length of the store's candles",
    },
    "as-of": {"required": True, "type": int, "help": "the present moment, in epoch ms"},
    "since": {
        "type": int,
        "help": "leave out messages about earlier moments, in epoch ms",
    },
    "connections": {
        "default": 8,
        "type": int,
        "help": "most requests in flight at once",
    },
    "conf": {**_ASSIGNMENTS, "help": "a Spark setting"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketscreen", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable, options: str, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for option in (*options.split(), "conf"):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    poll_opts = "store inbox base-url started-at interval connections"
    report_opts = "store inbox chat interval venue every"
    add_command("list", _list_queries, "", "list the named queries")
    query = add_command(
        "query", _run_query, "data out set", "run a named query over recorded feeds"
    )
    query.add_argument("name", choices=named_queries(), metavar="NAME")
    add_command(
        "begin",
        _run_startup,
        f"{poll_opts} catalog-url",
        "list the symbols and fetch a backfill",
    )
    add_command(
        "poll", _poll_klines, poll_opts, "fetch each listed symbol's newest candle"
    )
    add_command(
        "catch-up",
        _fetch_missed_klines,
        poll_opts,
        "fetch what the candle table missed during a stop",
    )
    add_command(
        "poll-futures",
        _poll_futures,
        "inbox url snapshot-time",
        "fetch the list of futures",
    )
    add_command(
        "notify",
        _run_notifier,
        report_opts,
        "post start notices, spike alerts and leaderboards",
    )
    maintain = add_command(
        "maintain", _run_table_stream, "store inbox every", "keep a table up to date"
    )
    maintain.add_argument("job", choices=TABLE_STREAMS)
    report = add_command(
        "report",
        _run_report_stream,
        report_opts,
        "post one kind of report from a stream",
    )
    report.add_argument("job", choices=REPORT_STREAMS)
    add_command(
        "deliver", _deliver, "store since connections", "send the outbox to the chats"
    )
    add_command("compact", _compact, "store", "rewrite the candle log without repeats")
    add_command(
        "archive",
        _archive,
        "store as-of interval",
        "move old rows out of the candle log",
    )
    add_command(
        "tidy",
        _clean_up_tables,
        "store",
        "merge small appends, and list the folders no longer needed",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketscreen").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
