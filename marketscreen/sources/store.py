"""Definitions of the tables that the jobs persist under one root directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketscreen.functions.numbers import SUBTOTAL
from marketscreen.schemas import (
    BAR,
    CANDLE_KEY,
    CANDLES,
    KLINE_RESPONSES,
    QUEUED_MESSAGES,
    QUOTE,
    TRADES,
)
from marketscreen.sources.ledger import UpsertTable
from marketscreen.sources.tables import DailyPartitioning, Table
from marketscreen.workspace import new_temp_path

_BY_OPEN_DATE = DailyPartitioning("open_date", "open_time")
_BY_CLOSE_DATE = DailyPartitioning("close_date", "close_time")
_BY_FETCH_DATE = DailyPartitioning("fetch_date", "fetched_at")
_BY_REPORT_DATE = DailyPartitioning("report_date", "as_of")

# The last three columns are null for candles that were imported rather than fetched.
_STORED_CANDLE_SCHEMA = f"{CANDLES}, response_id bigint, pos int, started_at bigint"
_SNAPSHOT_SCHEMA = f"snapshot_time bigint, response_id bigint, pos int, {QUOTE}"
_MESSAGE_SCHEMA = (
    "report string, as_of bigint, chat_id bigint, started_at bigint, message_id bigint"
)
_BUCKETED_TRADE_SCHEMA = f"{TRADES}, open_time bigint"


class Store:
    """Catalog of the tables under ``root``. Each table's directory is created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")

        def table(
            name: str,
            schema: str,
            key: Sequence[str] = (),
            by_day: DailyPartitioning | None = None,
            together: Sequence[str] = (),
        ) -> Table:
            return Table(
                spark, f"{self.root}/{name}", schema, key, by_day, together=together
            )

        def upsert_table(name: str, *table_args: object) -> UpsertTable:
            return UpsertTable(spark, f"{self.root}/{name}", *table_args)

        self.symbol_list = Table(
            spark, f"{self.root}/symbol_list", "symbol string", format="text"
        )

        # The log and its archive allow duplicates; the other candle tables have unique keys.
        self.candle_log = table(
            "candle_log", _STORED_CANDLE_SCHEMA, by_day=_BY_CLOSE_DATE
        )
        self.candle_archive = table(
            "candle_archive", _STORED_CANDLE_SCHEMA, by_day=_BY_CLOSE_DATE
        )
        self.candles = table(
            "candles", _STORED_CANDLE_SCHEMA, CANDLE_KEY, _BY_OPEN_DATE
        )
        self.candle_changes = table(
            "candle_changes",
            f"{_STORED_CANDLE_SCHEMA}, action string, old_volume double",
            (*CANDLE_KEY, "fetched_at"),
            _BY_FETCH_DATE,
        )
        self.rollups = table(
            "rollups",
            f"interval_code string, {BAR}, candle_count bigint, "
            "first_open_time bigint, last_open_time bigint",
            ("interval_code", *CANDLE_KEY),
            _BY_OPEN_DATE,
        )
        self.last_closes = table(
            "last_closes",
            "symbol string, candle_id bigint, close_time bigint, close double, fetched_at bigint",
            ["symbol"],
        )

        # Notifier run state.
        self.retired_candles = table(
            "retired_candles", _STORED_CANDLE_SCHEMA, by_day=_BY_CLOSE_DATE
        )
        self.runs = table(
            "runs",
            "started_at bigint, until bigint, since bigint, is_new boolean, is_rewound boolean",
        )
        self.open_time_steps = table(
            "open_time_steps",
            "started_at bigint, symbol string, seen_from bigint, open_time bigint, "
            "stray_close bigint",
        )

        # Each candle stream keeps its own deduplication state.
        self.seen_by_rollups = table(
            "seen_by_rollups", CANDLES, CANDLE_KEY, _BY_OPEN_DATE
        )
        self.seen_by_spikes = table(
            "seen_by_spikes", CANDLES, CANDLE_KEY, _BY_OPEN_DATE
        )
        self.seen_by_leaderboard = table(
            "seen_by_leaderboard", CANDLES, CANDLE_KEY, _BY_OPEN_DATE
        )

        self.clean_candles = table("clean_candles", CANDLES, by_day=_BY_CLOSE_DATE)
        self.rejected_candles = table("rejected_candles", f"{CANDLES}, reason string")
        self.response_audit = table(
            "response_audit",
            "response_id bigint, symbol string, outcome string, "
            "usable_count bigint, dropped_count bigint",
        )
        self.rejected_responses = table(
            "rejected_responses", f"{KLINE_RESPONSES}, outcome string"
        )
        self.last_seen = table(
            "last_seen", "symbol string, fetched_at bigint", ["symbol"]
        )
        self.silences = table(
            "silences",
            "symbol string, last_seen_at bigint, resumed_at bigint",
            ("symbol", "last_seen_at"),
            DailyPartitioning("silence_date", "last_seen_at"),
        )

        self.timely_trades = table(
            "timely_trades",
            _BUCKETED_TRADE_SCHEMA,
            ["trade_id"],
            _BY_OPEN_DATE,
            together=["symbol"],
        )
        self.late_trades = table(
            "late_trades", _BUCKETED_TRADE_SCHEMA, ["trade_id"], _BY_OPEN_DATE
        )
        self.trade_candles = upsert_table(
            "trade_candles", f"{BAR}, trade_count bigint", CANDLE_KEY, _BY_OPEN_DATE
        )
        self.trade_sample = table(
            "trade_sample",
            "trade_id bigint, symbol string, ts timestamp, price decimal(18,6), quantity bigint",
        )

        self.snapshot = table("snapshot", f"id bigint, {_SNAPSHOT_SCHEMA}", ["id"])
        self.snapshot_history = table(
            "snapshot_history",
            _SNAPSHOT_SCHEMA,
            ("response_id", "pos"),
            DailyPartitioning("snapshot_date", "snapshot_time"),
        )
        self.quotes = table(
            "quotes", f"snapshot_time bigint, {QUOTE}, is_current boolean", ["symbol"]
        )

        self.alerts = table(
            "alerts",
            "as_of bigint, symbol string, open_time bigint, volume double, avg_volume double, "
            "baseline_count bigint",
            CANDLE_KEY,
            _BY_REPORT_DATE,
        )
        self.board_shares = table(
            "board_shares",
            f"symbol string, first_board bigint, last_board bigint, volume {SUBTOTAL}, "
            "newest struct<close_time: bigint, fetched_at: bigint, candle_id: bigint, "
            "close: double>",
            by_day=DailyPartitioning("expiry_date", "last_board"),
        )
        self.boards = table(
            "boards",
            "as_of bigint, rank int, symbol string, sum_volume double, close double",
            ("as_of", "rank"),
            _BY_REPORT_DATE,
        )
        self.digest_lines = table(
            "digest_lines",
            "as_of bigint, section string, rank int, symbol string, last double, "
            "change_1h double, change_24h double, volume double",
            ("as_of", "section", "rank"),
            _BY_REPORT_DATE,
        )
        self.journal = upsert_table(
            "journal",
            "started_at bigint, report string, as_of bigint, symbols array<string>, "
            "markdown boolean, text string",
            ("started_at", "report", "as_of"),
            _BY_REPORT_DATE,
        )

        self.outbox = upsert_table(
            "outbox",
            f"{_MESSAGE_SCHEMA}, queued_at bigint, markdown boolean, text string",
            ("report", "as_of", "chat_id", "started_at"),
            _BY_REPORT_DATE,
            ("queued_at", "message_id"),
        )
        self.receipts = table(
            "receipts",
            f"{_MESSAGE_SCHEMA}, part int, delivery_run int, text string, text_hash bigint, "
            "sent_at bigint, http_status int, outcome string",
            by_day=_BY_REPORT_DATE,
        )
        self.unaddressed = table(
            "unaddressed", QUEUED_MESSAGES, ["message_id"], _BY_REPORT_DATE
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store in the cluster's shared directory."""
        return cls(spark, new_temp_path(spark, "store"))

    def tables(self) -> list[Table]:
        attrs = vars(self).values()
        backing_tables = [
            table
            for attr in attrs
            if isinstance(attr, UpsertTable)
            for table in attr.tables()
        ]
        return [attr for attr in attrs if isinstance(attr, Table)] + backing_tables

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for a streaming job on this store."""
        return f"{self.root}/checkpoints/{stream}"
