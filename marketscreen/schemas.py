"""Declared schemas of the feeds. BIGINT times are UTC epoch milliseconds."""

CATALOG_RESPONSES = "response_id bigint, started_at bigint, fetched_at bigint, http_status int, payload string"
KLINE_RESPONSES = (
    "response_id bigint, started_at bigint, symbol string, request_limit int, "
    "fetched_at bigint, http_status int, payload string"
)
FUTURES_RESPONSES = "response_id bigint, snapshot_time bigint, fetched_at bigint, http_status int, payload string"

# Volume is always in the quote currency, never in base asset units.
BAR = (
    "symbol string, open_time bigint, open double, high double, low double, close double, "
    "volume double, close_time bigint"
)
CANDLES = f"candle_id bigint, {BAR}, fetched_at bigint"

QUOTE = (
    "symbol string, last double, change_1h double, change_24h double, "
    "volume double, open_interest double"
)
FUTURES_SNAPSHOTS = f"row_id bigint, snapshot_time bigint, pos int, {QUOTE}"

TRADES = (
    "trade_id bigint, symbol string, ts timestamp, price decimal(18,6), quantity bigint, "
    "received_at timestamp"
)
QUEUED_MESSAGES = (
    "message_id bigint, chat_id bigint, report string, as_of bigint, markdown boolean, "
    "body string, queued_at bigint"
)
CHAT_RESPONSES = (
    "response_id bigint, chat_id bigint, text string, delivery_run int, http_status int"
)

CANDLE_KEY = ("symbol", "open_time")
PRICES = ("open", "high", "low", "close")
BAR_COLUMNS = (*CANDLE_KEY, *PRICES, "volume", "close_time")
QUOTE_METRICS = ("last", "change_1h", "change_24h", "volume", "open_interest")
