"""DuckDB reference SQL for the queries in ``ingestion``."""

from marketscreen.plans.common_sql import (
    IS_FIRST_FETCHED,
    FUTURES,
    INSTRUMENTS,
    DEDUPED,
    KLINES,
    STORED_COLUMNS,
    USABLE_CANDLES,
    ZERO_FILLED_SNAPSHOTS,
    floor_to,
    utc_date,
)
from marketscreen.plans.defaults import SPIKE_AS_OF

DECODE_INSTRUMENTS = f"""
WITH {INSTRUMENTS}
SELECT *, suffix(symbol, 'USDT') AS is_usdt FROM instruments"""

DECODE_KLINES = f"""
WITH {KLINES}
SELECT * EXCLUDE (started_at, request_limit, fetched_at) FROM klines"""

DECODE_FUTURES = f"WITH {FUTURES} SELECT * FROM futures"

REFRESH_SYMBOL_UNIVERSE = f"WITH {INSTRUMENTS} SELECT symbol FROM universe"

UNIVERSE_CHANGES = f"""
WITH {INSTRUMENTS},
steps AS (
    SELECT started_at, list(symbol) AS now, lag(started_at) OVER starts AS previous_started_at,
           lag(list(symbol)) OVER starts AS earlier
    FROM universes GROUP BY started_at WINDOW starts AS (ORDER BY started_at)
)
SELECT started_at, symbol, if(symbol IN now, 'listed', 'delisted') AS change, previous_started_at
FROM (SELECT *, unnest(now || earlier) AS symbol FROM steps)
WHERE (symbol IN now) <> (symbol IN earlier)"""

FETCH_KLINE_PAYLOADS = f"""
WITH {INSTRUMENTS},
answers AS (
    SELECT * FROM kline_responses
    QUALIFY row_number() OVER (
        PARTITION BY symbol, request_limit ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT symbol, request_limit,
       'https://venue.invalid/klines?symbol=' || symbol || '&interval=3m&limit=' || request_limit
           AS url,
       fetched_at, http_status, payload
FROM (SELECT symbol, unnest([499, 2]) AS request_limit FROM universe)
LEFT JOIN answers USING (symbol, request_limit)"""

CATCH_UP_REQUESTS = f"""
WITH {INSTRUMENTS}, {USABLE_CANDLES},
progress AS (
    SELECT symbol, {floor_to("started_at", 180000)} AS open_slot, max(open_time) AS newest
    FROM universe LEFT JOIN usable USING (symbol) GROUP BY ALL
),
needed AS (
    SELECT symbol, unnest(range(
        coalesce({floor_to("newest", 180000)} + 180000, open_slot - 498 * 180000), open_slot, 180000
    )) AS slot
    FROM progress
)
SELECT symbol, min(slot) AS start_time, CAST(count(*) + 1 AS INTEGER) AS request_limit
FROM (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY slot) - 1) // 498 AS run FROM needed
)
GROUP BY symbol, run"""

STARTUP_BACKFILL = f"""
WITH {INSTRUMENTS}, {KLINES},
backfill AS (
    SELECT * FROM fetched SEMI JOIN universe USING (started_at, symbol)
    WHERE request_limit = 499 QUALIFY {IS_FIRST_FETCHED}
)
SELECT {STORED_COLUMNS} FROM backfill
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= 498"""

APPEND_POLLED_CANDLES = f"""
WITH {KLINES}
SELECT {STORED_COLUMNS}, false AS appended FROM candles
UNION ALL
SELECT {STORED_COLUMNS}, true FROM fetched WHERE request_limit = 2"""

MERGE_NEW_CANDLES = f"""
WITH {DEDUPED}, {KLINES}
SELECT {STORED_COLUMNS}, false AS inserted FROM kept
UNION ALL
SELECT {STORED_COLUMNS}, true FROM fetched ANTI JOIN kept USING (symbol, open_time)
QUALIFY {IS_FIRST_FETCHED}"""

UPSERT_REVISED_CANDLES = f"""
WITH {DEDUPED}, {KLINES},
incoming AS (
    SELECT {STORED_COLUMNS} FROM fetched
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time ORDER BY fetched_at DESC, response_id DESC, pos DESC
    ) = 1
)
SELECT i.*, if(k.symbol IS NULL, 'insert', 'update') AS action, k.volume AS old_volume
FROM incoming i LEFT JOIN kept k ON i.symbol = k.symbol AND i.open_time = k.open_time
WHERE k.symbol IS NULL OR i.fetched_at > k.fetched_at
  AND (i.open, i.high, i.low, i.close, i.volume, i.close_time)
      <> (k.open, k.high, k.low, k.close, k.volume, k.close_time)"""

COMPACT_CANDLES = f"""
WITH {DEDUPED}
SELECT {utc_date("close_time")} AS close_date, count(*) AS candle_count,
       count(DISTINCT symbol) AS symbol_count, sum(volume) AS sum_volume,
       min(close_time) AS first_close_time, max(close_time) AS last_close_time
FROM kept GROUP BY close_date"""

REPLACE_FUTURES_SNAPSHOT = f"""
WITH {FUTURES}
SELECT row_number() OVER (ORDER BY response_id, pos) AS id, * EXCLUDE (response_id, pos)
FROM perpetuals WHERE snapshot_time = (SELECT max(snapshot_time) FROM futures_responses)"""

UPSERT_LATEST_QUOTES = f"""
WITH {ZERO_FILLED_SNAPSHOTS}, {FUTURES},
latest AS (
    SELECT symbol, snapshot_time, last, change_1h, change_24h, volume, open_interest
    FROM (FROM zeroed UNION ALL BY NAME FROM perpetuals) WHERE symbol <> ''
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY snapshot_time DESC, response_id DESC NULLS LAST, row_id DESC, pos DESC
    ) = 1
)
SELECT *, snapshot_time = max(snapshot_time) OVER () AS is_current FROM latest"""

ARCHIVE_OLD_CANDLES = f"""
WITH {USABLE_CANDLES},
marks AS (SELECT max(open_time) FROM usable WHERE close_time <= {SPIKE_AS_OF} GROUP BY symbol)
SELECT *, if(
    coalesce(close_time, fetched_at) >= {SPIKE_AS_OF} - 86399000
    OR candle_id IN (SELECT candle_id FROM usable WHERE open_time IN (FROM marks)),
    'live', 'archive') AS place
FROM candles"""
