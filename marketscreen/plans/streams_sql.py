"""DuckDB reference SQL for the final output tables of the jobs in ``streams``."""

from marketscreen.plans.common_sql import (
    IS_FIRST_FETCHED,
    FUTURES,
    DEDUPED_BY_ARRIVAL,
    KLINES,
    ROLLUP_SELECT,
    STORED_COLUMNS,
    DISTINCT_TRADES,
    TRADE_BARS,
    USABLE_CANDLES,
    baseline_aggregates,
    boards,
    bucketed,
    digest_lines,
    floor_to,
    hourly_ticks,
)

STREAM_CANDLES = (
    f"WITH {KLINES} SELECT {STORED_COLUMNS} FROM fetched QUALIFY {IS_FIRST_FETCHED}"
)

STREAM_CANDLE_ROLLUPS = f"""
WITH {DEDUPED_BY_ARRIVAL}, {bucketed("kept", "open_time", "15m 1h 1d")}
{ROLLUP_SELECT}"""

STREAM_LAST_CLOSE = f"""
WITH {USABLE_CANDLES}
SELECT symbol, candle_id, close_time, close, fetched_at FROM usable
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY close_time DESC, fetched_at DESC, candle_id DESC
) = 1"""

STREAM_FEED_SILENCES = """
SELECT symbol, fetched_at AS last_seen_at,
       lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at) AS resumed_at
FROM (SELECT DISTINCT symbol, fetched_at FROM candles)
QUALIFY coalesce(resumed_at, max(fetched_at) OVER ()) - last_seen_at > 600000"""

STREAM_TRADE_CANDLES = f"""
WITH {DISTINCT_TRADES},
timely AS (
    SELECT * FROM tape WHERE epoch_us(received_at) <= ({floor_to("ms", 180000)} + 185000) * 1000
),
{bucketed("timely", "ms", "3m")}
SELECT * EXCLUDE (interval_code) FROM ({TRADE_BARS})"""

STREAM_SPIKE_ALERTS = f"""
WITH {DEDUPED_BY_ARRIVAL},
judged AS (
    SELECT c.symbol, c.open_time, c.volume, {baseline_aggregates("b.volume")}
    FROM kept c JOIN kept b ON b.symbol = c.symbol
     AND b.open_time BETWEEN c.open_time - 147 * 60000 AND c.open_time - 1
     AND (b.fetched_at, b.candle_id) < (c.fetched_at, c.candle_id)
    GROUP BY c.symbol, c.open_time, c.volume
)
SELECT symbol, open_time, volume, avg_volume, baseline_count
FROM judged WHERE volume > avg_volume + 3 * sd_volume"""

STREAM_LEADERBOARD = f"""
WITH {DEDUPED_BY_ARRIVAL},
ticks AS (SELECT {hourly_ticks("min(fetched_at)", "max(fetched_at) - 1")} AS as_of FROM kept),
{boards("ticks", "kept", "fetched_at <= as_of")}
SELECT * FROM boards"""

STREAM_MARKET_DIGEST = f"""
WITH {FUTURES}, {digest_lines("perpetuals", "response_id, pos")}
SELECT * FROM digest_lines"""
