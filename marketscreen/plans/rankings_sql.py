"""DuckDB reference SQL for the queries in ``rankings``."""

from marketscreen.plans.common_sql import (
    EXACT_VOLUME_SUM,
    FUTURES,
    HOURLY_LEADERBOARDS,
    DEDUPED,
    DEDUPED_NON_NEGATIVE,
    DISTINCT_TRADES,
    USABLE_CANDLES,
    ZERO_FILLED_SNAPSHOTS,
    boards,
    floor_to,
    hourly_ticks,
    utc_date,
)
from marketscreen.plans.defaults import LEADERBOARD_AS_OF, SPIKE_AS_OF

VOLUME_LEADERBOARD = f"""
WITH {USABLE_CANDLES}, ticks AS (SELECT {LEADERBOARD_AS_OF} AS as_of), {boards("ticks", "usable")}
SELECT * EXCLUDE (as_of) FROM boards"""

SYMBOL_OVERVIEW = f"""
WITH {USABLE_CANDLES}
SELECT symbol, max(open_time) AS last_open_time,
       last(close ORDER BY close_time, fetched_at, candle_id) AS close,
       sum(if(close_time >= {SPIKE_AS_OF} - 86399000, volume, 0)) AS sum_volume,
       count(*) FILTER (close_time >= {SPIKE_AS_OF} - 86399000) AS candle_count,
       max(open_time) < max(max(open_time)) OVER () AS is_stale
FROM usable WHERE close_time <= {SPIKE_AS_OF} GROUP BY symbol"""

LEADERBOARD_HISTORY = f"WITH {HOURLY_LEADERBOARDS} SELECT * FROM boards"

LEADERBOARD_CHANGES = f"""
WITH {HOURLY_LEADERBOARDS},
earlier AS (SELECT as_of + 3600000 AS as_of, symbol, rank AS previous_rank FROM boards)
SELECT as_of, symbol, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' ELSE 'down' END AS change
FROM boards FULL JOIN earlier USING (as_of, symbol)
WHERE rank IS DISTINCT FROM previous_rank
  AND as_of IN (FROM ticks) AND as_of - 3600000 IN (FROM ticks)"""

LEADERBOARD_STREAKS = f"""
WITH {HOURLY_LEADERBOARDS},
numbered AS (
    SELECT *, as_of - 3600000 * row_number() OVER (PARTITION BY symbol ORDER BY as_of) AS streak
    FROM boards
)
SELECT symbol, min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(*) AS board_count,
       min(rank) AS best_rank, max(as_of) = (SELECT max(t.as_of) FROM ticks t) AS is_current
FROM numbered GROUP BY symbol, streak"""

DAILY_VOLUME_SHARES = f"""
WITH {DEDUPED_NON_NEGATIVE},
totals AS (
    SELECT {utc_date("close_time")} AS close_date, symbol, {EXACT_VOLUME_SUM} AS sum_volume
    FROM kept GROUP BY ALL
)
SELECT *, CAST(row_number() OVER ranked AS INTEGER) AS rank,
       sum_volume / nullif(sum(sum_volume) OVER whole, 0) AS volume_share,
       sum(sum_volume) OVER ranked / nullif(sum(sum_volume) OVER whole, 0) AS cumulative_share
FROM totals
WINDOW whole AS (PARTITION BY close_date),
       ranked AS (PARTITION BY close_date ORDER BY sum_volume DESC, symbol)"""

CANDLE_MOVERS = f"""
WITH {DEDUPED},
prices AS (
    SELECT symbol, {floor_to("open_time", 3600000)} AS hour_start,
           last(close ORDER BY open_time) AS close
    FROM kept WHERE kept.close > 0 GROUP BY ALL
),
changes AS (
    SELECT p.*, p.close / e.close - 1 AS change, unnest(['gains', 'loss']) AS direction
    FROM (SELECT *, unnest([1, 24]) AS horizon FROM prices) p
    JOIN prices e ON e.symbol = p.symbol AND e.hour_start = p.hour_start - horizon * 3600000
)
SELECT hour_start, horizon, direction,
       CAST(row_number() OVER (
           PARTITION BY hour_start, horizon, direction
           ORDER BY if(direction = 'gains', -change, change), symbol
       ) AS INTEGER) AS rank,
       symbol, close, change
FROM changes QUALIFY rank <= 5"""

LIST_SNAPSHOT = f"""
WITH {ZERO_FILLED_SNAPSHOTS}
SELECT snapshot_time, row_number() OVER (PARTITION BY snapshot_time ORDER BY pos, row_id) AS id,
       * EXCLUDE (row_id, snapshot_time, pos)
FROM zeroed"""

TOP_SNAPSHOT_VOLUME = f"""
WITH {ZERO_FILLED_SNAPSHOTS}
SELECT snapshot_time,
       CAST(row_number() OVER (PARTITION BY snapshot_time ORDER BY volume DESC, symbol, pos, row_id)
            AS INTEGER) AS rank,
       symbol, last, volume
FROM zeroed QUALIFY rank <= 10"""

TOP_MOVERS = f"""
WITH {ZERO_FILLED_SNAPSHOTS}
SELECT snapshot_time, horizon, direction,
       CAST(row_number() OVER (
           PARTITION BY snapshot_time, horizon, direction
           ORDER BY if(direction = 'gains', -1, 1) * if(horizon = 1, change_1h, change_24h),
                    symbol, pos, row_id
       ) AS INTEGER) AS rank,
       symbol, last, change_1h, change_24h
FROM zeroed, unnest([1, 24]) h(horizon), unnest(['gains', 'loss']) d(direction)
QUALIFY rank <= 5"""

OPEN_INTEREST_MOVERS = """
WITH readings AS (
    SELECT * FROM futures_snapshots WHERE isfinite(open_interest) AND open_interest > 0
    QUALIFY row_number() OVER (PARTITION BY snapshot_time, symbol ORDER BY row_id) = 1
),
moves AS (
    SELECT snapshot_time, symbol, open_interest, lag(snapshot_time) OVER past AS previous_time,
           open_interest - lag(open_interest) OVER past AS interest_change
    FROM readings WINDOW past AS (PARTITION BY symbol ORDER BY snapshot_time)
)
SELECT snapshot_time,
       CAST(row_number() OVER (
           PARTITION BY snapshot_time ORDER BY abs(interest_change) DESC, symbol
       ) AS INTEGER) AS rank,
       * EXCLUDE (snapshot_time)
FROM moves WHERE previous_time IS NOT NULL QUALIFY rank <= 10"""

CROSS_VENUE_PRICES = f"""
WITH {DEDUPED}
SELECT row_id, snapshot_time, f.symbol, last, close_time, close, last / close - 1 AS price_gap
FROM futures_snapshots f
LEFT JOIN kept c ON c.symbol = left(f.symbol, -5) || 'USDT' AND close > 0
 AND close_time BETWEEN snapshot_time - 3600000 AND snapshot_time
WHERE suffix(f.symbol, '-PERP') AND isfinite(last) AND last > 0
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY close_time DESC, candle_id DESC) = 1"""

FUTURES_PREMIUM = f"""
WITH {FUTURES},
priced AS (
    SELECT *, mark_price / index_price - 1 AS premium
    FROM futures WHERE name <> '' AND mark_price > 0 AND index_price > 0
    QUALIFY row_number() OVER (PARTITION BY snapshot_time, name ORDER BY response_id, pos) = 1
)
SELECT name, {utc_date("snapshot_time")} AS snapshot_date, count(*) AS snapshot_count,
       avg(premium) AS avg_premium, min(premium) AS min_premium, max(premium) AS max_premium
FROM priced GROUP BY ALL"""

SNAPSHOT_FROM_TRADES = f"""
WITH {DISTINCT_TRADES},
ticks AS (SELECT {hourly_ticks("min(ms)", "max(ms)")} AS snapshot_time FROM tape),
aged AS (
    SELECT *, (snapshot_time * 1000 - epoch_us(ts)) // 3600000000 AS hours_ago
    FROM ticks JOIN tape ON epoch_us(ts) <= snapshot_time * 1000
)
SELECT snapshot_time, symbol, arg_max(price, (ts, trade_id))::DOUBLE AS last,
       last / (arg_max(price, (ts, trade_id)) FILTER (hours_ago >= 1))::DOUBLE - 1 AS change_1h,
       last / (arg_max(price, (ts, trade_id)) FILTER (hours_ago >= 24))::DOUBLE - 1 AS change_24h,
       (sum(notional) FILTER (hours_ago < 24))::DOUBLE AS volume
FROM aged GROUP BY snapshot_time, symbol HAVING volume IS NOT NULL"""
