"""DuckDB reference SQL for the queries in ``history``."""

from marketscreen.plans.common_sql import (
    DEDUPED,
    KLINES,
    ROLLUP_SELECT,
    DISTINCT_TRADES,
    TRADE_BARS,
    bucketed,
    floor_to,
    utc_date,
)

BUILD_CANDLES = f"""
WITH {DISTINCT_TRADES}, {bucketed("tape", "ms", "1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w 1M")}
{TRADE_BARS}"""

ROLLUP_CANDLES = f"""
WITH {DEDUPED}, {bucketed("kept", "open_time", "15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w 1M")}
{ROLLUP_SELECT}"""

LAST_N_CANDLES = f"""
WITH {DEDUPED}
SELECT * EXCLUDE (candle_id, fetched_at),
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS INTEGER) AS recency
FROM kept QUALIFY recency <= 498"""

VALIDATE_CANDLES = """
WITH checked AS (
    SELECT *, CASE
        WHEN list_count([open_time, open, high, low, close, volume, close_time]) < 7 THEN 'missing'
        WHEN NOT list_bool_and([isfinite(x) FOR x IN [open, high, low, close, volume]])
            THEN 'not_finite'
        WHEN open_time % 180000 <> 0 OR close_time <> open_time + 179999 THEN 'bad_time'
        WHEN least(open, high, low, close) <= 0
          OR least(open, close) < low OR greatest(open, close) > high THEN 'bad_price'
        WHEN volume < 0 THEN 'negative_volume' END AS defect
    FROM candles
)
SELECT candle_id, symbol,
       coalesce(defect, if(candle_id > min(candle_id) OVER copies, 'repeat', NULL)) AS reason
FROM checked WINDOW copies AS (PARTITION BY symbol, open_time, defect) QUALIFY reason IS NOT NULL"""

AUDIT_KLINE_RESPONSES = f"""
WITH {KLINES},
counted AS (
    SELECT r.*, if(json_valid(payload), payload, NULL) AS body,
           (SELECT count(*) FROM klines k WHERE k.response_id = r.response_id) AS elements,
           (SELECT count(*) FROM fetched f WHERE f.response_id = r.response_id) AS usable_count
    FROM kline_responses r
)
SELECT response_id, symbol,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_body'
            WHEN body IS NULL THEN 'not_json'
            WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) > elements THEN 'wrong_shape'
            WHEN elements < 2 THEN 'too_short'
            WHEN usable_count < elements - 1 THEN 'bad_candles' ELSE 'ok' END AS outcome,
       usable_count, greatest(elements - 1, 0) - usable_count AS dropped_count
FROM counted"""

CANDLE_GAPS = f"""
WITH {DEDUPED}
SELECT symbol,
       lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) + 180000 AS first_missing,
       open_time - 180000 AS last_missing, (open_time - first_missing) // 180000 AS missing_count
FROM kept WHERE open_time % 180000 = 0 QUALIFY missing_count > 0"""

POLL_COVERAGE = f"""
WITH runs AS (SELECT started_at, count(DISTINCT symbol) AS watched FROM kline_responses GROUP BY 1)
SELECT started_at, {floor_to("fetched_at", 180000)} AS tick, count(*) AS request_count,
       count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       max(watched) - symbol_count AS missed_count, max(fetched_at) - tick AS finish_ms
FROM kline_responses JOIN runs USING (started_at) WHERE request_limit = 2
GROUP BY started_at, tick"""

RECONCILE_TRADES_WITH_CANDLES = f"""
WITH {DISTINCT_TRADES}, {DEDUPED},
entries AS (
    SELECT t.symbol, ms AS time, notional, candle_id IS NULL AS unmatched,
           price::DOUBLE NOT BETWEEN low AND high AS outside
    FROM tape t LEFT JOIN kept c ON c.symbol = t.symbol AND open_time = {floor_to("ms", 180000)}
    UNION ALL BY NAME
    SELECT symbol, open_time AS time, volume FROM kept
)
SELECT symbol, {utc_date("time")} AS trade_date, count(notional) AS trade_count,
       count(*) FILTER (unmatched) AS unmatched_count, count(*) FILTER (outside) AS outside_count,
       coalesce(sum(notional), 0)::DOUBLE AS tape_volume, coalesce(sum(volume), 0) AS candle_volume
FROM entries GROUP BY ALL"""

INTEGER_POWER = """
SELECT base, exponent,
       if(abs(power) < pow(2, 63), TRY_CAST(trunc(power) AS BIGINT), NULL) AS result
FROM (
    SELECT *, if(base = 0 AND exponent < 0, NULL, pow(base, exponent)) AS power
    FROM (SELECT DISTINCT quantity AS base FROM trades WHERE quantity IS NOT NULL),
         unnest([-1, 0, 2, 3, 39]::BIGINT[]) e(exponent)
)"""
