"""Common table expressions and SQL fragments shared by the DuckDB queries."""

USABLE_CANDLES = """
usable AS (
    SELECT * FROM candles
    WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND isfinite(open) AND isfinite(high)
      AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)"""


def _deduplicate_sql(order: str, condition: str = "true") -> str:
    return f"""{USABLE_CANDLES},
kept AS (
    SELECT * FROM usable WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY {order}) = 1
)"""


DEDUPED = _deduplicate_sql("candle_id")
DEDUPED_NON_NEGATIVE = _deduplicate_sql("candle_id", "volume >= 0")
DEDUPED_BY_ARRIVAL = _deduplicate_sql("fetched_at, candle_id")

DISTINCT_TRADES = """
tape AS (
    SELECT DISTINCT *, epoch_us(ts) // 1000 AS ms, price::DECIMAL(38, 6) * quantity AS notional
    FROM trades WHERE ts IS NOT NULL AND price > 0 AND quantity > 0
)"""

# Sum as decimals so that floating-point error cannot break ties between equal totals.
EXACT_VOLUME_SUM = "sum(volume::DECIMAL(38, 6))::DOUBLE"

ZERO_FILLED_SNAPSHOTS = """
zeroed AS (
    SELECT row_id, snapshot_time, pos, symbol,
           if(isfinite(last), last, 0) AS last,
           if(isfinite(change_1h), change_1h, 0) AS change_1h,
           if(isfinite(change_24h), change_24h, 0) AS change_24h,
           if(isfinite(volume), volume, 0) AS volume,
           if(isfinite(open_interest), open_interest, 0) AS open_interest
    FROM futures_snapshots
)"""


def floor_to(time: str, step: int | str) -> str:
    return f"(({time}) - (({time}) % {step} + {step}) % {step})"


def utc_date(time: str) -> str:
    return f"CAST(make_timestamp_ms({time}) AS DATE)"


def hourly_ticks(start: str, end: str) -> str:
    """Return SQL that generates a row for every HH:59:59 from ``start`` through ``end``."""
    first_tick = f"{floor_to(f'{start} + 999', 3600000)} + 3599000"
    return f"unnest(generate_series({first_tick}, {end}, 3600000))"


def baseline_aggregates(volume: str, over: str = "") -> str:
    """Return the baseline aggregate expressions, which are exact when volume is constant."""
    is_constant = f"min({volume}) {over} = max({volume}) {over}"
    return f"""count({volume}) {over} AS baseline_count,
           if({is_constant}, min({volume}) {over}, avg({volume}) {over}) AS avg_volume,
           if({is_constant}, 0, stddev_pop({volume}) {over}) AS sd_volume"""


def judged(source: str, span: int | str = 147 * 60000, keys: str = "symbol") -> str:
    """Return a query that adds the trailing baseline and an ``is_spike`` flag to ``source``."""
    return f"""
    SELECT *, {baseline_aggregates("volume", "OVER past")},
           coalesce(volume > avg_volume + 3 * sd_volume, false) AS is_spike
    FROM {source}
    WINDOW past AS (
        PARTITION BY {keys} ORDER BY open_time RANGE BETWEEN {span} PRECEDING AND 1 PRECEDING
    )"""


SPIKES = f"""{DEDUPED},
judged AS ({judged("kept")}),
spikes AS (SELECT * FROM judged WHERE is_spike)"""


def spike_screen_ctes(extra_join_keys: str = "") -> str:
    """Return the ``baselines`` and ``alerts`` CTEs for each run and as_of in ``known``."""
    return f"""
heads AS (SELECT run, as_of, symbol, max(open_time) AS open_time FROM known GROUP BY ALL),
baselines AS (
    SELECT run, as_of, symbol, {baseline_aggregates("volume")}
    FROM known ANTI JOIN heads USING (run, as_of, {extra_join_keys} open_time)
    WHERE close_time // 1000 > as_of // 1000 - 9000
    GROUP BY run, as_of, symbol
),
alerts AS (
    SELECT *
    FROM (FROM known SEMI JOIN heads USING (run, as_of, {extra_join_keys} open_time))
    JOIN baselines USING (run, as_of, symbol)
    WHERE volume > avg_volume + 3 * sd_volume
)"""


def _unnest_json_array(table: str, path: str) -> str:
    return f"""
    SELECT * EXCLUDE (payload, items), unnest(items) AS entry,
           CAST(unnest(range(len(items))) AS INTEGER) AS pos, len(items) AS length,
           list_bool_and([json_type(item) = 'ARRAY' FOR item IN items]) AS all_arrays
    FROM (
        SELECT *, json_extract(if(json_valid(payload), payload, NULL), '{path}[*]') AS items
        FROM {table}
    )"""


def _text_field(field: str) -> str:
    return f"if(json_type(entry, '$.{field}') = 'VARCHAR', entry ->> '$.{field}', '')"


def _numeric_field(field: str) -> str:
    is_number = f"json_type(entry, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, TRY_CAST(entry ->> '$.{field}' AS DOUBLE), 0)"


def _numeric_element(index: int) -> str:
    number = f"TRY_CAST(entry ->> '$[{index}]' AS DOUBLE)"
    return f"if(isfinite({number}), {number}, NULL)"


def _integer_element(index: int) -> str:
    return f"if({_numeric_element(index)} % 1 = 0, TRY_CAST(entry ->> '$[{index}]' AS BIGINT), NULL)"


INSTRUMENTS = f"""
instruments AS (
    SELECT response_id, pos, started_at, {_text_field("symbol")} AS symbol, {_text_field("status")} AS status
    FROM ({_unnest_json_array("catalog_responses", "$.symbols")})
),
universes AS (
    SELECT DISTINCT started_at, symbol FROM instruments
    WHERE suffix(symbol, 'USDT') AND NOT contains(symbol, chr(10)) AND NOT contains(symbol, chr(13))
),
universe AS (
    SELECT * FROM universes WHERE started_at = (SELECT max(started_at) FROM catalog_responses)
)"""

KLINES = f"""
klines AS (
    SELECT response_id, pos, symbol, pos < length - 1 AS is_closed,
           {_integer_element(0)} AS open_time, {_numeric_element(1)} AS open, {_numeric_element(2)} AS high,
           {_numeric_element(3)} AS low, {_numeric_element(4)} AS close, {_numeric_element(5)} AS base_volume,
           {_integer_element(6)} AS close_time, {_numeric_element(7)} AS volume,
           {_integer_element(8)} AS trade_count, {_numeric_element(9)} AS buy_base_volume,
           {_numeric_element(10)} AS buy_volume, started_at, request_limit, fetched_at
    FROM ({_unnest_json_array("kline_responses", "$")}) WHERE all_arrays
),
fetched AS (
    SELECT * FROM klines
    WHERE is_closed
      AND COLUMNS(['open_time', 'open', 'high', 'low', 'close', 'close_time', 'volume']) IS NOT NULL
)"""

FUTURES = f"""
futures AS (
    SELECT response_id, pos, snapshot_time, {_text_field("name")} AS name,
           coalesce(json_extract(entry, '$.perpetual')::VARCHAR = 'true', false) AS perpetual,
           {_numeric_field("last")} AS last, {_numeric_field("index")} AS index_price,
           {_numeric_field("mark")} AS mark_price, {_numeric_field("change1h")} AS change_1h,
           {_numeric_field("change24h")} AS change_24h, {_numeric_field("changeBod")} AS change_bod,
           {_numeric_field("volumeUsd24h")} AS volume_usd_24h, {_numeric_field("volume")} AS volume,
           {_numeric_field("openInterest")} AS open_interest,
           {_numeric_field("openInterestUsd")} AS open_interest_usd
    FROM ({_unnest_json_array("futures_responses", "$.result")})
),
perpetuals AS (
    SELECT response_id, pos, snapshot_time, name AS symbol, last, change_1h, change_24h,
           volume_usd_24h AS volume, open_interest_usd AS open_interest
    FROM futures WHERE perpetual
)"""


def digest_lines(source: str, order: str) -> str:
    return f"""
digest_lines AS (
    SELECT snapshot_time AS as_of, section,
           CAST(row_number() OVER (
               PARTITION BY snapshot_time, section
               ORDER BY CASE section WHEN 'volume' THEN -volume WHEN 'gains' THEN -change_1h
                        ELSE change_1h END, symbol, {order}
           ) AS INTEGER) AS rank,
           symbol, last, change_1h, change_24h, volume
    FROM (SELECT *, unnest(['volume', 'gains', 'loss']) AS section FROM {source})
    QUALIFY rank <= if(section = 'volume', 10, 5)
)"""


def boards(
    ticks: str, source: str, condition: str = "true", keys: str = "as_of"
) -> str:
    """Return a CTE of each tick's top ten symbols by volume, for candles matching ``condition``."""
    return f"""
boards AS (
    SELECT {keys},
           CAST(row_number() OVER (PARTITION BY {keys} ORDER BY {EXACT_VOLUME_SUM} DESC, symbol)
                AS INTEGER) AS rank,
           symbol, sum(volume) AS sum_volume,
           last(close ORDER BY close_time, fetched_at, candle_id) AS close
    FROM {ticks} JOIN {source} ON close_time BETWEEN as_of - 86399000 AND as_of AND {condition}
    GROUP BY {keys}, symbol QUALIFY rank <= 10
)"""


HOURLY_LEADERBOARDS = f"""{USABLE_CANDLES},
ticks AS (SELECT {hourly_ticks("min(close_time)", "max(close_time)")} AS as_of FROM usable),
{boards("ticks", "usable")}"""


def bucketed(source: str, time: str, codes: str) -> str:
    """Return a CTE that adds inclusive bucket bounds in ms to ``source``, for each interval."""
    timestamp = f"make_timestamp_ms({time})"
    return f"""
bucketed AS (
    SELECT *,
           CAST(interval_code[:-2] AS BIGINT) * 60000 * CASE interval_code[-1]
               WHEN 'm' THEN 1 WHEN 'h' THEN 60 WHEN 'd' THEN 1440 WHEN 'w' THEN 10080 END AS width,
           CASE interval_code WHEN '1M' THEN epoch_ms(date_trunc('month', {timestamp}))
                              WHEN '1w' THEN epoch_ms(date_trunc('week', {timestamp}))
                              ELSE {floor_to(time, "width")} END AS bucket_start,
           CASE interval_code WHEN '1M' THEN epoch_ms(last_day({timestamp}) + 1)
                              ELSE bucket_start + width END - 1 AS bucket_end
    FROM (SELECT *, unnest(string_split('{codes}', ' ')) AS interval_code FROM {source})
)"""


ROLLUP_SELECT = """
SELECT interval_code, symbol, bucket_start AS open_time,
       first(open ORDER BY bucketed.open_time) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bucketed.open_time) AS close, sum(volume) AS volume,
       bucket_end AS close_time, count(*) AS candle_count
FROM bucketed GROUP BY interval_code, symbol, bucket_start, bucket_end"""

TRADE_BARS = """
SELECT interval_code, symbol, bucket_start AS open_time,
       CAST(first(price ORDER BY ts, trade_id) AS DOUBLE) AS open,
       CAST(max(price) AS DOUBLE) AS high, CAST(min(price) AS DOUBLE) AS low,
       CAST(last(price ORDER BY ts, trade_id) AS DOUBLE) AS close,
       CAST(sum(notional) AS DOUBLE) AS volume, bucket_end AS close_time, count(*) AS trade_count
FROM bucketed GROUP BY interval_code, symbol, bucket_start, bucket_end"""

STORED_COLUMNS = (
    "symbol, open_time, open, high, low, close, volume, close_time, fetched_at"
)
IS_FIRST_FETCHED = "row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at, response_id, pos) = 1"
