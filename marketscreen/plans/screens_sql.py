"""DuckDB reference SQL for the queries in ``screens``."""

from marketscreen.plans.common_sql import (
    EXACT_VOLUME_SUM,
    DEDUPED,
    SPIKES,
    DISTINCT_TRADES,
    USABLE_CANDLES,
    baseline_aggregates,
    bucketed,
    floor_to,
    judged,
    spike_screen_ctes,
)
from marketscreen.plans.defaults import SPIKE_AS_OF

_CANDLES_AS_OF = f"""{USABLE_CANDLES},
known AS (SELECT *, 0 AS run, {SPIKE_AS_OF} AS as_of FROM usable WHERE close_time <= as_of)"""
_ALERT_COLUMNS = "candle_id, symbol, open_time, volume, avg_volume"

VOLUME_SPIKES = (
    f"WITH {_CANDLES_AS_OF}, {spike_screen_ctes()} SELECT {_ALERT_COLUMNS} FROM alerts"
)

VOLUME_SPIKES_PER_SYMBOL = f"WITH {_CANDLES_AS_OF}, {spike_screen_ctes('symbol,')} SELECT {_ALERT_COLUMNS} FROM alerts"

VOLUME_BASELINE = f"""
WITH {_CANDLES_AS_OF}, {spike_screen_ctes()}
SELECT * EXCLUDE (run, as_of), avg_volume + 3 * sd_volume AS threshold FROM baselines"""

LATEST_CANDLES = f"""
WITH {_CANDLES_AS_OF}, {spike_screen_ctes()}
SELECT candle_id, symbol, open_time, volume,
       open_time = max(open_time) OVER (PARTITION BY symbol) AS is_own_newest
FROM known SEMI JOIN heads USING (open_time)"""

SPIKE_HISTORY = f"""
WITH {USABLE_CANDLES}
SELECT {_ALERT_COLUMNS}, sd_volume, baseline_count FROM ({judged("usable")}) WHERE is_spike"""

TRADE_SPIKES = f"""
WITH {DISTINCT_TRADES},
bars AS (
    SELECT symbol, {floor_to("ms", 180000)} AS open_time,
           CAST(sum(notional) AS DOUBLE) AS volume, count(*) AS trade_count
    FROM tape GROUP BY ALL
)
SELECT symbol, open_time, volume, trade_count, avg_volume FROM ({judged("bars")}) WHERE is_spike"""

SPIKES_BY_INTERVAL = f"""
WITH {DEDUPED}, {bucketed("kept", "open_time", "15m 1h 1d")},
totals AS (
    SELECT interval_code, width, symbol, bucket_start AS open_time,
           {EXACT_VOLUME_SUM} AS volume
    FROM bucketed GROUP BY ALL
)
SELECT interval_code, symbol, open_time, volume, avg_volume, baseline_count
FROM ({judged("totals", "49 * width", "interval_code, symbol")}) WHERE is_spike"""

SPIKE_THRESHOLD_SWEEP = f"""
WITH {DEDUPED},
settings AS (FROM unnest([60, 150, 1440]) l(lookback_minutes), unnest([2, 3, 4, 5]) m(k)),
tried AS (FROM kept, settings),
judged AS ({judged("tried", "(lookback_minutes - 3) * 60000", "lookback_minutes, k, symbol")})
SELECT lookback_minutes, k, count(*) FILTER (baseline_count > 0) AS judged_count,
       count(*) FILTER (volume > avg_volume + k * sd_volume) AS spike_count,
       count(DISTINCT symbol) FILTER (volume > avg_volume + k * sd_volume) AS symbol_count
FROM settings LEFT JOIN judged USING (lookback_minutes, k) GROUP BY ALL"""

SPIKE_EPISODES = f"""
WITH {SPIKES},
spaced AS (
    SELECT *, open_time - lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS gap
    FROM spikes
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 900000) OVER (PARTITION BY symbol ORDER BY open_time) AS episode
    FROM spaced
)
SELECT symbol, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
       count(*) AS spike_count, sum(volume) AS sum_volume, max(volume) AS peak_volume
FROM numbered GROUP BY symbol, episode"""

SPIKE_FORWARD_RETURNS = f"""
WITH {SPIKES}
SELECT s.symbol, s.open_time, s.volume, s.close,
       if(s.close > 0 AND h.close > 0, h.close / s.close - 1, NULL) AS return_1h,
       if(s.close > 0 AND d.close > 0, d.close / s.close - 1, NULL) AS return_24h
FROM spikes s
LEFT JOIN kept h ON h.symbol = s.symbol AND h.open_time = s.open_time + 3600000
LEFT JOIN kept d ON d.symbol = s.symbol AND d.open_time = s.open_time + 86400000"""

SPIKE_BREADTH = f"""
WITH {SPIKES}
SELECT open_time, count(*) AS judged_count, count(*) FILTER (is_spike) AS spike_count,
       spike_count / judged_count AS spike_share, sum(if(is_spike, volume, 0)) AS spike_volume,
       first(symbol ORDER BY volume DESC, symbol) FILTER (is_spike) AS top_symbol
FROM judged WHERE baseline_count > 0 GROUP BY open_time"""

SPIKE_LARGEST_TRADES = f"""
WITH {SPIKES}, {DISTINCT_TRADES}
SELECT s.symbol, open_time,
       CAST(row_number() OVER (spike ORDER BY t.notional DESC, trade_id) AS INTEGER) AS rank,
       trade_id, CAST(t.notional AS DOUBLE) AS notional, count(*) OVER spike AS trade_count
FROM spikes s JOIN tape t ON t.symbol = s.symbol AND ms BETWEEN open_time AND close_time
WINDOW spike AS (PARTITION BY s.symbol, open_time) QUALIFY rank <= 3"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE {SPIKES},
sent AS (
    SELECT symbol, min(open_time) AS open_time FROM spikes GROUP BY symbol
    UNION ALL
    SELECT s.symbol, min(s.open_time)
    FROM sent JOIN spikes s ON s.symbol = sent.symbol AND s.open_time >= sent.open_time + 1800000
    GROUP BY s.symbol
)
SELECT sent.symbol, sent.open_time, first(volume ORDER BY s.open_time) AS volume,
       count(*) - 1 AS suppressed_count
FROM sent JOIN spikes s ON s.symbol = sent.symbol
 AND s.open_time BETWEEN sent.open_time AND sent.open_time + 1799999
GROUP BY ALL"""

ROBUST_VOLUME_SPIKES = f"""
WITH {DEDUPED},
framed AS (
    SELECT symbol, open_time, volume, list(volume) OVER past AS volumes,
           median(volume) OVER past AS median_volume
    FROM kept
    WINDOW past AS (
        PARTITION BY symbol ORDER BY open_time RANGE BETWEEN 8820000 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (volumes), list_median([abs(v - median_volume) FOR v IN volumes]) AS mad_volume
FROM framed WHERE volume > median_volume + 3 * 1.4826 * mad_volume"""

EXPONENTIAL_BASELINE_SPIKES = f"""
WITH RECURSIVE {DEDUPED},
numbered AS MATERIALIZED (
    SELECT symbol, open_time, volume,
           row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS step
    FROM kept
),
levels AS (
    SELECT symbol, step + 1 AS step, volume AS m, 0::DOUBLE AS v FROM numbered WHERE step = 1
    UNION ALL
    SELECT symbol, step + 1, m + 2 / 51 * (volume - m),
           (1 - 2 / 51) * (v + 2 / 51 * (volume - m) * (volume - m))
    FROM levels JOIN numbered USING (symbol, step)
)
SELECT symbol, open_time, volume, m AS avg_volume, sqrt(v) AS sd_volume
FROM levels JOIN numbered USING (symbol, step) WHERE volume > m + 3 * sqrt(v)"""

SIGMA_CLIPPED_BASELINE = f"""
WITH RECURSIVE {DEDUPED},
clipped AS (
    SELECT symbol, 0 AS rounds, count(*) AS total, max(volume) AS peak, {baseline_aggregates("volume")}
    FROM kept GROUP BY symbol
    UNION ALL
    SELECT symbol, c.rounds + 1, c.total, max(volume), {baseline_aggregates("volume")}
    FROM clipped c JOIN kept USING (symbol)
    WHERE c.peak > c.avg_volume + 3 * c.sd_volume AND volume <= c.avg_volume + 3 * c.sd_volume
    GROUP BY symbol, c.rounds, c.total
)
SELECT symbol, rounds, baseline_count AS kept_count, total - baseline_count AS removed_count,
       avg_volume, sd_volume
FROM clipped WHERE peak <= avg_volume + 3 * sd_volume"""
