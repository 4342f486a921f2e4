"""DuckDB reference SQL for the queries in ``statistics`` that have a single exact result."""

from marketscreen.plans.common_sql import DEDUPED, DEDUPED_NON_NEGATIVE, SPIKES
from marketscreen.plans.defaults import TRAINING_END

COMOVING_SYMBOL_GROUPS = f"""
WITH RECURSIVE {DEDUPED},
moves AS (SELECT symbol, open_time, ln(close / open) AS r FROM kept WHERE open > 0 AND close > 0),
links AS MATERIALIZED (
    SELECT a.symbol AS one, b.symbol AS other FROM moves a JOIN moves b USING (open_time)
    GROUP BY ALL
    HAVING count(*) >= 50 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.6
),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM moves
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol"""

CALIBRATE_SPIKE_THRESHOLDS = f"""
WITH {SPIKES},
scored AS (
    SELECT symbol, open_time < {TRAINING_END} AS trains, (volume - avg_volume) / sd_volume AS score
    FROM judged WHERE sd_volume > 0
),
learned AS (
    SELECT symbol, count(*) AS train_count,
           list(score ORDER BY score)[(99 * count(*) + 99) // 100] AS k
    FROM scored WHERE trains GROUP BY symbol
)
SELECT symbol, train_count, k, count(*) FILTER (NOT trains) AS test_count,
       count(*) FILTER (NOT trains AND score - k > 1e-10 * (1 + abs(k))) AS alert_count
FROM learned JOIN scored USING (symbol) GROUP BY ALL"""

SEASONAL_VOLUME_BASELINE = f"""
WITH {DEDUPED_NON_NEGATIVE},
points AS (
    SELECT symbol, ln(1 + volume) AS y, 2 * pi() * (open_time % 86400000) / 86400000 AS x,
           sin(x) AS s, cos(x) AS c
    FROM kept
),
fits AS (
    SELECT symbol, count(*) AS candle_count,
           var_pop(s) * var_pop(c) - covar_pop(s, c) ** 2 AS determinant,
           (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)) / determinant AS on_s,
           (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)) / determinant AS on_c,
           avg(y) - on_s * avg(s) - on_c * avg(c) AS level
    FROM points GROUP BY symbol HAVING count(DISTINCT x) >= 50
)
SELECT symbol, CAST(h AS INTEGER) AS hour_of_day,
       level + on_s * sin(h * pi() / 12) + on_c * cos(h * pi() / 12) AS log_volume, candle_count
FROM fits, range(24) hours(h)"""
