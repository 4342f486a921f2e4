"""DuckDB reference SQL for the queries in ``messages``."""

from marketscreen.plans.common_sql import (
    FUTURES,
    HOURLY_LEADERBOARDS,
    KLINES,
    SPIKES,
    USABLE_CANDLES,
    ZERO_FILLED_SNAPSHOTS,
    boards,
    digest_lines,
    floor_to,
    hourly_ticks,
    spike_screen_ctes,
)
from marketscreen.plans.defaults import LEADERBOARD_AS_OF


def _left_pad(text: str, width: int) -> str:
    return f"repeat(' ', greatest({width} - length({text}), 0)) || {text}"


def _format_fixed(value: str, width: int, decimals: int = 4) -> str:
    magnitude = f"round(CAST(abs({value}) AS DECIMAL(38, 11)), {decimals})"
    return _left_pad(f"if(signbit({value}), '-', '') || {magnitude}", width)


def _aggregate_lines(fields: list[str], order_by: str, condition: str = "true") -> str:
    line = " || ' ' || ".join(fields) + " || ' \n'"
    return (
        f"coalesce(string_agg({line}, '' ORDER BY {order_by}) FILTER ({condition}), '')"
    )


_SPIKE_TEXT = (
    "'Venue Unusual Volume 3*sd\n      name     3min_vol(M)    avg50_vol(M) \n' || "
    + _aggregate_lines(
        [
            _left_pad("symbol", 10),
            _format_fixed("volume / 1e6", 14),
            _format_fixed("avg_volume / 1e6", 14),
        ],
        "symbol, open_time, volume",
    )
)
_LEADERBOARD_TEXT = (
    "'Venue Top 10 Volume\n      name  volume in M        close \n' || "
    + _aggregate_lines(
        [
            _left_pad("symbol", 10),
            _format_fixed("sum_volume / 1e6", 12),
            _format_fixed("close", 12),
        ],
        "rank",
    )
)
_VOLUME_TEXT = (
    "'Venue Top 10 Volume\n        name         last  volume in M \n' || "
    + _aggregate_lines(
        [
            _left_pad("symbol", 12),
            _format_fixed("last", 12),
            _format_fixed("volume / 1e6", 12, 2) + " || 'M'",
        ],
        "rank",
        "section = 'volume'",
    )
)


def _movers_text(label_expr: str, condition: str = "true") -> str:
    header = "        name       last       1hChange%      24hChange% \n"
    changes = [
        _format_fixed(f"100 * change_{hours}h", 14) + " || '%'" for hours in (1, 24)
    ]
    lines = _aggregate_lines(
        [_left_pad("symbol", 12), _format_fixed("last", 10), *changes],
        "rank",
        condition,
    )
    return f"'Venue Top 5 ' || {label_expr} || ' 24H\n{header}' || {lines}"


_DIGEST_TEXT = " || ".join(
    [
        _VOLUME_TEXT,
        _movers_text("'Gains'", "section = 'gains'"),
        _movers_text("'Loss'", "section = 'loss'"),
    ]
)

SPIKE_ALERT_JOB = f"""
WITH {KLINES},
ticks AS (
    SELECT started_at AS run, max(fetched_at) AS as_of FROM kline_responses
    GROUP BY run ORDER BY run DESC LIMIT 1
),
known AS (SELECT * FROM ticks JOIN fetched ON started_at = run),
{spike_screen_ctes()}
SELECT 'spikes' AS report, as_of, '``` ' || {_SPIKE_TEXT} || ' ```' AS text
FROM ticks LEFT JOIN alerts USING (as_of) GROUP BY as_of"""

HOURLY_LEADERBOARD_JOB = f"""
WITH {USABLE_CANDLES}, ticks AS (SELECT {LEADERBOARD_AS_OF} AS as_of), {boards("ticks", "usable")}
SELECT 'leaderboard' AS report, as_of, '``` ' || {_LEADERBOARD_TEXT} || ' ```' AS text
FROM ticks LEFT JOIN boards USING (as_of) GROUP BY as_of"""

MARKET_DIGEST_JOB = f"""
WITH {FUTURES}, {digest_lines("perpetuals", "response_id, pos")},
ticks AS (SELECT snapshot_time AS as_of FROM futures_responses ORDER BY as_of DESC LIMIT 1)
SELECT 'digest' AS report, as_of, '``` ' || {_DIGEST_TEXT} || ' ```' AS text
FROM ticks LEFT JOIN digest_lines USING (as_of) GROUP BY as_of"""

WRITE_MESSAGE_OUTBOX = """
SELECT report, as_of, chat_id, message_id, coalesce(m.markdown, false) AS markdown,
       if(m.markdown, concat('``` ', body, ' ```'), coalesce(body, '')) AS text
FROM queued_messages m WHERE chat_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report, as_of, chat_id ORDER BY queued_at DESC, message_id DESC
) = 1"""

DELIVER_OUTBOX = """
WITH RECURSIVE held AS (
    SELECT report, as_of, chat_id, delivery_run, message_id,
           if(markdown, concat('``` ', body, ' ```'), coalesce(body, '')) AS text
    FROM queued_messages, (VALUES (1), (2), (3)) runs(delivery_run) WHERE chat_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report, as_of, chat_id, delivery_run
        ORDER BY if(delivery_run = 1, [queued_at, message_id], NULL), [queued_at, message_id] DESC
    ) = 1
),
answers AS (
    SELECT chat_id, text, delivery_run, last(http_status ORDER BY response_id) AS http_status
    FROM chat_responses GROUP BY ALL
),
possible AS (
    SELECT held.*, http_status,
           CASE WHEN http_status = 200 THEN 'delivered'
                WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'rejected'
                ELSE 'retry' END AS outcome
    FROM held LEFT JOIN answers USING (chat_id, text, delivery_run)
),
sent AS (
    FROM possible WHERE delivery_run = 1
    UNION ALL
    SELECT p.* FROM possible p JOIN sent s USING (report, as_of, chat_id)
    WHERE p.delivery_run = s.delivery_run + 1 AND (s.outcome = 'retry' OR s.text <> p.text)
)
FROM sent"""

_NOTIFIER_CTES = f"""{KLINES},
runs AS (SELECT started_at AS run, max(fetched_at) AS ended FROM kline_responses GROUP BY run),
ticks AS (
    SELECT run, unnest(generate_series({floor_to("run - 5001", 180000)} + 185000, ended, 180000))
               AS as_of
    FROM runs
),
known AS (
    SELECT * FROM ticks
    JOIN fetched ON started_at = run AND fetched_at < as_of + 175000 AND close_time <= as_of
),
{spike_screen_ctes()},
hours AS (SELECT run, {hourly_ticks("run", "ended")} AS as_of FROM runs),
numbered AS (SELECT *, [response_id, pos] AS candle_id FROM fetched),
{boards("hours", "numbered", "started_at = run AND fetched_at <= as_of", "run, as_of")}"""

SHARED_CHAT_JOBS = f"""
WITH {_NOTIFIER_CTES}, {FUTURES}, {digest_lines("perpetuals", "response_id, pos")},
lists AS (SELECT DISTINCT snapshot_time AS as_of FROM futures_responses)
SELECT run AS started_at, 'start' AS report, run AS as_of,
       'starting program from computer!!!' AS text
FROM runs
UNION ALL
SELECT run, 'spikes', as_of, '``` ' || {_SPIKE_TEXT} || ' ```'
FROM ticks LEFT JOIN alerts USING (run, as_of) GROUP BY run, as_of
UNION ALL
SELECT run, 'leaderboard', as_of, '``` ' || {_LEADERBOARD_TEXT} || ' ```'
FROM hours LEFT JOIN boards USING (run, as_of) GROUP BY run, as_of
UNION ALL
SELECT 0, 'digest', as_of, '``` ' || {_DIGEST_TEXT} || ' ```'
FROM lists LEFT JOIN digest_lines USING (as_of) GROUP BY as_of"""

NOTIFIER_SERVICE_RUNS = f"""
WITH {_NOTIFIER_CTES}
SELECT run AS started_at, 'start' AS report, run AS as_of, []::VARCHAR[] AS symbols FROM runs
UNION ALL
SELECT run, 'spikes', as_of, list_sort(list_distinct(list(symbol)))
FROM ticks LEFT JOIN alerts USING (run, as_of) GROUP BY run, as_of
UNION ALL
SELECT run, 'leaderboard', as_of, coalesce(list(symbol ORDER BY rank) FILTER (rank > 0), [])
FROM hours LEFT JOIN boards USING (run, as_of) GROUP BY run, as_of"""

SPIKE_REPORT_HISTORY = f"""
WITH {SPIKES},
ticked AS (SELECT *, {floor_to("open_time", 180000)} + 185000 AS tick FROM judged),
ticks AS (SELECT unnest(generate_series(min(tick), max(tick), 180000)) AS as_of FROM ticked)
SELECT as_of, {_SPIKE_TEXT} AS text
FROM ticks LEFT JOIN ticked ON tick = as_of AND is_spike GROUP BY as_of"""

DAILY_MOVERS_REPORTS = f"""
WITH {ZERO_FILLED_SNAPSHOTS},
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_time, direction
        ORDER BY if(direction = 'gains', -change_24h, change_24h), symbol, pos, row_id
    ) AS rank
    FROM (SELECT *, unnest(['gains', 'loss']) AS direction FROM zeroed) QUALIFY rank <= 5
)
SELECT snapshot_time, direction, {_movers_text("if(direction = 'gains', 'Gains', 'Loss')")} AS text
FROM listed GROUP BY snapshot_time, direction"""

LEADERBOARD_REPORT_HISTORY = f"""
WITH {HOURLY_LEADERBOARDS}
SELECT as_of, {_LEADERBOARD_TEXT} AS text FROM ticks LEFT JOIN boards USING (as_of) GROUP BY as_of"""

MARKET_DIGEST_HISTORY = f"""
WITH {ZERO_FILLED_SNAPSHOTS}, {digest_lines("zeroed", "pos, row_id")}
SELECT as_of, {_DIGEST_TEXT} AS text FROM digest_lines GROUP BY as_of"""
