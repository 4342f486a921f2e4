"""Candle intervals. Buckets are UTC and half-open."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, struct, trunc

from marketscreen.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    Time,
    floor_to,
    date_to_epoch_ms,
    utc_date,
)

# Venue interval codes and their lengths in ms. Case-sensitive: 1m is a minute and 1M a month.
LENGTHS = {
    "1m": MINUTE,
    "3m": 3 * MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "2h": 2 * HOUR,
    "4h": 4 * HOUR,
    "6h": 6 * HOUR,
    "8h": 8 * HOUR,
    "12h": 12 * HOUR,
    "1d": DAY,
    "3d": 3 * DAY,
    "1w": WEEK,
}
MONTH_CODE = "1M"
ALL_CODES = (*LENGTHS, MONTH_CODE)

_FIRST_MONDAY = 4 * DAY


def validate_code(code: str) -> str:
    if code not in ALL_CODES:
        raise ValueError(
            f"unknown interval {code!r}; choose from {', '.join(ALL_CODES)}"
        )
    return code


def fixed_length(code: str) -> int:
    if validate_code(code) == MONTH_CODE:
        raise ValueError("a month has no fixed length")
    return LENGTHS[code]


def format_interval(length: int) -> str:
    """Format a candle length for report headers, e.g. 3min or 4h."""
    unit, name = next(
        (u for u in ((DAY, "d"), (HOUR, "h")) if length % u[0] == 0), (MINUTE, "min")
    )
    return f"{length / unit:g}{name}"


def spans_days(code: str) -> bool:
    return validate_code(code) == MONTH_CODE or LENGTHS[code] > DAY


def coarser_codes(code: str) -> tuple[str, ...]:
    """Return the intervals that ``code`` candles roll up into evenly."""
    coarser = ALL_CODES[ALL_CODES.index(validate_code(code)) + 1 :]
    return tuple(
        other for other in coarser if LENGTHS.get(other, DAY) % LENGTHS[code] == 0
    )


def bucket(time: Time, code: str) -> Column:
    """Return the bucket containing ``time`` as a struct of interval_code, open_time and close_time.

    Buckets are epoch-aligned, except that weeks start on Monday and months follow calendar
    boundaries.
    """
    if validate_code(code) == MONTH_CODE:
        month = trunc(utc_date(time), "month")
        start = date_to_epoch_ms(month)
        end = date_to_epoch_ms(add_months(month, 1))
    else:
        start = floor_to(time, LENGTHS[code], _FIRST_MONDAY if code == "1w" else 0)
        end = start + LENGTHS[code]
    return struct(
        lit(code).alias("interval_code"),
        start.alias("open_time"),
        (end - 1).alias("close_time"),
    )
