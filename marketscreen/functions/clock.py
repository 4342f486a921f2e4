"""Arithmetic on UTC epoch milliseconds, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_add,
    try_subtract,
    unix_date,
    when,
)

from marketscreen.functions.columns import as_column

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

CANDLE_LENGTH = 3 * MINUTE
# The venue's clock may lag ours, so a candle is considered final only after this delay.
SETTLING_DELAY = 5 * SECOND

EPOCH = date(1970, 1, 1)

Time = Column | str | int


def floor_to(time: Time, step: Column | int, offset: int = 0) -> Column:
    """Round ``time`` down to ``offset + n * step``, returning null on 64-bit overflow."""
    time = as_column(time)
    return try_subtract(time, pmod(time % step - offset if offset else time, lit(step)))


def ceil_to(time: Time, step: Column | int, offset: int = 0) -> Column:
    """Round ``time`` up to ``offset + n * step``, returning null on 64-bit overflow."""
    time = as_column(time)
    return try_add(time, pmod(offset - time % step, lit(step)))


def daily_times(start: Time, end: Time) -> Column:
    """Return an array of ``start``, ``end`` and a timestamp on every day between them."""
    return array_append(sequence(least(start, end), end, lit(DAY)), as_column(end))


@dataclass(frozen=True)
class TickSchedule:
    """A fixed-interval schedule of report times."""

    every: int
    offset: int

    def at_or_before(self, time: Time) -> Column:
        return floor_to(time, self.every, self.offset)

    def at_or_after(self, time: Time) -> Column:
        return ceil_to(time, self.every, self.offset)


SPIKE_TICKS = TickSchedule(every=CANDLE_LENGTH, offset=SETTLING_DELAY)
HOURLY_TICKS = TickSchedule(every=HOUR, offset=-SECOND)


def utc_date(time: Time) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    days = floor_to(time, DAY) / DAY
    in_range = days.between((date.min - EPOCH).days, (date.max - EPOCH).days)
    return when(in_range, date_from_unix_date(days.cast("int")))


def date_to_epoch_ms(day: Column) -> Column:
    """Return the start of a UTC date in epoch milliseconds."""
    return unix_date(day).cast("bigint") * DAY


def hour_of_day(time: Time) -> Column:
    return floor(pmod(as_column(time), lit(DAY)) / HOUR).cast("int")


def truncate_to_second(time: Time) -> Column:
    """Truncate a timestamp to whole seconds, the precision used by lookback windows."""
    return floor_to(time, SECOND)


def lookback_cutoff(as_of: Time, lookback: int) -> Column:
    """Return the earliest close time in the lookback window ending at ``as_of``.

    A candle is included if it closes strictly after ``as_of - lookback``, compared at second
    precision. A 24-hour window at HH:59:59 therefore contains 479 three-minute candles, not 480.
    """
    return truncate_to_second(as_column(as_of) - lookback) + SECOND


def lookback_expiry(close_time: Time, lookback: int) -> Column:
    """Return the last timestamp whose window still includes a candle; see ``lookback_cutoff``."""
    return try_add(truncate_to_second(close_time), lit(lookback - 1))
