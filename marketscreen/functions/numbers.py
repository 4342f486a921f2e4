"""Numeric parsing, validation and scaling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    log10,
    lower,
    nanvl,
    regexp_extract,
    repeat,
    replace,
    rint,
    struct,
    try_divide,
    when,
)

from marketscreen.functions.columns import any_of, as_column

SUBTOTAL = "struct<exact: decimal(38,12), rest: double>"
_NUMBER = r"^[\x00-\x20]*[+-]?([0-9.]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value)).otherwise(0.0)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if invalid."""
    # A plain cast would also accept Java literals such as "1d", "1f" and "0x1p0".
    is_java_literal = any_of(lower(text).contains(letter) for letter in "dfx")
    number = when(~is_java_literal, text).try_cast("double")
    # Infinity times zero is NaN. Unlike a conditional, this lets Spark parse the string only once.
    return nanvl(number + number * 0, lit(None))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or null if invalid. Accepts ``12.0`` and ``1.2e1``."""
    # Casting to decimal would round, and hang or fail on a huge exponent. Instead, use the double
    # to derive the number of trailing zeros after the significant digits.
    number = text.try_cast("double")
    mantissa = regexp_extract(text, _NUMBER, 1)
    digits = btrim(replace(mantissa, lit(".")), lit("0"))
    zeros = rint(log10(try_divide(F.abs(number), digits.try_cast("double"))))
    sign = when(number < 0, "-").otherwise("")
    normalized = when(number.isNotNull() & mantissa.rlike("^[0.]+$"), "0").when(
        zeros.between(0, 18),
        concat(sign, digits, repeat(lit("0"), zeros.try_cast("int"))),
    )
    return coalesce(text.try_cast("bigint"), normalized.try_cast("bigint"))


def sum_to_subtotal(value: Column | str) -> Column:
    """Sum doubles into a ``SUBTOTAL`` that is independent of summation order.

    Values are summed as decimals, so equal totals compare equal regardless of partitioning. Only
    digits beyond the twelfth decimal place and magnitudes of 1e16 or more are summed as doubles.
    """
    value = as_column(value)
    exact = value.try_cast("decimal(28,12)")
    residual = value - coalesce(exact.cast("double"), lit(0))
    return struct(F.sum(exact).alias("exact"), F.sum(residual).alias("rest"))


def _subtotal_to_double(exact: Column, residual: Column) -> Column:
    return coalesce(exact.cast("double"), lit(0)) + residual


def total(value: Column | str) -> Column:
    """Sum doubles using ``sum_to_subtotal`` and return the result as a double."""
    return _subtotal_to_double(
        sum_to_subtotal(value)["exact"], sum_to_subtotal(value)["rest"]
    )


def sum_subtotals(subtotal_col: str) -> Column:
    return _subtotal_to_double(
        F.sum(f"{subtotal_col}.exact"), F.sum(f"{subtotal_col}.rest")
    )


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1`` if both prices are positive, otherwise null."""
    new, old = as_column(new), as_column(old)
    return when((new > 0) & (old > 0), new / old - 1)


def in_millions(value: Column | str) -> Column:
    return as_column(value) / 1_000_000


def as_percent(fraction: Column | str) -> Column:
    return as_column(fraction) * 100
