"""Fixed-width text formatting for chat messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    signum,
)

from marketscreen.functions.columns import as_column

FENCE_OPEN, FENCE_CLOSE = "``` ", " ```"

_FIELD = re.compile(r"%(?P<width>\d+)(?:s|\.(?P<decimals>\d+)f)")

# Extra digits kept beyond the printed precision; the rest are treated as floating-point error.
_GUARD_DIGITS = 7


def format_line(template: str, *values: Column | str) -> Column:
    """Format values with a printf template of ``%Ns`` and ``%N.Df`` fields, without truncation.

    Widths count code points, whereas Java would count an emoji as two characters. Ties round away
    from zero even when floating-point error leaves them slightly short, as in ``100 * 0.0123455``.
    """
    format_args = []
    for field, value in zip(
        _FIELD.finditer(template), map(as_column, values), strict=True
    ):
        if field["decimals"] is None:
            width = greatest(length(value), lit(int(field["width"])))
            format_args.append(lpad(value, width, " "))
        else:
            scale = int(field["decimals"]) + _GUARD_DIGITS
            format_args.append(signum(value) * F.round(F.abs(value), scale))
    return format_string(template, *format_args)


def code_fence(text: Column | str) -> Column:
    """Wrap text in a Markdown code block, without escaping anything."""
    return concat(lit(FENCE_OPEN), text, lit(FENCE_CLOSE))
