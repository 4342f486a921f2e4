"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    salts: int = 8,
) -> DataFrame:
    """Join ``rows`` to the smaller ``lookup``, salting each join key across ``salts`` tasks.

    Adaptive query execution (AQE) splits a skewed partition only when both join sides read directly
    from a shuffle, which a lookup just aggregated by the same keys does not. Salting makes both
    sides shuffle, so AQE can further split a key that is still skewed across ``salts`` tasks. The
    salt is a hash of the ``spread_by`` column, so it is deterministic across task retries.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
