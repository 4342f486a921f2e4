"""Integer exponentiation and deterministic random numbers for DataFrames and SQL screens."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# pow() may be off by one ULP but is exact below 2^53, which covers any 64-bit power with its
# exponent halved. The two half powers are multiplied as integers and then rounded once.
_HALF_POWER = "try_cast(pow({base}, shiftright({exponent}, 1)) AS BIGINT)"
_ODD_FACTOR = "if({exponent} % 2 = 0, 1, {base})"
_NEAREST = (
    f"double(try_multiply(try_multiply({_HALF_POWER}, {_HALF_POWER}), {_ODD_FACTOR}))"
)
_INT_POW = f"if(abs({_NEAREST}) < pow(2, 63), bigint({_NEAREST}), NULL)"

_RAND63 = "shiftrightunsigned(xxhash64(bigint({seed}), {keys}), 1)"


def int_pow(base: str, exponent: str) -> Column:
    """Return the double nearest to ``base ** exponent``, truncated to a 64-bit integer.

    Both arguments are column names or SQL expressions. ``2 ** -1`` is 0, results above 2^53 lose
    precision, and infinite or overflowing results are null.
    """
    return expr(_INT_POW.format(base=f"({base})", exponent=f"({exponent})"))


def rand63(*key_cols: str, seed: int = 0) -> Column:
    """Return a pseudo-random integer in [0, 2^63 - 1] determined by the key columns and seed.

    Unlike ``rand()``, a row's value is stable across task retries and repartitioning.
    """
    return expr(_RAND63.format(seed=int(seed), keys=", ".join(key_cols)))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``int_pow(base, exponent)`` and ``rand63(id, seed)`` as temporary SQL functions."""
    definitions = {
        "int_pow(base BIGINT, exponent BIGINT)": _INT_POW.format(
            base="base", exponent="exponent"
        ),
        "rand63(id BIGINT, seed BIGINT)": _RAND63.format(seed="seed", keys="id"),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS BIGINT RETURN {body}"
        )
