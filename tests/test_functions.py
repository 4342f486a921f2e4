import math
import random
import statistics
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, collect_list, expr, when

from marketscreen.functions import (
    clock,
    intervals,
    moments,
    numbers,
    payloads,
    scalars,
    text,
)
from tests.builders import make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` for each value, in order."""

    def evaluate_expression(expression, values, data_type):
        df = make_df(spark, enumerate(values), f"place int, x {data_type}").select(
            "place", expression
        )
        return [result for _, result in sorted(df.collect())]

    return evaluate_expression


def to_epoch_millis(*parts):
    return int(datetime(*parts, tzinfo=UTC).timestamp()) * 1000


def test_tick_boundaries_are_inclusive(evaluate):
    timestamps = [-1001, -1000, -999, 3_599_000]
    before = evaluate(clock.HOURLY_TICKS.at_or_before("x"), timestamps, "bigint")
    after = evaluate(clock.HOURLY_TICKS.at_or_after("x"), timestamps, "bigint")
    assert before == [-3_601_000, -1000, -1000, 3_599_000]
    assert after == [-1000, -1000, 3_599_000, 3_599_000]


def test_utc_date_handles_boundary_out_of_range_and_null_timestamps(evaluate):
    dates = evaluate(clock.utc_date("x"), [-1, 0, clock.DAY - 1, 2**62, None], "bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None, None]


def test_lookback_window_excludes_candle_immediately_after_expiry(evaluate):
    expiry = clock.lookback_expiry("x", clock.DAY)
    in_window = [
        col("x") >= clock.lookback_cutoff(expiry + offset_ms, clock.DAY)
        for offset_ms in (0, 1)
    ]
    assert (
        evaluate(array(*in_window), [0, 1, 999, 179_999], "bigint")
        == [[True, False]] * 4
    )


@pytest.mark.parametrize(
    ("code", "start", "end"),
    [
        ("1m", (2024, 2, 29, 23, 59), (2024, 3, 1)),
        ("8h", (2024, 2, 29, 16), (2024, 3, 1)),
        ("1w", (2024, 2, 26), (2024, 3, 4)),
        ("1M", (2024, 2, 1), (2024, 3, 1)),
    ],
)
def test_bucket_bounds_for_last_millisecond_of_leap_day(evaluate, code, start, end):
    [actual] = evaluate(
        intervals.bucket("x", code), [to_epoch_millis(2024, 3, 1) - 1], "bigint"
    )
    assert tuple(actual) == (code, to_epoch_millis(*start), to_epoch_millis(*end) - 1)


def test_coarser_codes_returns_only_exact_multiples():
    assert intervals.coarser_codes("3m")[0] == "15m"
    assert intervals.coarser_codes("1d") == ("3d", "1w", "1M")
    assert intervals.coarser_codes("1w") == intervals.coarser_codes("1M") == ()
    with pytest.raises(ValueError, match="unknown interval"):
        intervals.coarser_codes("1H")


def test_parse_number(evaluate):
    cases = {"1.5": 1.5, "-2e3": -2000.0, "7": 7.0}
    cases |= dict.fromkeys(
        [None, "", "x", "NaN", "Infinity", "1e999", "1d", "2F", "0x1p3", "1,5"]
    )
    assert evaluate(numbers.parse_number(col("x")), cases, "string") == list(
        cases.values()
    )


def test_parse_integer(evaluate):
    cases = {"12": 12, "12.0": 12, "1.2E1": 12, str(2**63 - 1): 2**63 - 1}
    cases |= {
        "0e-2000000000": 0,
        "-0.0": 0,
        "0.0012e6": 1200,
        f"{-(2**63)}.00": -(2**63),
    }
    cases |= dict.fromkeys([None, "", "12.5", str(2**63), "NaN", "1e99", ".", "0x"])
    cases |= dict.fromkeys(
        ["1e-2000000000", "1e-10000000", "1e2000000000", f"1.{1:030}"]
    )
    assert evaluate(numbers.parse_integer(col("x")), cases, "string") == list(
        cases.values()
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_total_removes_float_error_and_preserves_cent_precision(spark, partitions):
    cases = {
        0.3: [0.1, 0.2],
        7.0: [0.07] * 100,
        0.0: [0.0],
        5e-324: [5e-324],
        2e300: [1e300] * 2,
    }
    cases |= {
        100_000_000_000.01: [1e11, 0.01],
        100_000_000_000.04: [0.03, 100_000_000_000.01],
    }
    rows = [(expected, value) for expected, values in cases.items() for value in values]
    df = make_df(spark, rows, "wanted double, x double").repartition(partitions)
    assert dict(df.groupBy("wanted").agg(numbers.total("x")).collect()) == {
        n: n for n in cases
    }


def test_tick_rounding_returns_null_on_int64_overflow(evaluate):
    int64_bounds = [-(2**63), 2**63 - 1]
    assert evaluate(
        clock.SPIKE_TICKS.at_or_before("x").isNull(), int64_bounds, "bigint"
    ) == [True, False]
    assert evaluate(
        clock.HOURLY_TICKS.at_or_after("x").isNull(), int64_bounds, "bigint"
    ) == [False, True]


def test_is_json_requires_exactly_one_json_value(evaluate):
    # Synthetic malformed payloads.
    malformed = ["", " ", "[1", "[1]]", "[1] x", "1,2", "1,2]", "['a']", "[NaN]", "<p>"]
    malformed += ["[1],null]", "[1]}", '[1],"value":2', '[1],"0":null}']
    valid = ["[1]", ' {"a": 1, "a": 2}\n', "null", '"text"']
    assert (
        evaluate(payloads.is_json("x"), malformed + valid, "string")
        == [False] * 14 + [True] * 4
    )


def exact_power(base, exponent):
    if base == 0 and exponent < 0:
        return None
    power = Fraction(base) ** exponent
    return (
        None
        if abs(power) > 2**64 or abs(float(power)) >= 2**63
        else math.trunc(float(power))
    )


def test_int_pow_matches_nearest_double_in_dataframe_api_and_sql(spark):
    rng = random.Random(3)
    bases = [
        *range(-11, 12),
        3_037_000_499,
        -(2**63),
        2**63 - 1,
        *rng.sample(range(2**21), 60),
    ]
    pairs = [(base, exponent) for base in bases for exponent in range(-3, 66)]
    scalars.register_sql_functions(spark)
    powers_df = make_df(spark, pairs, "b bigint, e bigint").select(
        "b", "e", scalars.int_pow("b", "e"), expr("int_pow(b, e)")
    )
    for base, exponent, api_result, sql_result in powers_df.collect():
        assert api_result == sql_result == exact_power(base, exponent), (base, exponent)
    assert exact_power(3, 39) == 4052555153018976256


def test_rand63_is_uniform_and_deterministic(spark):
    count = 20_000
    scalars.register_sql_functions(spark)
    samples = dict(
        spark.range(count).select("id", scalars.rand63("id", seed=42)).collect()
    )
    repartitioned_df = (
        spark.range(count).repartition(5).selectExpr("id", "rand63(id, 42)")
    )
    reseeded_rows = spark.range(count).select(scalars.rand63("id", seed=43)).collect()

    assert dict(repartitioned_df.collect()) == samples
    assert len({*samples.values(), *(value for (value,) in reseeded_rows)}) == 2 * count
    assert min(samples.values()) >= 0
    for bit in range(63):
        bit_frequency = statistics.fmean(value >> bit & 1 for value in samples.values())
        assert abs(bit_frequency - 0.5) < 3 / math.sqrt(count)
    assert abs(
        statistics.correlation(list(samples), list(samples.values()))
    ) < 6 / math.sqrt(count)


@pytest.mark.parametrize(
    "values",
    [
        [2, 4, 4, 4, 5, 5, 7, 9],
        [2],
        [0.1] * 49,
        [1e9 + step % 3 / 8 for step in range(50)],
    ],
    ids=["textbook", "single", "flat", "large and close"],
)
def test_all_moment_aggregations_match_exact_arithmetic(spark, values):
    df = make_df(
        spark, [(math.isqrt(i), x) for i, x in enumerate(values)], "part int, x double"
    )
    partial_moments_df = df.groupBy("part").agg(moments.summarize("x").alias("m"))
    is_first_part = col("part") == 0
    subset_moments = (
        moments.summarize(when(condition, col("x")))
        for condition in (is_first_part, ~is_first_part)
    )
    summaries = (
        df.agg(
            moments.summarize("x"),
            moments.merge_moments(*subset_moments),
            moments.summarize_array(collect_list("x")),
        ).first()
        + partial_moments_df.agg(moments.pool("m")).first()
    )

    for count, mean, variance in summaries:
        assert count == len(values)
        assert mean == pytest.approx(
            statistics.mean(values), rel=1e-14 if variance else 0, abs=0
        )
        assert variance == pytest.approx(statistics.pvariance(values), rel=1e-5, abs=0)


def test_format_line_pads_by_character_count_without_truncating(evaluate):
    lines = evaluate(
        text.format_line("%4s|", "x"), ["", "星", "🚀🚀", "toolong"], "string"
    )
    assert lines == ["    |", "   星|", "  🚀🚀|", "toolong|"]


def test_format_line_rounds_decimal_halves_away_from_zero(evaluate):
    line_expr = text.format_line("%8.4f%%", numbers.as_percent("x"))
    lines = evaluate(line_expr, [0.0123455, -0.0123455, 0.01234549, -1e-20], "double")
    assert lines == ["  1.2346%", " -1.2346%", "  1.2345%", " -0.0000%"]
