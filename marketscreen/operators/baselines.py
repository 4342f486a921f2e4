"""Volume baselines that are more robust to past spikes than the trailing mean.

The functions expect deduplicated candles; see ``operators.candles``.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from marketscreen.functions.clock import DAY
from marketscreen.functions.columns import with_pushdown_barrier
from marketscreen.functions.moments import (
    moments,
    pool,
    population_stddev,
    sigma_threshold,
)
from marketscreen.operators.joins import salted_join
from marketscreen.operators.ranking import top_n
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule
from marketscreen.operators.timeline import collect_blocks, with_entry_state
from marketscreen.operators.trailing import with_trailing
from marketscreen.schemas import CANDLE_KEY
from marketscreen.workspace import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
MAD_TO_SD = 1.4826


def _median(sorted_col: str) -> Column:
    size = array_size(sorted_col)
    return (
        get(sorted_col, shiftright(size - 1, 1)) / 2
        + get(sorted_col, shiftright(size, 1)) / 2
    )


def detect_robust_spikes(
    candles: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Detect spikes using the exact median and MAD of the trailing window."""
    size = array_size("volumes")
    median = col("median_volume")

    def collect_baseline(window: WindowSpec) -> dict[str, Column]:
        return {
            "volumes": collect_list("volume").over(window.rangeBetween(-rule.span, -1))
        }

    def exceeds_threshold(mad: Column) -> Column:
        return col("volume") > median + rule.k * MAD_TO_SD * mad

    # The MAD is at least the distance from the median to the nearer quartile. This bound filters
    # out most candles before their absolute deviations are computed and sorted.
    quartile_index = shiftright(size, 2)
    mad_lower_bound = least(
        median - get("volumes", quartile_index),
        get("volumes", size - 1 - quartile_index) - median,
    )
    deviations = transform("volumes", lambda volume: F.abs(volume - median))
    return (
        with_trailing(candles, ["symbol"], "open_time", rule.span, collect_baseline)
        .filter(size >= rule.min_history)
        .withColumn("volumes", with_pushdown_barrier(sort_array("volumes")))
        .withColumn("median_volume", _median("volumes"))
        .filter(exceeds_threshold(mad_lower_bound))
        .withColumn("deviations", with_pushdown_barrier(sort_array(deviations)))
        .withColumn("mad_volume", _median("deviations"))
        .filter(exceeds_threshold(col("mad_volume")))
        .select(*CANDLE_KEY, "volume", "median_volume", "mad_volume")
    )


def _ewma_state(mean: Column, variance: Column) -> Column:
    return struct(mean.alias("mean"), variance.alias("variance"))


def detect_ewma_spikes(
    candles: DataFrame, periods: int = 50, k: float = 3, block: int = DAY
) -> DataFrame:
    """Detect spikes against an EWMA mean and variance with smoothing factor ``2 / (periods + 1)``.

    The recurrence covers a symbol's full history but runs in parallel. Each block is first
    computed independently, as if the history started there. Its result differs from the true state
    only through the decayed weight of earlier blocks, which is corrected as state is propagated
    from block to block.
    """
    alpha = 2 / (periods + 1)

    def update_ewma(state: Column, volume: Column) -> Column:
        delta = volume - state["mean"]
        variance = (1 - alpha) * (state["variance"] + alpha * delta * delta)
        return _ewma_state(state["mean"] + alpha * delta, variance)

    def merge_block(prior: Column, summary: Column) -> Column:
        weight = summary["weight"]
        first = summary["first"]
        local = summary["level"]
        delta = prior["mean"] - first
        correction = (
            prior["variance"]
            + (1 - weight) * delta * delta
            + 2 * delta * (first - local["mean"])
        )
        variance = greatest(local["variance"] + weight * correction, lit(0.0))
        return when(prior.isNull(), local).otherwise(
            _ewma_state(local["mean"] + weight * delta, variance)
        )

    def accumulate_spikes(acc: Column, candle: Column) -> Column:
        state, spikes = acc["level"], acc["spikes"]
        mean = state["mean"]
        stddev = sqrt(state["variance"])
        spike = struct(
            candle["open_time"].alias("open_time"),
            candle["volume"].alias("volume"),
            mean.alias("avg_volume"),
            stddev.alias("sd_volume"),
        )
        appended = when(
            candle["volume"] > mean + k * stddev, array_append(spikes, spike)
        )
        return struct(
            update_ewma(state, candle["volume"]).alias("level"),
            appended.otherwise(spikes).alias("spikes"),
        )

    volumes = col("items.volume")
    initial_state = _ewma_state(get(volumes, 0), lit(0.0))
    block_summary = struct(
        F.pow(1 - alpha, array_size(volumes)).alias("weight"),
        get(volumes, 0).alias("first"),
        aggregate(volumes, initial_state, update_ewma).alias("level"),
    )
    null_state = lit(None).cast("struct<mean: double, variance: double>")
    empty_spikes = array().cast(
        "array<struct<open_time: bigint, volume: double, avg_volume: double, sd_volume: double>>"
    )
    initial_acc = struct(
        coalesce("state", initial_state).alias("level"), empty_spikes.alias("spikes")
    )
    blocks = collect_blocks(candles, ["symbol"], "open_time", ["volume"], block)
    with_state = with_entry_state(
        blocks, ["symbol"], block_summary, null_state, merge_block
    )
    return with_state.select(
        "symbol", inline(aggregate("items", initial_acc, accumulate_spikes)["spikes"])
    )


def sigma_clipped_baseline(
    candles: DataFrame, k: float = 3, tail: int = 1000
) -> DataFrame:
    """Compute each symbol's volume baseline by sigma clipping until no spikes remain.

    Clipping only removes a symbol's largest volumes. Each pass therefore takes the ``tail``
    largest distinct volumes, aggregates the rest, and clips while the cutoff stays within the
    tail. Symbols whose cutoff falls below the tail get another pass over their remaining volumes.
    """
    initial_counters = {"rounds": lit(0), "candle_count": lit(0).cast("bigint")}
    volumes = candles.groupBy("symbol", "volume").count().withColumns(initial_counters)
    converged = []
    while True:
        volumes = materialize(volumes)
        pass_result = materialize(_clip_tail(volumes, k, tail))
        converged.append(pass_result.filter(col("kept").isNotNull()))
        pending = pass_result.filter(col("kept").isNull()).drop("kept")
        if pending.isEmpty():
            break
        volumes = (
            salted_join(
                volumes.drop(*initial_counters), pending, ["symbol"], spread_by="volume"
            )
            .filter(col("volume") <= col("cut"))
            .drop("cut")
        )
    return reduce(DataFrame.unionByName, converged).select(
        "symbol",
        "rounds",
        col("kept.count").alias("kept_count"),
        (col("candle_count") - col("kept.count")).alias("removed_count"),
        col("kept.mean").alias("avg_volume"),
        population_stddev("kept").alias("sd_volume"),
    )


def _clip_tail(volumes: DataFrame, k: float, tail: int) -> DataFrame:
    """Return each symbol's last cutoff (``cut``) and, if converged, its moments (``kept``)."""
    row_moments = moments(col("count"), col("volume"), lit(0.0))
    tail_volumes = top_n(volumes, ["symbol"], [desc("volume")], tail).withColumn(
        "part", row_moments
    )
    tail_minimums = tail_volumes.groupBy("symbol").agg(F.min("volume").alias("floor"))
    below_tail = (
        salted_join(volumes, tail_minimums, ["symbol"], spread_by="volume")
        .filter(col("volume") < col("floor"))
        .groupBy("symbol")
        .agg(pool(row_moments).alias("part"))
    )
    cumulative_window = Window.partitionBy("symbol").orderBy(asc_nulls_first("volume"))
    cumulative_moments = (
        tail_volumes.unionByName(below_tail, allowMissingColumns=True)
        .withColumn("up_to_here", pool("part", cumulative_window))
        .filter(col("volume").isNotNull())
        .groupBy("symbol", "rounds")
        .agg(
            sort_array(collect_list(struct("volume", "up_to_here")), False).alias(
                "steps"
            ),
            F.max(greatest("candle_count", "up_to_here.count")).alias("candle_count"),
        )
    )

    def apply_clip_step(state: Column, step: Column) -> Column:
        stats = step["up_to_here"]
        cutoff = sigma_threshold(stats["mean"], population_stddev(stats), k)
        clipped = state.withField("cut", cutoff).withField(
            "rounds", state["rounds"] + 1
        )
        return (
            when(state["kept"].isNotNull() | (step["volume"] > state["cut"]), state)
            .when(step["volume"] > cutoff, clipped)
            .otherwise(state.withField("kept", stats))
        )

    null_moments = lit(None).cast(
        "struct<count: bigint, mean: double, variance: double>"
    )
    initial_state = struct(
        lit(math.inf).alias("cut"), "rounds", null_moments.alias("kept")
    )
    final_state = aggregate("steps", initial_state, apply_clip_step)
    return cumulative_moments.select(
        "symbol", "candle_count", inline(array(final_state))
    )
