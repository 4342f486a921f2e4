"""Volume spike detection: flag candles whose volume is far above their symbol's recent mean.

The functions expect validated candles; see ``operators.candles``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from marketscreen.functions.clock import (
    CANDLE_LENGTH,
    MINUTE,
    SETTLING_DELAY,
    TickSchedule,
    floor_to,
    lookback_expiry,
)
from marketscreen.functions.columns import with_pushdown_barrier
from marketscreen.functions.intervals import fixed_length
from marketscreen.functions.moments import (
    merge_moments,
    exceeds_sigma,
    pool,
    population_stddev,
    summarize,
    summarize_array,
)
from marketscreen.operators.candles import (
    filter_closed_as_of,
    get_latest_open_times,
    filter_trailing_window,
)
from marketscreen.operators.joins import salted_join
from marketscreen.operators.ranking import scalar_aggregate
from marketscreen.operators.timeline import explode_range
from marketscreen.operators.trailing import with_trailing_moments
from marketscreen.schemas import CANDLE_KEY
from marketscreen.workspace import materialize

LatestMode = Literal["any_symbol", "per_symbol"]
_LATEST_KEYS = {"any_symbol": ["open_time"], "per_symbol": ["symbol", "open_time"]}


@dataclass(frozen=True)
class SpikeRule:
    """Volume must strictly exceed the baseline's mean plus ``k`` population standard deviations.

    The lookback includes the current candle, so 150 minutes gives a 49-candle baseline. Baselines
    are time-based, so gaps shrink them. The default ``min_history`` requires only one candle.
    """

    lookback: int = 150 * MINUTE
    k: float = 3
    min_history: int = 1
    interval: int = CANDLE_LENGTH

    def __post_init__(self) -> None:
        if not 0 < self.interval < self.lookback:
            raise ValueError("the lookback must be longer than one interval")
        if self.k < 0 or self.min_history < 1:
            raise ValueError(
                "k must not be negative, and min_history must be at least 1"
            )

    @classmethod
    def for_interval(cls, code: str) -> "SpikeRule":
        """Return the default rule for a candle interval, with a lookback of 50 intervals."""
        return cls(lookback=50 * fixed_length(code), interval=fixed_length(code))

    @property
    def ticks(self) -> TickSchedule:
        """The evaluation schedule: each candle close plus the settling delay."""
        return TickSchedule(self.interval, SETTLING_DELAY)

    @property
    def span(self) -> int:
        """The maximum difference in open time between a candle and those in its baseline."""
        return self.lookback - self.interval

    def has_baseline(self) -> Column:
        return col("baseline_count") >= self.min_history

    def is_spike(self, volume_col: str = "volume") -> Column:
        return self.has_baseline() & exceeds_sigma(
            volume_col, "avg_volume", "sd_volume", self.k
        )


DEFAULT_RULE = SpikeRule()


def unpack_baseline(df: DataFrame) -> DataFrame:
    """Unpack the ``past`` moments struct into the baseline columns used by ``SpikeRule``."""
    columns = {
        "baseline_count": col("past.count"),
        "avg_volume": col("past.mean"),
        "sd_volume": population_stddev("past"),
    }
    return df.withColumns(columns).drop("past")


def get_latest_keys(candles: DataFrame, latest: LatestMode = "any_symbol") -> DataFrame:
    """Return the join keys that identify the latest candles.

    With ``any_symbol``, each symbol's maximum open time applies to all symbols. One stale symbol
    then causes other symbols' old candles to be treated as latest; ``per_symbol`` avoids that.
    """
    if latest not in _LATEST_KEYS:
        raise ValueError(
            f"latest must be one of {', '.join(_LATEST_KEYS)}, not {latest!r}"
        )
    return materialize(
        get_latest_open_times(candles).select(*_LATEST_KEYS[latest]).distinct()
    )


def get_latest_candles(candles: DataFrame, marks: DataFrame) -> DataFrame:
    """Return candles matching the keys in ``marks``, whose minimum open time bounds the scan."""
    recent = candles.filter(
        col("open_time") >= scalar_aggregate(marks, F.min("open_time"))
    )
    return salted_join(recent, marks, marks.columns, "left_semi", spread_by="candle_id")


def history_candles(candles: DataFrame, marks: DataFrame) -> DataFrame:
    return salted_join(
        candles, marks, marks.columns, "left_anti", spread_by="candle_id"
    )


def get_candidate_candles(candles: DataFrame) -> DataFrame:
    """Return the latest candles in ``any_symbol`` mode, flagging each symbol's own latest."""
    per_symbol_keys = get_latest_keys(candles, "per_symbol")
    latest = get_latest_candles(
        candles, materialize(per_symbol_keys.select("open_time").distinct())
    )
    flags = per_symbol_keys.withColumn("is_own_newest", lit(True))
    flagged = salted_join(latest, flags, CANDLE_KEY, "left", spread_by="candle_id")
    return flagged.fillna({"is_own_newest": False})


def _compute_baselines(history: DataFrame, as_of: int, rule: SpikeRule) -> DataFrame:
    recent = filter_trailing_window(history, as_of, rule.lookback)
    return unpack_baseline(
        recent.groupBy("symbol").agg(summarize("volume").alias("past"))
    )


def join_baseline(latest: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join the latest candles to their symbol's baseline, dropping candles without one."""
    return salted_join(latest, baselines, ["symbol"], spread_by="candle_id")


def volume_baseline(
    candles: DataFrame,
    as_of: int,
    rule: SpikeRule = DEFAULT_RULE,
    latest: LatestMode = "any_symbol",
) -> DataFrame:
    """Return each symbol's baseline and alert threshold at ``as_of``, whether or not it alerts."""
    closed = filter_closed_as_of(candles, as_of)
    baselines = _compute_baselines(
        history_candles(closed, get_latest_keys(closed, latest)), as_of, rule
    )
    return baselines.withColumn(
        "threshold", col("avg_volume") + rule.k * col("sd_volume")
    )


def screen_latest(
    candles: DataFrame,
    now: int,
    rule: SpikeRule = DEFAULT_RULE,
    latest: LatestMode = "any_symbol",
) -> DataFrame:
    """Return the latest candles that spike, with their baselines. Duplicates count separately."""
    latest_keys = get_latest_keys(candles, latest)
    baselines = _compute_baselines(history_candles(candles, latest_keys), now, rule)
    return join_baseline(get_latest_candles(candles, latest_keys), baselines).filter(
        rule.is_spike()
    )


def volume_spikes(
    candles: DataFrame,
    as_of: int,
    rule: SpikeRule = DEFAULT_RULE,
    latest: LatestMode = "any_symbol",
) -> DataFrame:
    """Run ``screen_latest`` at ``as_of``, using only candles that had closed by then."""
    return screen_latest(filter_closed_as_of(candles, as_of), as_of, rule, latest)


def with_baseline(
    candles: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    keys: Sequence[str] = ("symbol",),
    time: str = "open_time",
) -> DataFrame:
    """Add baseline_count, avg_volume and sd_volume to ``candles``, which must be deduplicated."""
    return unpack_baseline(
        with_trailing_moments(candles, keys, time, rule.span, col("volume"))
    )


def find_spikes(candles: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Return all spikes in deduplicated candles, using each symbol's own trailing baseline."""
    return with_baseline(candles, rule).filter(rule.is_spike())


def spike_history(candles: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Like ``find_spikes``, but allow duplicates: each counts toward baselines and can spike.

    Duplicates are pre-aggregated into moments, so the window sees one row per candle key. Unique
    candles keep their id; only duplicated keys that can spike are joined back to the input.
    """
    aggregated = candles.groupBy(*CANDLE_KEY).agg(
        summarize("volume").alias("copies"),
        F.max("volume").alias("volume"),
        when(count("*") == 1, F.max("candle_id")).alias("candle_id"),
    )
    windowed = with_trailing_moments(
        aggregated, ["symbol"], "open_time", rule.span, col("copies"), aggregate=pool
    )
    candidates = materialize(
        unpack_baseline(windowed).filter(rule.is_spike()).drop("copies")
    )
    dup_keys = materialize(
        candidates.filter(col("candle_id").isNull()).drop("candle_id", "volume")
    )
    duplicates = candles.select(*CANDLE_KEY, "candle_id", "volume").join(
        dup_keys, list(CANDLE_KEY)
    )
    return candidates.dropna(subset="candle_id").unionByName(
        duplicates.filter(rule.is_spike())
    )


def spikes_on_arrival(
    batch: DataFrame, history: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the spikes in ``batch``, evaluating each candle only against earlier arrivals.

    Both inputs must be deduplicated and must not overlap. Most candles arrive in event-time order
    and count toward every later baseline in range. Only the few late candles need their arrival
    order compared with that of each evaluated candle.
    """
    arrival_order = struct("is_new", "fetched_at", "candle_id")
    columns = [*CANDLE_KEY, "volume", "fetched_at", "candle_id"]
    block = floor_to("open_time", rule.span)
    blocks = batch.select(
        "symbol", explode(array(block, block - rule.span)).alias("page")
    )
    context = history.withColumn("page", block).join(
        blocks.distinct(), blocks.columns, "left_semi"
    )
    candles = batch.select(*columns, lit(True).alias("is_new")).unionByName(
        context.select(*columns, lit(False).alias("is_new"))
    )

    def flag_late(window: WindowSpec) -> dict[str, Column]:
        return {
            "overtaken": arrival_order
            > F.min(arrival_order).over(window.orderBy(desc("open_time")))
        }

    def collect_late(window: WindowSpec) -> dict[str, Column]:
        candle = struct("open_time", arrival_order.alias("arrival"), "volume")
        return {"stragglers": collect_list(when(col("overtaken"), candle)).over(window)}

    def in_baseline(late_candle: Column) -> Column:
        age = col("open_time") - late_candle["open_time"]
        return age.between(1, rule.span) & (late_candle["arrival"] < arrival_order)

    in_order_volume = when(~col("overtaken"), col("volume"))
    windowed = with_trailing_moments(
        candles,
        ["symbol"],
        "open_time",
        rule.span,
        in_order_volume,
        flag_late,
        collect_late,
    )
    enriched = (
        windowed.filter("is_new")
        .withColumn(
            "rest",
            with_pushdown_barrier(
                summarize_array(F.filter("stragglers", in_baseline)["volume"])
            ),
        )
        .select(
            *columns,
            with_pushdown_barrier(merge_moments(col("past"), col("rest"))).alias(
                "past"
            ),
        )
    )
    return unpack_baseline(enriched).filter(rule.is_spike())


def with_first_tick(candles: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Add ``seen_from``: the first tick at which a candle is both closed and fetched.

    A tick includes the polls made in its own interval. Candles that close after the last tick
    representable in 64 bits are dropped.
    """
    fetch_tick = floor_to("fetched_at", rule.interval) + rule.ticks.offset
    close_tick = rule.ticks.at_or_after("close_time")
    visible = candles.filter(close_tick.isNotNull())
    return visible.withColumn("seen_from", greatest(fetch_tick, close_tick))


def latest_keys_at_ticks(
    updates: DataFrame, runs: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Compute ``get_latest_keys`` for each tick of each run, from ``since`` through ``until``.

    ``updates`` holds the open_time observed for each run and symbol at the tick ``seen_from``.
    That value remains the symbol's latest until a greater one is observed.
    """
    tick_window = Window.partitionBy("started_at", "symbol").orderBy("seen_from")
    validity_ranges = (
        salted_join(updates, runs, ["started_at"], spread_by="symbol")
        .select(
            "started_at",
            F.max("open_time").over(tick_window).alias("open_time"),
            greatest("seen_from", rule.ticks.at_or_after("since")).alias("first"),
            least(lead("seen_from").over(tick_window) - 1, "until").alias("last"),
        )
        .distinct()
    )
    ticks = explode_range(validity_ranges, "first", "last", rule.interval, "as_of")
    return ticks.select("started_at", "as_of", "open_time").distinct()


def spikes_at_ticks(
    candles: DataFrame, marks: DataFrame, min_since: int, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Compute ``volume_spikes`` at each tick in ``marks``, using only candles fetched by then.

    Candles must include their run's ``started_at``, ``since`` and ``until``, with ``since`` at or
    after ``min_since``. Each duplicate counts toward baselines and raises its own alert.
    """
    with_ticks = with_first_tick(candles, rule)
    start = greatest("seen_from", rule.ticks.at_or_after("since"))
    end = least(lookback_expiry("close_time", rule.lookback), "until")
    ticks = when(start <= end, sequence(start, end, lit(rule.interval)))
    baselines = (
        filter_trailing_window(with_ticks, min_since, rule.lookback)
        .withColumn("as_of", explode(ticks))
        .transform(history_candles, marks)
        .groupBy("started_at", "as_of", "symbol")
        .agg(summarize("volume").alias("past"))
    )
    latest = with_ticks.join(marks, ["started_at", "open_time"])
    visible = latest.filter(col("seen_from") <= col("as_of"))
    join_keys = ["started_at", "as_of", "symbol"]
    enriched = salted_join(
        visible, unpack_baseline(baselines), join_keys, spread_by="candle_id"
    )
    return enriched.filter(rule.is_spike())
