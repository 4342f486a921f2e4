"""Parameter tuning, summaries and analysis of the spike screen over deduplicated candles."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from marketscreen.functions.clock import CANDLE_LENGTH, DAY, MINUTE, floor_to
from marketscreen.functions.columns import scan
from marketscreen.functions.intervals import LENGTHS, bucket
from marketscreen.functions.numbers import relative_change, total
from marketscreen.operators.joins import salted_join
from marketscreen.operators.ranking import scalar_aggregate, top_n
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule, with_baseline
from marketscreen.operators.timeline import (
    collect_blocks,
    explode_range,
    sessionize,
    with_entry_state,
)
from marketscreen.operators.trades import (
    distinct_trades,
    notional,
    trade_time,
    usable_trades,
)
from marketscreen.schemas import CANDLE_KEY
from marketscreen.workspace import materialize


def sweep_thresholds(
    candles: DataFrame,
    lookback_minutes: Sequence[int],
    sigma_multipliers: Sequence[float],
) -> DataFrame:
    """Count the alerts for each combination of lookback and standard deviation multiplier."""

    def count_alerts(minutes: int) -> DataFrame:
        rules = [SpikeRule(lookback=minutes * MINUTE, k=k) for k in sigma_multipliers]
        symbol_counts = (
            with_baseline(candles, rules[0])
            .groupBy("symbol")
            .agg(
                count_if(rules[0].has_baseline()).alias("judged"),
                array(*(count_if(rule.is_spike()) for rule in rules)).alias("spikes"),
            )
        )
        metrics = (
            struct(
                lit(minutes).alias("lookback_minutes"),
                lit(k).alias("k"),
                zeroifnull(F.sum("judged")).alias("judged_count"),
                zeroifnull(F.sum(col("spikes")[index])).alias("spike_count"),
                count_if(col("spikes")[index] > 0).alias("symbol_count"),
            )
            for index, k in enumerate(sigma_multipliers)
        )
        return symbol_counts.agg(array(*metrics).alias("outcomes")).select(
            inline("outcomes")
        )

    return reduce(DataFrame.unionByName, map(count_alerts, lookback_minutes))


def spikes_by_interval(
    candles: DataFrame, codes: Sequence[str], rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Resample candles to each interval and find spikes, keeping ``rule``'s baseline bar count."""
    if not set(codes) <= set(LENGTHS):
        raise ValueError(
            f"intervals must have a fixed length, unlike some of {tuple(codes)}"
        )
    lengths = create_map(
        *(lit(item) for code in codes for item in (code, LENGTHS[code]))
    )
    buckets = inline(
        array(*(bucket("open_time", code) for code in dict.fromkeys(codes)))
    )
    resampled = (
        candles.select("symbol", "volume", buckets)
        .groupBy("interval_code", *CANDLE_KEY)
        .agg(total("volume").alias("volume"))
        .withColumn("slot", floor(col("open_time") / lengths[col("interval_code")]))
    )
    slot_rule = replace(rule, lookback=rule.lookback // rule.interval, interval=1)
    enriched = with_baseline(
        resampled, slot_rule, keys=["interval_code", "symbol"], time="slot"
    )
    return enriched.filter(rule.is_spike()).drop("slot")


def merge_spike_episodes(spikes: DataFrame, max_gap: int = 15 * MINUTE) -> DataFrame:
    """Sessionize each symbol's spikes, merging those that open at most ``max_gap`` apart."""
    events = spikes.withColumns(
        {
            "spike_count": lit(1),
            "sum_volume": col("volume"),
            "peak_volume": col("volume"),
        }
    )
    aggregations = {"spike_count": F.sum, "sum_volume": F.sum, "peak_volume": F.max}
    episodes = sessionize(events, ["symbol"], "open_time", max_gap, aggregations)
    return episodes.withColumnsRenamed(
        {"run_start": "first_open_time", "run_end": "last_open_time"}
    )


def compute_forward_returns(
    spikes: DataFrame, candles: DataFrame, horizons: Mapping[str, int]
) -> DataFrame:
    """Compute the return from each spike to the candle that opens exactly one horizon later."""
    future_closes = candles.select(
        "symbol", col("open_time").alias("target"), col("close").alias("later_close")
    )
    target_times = array(*(col("open_time") + horizon for horizon in horizons.values()))
    elapsed = col("target") - col("open_time")
    change = relative_change("later_close", "close")
    targets = materialize(
        spikes.select(
            *CANDLE_KEY, "volume", "close", explode(target_times).alias("target")
        )
    )
    join_keys = ["symbol", "target"]
    return (
        targets.join(
            future_closes.join(targets, join_keys, "left_semi"), join_keys, "left"
        )
        .groupBy(*CANDLE_KEY, "volume", "close")
        .agg(
            *(
                F.max(when(elapsed == gap, change)).alias(name)
                for name, gap in horizons.items()
            )
        )
    )


def compute_spike_breadth(
    candles: DataFrame, rule: SpikeRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the share of symbols that spike at each open time, to detect market-wide bursts."""
    is_spike = col("is_spike")
    volume_desc_key = struct((-col("volume")).alias("smallness"), "symbol")
    return (
        with_baseline(candles, rule)
        .filter(rule.has_baseline())
        .withColumn("is_spike", rule.is_spike())
        .groupBy("open_time")
        .agg(
            count("*").alias("judged_count"),
            count_if(is_spike).alias("spike_count"),
            (count_if(is_spike) / count("*")).alias("spike_share"),
            F.sum(when(is_spike, col("volume")).otherwise(0.0)).alias("spike_volume"),
            F.min(when(is_spike, volume_desc_key))["symbol"].alias("top_symbol"),
        )
    )


def find_largest_trades(spikes: DataFrame, trades: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` trades by notional during each spike, with the total trade count.

    ``trades`` is the raw trade feed. The range join is rewritten as an equi-join on the
    three-minute slots that a spike covers, clipped to the time range of the trades.
    """
    valid_trades = usable_trades(trades)
    start_time = greatest(
        "open_time", scalar_aggregate(valid_trades, F.min(trade_time()))
    )
    end_time = least("close_time", scalar_aggregate(valid_trades, F.max(trade_time())))
    ranges = spikes.select(
        *CANDLE_KEY, start_time.alias("first"), end_time.alias("last")
    )
    slots = materialize(
        explode_range(
            ranges, floor_to("first", CANDLE_LENGTH), "last", CANDLE_LENGTH, "slot"
        )
    )
    # If the slots are small enough to broadcast, Spark filters the trades before deduplicating.
    spike_trades = materialize(
        distinct_trades(trades)
        .withColumn("slot", floor_to(trade_time(), CANDLE_LENGTH))
        .transform(
            salted_join, slots, ["symbol", "slot"], "left_semi", spread_by="trade_id"
        )
        .transform(salted_join, slots, ["symbol", "slot"], spread_by="trade_id")
        .filter(trade_time().between(col("first"), col("last")))
        .select(*CANDLE_KEY, "trade_id", notional().alias("notional"))
    )
    trade_counts = spike_trades.groupBy(*CANDLE_KEY).agg(
        count("*").alias("trade_count")
    )
    top_trades = top_n(spike_trades, CANDLE_KEY, [desc("notional"), "trade_id"], n)
    return top_trades.join(trade_counts, list(CANDLE_KEY)).select(
        *CANDLE_KEY, "rank", "trade_id", col("notional").cast("double"), "trade_count"
    )


def apply_alert_cooldown(
    spikes: DataFrame, cooldown: int = 30 * MINUTE, block: int = DAY
) -> DataFrame:
    """Throttle alerts per symbol, suppressing spikes for ``cooldown`` after each alert sent.

    Whether a spike is sent depends on all earlier spikes. However, only a block's first few spikes
    can be its first alert, so each block precomputes its last alert for each of these candidates.
    A sequential scan over the blocks then selects the candidate that applies.
    """

    def should_send(open_time: Column, last_sent: Column) -> Column:
        return last_sent.isNull() | (open_time >= last_sent + cooldown)

    def update_state(last_sent: Column, open_time: Column) -> Column:
        return when(should_send(open_time, last_sent), open_time).otherwise(last_sent)

    def apply_transition(last_sent: Column, transitions: Column) -> Column:
        eligible = F.filter(transitions, lambda x: should_send(x["opening"], last_sent))
        return coalesce(get(eligible, 0)["last_sent"], last_sent)

    open_times = col("items.open_time")
    early_count = array_size(
        F.filter(open_times, lambda time: time < col("block") + cooldown)
    )
    transitions = transform(
        F.slice(open_times, 1, early_count + 1),
        lambda start: struct(
            start.alias("opening"),
            aggregate(open_times, start, update_state).alias("last_sent"),
        ),
    )
    blocks = collect_blocks(spikes, ["symbol"], "open_time", ["volume"], block)
    initial_state = lit(None).cast("bigint")
    states = F.slice(
        scan(open_times, col("state"), update_state), 2, array_size(open_times)
    )
    was_sent = col("items.open_time") == col("sender")
    return (
        with_entry_state(
            blocks, ["symbol"], transitions, initial_state, apply_transition
        )
        .withColumn("sender", states)
        .select("symbol", inline(arrays_zip("items", "sender")))
        .groupBy("symbol", col("sender").alias("open_time"))
        .agg(
            F.max(when(was_sent, col("items.volume"))).alias("volume"),
            count_if(~was_sent).alias("suppressed_count"),
        )
    )
