"""Rankings within futures snapshots, and price moves derived from candles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    inline,
    left,
    length,
    lit,
    max_by,
    struct,
    when,
)

from marketscreen.functions.clock import HOUR, floor_to
from marketscreen.functions.numbers import finite_or_zero, is_finite, relative_change
from marketscreen.operators.catalog import QUOTE_ASSET
from marketscreen.operators.ranking import (
    deduplicate_by_lowest_id,
    with_row_numbers,
    top_n,
)
from marketscreen.operators.timeline import with_previous
from marketscreen.operators.trailing import as_of_join, with_trailing
from marketscreen.schemas import QUOTE_METRICS

HORIZONS = (1, 24)
DIRECTIONS = ("gains", "loss")
VOLUME_LIST_SIZE = 10
MOVERS_LIST_SIZE = 5
PERPETUAL_SUFFIX = "-PERP"

# Sort columns that restore the venue's row order within a stored snapshot.
STORED_ORDER = ("pos", "row_id")


def with_zero_defaults(snapshots: DataFrame) -> DataFrame:
    """Replace null and non-finite metrics with 0 for ranking and display."""
    return snapshots.withColumns({name: finite_or_zero(name) for name in QUOTE_METRICS})


def number_snapshot_rows(
    snapshots: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Add ``id``, which numbers the rows of each snapshot from 1 in the venue's order."""
    return with_row_numbers(snapshots, ["snapshot_time"], order, "id")


def top_snapshot_volume(
    snapshots: DataFrame, n: int = VOLUME_LIST_SIZE, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Return the top ``n`` rows of each snapshot by quote volume."""
    return top_n(snapshots, ["snapshot_time"], [desc("volume"), "symbol", *order], n)


def _rank_changes(
    df: DataFrame,
    time_col: str,
    changes: Mapping[int, Column],
    directions: Sequence[str],
    tiebreakers: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` changes per time, horizon and direction in one pass over ``df``."""
    if not directions or not set(directions) <= set(DIRECTIONS):
        raise ValueError(
            f"directions must be among {DIRECTIONS}, not {tuple(directions)}"
        )
    combinations = array(
        *(
            struct(
                lit(horizon).alias("horizon"),
                lit(direction).alias("direction"),
                change.alias("change"),
            )
            for horizon, change in changes.items()
            for direction in dict.fromkeys(directions)
        )
    )
    sort_key = when(col("direction") == "gains", -col("change")).otherwise(
        col("change")
    )
    candidates = df.select("*", inline(combinations)).filter(col("change").isNotNull())
    return top_n(
        candidates, [time_col, "horizon", "direction"], [sort_key, *tiebreakers], n
    )


def top_movers(
    snapshots: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    directions: Sequence[str] = DIRECTIONS,
    n: int = MOVERS_LIST_SIZE,
    order: Sequence[str] = STORED_ORDER,
) -> DataFrame:
    """Return each snapshot's top ``n`` gainers or losers over 1 or 24 hours.

    The sign is not checked, so in a rising market a loser may have a positive change.
    """
    if not horizons or not set(horizons) <= set(HORIZONS):
        raise ValueError(f"horizons must be among {HORIZONS}, not {tuple(horizons)}")
    changes = {horizon: col(f"change_{horizon}h") for horizon in horizons}
    ranked = _rank_changes(
        snapshots, "snapshot_time", changes, directions, ["symbol", *order], n
    )
    return ranked.drop("change")


def digest_lines(
    snapshots: DataFrame, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Return each snapshot's digest rows: top volume, one-hour gainers and one-hour losers."""
    section_specs = {
        "volume": (-col("volume"), VOLUME_LIST_SIZE),
        "gains": (-col("change_1h"), MOVERS_LIST_SIZE),
        "loss": (col("change_1h"), MOVERS_LIST_SIZE),
    }
    sections = (
        struct(
            lit(name).alias("section"),
            sort_key.alias("sort_key"),
            lit(size).alias("size"),
        )
        for name, (sort_key, size) in section_specs.items()
    )
    ranked = top_n(
        snapshots.select("*", inline(array(*sections))),
        ["snapshot_time", "section"],
        ["sort_key", "symbol", *order],
        max(VOLUME_LIST_SIZE, MOVERS_LIST_SIZE),
    )
    return ranked.filter(col("rank") <= col("size")).select(
        col("snapshot_time").alias("as_of"),
        "section",
        "rank",
        "symbol",
        "last",
        "change_1h",
        "change_24h",
        "volume",
    )


def candle_movers(
    candles: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    directions: Sequence[str] = DIRECTIONS,
    n: int = MOVERS_LIST_SIZE,
) -> DataFrame:
    """Rank hourly gainers and losers from deduplicated candles, for venues without change metrics.

    An hour's price is its last positive close. Symbols without a price exactly one horizon
    earlier are excluded from that horizon's rankings.
    """
    hourly_prices = (
        candles.filter(col("close") > 0)
        .groupBy("symbol", floor_to("open_time", HOUR).alias("hour_start"))
        .agg(max_by("close", "open_time").alias("close"))
    )
    lagged_prices = with_trailing(
        hourly_prices,
        ["symbol"],
        "hour_start",
        max(horizons) * HOUR,
        lambda window: {
            f"close_{hours}": F.max("close").over(
                window.rangeBetween(-hours * HOUR, -hours * HOUR)
            )
            for hours in horizons
        },
    )
    changes = {hours: relative_change("close", f"close_{hours}") for hours in horizons}
    ranked = _rank_changes(
        lagged_prices, "hour_start", changes, directions, ["symbol"], n
    )
    return ranked.select(
        "hour_start", "horizon", "direction", "rank", "symbol", "close", "change"
    )


def open_interest_movers(snapshots: DataFrame, n: int = VOLUME_LIST_SIZE) -> DataFrame:
    """Rank contracts by absolute change from their last known open interest. 0 means unknown."""
    valid_snapshots = snapshots.filter(
        is_finite("open_interest") & (col("open_interest") > 0)
    )
    deduplicated = deduplicate_by_lowest_id(
        valid_snapshots, ["snapshot_time", "symbol"], "row_id"
    )
    changes = (
        with_previous(
            deduplicated,
            ["symbol"],
            "snapshot_time",
            ["snapshot_time", "open_interest"],
        )
        .filter(col("previous").isNotNull())
        .withColumn(
            "interest_change", col("open_interest") - col("previous.open_interest")
        )
    )
    return top_n(
        changes, ["snapshot_time"], [F.abs("interest_change").desc(), "symbol"], n
    ).select(
        "snapshot_time",
        "rank",
        "symbol",
        "open_interest",
        col("previous.snapshot_time").alias("previous_time"),
        "interest_change",
    )


def cross_venue_prices(
    snapshots: DataFrame, candles: DataFrame, tolerance: int = HOUR
) -> DataFrame:
    """Compare each perpetual's price with its asset's last close in deduplicated ``candles``."""
    base_asset = left("symbol", length("symbol") - len(PERPETUAL_SUFFIX))
    quotes = snapshots.filter(
        col("symbol").endswith(PERPETUAL_SUFFIX) & is_finite("last") & (col("last") > 0)
    ).withColumn("pair", concat(base_asset, lit(QUOTE_ASSET)))
    closes = (
        candles.filter(col("close") > 0)
        .groupBy("symbol", "close_time")
        .agg(max_by("close", "candle_id").alias("close"))
        .select(
            col("symbol").alias("pair"),
            col("close_time").alias("snapshot_time"),
            struct("close_time", "close").alias("candle"),
        )
    )
    matched = as_of_join(
        quotes,
        closes,
        ["pair"],
        "snapshot_time",
        "candle",
        tolerance=tolerance,
        spread_by="row_id",
    )
    return matched.select(
        "row_id",
        "snapshot_time",
        "symbol",
        "last",
        "candle.close_time",
        "candle.close",
        relative_change("last", "candle.close").alias("price_gap"),
    )
