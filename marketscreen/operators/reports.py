"""Fixed-width text reports. A scheduled report is rendered even if it has no rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from marketscreen.functions.clock import (
    CANDLE_LENGTH,
    HOURLY_TICKS,
    SETTLING_DELAY,
    SPIKE_TICKS,
    TickSchedule,
    floor_to,
)
from marketscreen.functions.intervals import format_interval
from marketscreen.functions.numbers import as_percent, in_millions
from marketscreen.functions.text import format_line
from marketscreen.operators.leaderboard import LEADERBOARD_SIZE
from marketscreen.operators.movers import (
    DIRECTIONS,
    MOVERS_LIST_SIZE,
    VOLUME_LIST_SIZE,
    top_movers,
)
from marketscreen.operators.spikes import DEFAULT_RULE, SpikeRule
from marketscreen.operators.timeline import explode_range

DEFAULT_VENUE = "Venue"


@dataclass(frozen=True)
class ReportLayout:
    title: str
    header: str
    columns: Sequence[str]
    line: str

    def heading(self, **fields: object) -> str:
        columns = tuple(column.format(**fields) for column in self.columns)
        return self.title.format(**fields) + self.header % columns


# Established titles, column headers and line formats that chat users expect.
SPIKES_LAYOUT = ReportLayout(
    "{venue} Unusual Volume {k:g}*sd\n",
    "%10s %15s %15s \n",
    ("name", "{interval}_vol(M)", "avg50_vol(M)"),
    "%10s %14.4f %14.4f \n",
)
LEADERBOARD_LAYOUT = ReportLayout(
    "{venue} Top {n} Volume\n",
    "%10s %12s %12s \n",
    ("name", "volume in M", "close"),
    "%10s %12.4f %12.4f \n",
)
SNAPSHOT_VOLUME_LAYOUT = ReportLayout(
    "{venue} Top {n} Volume\n",
    "%12s %12s %12s \n",
    ("name", "last", "volume in M"),
    "%12s %12.4f %12.2fM \n",
)
# The title says 24H regardless of which horizon the rows are ranked by.
MOVERS_LAYOUT = ReportLayout(
    "{venue} Top {n} {direction} 24H\n",
    "%12s %10s %14s%% %14s%% \n",
    ("name", "last", "1hChange", "24hChange"),
    "%12s %10.4f %14.4f%% %14.4f%% \n",
)


@dataclass(frozen=True)
class ReportSection:
    """A heading, and a ``line`` for each row that meets ``condition``, sorted by ``order``."""

    heading: Column | str
    line: Column
    order: Sequence[str] = ("rank",)
    condition: Column | bool = True


def render_report(
    df: DataFrame, schedule: DataFrame, *sections: ReportSection
) -> DataFrame:
    """Render one report per distinct row of ``schedule``, with its ``text`` and listed ``symbols``.

    The columns of ``schedule`` are the grouping keys that assign rows of ``df`` to reports.
    """
    keys = schedule.columns
    entries = [
        when(
            lit(section.condition),
            struct(
                struct(*section.order).alias("place"),
                "symbol",
                section.line.alias("line"),
            ),
        ).alias(f"section_{index}")
        for index, section in enumerate(sections)
    ]
    due_markers = schedule.withColumn("is_due", lit(True))
    lines = df.select(*keys, *entries).unionByName(
        due_markers, allowMissingColumns=True
    )
    entries_by_section = [
        sort_array(collect_list(f"section_{index}")) for index in range(len(sections))
    ]
    section_texts = (
        concat(lit(section.heading), array_join(section_entries["line"], ""))
        for section, section_entries in zip(sections, entries_by_section)
    )
    rendered = lines.groupBy(*keys).agg(
        concat(*section_texts).alias("text"),
        array_distinct(
            concat(
                *(section_entries["symbol"] for section_entries in entries_by_section)
            )
        ).alias("symbols"),
        F.max("is_due").alias("is_due"),
    )
    return rendered.filter("is_due").drop("is_due")


def render_spike_reports(
    spikes: DataFrame,
    schedule: DataFrame,
    rule: SpikeRule = DEFAULT_RULE,
    venue: str = DEFAULT_VENUE,
) -> DataFrame:
    line = format_line(
        SPIKES_LAYOUT.line, "symbol", in_millions("volume"), in_millions("avg_volume")
    )
    heading = SPIKES_LAYOUT.heading(
        venue=venue, k=rule.k, interval=format_interval(rule.interval)
    )
    section = ReportSection(heading, line, order=("symbol", "open_time", "volume"))
    return render_report(spikes, schedule, section).withColumn("report", lit("spikes"))


def render_leaderboard_reports(
    leaderboards: DataFrame,
    schedule: DataFrame,
    n: int = LEADERBOARD_SIZE,
    venue: str = DEFAULT_VENUE,
) -> DataFrame:
    line = format_line(
        LEADERBOARD_LAYOUT.line, "symbol", in_millions("sum_volume"), "close"
    )
    section = ReportSection(LEADERBOARD_LAYOUT.heading(venue=venue, n=n), line)
    return render_report(leaderboards, schedule, section).withColumn(
        "report", lit("leaderboard")
    )


def _format_movers_line() -> Column:
    changes = as_percent("change_1h"), as_percent("change_24h")
    return format_line(MOVERS_LAYOUT.line, "symbol", "last", *changes)


def _format_movers_heading(direction: str, n: int, venue: str) -> str:
    return MOVERS_LAYOUT.heading(venue=venue, n=n, direction=direction.capitalize())


def render_market_digest(
    lines: DataFrame, schedule: DataFrame, venue: str = DEFAULT_VENUE
) -> DataFrame:
    """Render one three-section message per snapshot from ``movers.digest_lines``."""
    volume_section = ReportSection(
        SNAPSHOT_VOLUME_LAYOUT.heading(venue=venue, n=VOLUME_LIST_SIZE),
        format_line(
            SNAPSHOT_VOLUME_LAYOUT.line, "symbol", "last", in_millions("volume")
        ),
        condition=col("section") == "volume",
    )
    mover_sections = (
        ReportSection(
            _format_movers_heading(direction, MOVERS_LIST_SIZE, venue),
            _format_movers_line(),
            condition=col("section") == direction,
        )
        for direction in DIRECTIONS
    )
    return render_report(lines, schedule, volume_section, *mover_sections).withColumn(
        "report", lit("digest")
    )


def render_movers_reports(
    snapshots: DataFrame,
    horizon: int,
    n: int = MOVERS_LIST_SIZE,
    venue: str = DEFAULT_VENUE,
) -> DataFrame:
    """Render a gainers report and a losers report for every snapshot."""
    movers = top_movers(snapshots, [horizon], DIRECTIONS, n)
    heading = when(
        col("direction") == "gains", _format_movers_heading("gains", n, venue)
    ).otherwise(_format_movers_heading("loss", n, venue))
    schedule = snapshots.select(
        "snapshot_time", explode(lit(list(DIRECTIONS))).alias("direction")
    )
    return render_report(
        movers, schedule, ReportSection(heading, _format_movers_line())
    )


def reporting_tick(interval_ms: int = CANDLE_LENGTH) -> Column:
    """Return the tick at which a candle is reported: its interval end plus the settling delay."""
    return floor_to("open_time", interval_ms) + (interval_ms + SETTLING_DELAY)


def generate_ticks(
    spark: SparkSession, start: int, end: int, step: int = 1
) -> DataFrame:
    """Generate ``as_of`` values from ``start`` to ``end``, inclusive."""
    return spark.range(start, end + 1, step).toDF("as_of")


def _ticks_spanning(df: DataFrame, time_col: Column, ticks: TickSchedule) -> DataFrame:
    bounds = df.agg(
        ticks.at_or_after(F.min(time_col)).alias("first"), F.max(time_col).alias("last")
    )
    return explode_range(bounds, "first", "last", ticks.every, "as_of").select("as_of")


def covered_ticks(candles: DataFrame) -> DataFrame:
    """Return ``as_of`` for every reporting tick from the first candle to the last, even in gaps."""
    return _ticks_spanning(candles, reporting_tick(), SPIKE_TICKS)


def covered_hours(candles: DataFrame) -> DataFrame:
    """Return ``as_of`` for every HH:59:59 between the first and last close times."""
    return _ticks_spanning(candles, col("close_time"), HOURLY_TICKS)
