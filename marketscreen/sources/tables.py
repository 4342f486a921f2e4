"""File-based tables with atomic, manifest-based commits.

Each write goes to a new directory and becomes visible once a versioned manifest lists it:

    candles/write=000001_all_5be1c0/close_date=2024-09-30/part-....parquet
    candles/write=000002_append_09d2fe/close_date=2024-10-01/part-....parquet
    candles/_manifests/2.json

Only the latest manifest is read and small appends are compacted as they accumulate, so the cost of
an operation does not grow with the number of writes. Files are never overwritten or deleted. An
interrupted write leaves the table unchanged, and a DataFrame always reflects the snapshot it was
read from. A table supports one writer at a time; see ``UpsertTable`` for concurrent writers.
"""

import datetime
import json
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, desc, lit, pmod, when
from pyspark.sql.types import StructType

from marketscreen.functions.clock import DAY, EPOCH, floor_to, utc_date
from marketscreen.operators.ranking import keep_first_per_key
from marketscreen.sources.files import Folder
from marketscreen.workspace import cached

# Write modes: append rows, overwrite the affected day partitions, or overwrite the whole table.
_APPEND, _DAYS, _ALL = "append", "days", "all"
# Once a day has this many directories in one tier, they are compacted into one in the next tier.
_COMPACTION_THRESHOLD = 8
_COMPACTION_TIERS = (_APPEND, "merged", "remerged", _DAYS)
_MAX_RETAINED_LABELS = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TIME_SLICE_LENGTH = DAY // 4
_NUM_BUCKETS = 8

# Maps each day to the write directories that contain its rows.
_DayPartitions = dict[str, list[str]]


class DailyPartitioning(NamedTuple):
    """Partitioning by ``date``, the UTC date of the epoch-millisecond column ``time``."""

    date: str
    time: str


class _Manifest(NamedTuple):
    """A commit's ``live`` and newly ``written`` directories, plus the versions of recent labels."""

    number: int
    live: _DayPartitions
    written: _DayPartitions
    labels: dict[str, int]


class _ManifestLog:
    """Commit log that lists its directory once, then only checks for the next manifest version."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._newest = self.read(max(self.numbers(), default=0))

    def numbers(self) -> list[int]:
        return [
            int(name[:-5]) for name in self.folder.names() if name.endswith(".json")
        ]

    def read(self, version: int) -> _Manifest:
        if version == 0:
            return _Manifest(0, {}, {}, {})
        return _Manifest(**json.loads(self.folder.read(f"{version}.json")))

    def newest(self) -> _Manifest:
        while self.folder.has(f"{self._newest.number + 1}.json"):
            self._newest = self.read(self._newest.number + 1)
        return self._newest

    def publish(self, manifest: _Manifest) -> None:
        self.folder.publish(f"{manifest.number}.json", json.dumps(manifest._asdict()))
        self._newest = manifest


def _to_epoch_day(day: str) -> int:
    return (datetime.date.fromisoformat(day) - EPOCH).days


@dataclass(frozen=True)
class Table:
    """A table stored at ``path`` on any file system accessible to Spark.

    A write's ``label`` is an idempotency key: a write with a recently committed label is skipped,
    so micro-batch retries are safe. Every write returns the rows it wrote, or those previously
    written under that label. If both ``key`` and ``by_day`` are set, the key must determine the
    timestamp.

    Within a day, rows are clustered by the ``together`` columns. Equal values tend to share a file,
    so a groupBy on those columns can partially aggregate them before the shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    by_day: DailyPartitioning | None = None
    format: str = "parquet"
    together: Sequence[str] = ()

    def read(self, *, since: int | None = None, before: str | None = None) -> DataFrame:
        """Read the table, optionally from time ``since`` or as it was ``before`` a labeled write."""
        live_partitions = self._live(before)
        if since is None:
            return self._load(live_partitions)
        recent_days = [
            day
            for day in live_partitions
            if day == _NULL_PARTITION or _to_epoch_day(day) >= since // DAY
        ]
        existing_df = self._load({day: live_partitions[day] for day in recent_days})
        return existing_df.filter(col(self.by_day.time) >= since)

    def around(
        self, df: DataFrame, *, whole_days: bool = False, before: str | None = None
    ) -> DataFrame:
        """Read the rows in the time range of ``df``, scanning only the days present in ``df``."""
        live_partitions = self._live(before)
        if self.by_day is None or not live_partitions:
            return self._load(live_partitions)
        time_col = self.by_day.time
        day_col = coalesce(utc_date(time_col).cast("string"), lit(_NULL_PARTITION))
        days, min_time, max_time = df.agg(
            collect_set(day_col), F.min(time_col), F.max(time_col)
        ).first()
        existing_df = self._load(
            {day: live_partitions[day] for day in days if day in live_partitions}
        )
        return (
            existing_df
            if whole_days
            else existing_df.filter(col(time_col).between(min_time, max_time))
        )

    def last_time(self, until: int | None = None) -> int | None:
        """Return the latest timestamp up to ``until``, stopping at the newest day with a match."""
        live_partitions = self._live()
        time_col = col(self.by_day.time)
        for day in sorted(live_partitions.keys() - {_NULL_PARTITION}, reverse=True):
            if until is None or _to_epoch_day(day) <= until // DAY:
                time_in_range = (
                    time_col if until is None else when(time_col <= until, time_col)
                )
                max_time = (
                    self._load({day: live_partitions[day]})
                    .agg(F.max(time_in_range))
                    .first()[0]
                )
                if max_time is not None:
                    return max_time
        return None

    def version(self) -> int:
        """Return the number of commits to the table."""
        return self._manifests.newest().number

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(_APPEND, label, lambda: df)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return self._write(_ALL, label, lambda: df)

    def insert_missing(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        nearby: DataFrame | None = None,
    ) -> DataFrame:
        """Append the rows whose key is not already in the table. Keys in ``df`` must be unique.

        If ``around(df)`` is already available, pass it as ``nearby``. ``df`` is then read only
        once and is not cached.
        """

        def get_new_rows() -> DataFrame:
            existing_df = self.around(df) if nearby is None else nearby
            return df.join(existing_df, list(self.key), "left_anti")

        with self._for_two_reads(df) if nearby is None else nullcontext():
            return self._write(_APPEND, label, get_new_rows)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the day partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        with self._for_two_reads(df):
            return self._write(
                _DAYS,
                label,
                lambda: merge_fn(
                    self._fit(self.around(df, whole_days=True)), self._fit(df)
                ),
            )

    def upsert(
        self, df: DataFrame, label: str | None = None, *, newest: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert by key, keeping the row with the highest values in the ``newest`` columns.

        Incoming rows take precedence on ties. Without ``newest``, they always replace existing
        rows, and keys in ``df`` must be unique.
        """

        def merge_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            if not newest:
                return existing_df.join(
                    incoming_df, list(self.key), "left_anti"
                ).unionByName(incoming_df)
            combined_df = existing_df.withColumn("_incoming", lit(False)).unionByName(
                incoming_df.withColumn("_incoming", lit(True))
            )
            return keep_first_per_key(
                combined_df, self.key, [desc(name) for name in (*newest, "_incoming")]
            )

        return self.merge(df, merge_by_key, label)

    def gather(self, max_folders: int = 1) -> None:
        """Compact the day partitions that span more than ``max_folders`` directories."""
        if fragmented := {
            day: write_dirs
            for day, write_dirs in self._live().items()
            if len(write_dirs) > max_folders
        }:
            self._commit(_DAYS, self._load(fragmented))

    def superseded(self) -> list[str]:
        """List paths superseded by later writes or orphaned by failed ones, for retention cleanup.

        Call this only when no job is writing to the table or has a batch to retry.
        """
        latest_manifest = self._manifests.newest()
        unused_paths = []
        for write_dir in Folder(self.spark, self.path).names():
            if write_dir.startswith("write="):
                days = self._days_of(write_dir)
                unreferenced = {
                    day: [write_dir]
                    for day in days
                    if write_dir not in latest_manifest.live.get(day, ())
                }
                unused_paths += (
                    self._paths(unreferenced)
                    if len(unreferenced) < len(days)
                    else [f"{self.path}/{write_dir}"]
                )
        old_versions = sorted(
            version
            for version in self._manifests.numbers()
            if version < latest_manifest.number
        )
        return unused_paths + [
            f"{self.path}/_manifests/{version}.json" for version in old_versions
        ]

    def _for_two_reads(self, df: DataFrame) -> AbstractContextManager:
        """Cache ``df`` if ``around`` needs to scan it before it is written."""
        return cached(df) if self.by_day and self._live() else nullcontext()

    @cached_property
    def _manifests(self) -> _ManifestLog:
        return _ManifestLog(Folder(self.spark, f"{self.path}/_manifests"))

    def _live(self, before: str | None = None) -> _DayPartitions:
        latest_manifest = self._manifests.newest()
        if before in latest_manifest.labels:
            return self._manifests.read(latest_manifest.labels[before] - 1).live
        return latest_manifest.live

    def _days_of(self, write_dir: str) -> list[str]:
        if self.by_day is None:
            return [_NULL_PARTITION]
        prefix = f"{self.by_day.date}="
        names = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _paths(self, partitions: _DayPartitions) -> list[str]:
        return sorted(
            f"{self.path}/{write_dir}"
            + (f"/{self.by_day.date}={day}" if self.by_day else "")
            for day, write_dirs in partitions.items()
            for write_dir in write_dirs
        )

    def _load(self, partitions: _DayPartitions) -> DataFrame:
        schema = (
            f"{self.schema}, {self.by_day.date} date" if self.by_day else self.schema
        )
        if not (paths := self._paths(partitions)):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            paths, self.format, schema, basePath=self.path
        ).drop("write")

    def _fit(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return df.select(*schema.names).to(schema)

    def _write(
        self, mode: str, label: str | None, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        if version := self._manifests.newest().labels.get(label):
            return self._load(self._manifests.read(version).written)
        manifest = self._commit(mode, build_df(), label)
        self._merge_small_folders(manifest.live)
        return self._load(manifest.written)

    def _merge_small_folders(self, live_partitions: _DayPartitions) -> None:
        for tier, next_tier in pairwise(_COMPACTION_TIERS):
            candidates = {
                day: [d for d in write_dirs if f"_{tier}_" in d]
                for day, write_dirs in live_partitions.items()
            }
            if to_compact := {
                day: dirs
                for day, dirs in candidates.items()
                if len(dirs) >= _COMPACTION_THRESHOLD
            }:
                live_partitions = self._commit(
                    next_tier, self._load(to_compact), merged=to_compact
                ).live

    def _commit(
        self,
        mode: str,
        df: DataFrame,
        label: str | None = None,
        merged: _DayPartitions | None = None,
    ) -> _Manifest:
        """Write ``df`` and publish a new manifest, replacing the ``merged`` directories if given."""
        previous_manifest = self._manifests.newest()
        version = previous_manifest.number + 1
        write_dir = f"write={version:06d}_{mode}_{uuid4().hex[:6]}"
        self._save(self._fit(df), f"{self.path}/{write_dir}")
        written_partitions = {day: [write_dir] for day in self._days_of(write_dir)}

        live_partitions = {} if mode == _ALL else dict(previous_manifest.live)
        for day in written_partitions:
            existing_dirs = live_partitions.get(day, [])
            replaced_dirs = (
                merged[day] if merged else [] if mode == _APPEND else existing_dirs
            )
            live_partitions[day] = [
                name for name in existing_dirs if name not in replaced_dirs
            ] + [write_dir]
        labels = list(previous_manifest.labels.items()) + (
            [(label, version)] if label else []
        )
        manifest = _Manifest(
            version,
            live_partitions,
            written_partitions,
            dict(labels[-_MAX_RETAINED_LABELS:]),
        )
        self._manifests.publish(manifest)
        return manifest

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write
        if self.by_day is not None:
            date_col, time_col = self.by_day
            # Rebalancing coalesces small time slices into one file and splits large ones across tasks.
            bucket_cols = self.together or self.key or df.columns
            rebalance_cols = {
                "_stretch": floor_to(time_col, _TIME_SLICE_LENGTH),
                "_bucket": pmod(F.hash(*bucket_cols), lit(_NUM_BUCKETS)),
            }
            writer = (
                df.withColumns({date_col: utc_date(time_col)} | rebalance_cols)
                .hint("rebalance", *rebalance_cols)
                .drop(*rebalance_cols)
                .sortWithinPartitions(date_col, time_col, *self.together)
                .write.partitionBy(date_col)
            )
        writer.save(path, self.format)
