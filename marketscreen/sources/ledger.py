"""Keyed tables that support frequent upserts from concurrent jobs."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, xxhash64

from marketscreen.operators.ranking import keep_first_per_key
from marketscreen.sources.files import Folder
from marketscreen.sources.tables import DailyPartitioning, Table

DEFAULT_WRITER = "main"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each writer appends to its own table under ``path``.

    Reads keep one row per key: the greatest by the ``newest`` columns, with ties broken by the
    highest writer revision. A write therefore costs only the rows it appends, and writers with
    different names never conflict.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    by_day: DailyPartitioning
    newest: Sequence[str] = ()

    def put(
        self, df: DataFrame, label: str | None = None, writer: str = DEFAULT_WRITER
    ) -> DataFrame:
        """Upsert rows and return them as stored. See ``Table`` for ``label``."""
        table = self.table_of(writer)
        versioned_df = df.withColumn("revision", lit(table.version()))
        return table.append(versioned_df, label).drop("revision")

    def read(self, *, since: int | None = None) -> DataFrame:
        tables = self.tables() or [self.table_of(DEFAULT_WRITER)]
        df = reduce(
            DataFrame.unionByName, (table.read(since=since) for table in tables)
        )
        order_by = [desc(name) for name in (*self.newest, "revision")]
        return keep_first_per_key(
            df, self.key, [*order_by, xxhash64(*df.columns)]
        ).drop("revision")

    def tables(self) -> list[Table]:
        return [
            self.table_of(writer) for writer in Folder(self.spark, self.path).names()
        ]

    def table_of(self, writer: str) -> Table:
        if not re.fullmatch(r"[a-z][\w-]*", writer):
            raise ValueError(f"not a usable name for a writer's folder: {writer!r}")
        schema = f"{self.schema}, revision bigint"
        table = Table(self.spark, f"{self.path}/{writer}", schema, by_day=self.by_day)
        return self._opened.setdefault(writer, table)

    @cached_property
    def _opened(self) -> dict[str, Table]:
        return {}
