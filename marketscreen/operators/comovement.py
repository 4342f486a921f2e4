"""Find groups of symbols with correlated returns.

Correlations are computed as a blocked matrix product. Symbols are hashed into tiles and open
times into stripes. Each task accumulates a tile pair's products stripe by stripe. This avoids
creating a row per pair of candles or symbols, and shuffles no matrices: a task emits only the
edges needed to keep each group connected.

A task holds one stripe and one set of sums in memory, regardless of the number of symbols and
open times.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from marketscreen.operators.components import connected_components
from marketscreen.operators.joins import salted_join
from marketscreen.workspace import materialize

# A variance this small relative to the mean square is rounding error on constant returns.
_CONSTANT = 1e-12
# Arrow batches are sized by row count, so rows must be short to keep batches small.
_POINTS_PER_ROW = 64
_TIMES_PER_PRODUCT = 256


def find_correlated_groups(
    candles: DataFrame,
    min_correlation: float = 0.6,
    min_overlap: int = 50,
    *,
    tile_size: int = 512,
    stripe_size: int = 4096,
) -> DataFrame:
    """Label each symbol in the deduplicated ``candles`` with its group's minimum symbol and size.

    Two symbols are connected if they share at least ``min_overlap`` open times and the correlation
    of their log returns over all shared times is at least ``min_correlation``. Groups are the
    connected components of that graph.
    """
    returns = materialize(
        candles.where((col("open") > 0) & (col("close") > 0)).select(
            "symbol", "open_time", log(col("close") / col("open")).alias("value")
        )
    )
    distinct_counts = returns.agg(
        *map(approx_count_distinct, ("symbol", "open_time"))
    ).first()
    num_tiles = max(1, math.ceil(distinct_counts[0] / tile_size))
    num_stripes = max(1, math.ceil(distinct_counts[1] / stripe_size))

    edges = _build_spanning_edges(
        _build_tile_pairs(returns, num_tiles, num_stripes), min_correlation, min_overlap
    )
    parents = connected_components(edges)
    members = (
        returns.select("symbol")
        .distinct()
        .join(parents.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("symbol", coalesce("parent", "symbol").alias("group_symbol"))
    )
    child_counts = parents.groupBy(col("parent").alias("group_symbol")).count()
    return salted_join(
        members, child_counts, ["group_symbol"], "left", spread_by="symbol"
    ).select("symbol", "group_symbol", (zeroifnull("count") + 1).alias("group_size"))


def _build_tile_pairs(
    returns: DataFrame, num_tiles: int, num_stripes: int
) -> DataFrame:
    """Pack each symbol's returns by stripe and replicate them to every pair containing its tile.

    Returns are shuffled and sorted as long arrays, then split into short chunks, one per row.
    """
    chunk_starts = sequence(lit(1), size("value"), lit(_POINTS_PER_ROW))
    chunk_cols = {
        name: F.slice(name, "start", _POINTS_PER_ROW) for name in ("open_time", "value")
    }
    return (
        returns.groupBy(
            "symbol", pmod(xxhash64("open_time"), lit(num_stripes)).alias("stripe")
        )
        .agg(sort_array(collect_list(struct("open_time", "value"))).alias("points"))
        .withColumn("tile", pmod(xxhash64("symbol"), lit(num_tiles)))
        .withColumn("other", explode(sequence(lit(0), lit(num_tiles - 1))))
        .select(
            least("tile", "other").alias("left_tile"),
            greatest("tile", "other").alias("right_tile"),
            "stripe",
            "tile",
            "symbol",
            "points.open_time",
            "points.value",
        )
        .repartition("left_tile", "right_tile")
        .sortWithinPartitions("left_tile", "right_tile", "stripe", "symbol")
        .withColumn("start", explode(chunk_starts))
        .withColumns(chunk_cols)
        .drop("start")
    )


def _build_spanning_edges(
    tile_pairs: DataFrame, min_correlation: float, min_overlap: int
) -> DataFrame:
    """Correlate each tile pair and link each symbol to the minimum symbol of its local component."""

    def concat_chunks(stripe_rows: Iterable[tuple]) -> list[tuple]:
        """Return a (symbol, tile, sorted open times, returns) tuple for each symbol."""
        series = []
        for key, chunks in groupby(stripe_rows, attrgetter("symbol", "tile")):
            times, values = zip(*map(attrgetter("open_time", "value"), chunks))
            series.append((*key, np.concatenate(times), np.concatenate(values)))
        return series

    def to_dense_block(
        series: list[tuple], symbol_index: dict, times: np.ndarray
    ) -> np.ndarray:
        """Build the returns matrix and presence mask for ``symbol_index`` at ``times``."""
        values, mask = block = np.zeros((2, len(symbol_index), len(times)))
        for symbol, _, symbol_times, returns in series:
            if symbol in symbol_index:
                time_slice = slice(
                    symbol_times.searchsorted(times[0]),
                    symbol_times.searchsorted(times[-1], "right"),
                )
                indices = symbol_index[symbol], times.searchsorted(
                    symbol_times[time_slice]
                )
                values[indices], mask[indices] = returns[time_slice], 1
        return block

    def accumulate_products(
        series: list[tuple], left: dict, right: dict, totals: np.ndarray
    ) -> None:
        """Add n, x, y, xx, yy and xy over shared times to ``totals`` in place, in time batches."""
        times = reduce(np.union1d, (symbol_times for _, _, symbol_times, _ in series))
        for batch in np.array_split(times, math.ceil(len(times) / _TIMES_PER_PRODUCT)):
            (x, has_x), (y, has_y) = to_dense_block(
                series, left, batch
            ), to_dense_block(series, right, batch)
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x**2, has_y),
                (has_x, y**2),
                (x, y),
            )
            for sums, (lhs, rhs) in zip(totals, factors):
                sums += lhs @ rhs.T

    def aggregate_tile_pair(
        pair: tuple[int, int], rows: Iterable[tuple]
    ) -> tuple[list, list, np.ndarray]:
        left, right, totals = {}, {}, np.zeros((6, 0, 0))
        for _, stripe_rows in groupby(rows, attrgetter("stripe")):
            series = concat_chunks(stripe_rows)
            for symbol_index, target_tile in zip((left, right), pair):
                for symbol, tile, _, _ in series:
                    if tile == target_tile:
                        symbol_index.setdefault(symbol, len(symbol_index))
            padding = (
                (0, 0),
                (0, len(left) - totals.shape[1]),
                (0, len(right) - totals.shape[2]),
            )
            totals = np.pad(totals, padding)
            accumulate_products(series, left, right, totals)
            series.clear()
        return list(left), list(right), totals

    def build_edges(
        left: list[str], right: list[str], sums: np.ndarray
    ) -> pd.DataFrame:
        n, x, y, xx, yy, xy = sums
        scaled_var_x = n * xx - x * x
        scaled_var_y = n * yy - y * y
        has_variance = (scaled_var_x > _CONSTANT * n * xx) & (
            scaled_var_y > _CONSTANT * n * yy
        )
        correlated = n * xy - x * y >= min_correlation * np.sqrt(
            np.abs(scaled_var_x * scaled_var_y)
        )
        rows, columns = np.nonzero((n >= min_overlap) & has_variance & correlated)

        symbols, node_ids = np.unique(
            np.array(left + right, dtype=object), return_inverse=True
        )
        endpoints = node_ids[rows], node_ids[len(left) + columns]
        labels = np.arange(len(symbols))
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            np.minimum.at(labels, endpoints[0], labels[endpoints[1]])
            np.minimum.at(labels, endpoints[1], labels[endpoints[0]])
            labels = labels[labels]
        has_parent = labels != np.arange(len(symbols))
        return pd.DataFrame(
            {"node": symbols[has_parent], "parent": symbols[labels[has_parent]]}
        )

    def build_partition_edges(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for pair, pair_rows in groupby(rows, attrgetter("left_tile", "right_tile")):
            yield build_edges(*aggregate_tile_pair(pair, pair_rows))

    return tile_pairs.mapInPandas(build_partition_edges, "node string, parent string")
