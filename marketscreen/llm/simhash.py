"""Near-duplicate document detection using SimHash and a pivot distance table.

The table stores the Hamming distance from each distinct fingerprint to 48 reference fingerprints
(pivots). By the triangle inequality, if two rows differ by more than ``d`` in any coordinate, their
fingerprints are more than ``d`` bits apart. Those pairs are pruned and the remaining candidates are
verified by exact Hamming distance, so there are no false negatives.

The table also determines partitioning. Consecutive pivots among the first 33 differ in a new pair
of bits, so flipping one bit changes a row's distance delta at exactly one of the 32 steps. If the
steps are split into ``d + 1`` bands (``stretches``), rows within ``d`` bits must have identical
deltas in at least one band. A *cell* is a bucket of rows with identical deltas on a subset of
steps. Oversized cells are split again on the remaining steps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from marketscreen.llm.batches import map_texts
from marketscreen.llm.corpus import to_distinct_keyed_rows, key_order, row_key
from marketscreen.operators.components import connected_components
from marketscreen.operators.joins import salted_join
from marketscreen.workspace import materialize_and_clean_up, materialize

HASH_SEED = 42
STEPS = 32
PIVOTS = np.array(
    [4**step - 1 for step in range(STEPS + 1)]
    + [xxh64_intdigest(b"pivot", n) for n in range(15)],
    np.uint64,
)
# A cell ID has two bits per step: the encoded delta (0, 1 or 2) its rows share, or this wildcard.
_OPEN = 3
_CELL_SCHEMA = "cell long, fingerprint long, distances binary"


@dataclass(frozen=True)
class SimHashRule:
    """SimHash settings. ``cell_limit`` bounds cell size and does not affect the result."""

    shingle_words: int = 3
    max_distance: int = 2
    cell_limit: int = 2048

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.cell_limit) < 1
            or not 0 <= self.max_distance < STEPS
        ):
            raise ValueError(
                f"sizes must be positive and max_distance below {STEPS}: {self}"
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. Null or blank text hashes to zero.
    """
    return map_texts(text, partial(_compute_fingerprint, width=shingle_words), "long")


def simhash_components(docs: DataFrame, rule: SimHashRule = SimHashRule()) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum ID), ``key``
    (the row key) and ``first_key`` (the row key of the component's first row).

    Null and empty texts have fingerprint zero and are matched normally; long texts are not
    truncated. Duplicate rows are preserved. A null ``doc_id`` sorts last, so ``component_id`` is
    null only if no member has an ID. Other columns are dropped, and empty input produces no rows.
    """
    fingerprint = simhash("text", rule.shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(row_key().alias("key"), fingerprint))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(key_order()).alias("first"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), rule)
    )
    members = distinct.join(
        roots, col("fingerprint") == col("node"), "left"
    ).withColumn("root", coalesce("parent", "fingerprint"))
    duplicate_groups = (
        members.groupBy("root")
        .agg(F.min("first")["key"].alias("first_key"), F.sum("copies").alias("size"))
        .filter(col("size") > 1)
    )
    first_keys = salted_join(
        members, duplicate_groups, ["root"], spread_by="fingerprint"
    )
    assigned = salted_join(
        fingerprints,
        first_keys.select("fingerprint", "first_key"),
        ["fingerprint"],
        "left",
        spread_by="key",
    ).withColumn("first_key", coalesce("first_key", "key"))
    component_id = col("first_key.doc_id").alias("component_id")
    return assigned.select(
        "key.doc_id", "fingerprint", component_id, "key", "first_key"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep only the row with the minimum ``doc_id`` in each component, preserving all columns.

    Ties are broken by row digest, and exact duplicates are reduced to one row.
    """
    is_duplicate = col("key") != col("first_key")
    duplicate_keys = materialize_and_clean_up(
        lambda: simhash_components(docs, rule).filter(is_duplicate).select("key")
    )
    return (
        to_distinct_keyed_rows(docs)
        .join(duplicate_keys, "key", "left_anti")
        .select("document.*")
    )


def add_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add ``distances``, the Hamming distances from ``fingerprint``, as one byte per pivot."""

    @arrow_udf("binary")
    def compute_distances(values: pa.Array) -> pa.Array:
        matrix = np.bitwise_count(values.to_numpy().view(np.uint64)[:, None] ^ PIVOTS)
        buffers = [None, pa.py_buffer(matrix)]
        return pa.Array.from_buffers(pa.binary(len(PIVOTS)), len(matrix), buffers).cast(
            pa.binary()
        )

    return fingerprints.withColumn("distances", compute_distances("fingerprint"))


def find_near_duplicate_edges(fingerprints: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    Each edge links a ``node`` to a smaller ``parent``. Tasks reduce their matching pairs to star
    graphs, so dense clusters produce few edges.
    """
    cells = _partition_into_cells(add_pivot_distances(fingerprints), rule)
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "distances")
    return sorted_cells.mapInArrow(
        partial(_search_cells, radius=rule.max_distance), "node long, parent long"
    )


def _compute_fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _partition_into_cells(distances: DataFrame, rule: SimHashRule) -> DataFrame:
    """Replicate rows into bounded-size cells so that every near-duplicate pair shares a cell."""
    num_bands = rule.max_distance + 1
    oversized = distances.withColumn("cell", lit(-1).cast("long"))
    finalized = []
    remaining_steps = STEPS
    while remaining_steps >= num_bands:
        remaining_steps = remaining_steps * rule.max_distance // num_bands
        cells = materialize(
            oversized.mapInArrow(
                partial(_split_cells, stretches=num_bands), _CELL_SCHEMA
            )
        )
        sizes = materialize(
            cells.groupBy("cell").count().filter(col("count") > rule.cell_limit)
        )
        if sizes.isEmpty():
            return reduce(DataFrame.unionByName, finalized, cells)
        finalized.append(
            salted_join(cells, sizes, ["cell"], "left_anti", spread_by="fingerprint")
        )
        oversized = salted_join(cells, sizes, ["cell"], spread_by="fingerprint")
    return reduce(
        DataFrame.unionByName,
        finalized,
        _tile_oversized_cells(oversized, rule.cell_limit),
    )


def _tile_oversized_cells(oversized: DataFrame, limit: int) -> DataFrame:
    """Hash-partition cells that cannot be split further into blocks, with a cell per block pair."""
    num_blocks = ceil(col("count") / limit)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    tile_id = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    replicated = oversized.withColumn(
        "other", explode(sequence(lit(0).cast("long"), num_blocks - 1))
    )
    return replicated.select(tile_id.alias("cell"), "fingerprint", "distances")


def _distance_matrix(batch: pa.RecordBatch) -> np.ndarray:
    packed = b"".join(batch["distances"].to_pylist())
    return np.frombuffer(packed, np.int8).reshape(-1, len(PIVOTS))


def _split_cells(
    batches: Iterator[pa.RecordBatch], stretches: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per band of wildcard steps, encoding that band's deltas in its cell ID."""
    shifts = 2 * np.arange(STEPS)
    for batch in batches:
        deltas = np.diff(_distance_matrix(batch)[:, : STEPS + 1]) // 2 + 1
        step_codes = (batch["cell"].to_numpy()[:, None] >> shifts) & _OPEN
        is_wildcard = step_codes == _OPEN
        step_bands = is_wildcard.cumsum(axis=1) % stretches
        for band in range(stretches):
            child_codes = np.where(
                is_wildcard & (step_bands == band), deltas, step_codes
            )
            cell_ids = pa.array(np.bitwise_or.reduce(child_codes << shifts, axis=1))
            yield batch.select(["fingerprint", "distances"]).add_column(
                0, "cell", cell_ids
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges from batches sorted by cell.

    The last cell of each batch is carried over because it may span a batch boundary.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        cells = rows["cell"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        yield _to_star_edges(
            fingerprints[
                _find_pairs_within_radius(
                    cells, _distance_matrix(rows), fingerprints, radius
                )
            ]
        )
        carryover = [rows.slice(np.searchsorted(cells, cells[-1]))]


def _find_pairs_within_radius(
    cells: np.ndarray, distances: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs of rows that share a cell and are within ``radius`` bits.

    Sweeps along the first pivot distance, prunes by the maximum difference across pivots, then
    verifies the remaining candidates by exact Hamming distance.
    """
    matches = [np.empty((2, 0), np.int64)]
    pairs = np.stack([np.arange(len(cells))] * 2)
    while pairs.size:
        pairs[1] += 1
        left, right = pairs = pairs[:, pairs[1] < len(cells)]
        in_range = (cells[left] == cells[right]) & (
            distances[right, 0] - distances[left, 0] <= radius
        )
        left, right = pairs = pairs[:, in_range]
        left, right = candidates = pairs[
            :, np.abs(distances[left] - distances[right]).max(axis=1) <= radius
        ]
        hamming = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        matches.append(candidates[:, hamming <= radius])
    return np.concatenate(matches, axis=1)


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce ``edges`` to star graphs rooted at each connected component's minimum fingerprint."""
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (parents[left] != parents[right]).any():
        np.minimum.at(parents, left, parents[right])
        np.minimum.at(parents, right, parents[left])
        parents = parents[parents]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
