"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a shuffled stream of documents, repeated if its target exceeds its size and split
into blocks of equal word count. Its quota is the number of blocks needed to reach the target.
A binary tree over the output shards splits the quotas: at each node, the left subtree samples its
share of blocks without replacement. Shards therefore have balanced block counts and the source
distribution of a global shuffle, and together meet every quota exactly. Each shard independently
traverses the tree, takes its range of each source's permuted blocks, and shuffles locally.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count
from math import ceil, gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    xxhash64,
)

from marketscreen.llm.corpus import to_distinct_keyed_rows, row_key, text_or_empty
from marketscreen.operators.ranking import with_running_totals
from marketscreen.workspace import materialize_and_clean_up, materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# NumPy's sampler requires fewer than a billion items, so larger mixes use larger blocks.
MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding configuration for a source mix.

    ``weights`` maps sources to weights (zero if missing), or is a callable that builds the mapping
    from the sorted sources. ``share`` is the mix size as a fraction of the corpus word count, and
    each source is used for at most ``max_epochs`` epochs. The output has ``min_shards`` shards, or
    more if a shard would exceed ``shard_words``. A corpus with more than ``max_sources`` sources
    is rejected because per-source totals are sent to every task.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 1 << 21
    min_shards: int = 256
    max_sources: int = 100_000
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.max_epochs, self.block_words, self.shard_words, self.min_shards)
        if min(sizes) < 1 or min(self.share, self.seed) < 0:
            raise ValueError("sizes must be positive, and share and seed not negative")


class MixPlan(NamedTuple):
    """Document sizes and shard assignments for a mix.

    ``documents``: each input ``row`` with its ``size``, ``source_size`` and source's ``target``.
    ``draws``: each sampled copy of a ``row`` with its ``size``, ``epoch``, ``block`` and ``shard``.
    """

    documents: DataFrame
    draws: DataFrame


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's epoch cap."""
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        targets[i] = min(
            budget * nonzero_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        budget -= targets[i]
        remaining_weight -= nonzero_weights[i]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return per-source block counts for all preceding shards combined and for this shard.

    Each node's sample is seeded by its position in the tree, so all shards under that node
    compute the same split.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        mid = (low + high) // 2
        left_size = total_blocks * mid // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample documents and assign them to shards without shuffling their text.

    A document's size is its word count, split on ASCII whitespace. A document of any length is
    included in full if its midpoint falls before the target, so each source is within half a
    document of its target. Results are deterministic regardless of partitioning.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are
    never sampled. Duplicate rows and rows with a null ``doc_id`` are treated as ordinary documents.
    Other columns only affect the random order. Empty input returns no rows.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            row_key().alias("key"),
            monotonically_increasing_id().alias("row"),
            col("source").cast("string").alias("source"),
            regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
            .cast("long")
            .alias("size"),
        )
    )
    source_table = _build_source_table(doc_sizes, config)
    documents = doc_sizes.join(
        broadcast(spark.createDataFrame(source_table)),
        col("source").eqNullSafe(col("name")),
    ).drop("name")

    targets = source_table["target"].to_numpy()
    block_words = max(config.block_words, ceil(targets.sum() / MAX_BLOCKS))
    num_shards = max(config.min_shards, ceil(targets.sum() / config.shard_words))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    blocks = spark.range(num_shards).mapInArrow(
        partial(_draw_blocks, quotas=quotas, shards=num_shards, seed=config.seed),
        "shard long, stream long, block long",
    )
    draws = _expand_epochs(documents, config, block_words).join(
        blocks, ["stream", "block"]
    )
    return MixPlan(
        documents,
        draws.select("row", "key", "source", "size", "epoch", "block", "shard"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``plan_mix`` sample's ``shard``, ``epoch`` and full input row as ``document``.

    Each shard is contained in one partition and ordered by the random sort key ``lot``.
    """
    draws = materialize_and_clean_up(
        lambda: plan_mix(docs, config).draws.select("key", "epoch", "shard")
    )
    sort_key = xxhash64("epoch", "key", lit(config.seed)).alias("lot")
    sampled_docs = (
        to_distinct_keyed_rows(docs)
        .join(draws, "key")
        .select("shard", sort_key, "epoch", "document")
    )
    return sampled_docs.repartition("shard").sortWithinPartitions("shard", "lot")


def _build_source_table(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    """Build a sorted table of sources with their stream IDs, sizes and targets."""
    sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(config.max_sources + 1).collect()
    )
    if len(sizes) > config.max_sources:
        raise ValueError(
            f"the corpus has over {config.max_sources} sources; group them first"
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = config.weights(names) if callable(config.weights) else config.weights
    totals = [sizes[name] for name in names]
    budget = Fraction(config.share) * sum(totals)
    targets = compute_capped_targets(
        totals, [weights.get(n, 0) for n in names], budget, config.max_epochs
    )
    return pa.table(
        {
            "stream": pa.array(range(len(names)), pa.int64()),
            "name": pa.array(names, pa.string()),
            "source_size": pa.array(totals, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
        }
    )


def _expand_epochs(
    documents: DataFrame, config: MixConfig, block_words: int
) -> DataFrame:
    """Return one row per document and epoch up to the target, assigned to a block by midpoint."""
    order_by = [xxhash64("key", lit(config.seed)), "row"]
    non_empty_docs = documents.filter(col("size") > 0)
    docs_with_offsets = with_running_totals(
        non_empty_docs, ["stream"], order_by, {"end": col("size")}
    )
    midpoint = col("epoch") * col("source_size") + col("end") - col("size") / 2
    return (
        docs_with_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .filter(midpoint < col("target"))
        .withColumn("block", floor(midpoint / block_words))
    )


def _draw_blocks(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks. A source's n-th draw is block ``(stride * n + start) % quota``."""
    rng = np.random.default_rng(seed)
    starts, min_strides = rng.integers(np.maximum(quotas, 1), size=(2, len(quotas)))
    strides = np.fromiter(
        map(_next_coprime, min_strides.tolist(), quotas.tolist()), np.int64
    )
    for batch in batches:
        for shard in batch["id"].to_pylist() if quotas.any() else ():
            offsets, counts = compute_shard_quotas(quotas, shard, shards, seed)
            stream_ids = np.repeat(np.arange(len(quotas)), counts)
            draw_idx = (
                np.arange(len(stream_ids))
                + (offsets - (counts.cumsum() - counts))[stream_ids]
            )
            block_ids = (strides[stream_ids] * draw_idx + starts[stream_ids]) % quotas[
                stream_ids
            ]
            yield pa.record_batch(
                {
                    "shard": np.full(len(block_ids), shard),
                    "stream": stream_ids,
                    "block": block_ids,
                }
            )


def _next_coprime(low: int, modulus: int) -> int:
    return next(candidate for candidate in count(low) if gcd(candidate, modulus) == 1)
