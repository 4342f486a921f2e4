from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from marketscreen.llm import queries
from marketscreen.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    mix_documents,
    plan_mix,
    compute_shard_quotas,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


def reference_targets(sizes, weights):
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {source: 3 * sizes[source] for source in capped}
        capped |= over_cap


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets(
        [10, 150, 840, 0], [5, 2, 1, 5], Fraction(1000), 3
    ) == [30, 450, 520, 0]
    assert compute_capped_targets([10, 990], [1, 0], Fraction(1000), 3) == [30, 0]


@pytest.mark.parametrize("shards", [1, 2, 13, 2000])
def test_splits_quotas_exactly_and_evenly_across_shards(shards):
    quotas = np.array([700, 0, 251, 50])
    offsets, shard_quotas = map(
        np.array,
        zip(*(compute_shard_quotas(quotas, n, shards, 3) for n in range(shards))),
    )
    assert shard_quotas.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(shard_quotas.sum(axis=1)) <= 1
    assert (offsets == shard_quotas.cumsum(axis=0) - shard_quotas).all()


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = [
        compute_shard_quotas(np.array([30, 70]), 3, 5, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(20 * 0.3, rel=0.02)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


def test_blocks_are_disjoint_and_shards_mixed_regardless_of_partitioning(spark):
    sources = ["big"] * 400 + ["small"] * 80 + ["unwanted"] * 20
    docs_df = make_corpus(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )
    config = MixConfig({"big": 3, "small": 2}, block_words=20, min_shards=5)
    rows = mix_documents(docs_df, config).collect()

    assert Counter(row.document.source for row in rows) == {"big": 300, "small": 200}
    sample_counts = Counter(row.document for row in rows)
    assert {(document.source, n) for document, n in sample_counts.items()} == {
        ("big", 1),
        ("small", 2),
        ("small", 3),
    }
    for shard in range(5):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) == 100
        assert [row.lot for row in shard_rows] == sorted(row.lot for row in shard_rows)
        assert 20 <= sum(row.document.source == "small" for row in shard_rows) <= 60
    assert sorted(mix_documents(docs_df.repartition(3), config).collect()) == sorted(
        rows
    )


def test_query_meets_every_target_within_half_a_document(
    spark, small_data, sample_docs
):
    rows = sorted(queries.source_mix(spark, small_data).collect())
    assert [row.size for row in rows] == [
        len(d.text.encode().split()) for d in sorted(sample_docs)
    ]
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)

    sources = sorted({row.source for row in rows})
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_targets(sizes, dict(zip(sources, [5, 2, 1] * len(sources))))
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row.size for row in source_rows) / 2


def test_samples_every_edge_case_row_containing_words(odd_docs):
    config = MixConfig(queries.rotating_weights, share=3)
    mixed_df = mix_documents(odd_docs, config).select("document.*")
    assert mixed_df.columns == odd_docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(
        EDGE_CASE_ROWS[3:] * 3
    )


def test_sources_are_sorted_by_code_point_with_null_last(odd_docs):
    seen = []
    assert plan_mix(
        odd_docs, MixConfig(lambda sources: seen.extend(sources) or {})
    ).draws.isEmpty()
    assert seen == ["a", "b", "é", None]


def test_handles_empty_input_and_rejects_too_many_sources(odd_docs, no_docs):
    assert mix_documents(no_docs, queries.MIX_CONFIG).collect() == []
    with pytest.raises(ValueError):
        plan_mix(odd_docs, MixConfig({}, max_sources=3))
