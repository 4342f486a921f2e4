import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from marketscreen.llm import queries
from marketscreen.llm.simhash import (
    PIVOTS,
    SimHashRule,
    drop_near_duplicates,
    find_near_duplicate_edges,
    add_pivot_distances,
    simhash,
    simhash_components,
)
from marketscreen.operators.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    brute_force_components,
    numbered,
    generate_text,
)

MASK_64_BITS = 2**64 - 1


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) & MASK_64_BITS).bit_count()


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def table_of(spark, fingerprints):
    return make_corpus(
        spark, [(value,) for value in fingerprints], {"fingerprint": pa.int64()}
    )


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "one",
        "One\vTWO",
        "a b c d",
        "a a a a a b",
    ]
    actual = numbered(spark, texts).select(simhash("text")).collect()
    assert [value & MASK_64_BITS for (value,) in actual] == list(
        map(plain_simhash, texts)
    )


def test_adds_hamming_distance_to_each_pivot(spark):
    for value, distances in add_pivot_distances(
        table_of(spark, [0, -1, 5, -(2**63)])
    ).collect():
        assert list(distances) == [distance(value, pivot) for pivot in PIVOTS.tolist()]


@pytest.mark.parametrize(
    "rule",
    [
        SimHashRule(),
        SimHashRule(max_distance=3, cell_limit=30),
        SimHashRule(max_distance=1, cell_limit=3),
    ],
    ids=["roomy", "split", "tiled"],
)
def test_near_duplicate_components_match_brute_force(spark, tiny_batches, rule):
    rng = random.Random(1)
    centers = [0, MASK_64_BITS, rng.getrandbits(64)]
    clusters = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 4)))
        for center in centers * 50
    }
    # These have identical distance deltas between consecutive pivots, so no split can separate them.
    unsplittable = {
        sum(1 << 2 * step + (n >> step & 1) for step in range(32)) for n in range(8)
    }
    fingerprints = sorted(
        map(
            signed,
            clusters | unsplittable | {value ^ 1 << 63 for value in unsplittable},
        )
    )

    actual = connected_components(
        find_near_duplicate_edges(table_of(spark, fingerprints), rule)
    )
    expected = brute_force_components(
        fingerprints, lambda a, b: distance(a, b) <= rule.max_distance
    )
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_query_matches_brute_force_on_sample(spark, small_data, sample_docs):
    fingerprints = {row.doc_id: plain_simhash(row.text) for row in sample_docs}
    groups = brute_force_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.near_duplicate_groups(spark, small_data).collect()) == expected
    )
    assert len(set(groups.values())) < len(groups)


def test_edge_case_rows_use_min_non_null_id_as_component_id(odd_docs):
    actual = simhash_components(odd_docs).select("doc_id", "component_id").collect()
    blanks = [(1, 1), (2, 1), (3, 1)]
    duplicates = [(5, 5), (5, 5), (6, 5), (None, 5)]
    singletons = [(4, 4), (5, 5), (None, None), (-(2**63), -(2**63))]
    assert Counter(map(tuple, actual)) == Counter(blanks + duplicates + singletons)


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    rows = deduplicated.collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 4, 5, 5, None, -(2**63)])
    assert {row.text for row in rows if row.doc_id == 5} == {
        generate_text("twin"),
        generate_text("namesake"),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert simhash_components(no_docs).collect() == []


def test_out_of_range_max_distance_raises():
    with pytest.raises(ValueError):
        SimHashRule(max_distance=32)
