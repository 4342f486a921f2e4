import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from marketscreen.llm import queries
from marketscreen.llm.decontamination import (
    ContaminationRule,
    build_benchmark_ngrams,
    drop_contaminated,
    measure_contamination,
)
from marketscreen.llm.postings import build_index, search_phrases
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    benchmark,
    numbered,
    get_executed_plan,
    generate_text,
)


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def get_ngrams(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def contains_subsequence(span, ngram):
    remaining = iter(span)
    return all(word in remaining for word in ngram)


def reference_matches(texts, items, width, slop):
    """Return (doc_id, item_id, position, exact) per word of each minimal span containing an n-gram."""
    hits = set()
    ngrams = [
        (str(item_id), ngram)
        for item_id, text in items
        for ngram in get_ngrams(text, width)
    ]
    for doc_id, words in enumerate(map(words_of, texts)):
        vocabulary = set(words)
        for item_id, ngram in (
            pair for pair in ngrams if vocabulary.issuperset(pair[1])
        ):
            for length in range(len(ngram), len(ngram) + slop + 1):
                for start in range(len(words) - length + 1):
                    span = words[start : start + length]
                    candidates = [span, span[1:], span[:-1]]
                    if [
                        contains_subsequence(candidate, ngram)
                        for candidate in candidates
                    ] == [True, False, False]:
                        exact = length == len(ngram)
                        hits |= {
                            (doc_id, item_id, position, exact)
                            for position in range(start, start + length)
                        }
    return hits


def test_index_round_trips_all_words(odd_docs):
    reconstructed = []
    for segment in build_index(odd_docs.coalesce(2), segment_bytes=500).collect():
        terms = np.repeat(np.array(segment.terms, object), segment.counts)
        words = terms[np.argsort(np.frombuffer(segment.positions, "<u4"))]
        reconstructed += map(tuple, np.split(words, np.cumsum(segment.lengths)[:-1]))
    assert Counter(reconstructed) == Counter(
        tuple(words_of(text)) for _, text, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "slop, block_phrases", [(0, 1000), (0, 15), (1, 1000), (3, 25)]
)
def test_phrase_and_proximity_search_matches_brute_force(spark, slop, block_phrases):
    rng = random.Random(slop)

    def make_random_text(max_words):
        return " ".join(
            rng.choices("aBcdé", [8, 4, 2, 1, 1], k=rng.randint(0, max_words))
        )

    texts = [make_random_text(30) for _ in range(60)]
    items = [
        *((item_id, make_random_text(9)) for item_id in range(20)),
        (20, "a a absent a"),
    ]
    index_df = build_index(numbered(spark, texts).coalesce(2), segment_bytes=300)
    ngrams_df = build_benchmark_ngrams(benchmark(spark, items), 5)
    matches_df = search_phrases(index_df, ngrams_df, slop, block_phrases)
    actual = {
        (row.key.doc_id, row.item_id, position, row.exact)
        for row in matches_df.collect()
        for position in range(row.start, row.end)
    }
    assert actual == reference_matches(texts, items, 5, slop)
    assert "Exchange" not in get_executed_plan(matches_df)


def test_query_matches_brute_force_on_sample_data(spark, small_data, sample_docs):
    texts = [row.text for row in sorted(sample_docs)]
    items = spark.read.parquet(f"{small_data}/benchmark.parquet").collect()
    hits = reference_matches(texts, items, 13, 0)
    rows = sorted(queries.benchmark_contamination(spark, small_data).collect())
    for doc_index, (row, text) in enumerate(zip(rows, texts, strict=True)):
        n_hit = len(
            {position for doc_id, _, position, _ in hits if doc_id == doc_index}
        )
        item_ids = sorted(
            {item_id for doc_id, item_id, _, _ in hits if doc_id == doc_index}
        )
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        n_words = len(words_of(text))
        assert row[1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert any(row.contaminated for row in rows)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text("item", 13)
    texts = [
        f"{item} {generate_text(1, 247)}",
        f"{item} {generate_text(1, 248)}",
        item.replace(" ", " well ", 1),
    ]
    docs_df = numbered(spark, texts)
    benchmark_df = benchmark(spark, [(1, item.upper())])
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {1, 2}
    slop_result_df = drop_contaminated(docs_df, benchmark_df, ContaminationRule(slop=1))
    assert {row.doc_id for row in slop_result_df.collect()} == {1}


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    suffix = " ".join(words_of(LONG_TEXT)[-20:])
    edge_case_items = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (None, generate_text("twin")),
        (2, None),
        (3, "?"),
    ]
    benchmark_df = benchmark(spark, edge_case_items)
    metrics = measure_contamination(build_index(odd_docs), benchmark_df).collect()
    assert len(metrics) == len(EDGE_CASE_ROWS)
    hits = Counter(
        (row.doc_id, row.n_hit, *row.item_ids) for row in metrics if row.n_hit
    )
    assert hits == Counter([(4, 20, "10", "9"), (5, 60), (5, 60), (6, 60), (None, 60)])

    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    expected = [row for row in EDGE_CASE_ROWS if row[1] != generate_text("twin")]
    assert Counter(row[:3] for row in clean_df.collect()) == Counter(expected)


def test_empty_inputs_return_no_rows_or_no_hits(spark, odd_docs, no_docs):
    assert (
        measure_contamination(
            build_index(no_docs), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
