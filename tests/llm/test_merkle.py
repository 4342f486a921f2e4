import random
from collections import Counter

import pyarrow as pa
import pytest

from marketscreen.llm.merkle import (
    DIGEST_BYTES,
    diff_trees,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    numbered,
    generate_text,
)


def compare_text_pairs(spark, pairs):
    pairs_df = make_corpus(spark, pairs, {"old": pa.string(), "new": pa.string()})
    return [
        row[0]
        for row in pairs_df.select(
            diff_trees(*map(merkle_tree, pairs_df.columns))
        ).collect()
    ]


def build_trees(spark, texts):
    return [row.tree for row in fingerprint_documents(numbered(spark, texts)).collect()]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "ab",
        "a\r\nb",
        "A",
    ]
    roots = [tree.root for tree in build_trees(spark, [*texts, *texts, None])]
    assert len(set(roots)) == len(texts)
    assert roots[len(texts) :] == [*roots[: len(texts)], roots[0]]


def test_insertion_changes_only_containing_section(spark):
    lines = generate_text("sections", 2000, line_words=10).splitlines(keepends=True)
    old_hashes, new_hashes = (
        {
            tree.sections[offset : offset + DIGEST_BYTES]
            for offset in range(0, len(tree.sections), DIGEST_BYTES)
        }
        for tree in build_trees(
            spark, ["".join(lines), "".join([*lines[:30], "new\n", *lines[30:]])]
        )
    )
    assert len(old_hashes) > 10
    assert len(old_hashes - new_hashes) <= 1 <= len(new_hashes - old_hashes) <= 2


def test_edit_spans_use_code_point_offsets(spark):
    pairs = [
        ("é😀\nold\nolder\nend", "é😀\nnew\nend"),
        ("a\nb\n", "b\na\n"),
        ("a", ""),
        (None, ""),
    ]
    assert compare_text_pairs(spark, pairs) == [
        (pytest.approx(12 / 26), [(3, 13)], [(3, 7)]),
        (1, [], []),
        (0, [(0, 1)], []),
        (1, [], []),
    ]


def test_tree_diff_matches_brute_force_paragraph_diff(spark):
    rng = random.Random(3)
    lines = ["\n", *(f"{generate_text(n, n % 5 + 1)}\n" for n in range(30))]
    old_docs = [rng.choices(lines, k=rng.randint(1, 80)) for _ in range(100)]
    new_docs = [
        [line for line in old if rng.random() < 0.9] + rng.sample(lines, 2)
        for old in old_docs
    ]
    pairs = [("".join(old), "".join(new)) for old, new in zip(old_docs, new_docs)]

    for old, new, texts, diff in zip(
        old_docs, new_docs, pairs, compare_text_pairs(spark, pairs), strict=True
    ):
        removed, added = (
            "".join(text[start:end] for start, end in spans)
            for text, spans in zip(texts, diff[1:])
        )
        assert Counter(removed.splitlines(keepends=True)) == Counter(old) - Counter(new)
        assert Counter(added.splitlines(keepends=True)) == Counter(new) - Counter(old)
        assert diff.likeness == pytest.approx(
            1 - len(removed + added) / len("".join(texts))
        )


def test_reports_only_edited_spans_in_edge_case_corpus(odd_docs):
    before_df = fingerprint_documents(odd_docs)
    assert [row.doc_id for row in before_df.collect()] == [
        row[0] for row in EDGE_CASE_ROWS
    ]
    after_df = fingerprint_documents(
        odd_docs.select("doc_id", "text").replace(LONG_TEXT, LONG_TEXT + "!")
    )
    (edit,) = locate_edits(before_df, after_df).collect()
    last_line_start = LONG_TEXT.rindex("\n") + 1
    assert (edit.doc_id, edit.removed) == (4, [(last_line_start, len(LONG_TEXT))])
    assert edit.added == [(last_line_start, len(LONG_TEXT) + 1)]


def test_empty_input_returns_no_rows(odd_docs, no_docs):
    empty_df = fingerprint_documents(no_docs)
    assert empty_df.collect() == []
    assert locate_edits(empty_df, fingerprint_documents(odd_docs)).collect() == []
