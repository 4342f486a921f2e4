import random
import re
from collections import Counter
from functools import cache
from string import ascii_letters

import pytest
from pyspark.sql import DataFrameWriter

from marketscreen.llm import line_dedup, queries
from marketscreen.llm.line_dedup import (
    LineRule,
    compute_band_keys,
    dedup_lines,
    compute_line_signatures,
)
from marketscreen.operators.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    brute_force_components,
    numbered,
    get_executed_plan,
    generate_text,
)


@cache
def shingles(line):
    return {line[start : start + 9] for start in range(max(len(line) - 8, 1))}


def jaccard_similarity(left, right):
    intersection_size = len(shingles(left) & shingles(right))
    return intersection_size / (
        len(shingles(left)) + len(shingles(right)) - intersection_size
    )


def reference_dedup(texts):
    def is_near_duplicate(left, right):
        min_size, max_size = sorted([len(shingles(left)), len(shingles(right))])
        return 5 * min_size >= 4 * max_size and jaccard_similarity(left, right) >= 0.8

    lines = {line for text in texts for line in text.split("\n") if line.strip(" \t\r")}
    components = brute_force_components(lines, is_near_duplicate)
    seen = Counter()

    def should_keep(line):
        seen[components.get(line)] += 1
        return line not in components or seen[components[line]] == 1

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def collect_texts(df):
    return [row.text for row in sorted(df.collect())]


def test_removes_line_at_similarity_threshold_but_not_below(spark):
    line = generate_text("base", 20)[:108]
    assert (
        jaccard_similarity(line, line[:88]),
        jaccard_similarity(line, line[21:]),
    ) == (0.8, 0.79)
    texts = [f"{line}\n\nok\n{line}\n", f"ok\nok!\n{line[:88]}\n \n{line[21:]}"]
    rows = sorted(dedup_lines(numbered(spark, texts)).collect())
    assert rows == [(0, f"{line}\n\nok\n", [3]), (1, f"ok!\n \n{line[21:]}", [0, 2])]


def near_duplicate_clusters(rng):
    """Deliberately corrupted copies of copies, of which many link only through one another."""
    lines = [generate_text(seed, 25) + " größe😀" for seed in range(4)]
    for _ in range(400):
        chars = list(rng.choice(lines))
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(5, len(chars), 12)] = rng.choice("XYé")
        lines.append("".join(chars))
    return lines


@pytest.mark.parametrize("tile", [8, 1024])
def test_single_large_bucket_matches_brute_force_components(spark, monkeypatch, tile):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE", tile)
    lines = dict(enumerate(dict.fromkeys(near_duplicate_clusters(random.Random(5)))))
    lines_df = numbered(spark, lines.values()).selectExpr(
        "doc_id AS id", "binary(text) AS line"
    )
    members_df = lines_df.selectExpr(
        "id", "0L AS bucket", "0L AS leader", f"{len(lines)}L AS size"
    )
    components_df = connected_components(
        line_dedup._build_similarity_edges(members_df, lines_df, LineRule())
    )
    expected = brute_force_components(
        lines, lambda a, b: jaccard_similarity(lines[a], lines[b]) >= 0.8
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_dedup_of_near_duplicate_clusters_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TILE", 8)
    rng = random.Random(2)
    lines = near_duplicate_clusters(rng)
    texts = ["\n".join(rng.sample(lines, 5)) for _ in range(80)]

    expected = reference_dedup(texts)
    high_recall_rule = LineRule(band_rows=1, recall=0.99999)
    assert (
        collect_texts(dedup_lines(numbered(spark, texts), high_recall_rule)) == expected
    )
    assert 10 < len("\n".join(filter(None, expected)).split("\n")) < 200


def test_lsh_meets_target_recall_at_similarity_threshold(spark):
    lines = [generate_text(seed, 20)[:108] for seed in range(1500)]
    rows = [
        (pair_id, variant)
        for pair_id, line in enumerate(lines)
        for variant in (line, line[:88])
    ]
    signatures = (
        make_corpus(spark, rows)
        .select("doc_id", compute_line_signatures("text")[0]["buckets"])
        .collect()
    )
    bucket_counts = Counter(
        (pair_id, bucket) for pair_id, buckets in signatures for bucket in buckets
    )
    assert len(
        {pair_id for (pair_id, _), size in bucket_counts.items() if size == 2}
    ) >= 0.985 * len(lines)
    assert len({bucket for _, bucket in bucket_counts}) == len(bucket_counts)


@pytest.mark.parametrize("count", [5, 20])
def test_lsh_meets_target_recall_for_lines_with_few_shingles(spark, count):
    rng = random.Random(count)
    lines = ["".join(rng.choices(ascii_letters, k=count + 8)) for _ in range(3000)]
    rows = [
        (pair_id, line[:end])
        for pair_id, line in enumerate(lines)
        for end in (None, -count // 5)
    ]
    assert jaccard_similarity(rows[0][1], rows[1][1]) == 0.8
    signatures = (
        make_corpus(spark, rows)
        .select("doc_id", compute_line_signatures("text")[0]["buckets"])
        .collect()
    )
    bucket_counts = Counter(
        (pair_id, bucket) for pair_id, buckets in signatures for bucket in buckets
    )
    assert len(
        {pair_id for (pair_id, _), size in bucket_counts.items() if size == 2}
    ) >= 0.985 * len(lines)


def test_band_keys_match_line_signature_buckets(spark):
    lines = [
        generate_text(size)[:size] + suffix
        for size in (1, 8, 9, 40, 41, 300)
        for suffix in ("", "ö語😀")
    ]
    docs_df = numbered(spark, lines)
    band_keys_df = compute_band_keys(docs_df.withColumnRenamed("text", "line"))
    signatures_df = docs_df.select(
        "doc_id", compute_line_signatures("text")[0]["buckets"]
    )
    assert dict(band_keys_df.collect()) == dict(signatures_df.collect())


def test_deduplicates_multibyte_lines_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    line = "".join(random.Random(1).choices("aöж語文😀🚀", k=108))
    same_last_bytes = "".join(
        char if char.isascii() else chr(ord(char) + 64) for char in line
    )
    texts = [line, line[:88], line[21:], same_last_bytes]
    result_df = dedup_lines(numbered(spark, texts))
    assert collect_texts(result_df) == [line, "", line[21:], same_last_bytes]
    assert plans and not re.search(
        "Python|InArrow|InPandas", "".join([*plans, get_executed_plan(result_df)])
    )


def test_query_matches_brute_force_on_sample_data(spark, small_data, sample_docs):
    texts = [row.text for row in sorted(sample_docs)]
    assert (
        collect_texts(queries.deduplicated_lines(spark, small_data))
        == reference_dedup(texts)
        != texts
    )


def test_removes_only_previously_seen_lines_from_edge_case_rows(odd_docs):
    result_df = dedup_lines(odd_docs)
    assert result_df.columns == odd_docs.columns
    expected = [
        (
            (doc_id, "", (0,))
            if text == generate_text("twin") and doc_id != 5
            else (doc_id, text, ())
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    actual = [
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []


def test_rejects_recall_of_one():
    with pytest.raises(ValueError):
        LineRule(recall=1)
