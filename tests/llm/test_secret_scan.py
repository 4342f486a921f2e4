import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from pyspark.sql.functions import concat, lit

from marketscreen.llm import queries
from marketscreen.llm.secret_scan import OwnershipRule, scan_secrets
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus

# All credentials in this module are synthetic test data.
AWS_ACCESS_KEY = "AKIA" + "Q7ZP2M4K9X1B5T8W"
HEX_TOKEN = "0f1e2d3c4b5a69788796a5b4"
OPAQUE_TOKEN = "zQ8-Lm2Xv9Rk4Tp7Wn3Ys6Ub1"
COLUMNS_WITH_OWNER = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "owner": pa.string(),
    "repository": pa.string(),
}


def plain_spans(text):
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    detectors = [
        ("assign", name_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *((AWS_ACCESS_KEY, owner, "docs") for owner in ("ann", "bo", None)),
        *((HEX_TOKEN, "ann", f"fork {n}") for n in range(6)),
        *((OPAQUE_TOKEN, owner, "app") for owner in ("ann", "ann", "bo")),
        *(("token=r4Nd0mV4lu3", f"team {n % 2}", f"copy {n}") for n in range(5)),
        ("password=ChangeMe123", "cy", "app"),
        ("secret: aaaaaaaaaaab", "cy", None),
    ]
    docs = make_corpus(
        spark, [(n, *row) for n, row in enumerate(rows)], COLUMNS_WITH_OWNER
    )
    findings = scan_secrets(docs, rule=OwnershipRule(example_repositories=5))
    assert Counter(
        findings.select("kind", "n_owners", "n_repositories", "verdict").collect()
    ) == {
        ("access", 3, 3, "example"): 3,
        ("hex", 1, 6, "live"): 6,
        ("opaque", 2, 2, "shared"): 3,
        ("assign", 2, 5, "example"): 5,
        ("assign", 1, 1, "placeholder"): 2,
    }
    assert HEX_TOKEN not in str(findings.collect())


def test_query_spans_match_regex_reference(spark, sample_docs, tmp_path):
    edge_cases = [
        f'é😀 API_KEY\' :  "{HEX_TOKEN}" {AWS_ACCESS_KEY}x {AWS_ACCESS_KEY[:-1]} {HEX_TOKEN[:-1]}',
        "token=token:abcdefgh passwd=12345 toKen=123456",
        "toKen=abcdefgh ſecret=abcdefgh",
        f"see {OPAQUE_TOKEN}",
        None,
    ]
    texts = edge_cases + [row.text for row in sample_docs]
    docs = make_corpus(spark, [(n, text, "one") for n, text in enumerate(texts)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, map(plain_spans, texts), strict=True):
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
    assert [row.spans for row in rows[3:5]] == [f"live:4:{4 + len(OPAQUE_TOKEN)}", ""]


def test_assignment_span_includes_name_and_live_span_excludes_it(spark, tmp_path):
    docs = make_corpus(spark, [(1, f"😀 token = '{HEX_TOKEN}'", "one")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:35,hex:11:35,live:11:35"
    assert row.base_sha256 == sha256(b"assign:2:35,hex:11:35").hexdigest()


def test_rows_with_duplicate_ids_keep_separate_findings(spark, tmp_path):
    rows = [
        (1, AWS_ACCESS_KEY),
        (1, HEX_TOKEN),
        (1, HEX_TOKEN),
        (None, "token=abcdef"),
        (None, None),
    ]
    make_corpus(spark, [(*row, "one") for row in rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = Counter(
        row[:4] for row in queries.secret_findings(spark, str(tmp_path)).collect()
    )
    assert actual == {
        (1, 0, 1, 0): 1,
        (1, 0, 0, 1): 2,
        (None, 1, 0, 0): 1,
        (None, 0, 0, 0): 1,
    }


def test_scans_full_text_of_edge_case_rows(odd_docs):
    assert scan_secrets(odd_docs, "doc_id", "source").collect() == []
    docs_with_secret = odd_docs.withColumn("text", concat("text", lit(f" {HEX_TOKEN}")))
    findings = scan_secrets(docs_with_secret, "doc_id", "source").collect()
    assert Counter(row.doc_id for row in findings) == Counter(
        row[0] for row in EDGE_CASE_ROWS[1:]
    )
    assert {(row.n_owners, row.n_repositories) for row in findings} == {(4, 9)}
    assert max(row.start for row in findings) == len(LONG_TEXT) + 1


def test_empty_input_returns_no_rows(no_docs):
    assert scan_secrets(no_docs, "doc_id", "source").collect() == []
