"""Small synthetic corpora and reference implementations of the operators."""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key document row size shard slot part position score label fingerprint line number id "
    "pii_spans removed_lines tree hash start end epoch target statistics _salt _slice"
).split()


def generate_text(seed, num_words=60, line_words=1000):
    """Generate seeded random text in sentences of ten words."""
    rng = random.Random(seed)
    separators = [
        "\n" if n % line_words == 0 else ". " if n % 10 == 0 else " "
        for n in range(1, num_words)
    ]
    return "".join(
        "".join(rng.choices(ascii_lowercase, k=6)) + sep for sep in [*separators, "."]
    )


LONG_TEXT = generate_text("long", 30_000, line_words=3000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t\n", None),
    (4, LONG_TEXT, "b"),
    (5, generate_text("twin"), "b"),
    (5, generate_text("twin"), "b"),
    (5, generate_text("namesake"), "a"),
    (6, generate_text("twin"), None),
    (None, generate_text("twin"), "a"),
    (None, generate_text("stranger"), None),
    (-(2**63), "Größe 😀 ÉTÉ \x00 naïve", "é"),
]


def make_corpus(spark, rows, columns=COLUMNS):
    """Build a DataFrame from tuples, truncating ``columns`` to the length of the first row."""
    fields = dict(list(columns.items())[: len(rows[0])]) if rows else columns
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(fields)))


def numbered(spark, texts):
    return make_corpus(spark, list(enumerate(texts)))


def make_edge_case_docs(spark):
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        extra_columns | {"a.b": create_map(lit(1), lit(2))}
    )


def labels(spark, label_column, rows):
    return make_corpus(
        spark, list(rows), {"doc_id": pa.int64(), label_column: pa.int32()}
    )


def benchmark(spark, rows):
    return make_corpus(spark, rows, {"item_id": pa.int64(), "text": pa.string()})


def brute_force_components(nodes, has_edge):
    """Map each node to the minimum node of its connected component, using pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: min(component) for component in components for node in component}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
