"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text). Every query returns one row per document.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    crc32,
    element_at,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from marketscreen.llm.corpus import read_table, row_key, text_or_empty
from marketscreen.llm.decontamination import measure_contamination
from marketscreen.llm.line_dedup import dedup_lines
from marketscreen.llm.mixing import MixConfig, Source, plan_mix
from marketscreen.llm.postings import build_index
from marketscreen.llm.pseudonyms import pseudonymize
from marketscreen.llm.quality import score_quality
from marketscreen.llm.secret_scan import scan_secrets
from marketscreen.llm.sharding import assign_shards, record_bytes
from marketscreen.llm.simhash import simhash_components
from marketscreen.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
PATTERN_KINDS = ("assign", "access", "hex")
PSEUDONYM_KEY_CONF = "spark.marketscreen.pseudonyms.secret"
# For demonstration only: anyone can reverse pseudonyms generated with this key.
SAMPLE_PSEUDONYM_KEY = "marketscreen sample key"


def rotating_weights(sources: list[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


MIX_CONFIG = MixConfig(rotating_weights)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return simhash_components(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts per kind and verdict.

    Each document is treated as a repository owned by its source. ``base_sha256`` hashes the
    full-match spans of ``PATTERN_KINDS``. ``spans`` also includes a ``live`` span for each value
    that appears live and has a single owner. Rows sharing a ``doc_id`` keep separate findings.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    docs = docs.withColumns({"repository": col("doc_id"), "doc_id": row_key()})
    kinds = lit([*PATTERN_KINDS, "live"])

    def collect_spans(
        kind: Column, condition: Column, start_col: str = "start", end_col: str = "end"
    ) -> Column:
        rank = array_position(kinds, kind).cast("int")
        span = struct(
            col(start_col).alias("start"), rank.alias("rank"), col(end_col).alias("end")
        )
        return collect_set(when(condition, span))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(
                ":", element_at(kinds, span["rank"]), span["start"], span["end"]
            )

        return concat_ws(",", transform(sort_array(spans), format_span))

    def count_distinct_spans(condition: Column) -> Column:
        return size(collect_set(when(condition, struct("start", "end")))).cast("long")

    kind, verdict = col("kind"), col("verdict")
    kind_counts = {
        f"n_{name}": count_distinct_spans(kind == name) for name in PATTERN_KINDS
    }
    verdict_counts = {
        f"n_{name}": count_distinct_spans(verdict == name)
        for name in ("live", "example")
    }
    findings = (
        scan_secrets(docs, repository="doc_id", owner="source")
        .groupBy("doc_id")
        .agg(
            collect_spans(
                kind, kind.isin(*PATTERN_KINDS), "match_start", "match_end"
            ).alias("base"),
            collect_spans(lit("live"), verdict == "live").alias("live"),
            *(
                count.alias(name)
                for name, count in (kind_counts | verdict_counts).items()
            ),
        )
    )
    joined = docs.select("doc_id").join(findings, "doc_id", "left")
    return joined.fillna(0, [*kind_counts, *verdict_counts]).select(
        "doc_id.doc_id",
        *kind_counts,
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(concat("base", "live")).alias("spans"),
        *verdict_counts,
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each text using the key in the session's ``PSEUDONYM_KEY_CONF`` setting."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, SAMPLE_PSEUDONYM_KEY)
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), key.encode())
    return pseudonymized.withColumn("n_replaced", size("pii_spans").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines from each text, keeping the first occurrence."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of ``SHARDS`` ID ranges of roughly equal byte size."""
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    sharded = assign_shards(records, SHARDS, ["doc_id"], col("size"))
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark windows and summarize the matched items."""
    index = build_index(_read_texts(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under ``MIX_CONFIG``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    documents, draws = plan_mix(docs, MIX_CONFIG)
    draw_summary = draws.groupBy("row").agg(
        F.sum("size").alias("taken"), collect_list("shard").alias("shards")
    )
    return documents.join(draw_summary, "row", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        sort_array(coalesce("shards", array())).alias("shards"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 75% of the labels."""
    is_held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = score_quality(_read_texts(spark, data_dir), train_labels)
    return scored.select(*_prediction_columns(is_held_out, QUALITY_THRESHOLD))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20%."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_toxicity(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    model = toxicity_model(spark, data_dir)
    scored = score_toxicity(_read_texts(spark, data_dir), model, TOXICITY_THRESHOLD)
    return scored.select(
        *_prediction_columns(_in_fold(0, of=5), TOXICITY_THRESHOLD), "sentences"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the ID string's CRC-32 modulo ``of`` equals ``fold``; false for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
