"""Detect benchmark contamination in a training corpus using its positional index."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    translate,
)

from marketscreen.llm.batches import WORD_PATTERN
from marketscreen.llm.corpus import to_keyed_rows, text_or_empty
from marketscreen.llm.postings import build_index, document_lengths, search_phrases
from marketscreen.workspace import materialize_and_clean_up


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least ``percent`` of its words.

    ``slop`` is the maximum number of extra words allowed within an n-gram match.
    """

    window_words: int = 13
    percent: int = 5
    slop: int = 0


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Return each item's word n-grams. An item shorter than ``ngram_size`` yields one n-gram."""
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word, not {ngram_size}")
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        benchmark.select("item_id", words.alias("words"))
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("words", "start", ngram_size).alias("words"))
    )


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute benchmark contamination metrics for each indexed row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and the row ``key``.
    ``n_hit`` counts the words covered by any n-gram match, and ``item_ids`` lists the matching
    benchmark items in lexicographic order.

    Null and empty texts have no words: such documents are clean and such items match nothing. Long
    texts are not truncated. Duplicate rows and null ``doc_id`` values are preserved. Items that
    share an ID are listed once; items with a null ID count toward ``n_hit`` but are not listed.
    Other columns are ignored. An empty corpus yields no rows, and an empty benchmark no hits.
    """
    matches = search_phrases(
        index, build_benchmark_ngrams(benchmark, rule.window_words), rule.slop
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = col("end") - greatest("start", F.max("end").over(preceding_window))
    hits = (
        matches.distinct()
        .withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy("key")
        .agg(F.sum("new_words").alias("hit"), collect_set("item_id").alias("items"))
    )
    n_hit = coalesce("hit", lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.percent * col("n_words"))
    return (
        document_lengths(index)
        .join(hits, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("items", array())).alias("item_ids"),
            is_contaminated.alias("contaminated"),
            "key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows flagged by ``measure_contamination``. Clean rows, even duplicates, are unchanged."""

    def find_contaminated_keys() -> DataFrame:
        metrics = measure_contamination(build_index(docs), benchmark, rule)
        return metrics.filter("contaminated").select("key").distinct()

    contaminated_keys = materialize_and_clean_up(find_contaminated_keys)
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("document.*")
    )
