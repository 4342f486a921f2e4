"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing ``documents``, ``labels``
and ``benchmark``. All stages accept full texts of any length, pass through nulls and extra columns,
and return empty output for empty input. All but the last preserve the input columns exactly.

    python corpus_pipeline.py DATA_FOLDER NEW_SHARD_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketscreen.llm.corpus import read_table
from marketscreen.llm.decontamination import drop_contaminated
from marketscreen.llm.mixing import mix_documents
from marketscreen.llm.queries import (
    MIX_CONFIG,
    SHARDS,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from marketscreen.llm.sharding import assign_shards, write_shards
from marketscreen.llm.simhash import drop_near_duplicates
from marketscreen.llm.toxicity import drop_toxic
from marketscreen.session import build_session
from marketscreen.workspace import limit_arrow_batches, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Null texts and non-toxic duplicates are kept. Scoring is lazy, so the Arrow batch size limit
    remains set on the session.
    """
    limit_arrow_batches(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark n-grams.

    Null texts and uncontaminated duplicates are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents to match source weights, using each row up to three times.

    Null counts as a source, duplicates count as separate documents, and texts with no words are
    excluded.
    """
    return mix_documents(docs, MIX_CONFIG).select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``size``, ``shard`` and ``slot`` to all rows, duplicates included, in shuffled order."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
