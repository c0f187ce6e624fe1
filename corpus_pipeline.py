"""Build a training mix after removing toxic documents, near-duplicates, repeated passages and benchmark leaks.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages but the
last preserve their input columns, including extra ones. Null and empty texts pass the filters but contribute
nothing to the mix, duplicate rows are kept or dropped together, and empty input produces empty output.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from bidloom.llm.decontamination import find_contaminated_windows
from bidloom.llm.joins import broadcast_if_small
from bidloom.llm.mixing import mix_sources
from bidloom.llm.near_duplicates import near_duplicate_groups
from bidloom.llm.queries import DEFAULT_MIX_CONFIG, read_corpus_table
from bidloom.llm.substrings import deduplicate_substrings
from bidloom.llm.toxicity import THRESHOLD, fit_toxicity
from bidloom.session import build_session, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``folder`` and drop the documents it flags."""
    model = fit_toxicity(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    return docs.where(model.score("text") < THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of exact or near-duplicates, plus all documents with a null ID."""
    return _exclude_rejected_docs(docs, near_duplicate_groups(docs).where(~col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, dropping documents that lose all words."""
    metadata_df = docs.drop("text")
    packed_df = docs.select(
        "doc_id",
        "text",
        struct(*(docs[f"`{name}`"] for name in metadata_df.columns)).alias("others"),
    )
    deduped_df = deduplicate_substrings(packed_df).where(
        "n_removed = 0 or n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("others")["n_chars"]
    )
    overrides = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.select(
        *(overrides.get(name, col("others")[name]).alias(name) for name in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``folder``. Null-ID documents are kept or dropped together."""
    return _exclude_rejected_docs(
        docs,
        find_contaminated_windows(docs, read_corpus_table(spark, folder, "benchmark")),
    )


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return sharded text blocks with their ``doc_ids``, assigning sources weights of 5, 2 and 1 round-robin."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG).blocks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _exclude_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids_df = broadcast_if_small(
        rejected_df.select(col("doc_id").alias("rejected_id")).distinct()
    )
    return docs.join(
        rejected_ids_df,
        docs["doc_id"].eqNullSafe(rejected_ids_df["rejected_id"]),
        "anti",
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the mix, which gets one subfolder per shard"
    )
    options = parser.parse_args()
    blocks = (
        run(build_session(), options.input)
        .repartition("shard")
        .sortWithinPartitions("shard", "rank")
    )
    blocks.write.partitionBy("shard").parquet(options.output)
