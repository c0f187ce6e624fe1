"""Predefined corpus queries. Most take a SparkSession and the input directory; each processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from bidloom.llm.chat import format_conversations, extract_loss_text, parse_turns
from bidloom.llm.decontamination import find_contamination
from bidloom.llm.html_text import fit_labeller, with_main_text
from bidloom.llm.language_model import fit_class_model, score_texts
from bidloom.llm.mixing import MixConfig, mix_sources
from bidloom.llm.near_duplicates import near_duplicate_groups
from bidloom.llm.substrings import deduplicate_substrings
from bidloom.llm.text import words
from bidloom.llm.toxicity import fit_toxicity, with_toxicity
from bidloom.llm.warc import archive_pages, read_captures, resolve_revisits
from bidloom.session import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1))

_FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate for one of five folds, assigned by the CRC-32 of ``doc_id`` so any engine can reproduce it."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == fold


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mix_sources(
        read_corpus_table(spark, folder, "documents"), DEFAULT_MIX_CONFIG
    ).usage()


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate spans of 50+ words and return each document's word counts and a digest of its remaining words."""
    deduplicated = deduplicate_substrings(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").where(~in_fold(0))
    )
    return with_toxicity(docs, model).select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = with_main_text(pages, fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether it is the one retained."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated archives in the shared scratch directory and read back each record's metadata."""
    archive_path = new_scratch_path(spark)
    archive_pages(read_corpus_table(spark, folder, "pages"), archive_path)
    return resolve_revisits(read_captures(spark, archive_path)).drop("url")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based model and a unigram baseline, trained on all but the ``held_out`` fold."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_class_model(docs.where(~in_fold(1)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tables.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and return digests of the turns and loss text for auditing."""
    parts = format_conversations(turns).select(
        "conv_id",
        "part",
        parse_turns("formatted").alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("learnt"),
        length("formatted").alias("chars"),
    )
    transcript = array_join(
        transform(
            "turns", lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
        ),
        "",
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(
            collect_list(struct("part", transcript.alias("said"), "learnt"))
        ).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss_text = array_join("parts.learnt", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.said", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
