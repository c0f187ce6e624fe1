"""Test the predefined corpus queries against the sample tables."""

import zlib

import duckdb
import pandas as pd
import pytest

from bidloom.llm import queries, queries_sql
from tests.helpers import assert_same_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.near_duplicates: queries_sql.SHINGLE_COMPONENTS,
    queries.archived_pages: queries_sql.ARCHIVE_RECORDS,
}


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    result_df = query(spark, folder)
    expected = connection.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    scores = queries.toxicity_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    labelled_scores = scores[scores.held_out].merge(
        pd.read_parquet(data_dir / "sf0.1" / "labels.parquet")
    )
    positive_rates = labelled_scores.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark, folder):
    scores = queries.language_model_scores(spark, folder).where("held_out").toPandas()
    assert (scores.score > scores.base_score).mean() > 0.95


def test_flags_documents_containing_a_full_benchmark_item(spark, folder):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    contamination = queries.benchmark_contamination(spark, folder).toPandas()
    docs = contamination.merge(pd.read_parquet(f"{folder}/documents.parquet"))
    assert list(docs.contaminated) == [
        any(item in text for item in items) for text in docs.text
    ]


def test_each_source_meets_token_target_within_rounding(spark, folder):
    by_source = queries.source_mix(spark, folder).toPandas().groupby("source")
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
