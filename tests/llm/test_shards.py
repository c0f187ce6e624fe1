import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, to_json

from bidloom.llm.language_model import ClassModelConfig, fit_class_model, score_texts
from bidloom.llm.near_duplicates import near_duplicate_groups
from bidloom.llm.shards import SHARD_BYTES, text_bytes, with_shards
from bidloom.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    duplicate_document,
)

REPEATED_ID, TIMES = 1, 20_000


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    common_doc = generate_words(rng, 120)
    texts = list(
        map(
            " ".join,
            [
                apply_random_edits(rng, common_doc, 1),
                common_doc,
                common_doc,
                *(generate_words(rng, 80) for _ in range(20)),
            ],
        )
    )
    assert TIMES * len(texts[REPEATED_ID]) > 4 * SHARD_BYTES
    return documents(spark, [*texts, None])


def assert_duplicate_input_only_duplicates_output(transform, docs_df):
    expected = {
        (*row, TIMES if row.doc_id == REPEATED_ID else 1)
        for row in transform(docs_df).collect()
    }
    result_df = transform(duplicate_document(docs_df, REPEATED_ID, TIMES))
    assert (
        set(map(tuple, result_df.groupBy(*result_df.columns).count().collect()))
        == expected
    )


def test_hot_key_rows_are_spread_across_shards_deterministically(docs, either_size):
    shard_bytes = 2**19
    skewed_df = duplicate_document(docs, REPEATED_ID, TIMES).withColumn(
        "doc_id", nullif("doc_id", lit(REPEATED_ID))
    )
    sharded_df, _ = with_shards(
        skewed_df, text_bytes(), "doc_id", "text", shard_bytes=shard_bytes
    )

    def get_shard_sizes(df):
        return dict(df.groupBy("shard").agg(F.sum(text_bytes())).collect())

    assert max(get_shard_sizes(sharded_df).values()) < 1.5 * shard_bytes
    assert get_shard_sizes(sharded_df) == get_shard_sizes(sharded_df.repartition(3))
    assert (
        sharded_df.count() == skewed_df.count()
        and sharded_df.drop("shard").exceptAll(skewed_df).isEmpty()
    )


def test_sharding_without_hot_keys_avoids_shuffle(docs):
    sharded_df, _ = with_shards(docs, text_bytes(), "doc_id", "text", shard_bytes=100)
    assert "Exchange" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_rows_get_same_substring_dedup_as_single_row(docs):
    assert_duplicate_input_only_duplicates_output(
        lambda df: deduplicate_substrings(df).withColumn("repeats", to_json("repeats")),
        docs,
    )


def test_hot_key_rows_get_same_near_duplicate_group_as_single_row(docs):
    assert_duplicate_input_only_duplicates_output(near_duplicate_groups, docs)


def test_hot_key_rows_get_same_score_as_single_row(docs):
    model = fit_class_model(
        docs, ClassModelConfig(classes=4, frequent_words=10, ending_groups=5)
    )
    output_columns = "doc_id", "n_tokens", "n_known", F.round("score", 6).alias("score")
    assert_duplicate_input_only_duplicates_output(
        lambda df: score_texts(df, model).select(*output_columns), docs
    )
