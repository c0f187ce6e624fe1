import random
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from bidloom.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints
from tests.llm.corpus import documents, generate_words, uses_python_worker


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = spark.createDataFrame(
        [tuple(map(" ".join, pair)) for pair in pairs], "one string, other string"
    )
    return [
        row[0]
        for row in pairs_df.select(
            fingerprinter.likeness(*map(fingerprinter.fingerprint, pairs_df.columns))
        ).collect()
    ]


@pytest.mark.parametrize("scheme", [Fingerprinter(), Fingerprinter(bins=512, bits=1)])
def test_similarity_is_unbiased_for_set_sizes_far_below_and_above_bin_count(
    spark, scheme
):
    rng = random.Random(1)
    sizes = (2, 20, 200, 2_000)
    num_trials = 40
    samples = [
        (size, generate_words(rng, size + 4))
        for size in sizes
        for _ in range(num_trials)
    ]
    estimates = compute_similarities(
        spark, [(words, words[: size // 2 + 4]) for size, words in samples], scheme
    )
    for start in range(0, len(estimates), num_trials):
        assert mean(estimates[start : start + num_trials]) == pytest.approx(
            0.5, abs=0.035
        )
    assert mean(abs(estimate - 0.5) for estimate in estimates) < 0.045


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = compute_similarities(
        spark, [([f"a{number}"], [f"b{number}"]) for number in range(100)]
    )
    assert 0 <= min(estimates) and max(estimates) < 0.1


def test_fingerprint_does_not_truncate_long_text(spark):
    rng = random.Random(2)
    prefix = generate_words(rng, 50_000)
    assert compute_similarities(
        spark, [(prefix, prefix + generate_words(rng, 50_000))]
    ) == [pytest.approx(0.5, abs=0.12)]


def test_handles_edge_case_texts_duplicate_rows_and_column_collision(spark):
    docs_df = documents(
        spark, [None, "", " \n", "a b", "a b", " A\tb", "ab"]
    ).withColumn("fingerprint", lit(1))
    fingerprinted_df = with_fingerprints(docs_df)
    assert fingerprinted_df.columns == docs_df.columns and not uses_python_worker(
        fingerprinted_df
    )
    fingerprints = [
        row[0]
        for row in fingerprinted_df.orderBy("doc_id")
        .select(as_hex("fingerprint"))
        .collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    fingerprinter = Fingerprinter()
    null_fingerprint = lit(None).cast("array<long>")
    similarity_df = fingerprinted_df.select(
        fingerprinter.likeness("fingerprint", "fingerprint"),
        fingerprinter.likeness("fingerprint", null_fingerprint),
    )
    assert set(map(tuple, similarity_df.collect())) == {(1.0, None)}


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
