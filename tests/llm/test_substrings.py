import random

import pytest

from bidloom.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)


def brute_force_substring_dedup(texts, min_length):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + min_length])
            for start in range(len(words) - min_length + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(min_length)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(windows)
    return deduplicated


def assert_matches_brute_force(spark, texts, min_length):
    rows = collect_by_id(deduplicate_substrings(documents(spark, texts), min_length))
    assert len(rows) == len(texts)
    for doc_id, expected_words in enumerate(
        brute_force_substring_dedup(texts, min_length)
    ):
        row, words = rows[doc_id], words_of(texts[doc_id])
        assert (words_of(row.text), row.n_words, row.n_removed) == (
            expected_words,
            len(words),
            len(words) - len(expected_words),
        )
        for start, size, source_id, source_start in row.repeats:
            assert source_id < doc_id and size >= min_length
            assert (
                words[start : start + size]
                == words_of(texts[source_id])[source_start : source_start + size]
            )
    return rows


def test_removes_duplicate_passages_of_at_least_fifty_words_at_any_offset(spark):
    rng, texts = random.Random(1), []
    for offset in range(27):
        for size in (49, 50, 51):
            passage = generate_words(rng, size)
            texts += [
                " ".join(generate_words(rng, offset) + passage),
                " ".join(["x", *passage, "y", *generate_words(rng, offset)]),
            ]
    rows = assert_matches_brute_force(spark, texts, 50)
    assert {row.n_removed for row in rows.values()} == {0, 50, 51}


@pytest.mark.parametrize("length", [1, 7, 12])
def test_handles_dense_anchor_matches_from_two_word_vocabulary(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark,
        [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)],
        length,
    )


def test_handles_exact_duplicates_near_duplicates_and_long_text(spark):
    rng = random.Random(2)
    common_doc = generate_words(rng, 200)
    long_doc = generate_words(rng, 300_000)
    texts = [
        " ".join(apply_random_edits(rng, common_doc, rng.randrange(4)))
        for _ in range(150)
    ]
    texts += [" ".join(long_doc), " ".join(["start", *long_doc[-70:]])]
    rows = assert_matches_brute_force(spark, texts, 50)
    assert [tuple(repeat) for repeat in rows[151].repeats] == [(1, 70, 150, 299_930)]


def test_preserves_whitespace_outside_removed_spans_and_is_case_sensitive(spark):
    texts = [
        "a b c",
        " x\ty a\nb  c z\n",
        "x\n\na b c\n",
        "A b c",
        "p q r p q r",
        None,
        "",
        " \n",
    ]
    rows = assert_matches_brute_force(spark, texts, 3)
    assert [rows[doc_id].text for doc_id in range(8)] == [
        texts[0],
        " x\ty z\n",
        "x",
        *texts[3:],
    ]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b c", 1, 2, 3),
        (5, "a b c", 4, 5, 6),
        (5, "a b c", 4, 5, 6),
        (7, "a b c d", None, None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, shard int, rest int, n_words int"
    )
    deduplicated_df = (
        deduplicate_substrings(docs_df, 3)
        .select("doc_id", "text", "shard", "rest", "n_words")
        .orderBy("doc_id")
    )
    assert list(map(tuple, deduplicated_df.collect())) == [
        (None, "", 1, 2, 3),
        (5, "a b c", 4, 5, 3),
        (5, "a b c", 4, 5, 3),
        (7, "d", None, None, 4),
    ]


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
