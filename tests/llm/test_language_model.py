import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from bidloom.llm.language_model import ClassModelConfig, fit_class_model, score_texts
from bidloom.llm.word_classes import class_pairs, exchange_clustering
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    documents,
    generate_words,
    words_of,
)

WORD_CLASSES = [
    "The a this".split(),
    "cat dog Élan owl ant".split(),
    "sees bites likes fears".split(),
]
RECIPE = ClassModelConfig(classes=6, frequent_words=14, ending_groups=5)


def generate_sentences(rng, count):
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def tokens_of(text):
    return [*words_of(ascii_lower(text)), None]


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    return [
        *(generate_sentences(rng, 9) for _ in range(80)),
        " ".join(generate_words(rng, 40)),
        None,
        "",
        "owl owl",
        "owl owl",
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_class_model(documents(spark, training_texts), RECIPE)


def test_token_counts_and_base_scores_match_unigram_reference(
    spark, training_texts, model
):
    texts = [
        *training_texts,
        "THE élan\tunseen\x0bword",
        generate_sentences(random.Random(2), 40_000),
    ]
    rows = collect_by_id(
        score_texts(documents(spark, texts).withColumn("shard", lit("x")), model)
    )
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    assert model.tables.train_tokens == counts.total()
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        expected = (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score),
        )
        assert (
            rows[doc_id].n_tokens,
            rows[doc_id].n_known,
            rows[doc_id].base_score,
        ) == expected


def test_word_order_affects_score_on_unseen_text(spark, model):
    fluent_text = generate_sentences(random.Random(3), 30)
    rows = collect_by_id(
        score_texts(
            documents(spark, [fluent_text, " ".join(reversed(fluent_text.split()))]),
            model,
        )
    )
    assert (
        rows[0].score > rows[0].base_score + 30
        and rows[1].score < rows[1].base_score - 30
    )
    assert rows[0].perplexity == pytest.approx((3 * 5 * 4) ** (1 / 3), rel=0.15)


def test_rare_words_with_same_suffix_are_classified_by_context(spark):
    rng = random.Random(6)
    nouns, verbs = (
        [f"{stem}{number}ing" for number in range(1_000)] for stem in ("n", "v")
    )
    texts = [
        " ".join(
            f"the {rng.choice(nouns)} is {rng.choice(verbs)} now" for _ in range(100)
        )
        for _ in range(100)
    ]
    counts = Counter(" ".join(texts).split())
    noun, verb = (
        min(filter(counts.get, word_class), key=counts.get)
        for word_class in (nouns, verbs)
    )
    eval_df = documents(
        spark, [f"the {noun} is {verb} now", f"the {verb} is {noun} now"]
    )
    rows = collect_by_id(score_texts(eval_df, fit_class_model(documents(spark, texts))))
    assert rows[0].score > rows[1].score + 5


def test_probabilities_sum_to_one(model):
    tables = model.tables
    assert (10**tables.log_transitions).sum(axis=1) == pytest.approx(1)
    num_outcomes = tables.distinct_tokens + RECIPE.classes - 1
    assert (10**tables.log_class_mass).sum() == pytest.approx(
        tables.train_tokens + 0.5 * num_outcomes
    )


def test_scores_null_ids_and_duplicate_rows(spark, model):
    docs_df = spark.createDataFrame(
        [(None, "a cat"), (1, "a cat"), (1, "a cat")], "doc_id long, text string"
    )
    scores = [row.score for row in score_texts(docs_df, model).collect()]
    assert scores == [scores[0]] * 3


def test_handles_empty_inputs(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(
        documents(spark, ["a b"]), fit_class_model(documents(spark, []), RECIPE)
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0


def test_exchange_clustering_converges_to_local_optimum():
    bigram_counts = (
        np.random.default_rng(4)
        .poisson(np.random.default_rng(5).gamma(0.5, 8, (15, 15)))
        .astype(float)
    )
    bigram_counts[0, 1:] += np.maximum(
        imbalance := (bigram_counts.sum(axis=1) - bigram_counts.sum(axis=0))[1:], 0
    )
    bigram_counts[1:, 0] += np.maximum(-imbalance, 0)

    def log_likelihood(classes):
        observed = class_pairs(bigram_counts, classes, 5)
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0))
        return (
            observed[observed > 0]
            * np.log(observed[observed > 0] / expected[observed > 0])
        ).sum()

    assignments = exchange_clustering(bigram_counts, 5, max_sweeps=50)
    candidates = (
        np.where(np.arange(15) == unit, target_class, assignments)
        for unit in range(1, 15)
        for target_class in range(1, 5)
    )
    assert max(map(log_likelihood, candidates)) == pytest.approx(
        log_likelihood(assignments)
    )
