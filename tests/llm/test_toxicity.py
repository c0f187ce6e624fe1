import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bidloom.llm.toxicity import ToxicityConfig, fit_toxicity, with_toxicity
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    duplicate_document,
)

# These insults are synthetic test data.
INSULTS = ["grotwhump", "snivelwart", "fustylugg", "wretchpox", "churlspew"]
HEAVILY_DUPLICATED_TEXT = generate_words(random.Random(0), 150)


def text(rng, is_toxic, words=None):
    words = list(words or generate_words(rng, rng.randint(20, 300)))
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [doc_id % 5 == 0 for doc_id in range(400)]
    texts = [text(rng, label) for label in labels] + [
        text(rng, True, apply_random_edits(rng, HEAVILY_DUPLICATED_TEXT, 2))
        for _ in range(40)
    ]
    label_rows = [
        *enumerate(map(int, labels + [True] * 40)),
        (0, 1),
        (440, 1),
        (441, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, [*texts, None, "x"]),
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
    )


def test_classifies_unseen_documents_accurately(spark, model):
    rng = random.Random(2)
    labels = [doc_id % 2 for doc_id in range(200)]
    rows = collect_by_id(
        with_toxicity(documents(spark, [text(rng, label) for label in labels]), model)
    )
    assert (
        sum(rows[doc_id].predicted == label for doc_id, label in enumerate(labels))
        >= 196
    )


def test_toxic_dictionary_includes_insults_and_excludes_heavily_duplicated_text(
    spark, model
):
    toxic_words = set(model.dictionaries.toxic.decode().split())
    assert toxic_words >= set(INSULTS) and toxic_words.isdisjoint(
        HEAVILY_DUPLICATED_TEXT
    )
    assert (
        with_toxicity(documents(spark, [" ".join(HEAVILY_DUPLICATED_TEXT)]), model)
        .first()
        .predicted
        == 0
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, model):
    long_text, toxic_text = (
        " ".join(generate_words(random.Random(3), 60_000)),
        "GROTWHUMP!!! Snivelwart### wretchpox churlspew fustylugg",
    )
    docs_df = documents(
        spark,
        [
            None,
            "",
            "?!",
            toxic_text,
            toxic_text,
            long_text,
            f"{long_text} {toxic_text}",
        ],
    ).withColumn("score", lit("old"))
    scored_df = with_toxicity(docs_df, model)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    null, empty, punctuation_only, toxic, duplicate, clean, toxic_suffix = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert 0 < null == empty == punctuation_only < 0.5 < toxic == duplicate <= 1
    assert clean < 0.5 < toxic_suffix


def test_duplicate_training_rows_do_not_change_model(spark):
    rng = random.Random(4)
    labels = [int(doc_id % 3 == 0) for doc_id in range(60)]
    docs_df = documents(spark, [text(rng, label) for label in labels])
    labels_df = spark.createDataFrame(enumerate(labels), "doc_id long, toxic int")
    assert fit_toxicity(
        duplicate_document(docs_df, 0, 20_000), duplicate_document(labels_df, 0, 20_000)
    ) == fit_toxicity(docs_df, labels_df)


def test_duplicate_texts_with_different_ids_do_not_consume_sample_budget(spark):
    rng = random.Random(5)
    labels = [int(doc_id % 3 == 0) for doc_id in range(60)]
    texts = [text(rng, label) for label in labels]

    def fit_with_duplicates(num_copies):
        labels_df = spark.createDataFrame(
            enumerate(labels + labels[:1] * num_copies), "doc_id long, toxic int"
        )
        return fit_toxicity(
            documents(spark, texts + texts[:1] * num_copies),
            labels_df,
            ToxicityConfig(sample_bytes=40_000),
        )

    assert fit_with_duplicates(2_000) == fit_with_duplicates(0)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert with_toxicity(empty_df, untrained_model).collect() == []
    assert (
        with_toxicity(documents(spark, [" ".join(INSULTS), None]), untrained_model)
        .agg(F.max("score"))
        .first()[0]
        < 0.5
    )
