import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_words
from tests.llm.test_toxicity import text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables and return their directory. Documents 0-39 are toxic, 40-159 clean, the rest special cases."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    original = generate_words(rng, 300)
    benchmark_item = generate_words(rng, 20)
    special_cases = [original, original, apply_random_edits(rng, original, 2)]
    special_cases += [
        ["new", *original[:60], "end"],
        original[100:170],
        ["a", *benchmark_item],
    ]
    texts = [
        *(text(rng, doc_id < 40) for doc_id in range(160)),
        *map(" ".join, special_cases),
        None,
        "",
    ]
    rows = [
        (doc_id, body, None, ("a", "b", None)[doc_id % 3], body and len(body) or 0)
        for doc_id, body in enumerate(texts)
    ]
    tables = {
        "documents": spark.createDataFrame(
            [*rows, rows[50], (None, "no id", "en", "a", 5)], COLUMNS
        ),
        "labels": spark.createDataFrame(
            [(doc_id, int(doc_id < 40)) for doc_id in range(5, 150)],
            "doc_id long, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, " ".join(benchmark_item))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_filter_drops_expected_documents_and_preserves_columns(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.withColumns(
        {
            name: lit(name)
            for name in ("score", "kept", "n_removed", "others", "rejected_id")
        }
    )
    columns, dropped_ids = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = stage(spark, docs_df, folder).collect()
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_rows}
        )
        assert all(
            list(row.asDict()) == columns and list(row[5:]) == columns[5:]
            for row in output_rows
        )
        docs_df = spark.createDataFrame(output_rows, docs_df.schema)
    toxic_ids = set(range(40))
    near_duplicate_ids = {161, 162}
    substring_duplicate_ids = {164}
    contaminated_ids = {165}
    assert dropped_ids == [
        toxic_ids,
        near_duplicate_ids,
        substring_duplicate_ids,
        contaminated_ids,
    ]
    assert tuple(docs_df.where("doc_id = 163").select("text", "n_chars").first()) == (
        "new end",
        7,
    )


def test_mix_contains_only_documents_that_pass_filters(spark, folder):
    blocks = corpus_pipeline.run(spark, folder).collect()
    mixed_ids = {doc_id for block in blocks for doc_id in block.doc_ids}
    assert len(mixed_ids) > 70 and mixed_ids <= {*range(40, 161), 163, None}
    assert all(len(block.text.split()) == block.n_tokens for block in blocks)


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
