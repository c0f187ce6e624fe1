"""Synthetic text generators, DataFrame helpers and pure-Python reference implementations for the tests."""

import random
import re

from pyspark.sql.functions import col, explode, lit, sequence, when

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ré sü".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited[position] = f"edit{rng.randrange(10**9)}"
    return edited


def documents(spark, texts):
    """Create a documents DataFrame, using each text's list index as its doc_id."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def duplicate_document(df, doc_id, num_copies):
    """Return the DataFrame with the row for `doc_id` appearing `num_copies` times."""
    copy_indices = sequence(
        lit(1), when(col("doc_id") == doc_id, num_copies).otherwise(1)
    )
    return df.withColumn("copy", explode(copy_indices)).drop("copy")


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def uses_python_worker(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
