import random
from collections import Counter
from statistics import pstdev

import pytest
from pyspark.sql.functions import col, lit

from bidloom.llm.mixing import MixConfig, mix_sources, permute
from tests.llm.corpus import uses_python_worker, words_of

SCHEMA = "doc_id long, source string, text string"


def make_numbered_words(doc_id, count):
    return " \n".join(f"{doc_id}.{position}" for position in range(count))


def compute_targets_by_redistribution(sizes, weights):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = {
            source
            for source in uncapped_sources
            if tokens_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: tokens_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


def test_sources_meet_token_targets_and_blocks_match_reported_usage(spark, either_size):
    rng = random.Random(1)
    doc_counts = {"": 2, "Z": 9, "a": 90, "b": 20, "silent": 0, "é": 6, None: 25}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, make_numbered_words(doc_id, rng.randrange(60)))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, "silent", None),
        (901, "a", ""),
        (902, "a", make_numbered_words(902, 3_000)),
        (None, "b", "None.0"),
    ]
    docs_df = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumns(
        {"size": lit(-1), "stream": lit("x")}
    )
    mix = mix_sources(docs_df, MixConfig((5, 2, 1), block_tokens=16, shard_blocks=50))
    usage = mix.usage().collect()
    blocks = mix.blocks(docs_df).collect()
    assert not uses_python_worker(mix.blocks(docs_df))

    sizes = {
        source: sum(
            len(words_of(text)) for _, doc_source, text in rows if doc_source == source
        )
        for source in doc_counts
    }
    targets = compute_targets_by_redistribution(
        sizes, dict(zip(doc_counts, (5, 2, 1) * 3))
    )
    assert (
        len(usage) == len(rows)
        and targets[""] == 3 * sizes[""]
        and targets["a"] < sizes["a"]
    )
    for source, target in targets.items():
        source_usage = [row for row in usage if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_usage
        )
        assert sum(row.taken for row in source_usage) == pytest.approx(target, abs=0.5)

    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert max(word_counts.values()) == 3
    assert Counter(word.split(".")[0] for word in word_counts.elements()) == +Counter(
        {str(row.doc_id): row.taken for row in usage}
    )
    assert all(len(block.text.split()) == block.n_tokens <= 16 for block in blocks)
    assert sum(block.n_tokens < 16 for block in blocks) <= 3 * len(doc_counts)
    assert all(
        [line.split(".")[0] for line in block.text.split("\n")]
        == list(map(str, block.doc_ids))
        for block in blocks
    )


def test_shard_counts_have_multinomial_variance_and_mix_is_deterministic(spark):
    docs_df = spark.createDataFrame(
        [
            (doc_id, "abc"[doc_id % 3], make_numbered_words(doc_id, 400))
            for doc_id in range(30)
        ],
        SCHEMA,
    )
    config = MixConfig({"a": 3, "b": 1}, volume=0.5, block_tokens=1, shard_blocks=100)
    slots, repartitioned_slots = (
        sorted(mix_sources(df, config).slots.collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert slots == repartitioned_slots
    assert Counter(slot.source for slot in slots) == {"a": 4_500, "b": 1_500}
    shard_counts = Counter(slot.shard for slot in slots if slot.source == "b")
    assert len(shard_counts) == 60 and pstdev(shard_counts.values()) == pytest.approx(
        (100 * 0.25 * 0.75) ** 0.5, rel=0.3
    )


@pytest.mark.parametrize("size", [1, 2, 97, 256])
def test_different_keys_produce_different_permutations(spark, size):
    rows = (
        spark.range(size)
        .select(*(permute(col("id"), lit(size), lit(key)) for key in (1, 2)))
        .collect()
    )
    first, second = map(list, zip(*rows))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or first != second != sorted(second)


def test_handles_empty_input(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    mix = mix_sources(docs_df, MixConfig((1,)))
    assert mix.usage().collect() == mix.blocks(docs_df).collect() == []
