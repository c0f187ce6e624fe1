"""Score texts with a class-based bigram model (Brown et al., 1992): P(class | previous class) * P(word | class).

Tokens are ASCII-lowercased words plus one end token per text. Spark computes the unigram and bigram counts. The
vocabulary stays in a DataFrame regardless of size, so every word has its own emission probability.

The exchange algorithm assigns each training word a class based on its bigrams. It is initialized by clustering
*units*: one per frequent word, and one per suffix group for the rarer words. An out-of-vocabulary (OOV) word is
assigned the most common class in its suffix group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from bidloom.functions.numeric import total
from bidloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    chunk_slices,
    find_indices,
    iter_chunks,
    splitmix64,
)
from bidloom.llm.shards import SHARD_BYTES, text_bytes, with_shards
from bidloom.llm.word_classes import class_pairs, exchange_clustering
from bidloom.llm.word_pairs import PACKED_BIGRAMS_SCHEMA, BlockLayout, BigramCounts
from bidloom.session import materialize, get_shuffle_partitions

# Additive smoothing, applied to every token and to the single outcome that represents all OOV tokens.
PSEUDO_COUNT = 0.5

_END_TOKEN = 0
_SUFFIX_BYTES = 3
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ClassModelConfig:
    """Training settings. Initialization holds (``frequent_words`` + ``ending_groups``)^2 counts, 32 MB by default."""

    classes: int = 64
    frequent_words: int = 1_500
    ending_groups: int = 500
    max_sweeps: int = 8


@dataclass(frozen=True)
class _Tokens:
    """The 64-bit hash and suffix group of each token in a batch of texts, and the start offset of each text."""

    hashes: np.ndarray
    endings: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, n_suffix_groups: int) -> _Tokens:
        words = TokenizedTexts.of(texts, lower=True)
        suffixes = np.zeros(len(words.ends), np.uint64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | words.data[np.maximum(words.ends - offset, words.starts)]
            )
        return cls(
            _hash_tokens(words),
            np.insert(
                (splitmix64(suffixes) % n_suffix_groups).astype(np.int32),
                words.bounds[1:],
                0,
            ),
            words.bounds[:-1] + np.arange(len(texts)),
        )


def _hash_tokens(words: TokenizedTexts) -> np.ndarray:
    return np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)


def _hash_shard_tokens(shard: pa.Table) -> list[np.ndarray]:
    """Return a shard's token hashes, one array per chunk."""
    return [
        _hash_tokens(TokenizedTexts.of(shard["text"][chunk], lower=True))
        for chunk in chunk_slices(shard["text"])
    ]


@dataclass(frozen=True)
class ClassTables:
    """The fixed-size model parameters. ``class_of_ending`` gives the class of an OOV word by suffix group.

    That class is only an estimate, so its transition probabilities are interpolated with the class priors. Their
    weight is ``share_of_ending``, the fraction of the group's words in that class.
    """

    class_of_ending: np.ndarray
    share_of_ending: np.ndarray
    log_transitions: np.ndarray
    log_class_mass: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
        """Score documents, given the ``count`` and ``word_class`` of each of their in-vocabulary tokens."""
        tokens = _Tokens.of(docs["text"], len(self.class_of_ending))
        indices = find_indices(vocabulary["token"].to_numpy(), tokens.hashes)
        counts, classes = (
            np.append(vocabulary[name].to_numpy(), 0)[indices]
            for name in ("count", "word_class")
        )
        is_oov = (indices < 0) & (tokens.hashes != _END_TOKEN)
        classes = np.where(is_oov, self.class_of_ending[tokens.endings], classes)
        confidence = np.where(is_oov, self.share_of_ending[tokens.endings], 1.0)
        mass = 10**self.log_class_mass
        # Each text's first token is preceded by the end token of the previous text.
        weight = np.roll(confidence, 1)
        transitions = (10**self.log_transitions / mass)[np.roll(classes, 1), classes]
        class_scores = np.log10(weight * transitions + (1 - weight) / mass.sum())
        count_scores = np.add.reduceat(np.log10(counts + PSEUDO_COUNT), tokens.firsts)
        n_tokens = np.diff(tokens.firsts, append=len(counts))
        total_mass = self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(counts > 0, tokens.firsts, dtype=np.int64),
                "base_score": count_scores - n_tokens * np.log10(total_mass),
                "score": count_scores + np.add.reduceat(class_scores, tokens.firsts),
            }
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the ``count`` and ``word_class`` of every ``token``, and the class tables."""

    vocabulary: DataFrame
    tables: ClassTables


def fit_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit the model on all tokens in ``text``. Nulls are treated as empty, and rows are not deduplicated.

    Transitions are smoothed towards the class priors by Witten-Bell interpolation, and emissions use add-0.5
    smoothing. A singleton word's class is overfitted to its only context, so its bigrams generalize poorly: the
    expected fraction of such bigrams is also reassigned to the class priors. Empty input gives a uniform
    distribution over classes.
    """
    vocabulary = _assign_word_ids(_count_tokens(docs, config.ending_groups))
    suffix_groups = _collect_suffix_groups(vocabulary, config.ending_groups)
    train_tokens, n_singletons = vocabulary.agg(
        total(col("count")), count_if(col("count") == 1)
    ).first()
    bigrams = _count_bigrams(
        docs,
        vocabulary,
        BlockLayout.of(
            len(suffix_groups), train_tokens, get_shuffle_partitions(docs.sparkSession)
        ),
    )
    word_to_class, class_bigrams = bigrams.exchange(
        *_init_classes(bigrams, suffix_groups, config), config.max_sweeps
    )

    vocabulary = _with_classes(vocabulary, word_to_class)
    words = vocabulary.where(col("token") != _END_TOKEN)
    type_counts = np.zeros((config.ending_groups, config.classes))
    for suffix_group, word_class, count in (
        words.groupBy("ending", "word_class").count().collect()
    ):
        type_counts[suffix_group, word_class] = count
    class_counts = class_bigrams.sum(axis=1)
    # Each class has one extra outcome: the end token in class 0, and an OOV word in the others.
    n_outcomes = type_counts.sum(axis=0) + 1
    mass = class_counts + PSEUDO_COUNT * n_outcomes
    n_successors = np.count_nonzero(class_bigrams, axis=1)[:, None] + 1
    transitions = (class_bigrams + n_successors * mass / mass.sum()) / (
        class_counts[:, None] + n_successors
    )
    weight = (1 - n_singletons / max(train_tokens, 1)) ** 2
    transitions = weight * transitions + (1 - weight) * mass / mass.sum()
    distinct_tokens = len(word_to_class) if train_tokens else 0
    suffix_to_class = 1 + type_counts[:, 1:].argmax(axis=1)
    shares = type_counts.max(axis=1) / (type_counts.sum(axis=1) + 1)
    tables = ClassTables(
        suffix_to_class,
        shares,
        np.log10(transitions),
        np.log10(mass),
        train_tokens,
        distinct_tokens,
    )
    return ClassModel(vocabulary.select("token", "count", "word_class"), tables)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two log10 probabilities and ``perplexity`` for each row.

    ``n_known`` counts in-vocabulary tokens. ``score`` comes from the class model and ``base_score`` from a unigram
    baseline. A null or empty text is a single end token, and long texts are not truncated. IDs may be duplicated or
    null, and other columns are ignored.

    Tokens are deduplicated within each shard before the vocabulary join, so no word becomes a hot key.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    tables = model.tables

    def score_shard(shard: pa.Table, shard_vocabulary: pa.Table) -> pa.Table:
        return pa.concat_tables(
            tables.score(shard[chunk], shard_vocabulary)
            for chunk in chunk_slices(shard["text"])
        )

    scores = _map_shards(
        texts, model.vocabulary, score_shard, _SCORE_SCHEMA, 4 * SHARD_BYTES
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _map_shards(
    df: DataFrame,
    vocabulary: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Apply ``func`` to each shard of ``df`` and the subset of the vocabulary that occurs in its ``text``."""
    sharded, _ = with_shards(df, text_bytes(), *df.columns, shard_bytes=shard_bytes)
    by_shard = sharded.groupBy("shard")

    def get_distinct_tokens(shard: pa.Table) -> pa.Table:
        tokens = pa.chunked_array(_hash_shard_tokens(shard)).unique()
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(tokens)), "token": tokens}
        )

    shard_vocabulary = by_shard.applyInArrow(
        get_distinct_tokens, "shard int, token long"
    ).join(vocabulary, "token")
    return by_shard.cogroup(shard_vocabulary.groupBy("shard")).applyInArrow(
        func, schema
    )


def _count_tokens(docs: DataFrame, n_suffix_groups: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text", SHARD_BYTES):
            tokens = _Tokens.of(batch["text"], n_suffix_groups)
            table = pa.table({"token": tokens.hashes, "ending": tokens.endings})
            counts = table.group_by(["token", "ending"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, ending int, count_all long"
    )
    return partial_counts.groupBy("token", "ending").agg(
        F.sum("count_all").alias("count")
    )


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Sort the vocabulary and assign consecutive ``word`` IDs: 0 for the end token, then by descending count."""
    ordered = counts.orderBy(col("token") != _END_TOKEN, desc("count"), "token")
    indexed = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    starts = lengths_to_offsets([n_rows for _, _, n_rows in partition_stats]).tolist()
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offset = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[col("part")]
    return indexed.select(
        "token", "ending", "count", (col("id") + offset).alias("word")
    )


def _collect_suffix_groups(vocabulary: DataFrame, n_suffix_groups: int) -> np.ndarray:
    """Collect the suffix groups, indexed by word ID. The end token is included even if the vocabulary is empty."""
    dtype = np.min_scalar_type(n_suffix_groups)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            suffix_groups = batch["ending"].to_numpy().astype(dtype)
            yield pa.record_batch(
                {"word": batch["word"][:1], "endings": [suffix_groups.tobytes()]}
            )

    chunks = sorted(
        vocabulary.select("word", "ending")
        .mapInArrow(pack, "word long, endings binary")
        .collect()
    )
    return (
        np.frombuffer(b"".join(chunk["endings"] for chunk in chunks), dtype)
        if chunks
        else np.zeros(1, dtype)
    )


def _count_bigrams(
    docs: DataFrame, vocabulary: DataFrame, layout: BlockLayout
) -> BigramCounts:
    """Count word bigrams across all documents."""

    def count_shard(shard: pa.Table, shard_vocabulary: pa.Table) -> pa.Table:
        hashes = np.concatenate(_hash_shard_tokens(shard))
        return layout.count(
            shard_vocabulary["word"].to_numpy()[
                find_indices(shard_vocabulary["token"].to_numpy(), hashes)
            ]
        )

    word_ids = vocabulary.select("token", "word")
    return BigramCounts.summed(
        _map_shards(
            docs.select("text"),
            word_ids,
            count_shard,
            PACKED_BIGRAMS_SCHEMA,
            2 * SHARD_BYTES,
        ),
        layout,
    )


def _init_classes(
    bigrams: BigramCounts, suffix_groups: np.ndarray, config: ClassModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units, and return each word's initial class and the class bigram counts."""
    n_frequent = min(config.frequent_words + 1, len(suffix_groups))
    n_units = n_frequent + config.ending_groups
    word_to_unit = suffix_groups.astype(np.min_scalar_type(n_units)) + n_frequent
    word_to_unit[:n_frequent] = np.arange(n_frequent)
    unit_bigrams = bigrams.class_pairs(word_to_unit, n_units)
    unit_to_class = exchange_clustering(unit_bigrams, config.classes, config.max_sweeps)
    word_to_class = unit_to_class.astype(np.min_scalar_type(config.classes - 1))[
        word_to_unit
    ]
    return word_to_class, class_pairs(unit_bigrams, unit_to_class, config.classes)


def _with_classes(vocabulary: DataFrame, word_to_class: np.ndarray) -> DataFrame:
    broadcast_classes = vocabulary.sparkSession.sparkContext.broadcast(word_to_class)

    def get_classes(word_ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_classes.value[word_ids.to_numpy()], pa.int32())

    return materialize(
        vocabulary.withColumn("word_class", arrow_udf(get_classes, "int")("word")).drop(
            "word"
        )
    )
