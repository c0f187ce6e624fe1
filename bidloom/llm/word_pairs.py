"""Distributed bigram counts and exchange clustering over the full vocabulary.

Word IDs start at 0 and are distributed round-robin across *blocks*. Each block is one row holding the packed left and
right neighbour counts of its words, so a task can find their best classes without a shuffle. Tasks receive only the
class bigram counts and the class assignments (one byte per word for up to 256 classes).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bidloom.llm.arrays import run_start_mask
from bidloom.llm.word_classes import find_best_classes, log_likelihood
from bidloom.session import materialize, get_shuffle_partitions

PACKED_BIGRAMS_SCHEMA = "block long, pairs binary"

_BATCHES = 3
_BLOCK_TOKENS = 2**19
_BLOCK_WORDS = 2**14
_MERGE_THRESHOLD = 2**20
# Two word IDs and a direction bit must fit in one 64-bit key.
_MAX_WORD_BITS = 30


@dataclass(frozen=True)
class BlockLayout:
    """Vocabulary partitioning that maps word ``w`` to index ``w // blocks`` in block ``w % blocks``."""

    words: int
    blocks: int

    @classmethod
    def of(cls, vocab_size: int, num_tokens: int, tasks: int) -> BlockLayout:
        """Size blocks to fit in a task. A word's batch, and therefore its class, is independent of the block count."""
        if vocab_size.bit_length() > _MAX_WORD_BITS:
            raise ValueError(
                f"{vocab_size} different words are more than {_MAX_WORD_BITS} bits can number."
            )
        min_blocks = max(tasks, num_tokens / _BLOCK_TOKENS, vocab_size / _BLOCK_WORDS)
        return cls(vocab_size, _BATCHES * math.ceil(min_blocks / _BATCHES))

    def count(self, word_ids: np.ndarray) -> pa.Table:
        """Count bigrams in concatenated documents, each ending in word 0, as ``PACKED_BIGRAMS_SCHEMA`` rows."""
        word_bits = self.words.bit_length()
        words_per_block = math.ceil(self.words / self.blocks)
        key_prefixes = 2 * (
            word_ids % self.blocks * words_per_block + word_ids // self.blocks
        )
        keys = np.concatenate(
            [
                key_prefixes << word_bits | np.roll(word_ids, -1),
                (key_prefixes + 1) << word_bits | np.roll(word_ids, 1),
            ]
        )
        keys.sort()
        block_start_keys = np.arange(self.blocks + 1) * (
            2 * words_per_block << word_bits
        )
        packed = {
            block_id: _pack(
                *_sum_by_key(
                    keys[start:end] - block_start_keys[block_id],
                    np.ones(end - start, np.int64),
                )
            )
            for block_id, (start, end) in enumerate(
                pairwise(np.searchsorted(keys, block_start_keys))
            )
            if start < end
        }
        return pa.table({"block": list(packed), "pairs": list(packed.values())})

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_BigramBlock]:
        """Decode ``PACKED_BIGRAMS_SCHEMA`` rows into blocks."""
        word_bits = self.words.bit_length()
        for batch in batches:
            for block_id, packed in zip(batch["block"].to_pylist(), batch["pairs"]):
                keys, counts = _unpack(packed)
                yield _BigramBlock(
                    block_id,
                    keys >> (word_bits + 1),
                    keys & (1 << word_bits) > 0,
                    keys & ((1 << word_bits) - 1),
                    counts,
                )


@dataclass(frozen=True)
class _BigramBlock:
    """Bigram counts for one block. ``places`` holds block-local word indices and ``ahead`` marks left neighbours."""

    number: int
    places: np.ndarray
    ahead: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BigramCounts:
    """Corpus bigram counts, stored as one ``PACKED_BIGRAMS_SCHEMA`` row per block."""

    table: DataFrame
    layout: BlockLayout

    @classmethod
    def summed(cls, partial_counts_df: DataFrame, layout: BlockLayout) -> BigramCounts:
        """Aggregate and materialize the partial counts produced by :meth:`BlockLayout.count`."""

        def merge_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partials, num_pending = [], 0
            for batch in batches:
                for packed in batch["pairs"]:
                    partials.append(_unpack(packed))
                    num_pending += len(partials[-1][0])
                    if num_pending > max(_MERGE_THRESHOLD, len(partials[0][0])):
                        partials = [_merge_counts(partials)]
                        num_pending = 0
            yield pa.record_batch(
                {"block": [key[0].as_py()], "pairs": [_pack(*_merge_counts(partials))]}
            )

        spark = partial_counts_df.sparkSession
        by_block = partial_counts_df.repartition(
            get_shuffle_partitions(spark), "block"
        ).groupBy("block")
        merged_df = materialize(
            by_block.applyInArrow(merge_block, PACKED_BIGRAMS_SCHEMA)
        )
        return cls(
            merged_df.coalesce(
                max(spark.sparkContext.defaultParallelism, layout.blocks // 32)
            ),
            layout,
        )

    def class_pairs(self, assignments: np.ndarray, num_classes: int) -> np.ndarray:
        """Aggregate word bigram counts into a class bigram count matrix."""
        num_blocks = self.layout.blocks

        def accumulate_counts(
            flat_counts: np.ndarray, block: _BigramBlock, assignments: np.ndarray
        ) -> None:
            is_right = ~block.ahead
            first_classes = assignments[block.number :: num_blocks].astype(np.int64)[
                block.places[is_right]
            ]
            np.add.at(
                flat_counts,
                first_classes * num_classes + assignments[block.neighbours[is_right]],
                block.counts[is_right],
            )

        return self._tally(self.table, accumulate_counts, assignments, num_classes)

    def exchange(
        self, assignments: np.ndarray, class_bigrams: np.ndarray, max_sweeps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Refine the class assignments and class bigram counts until convergence or ``max_sweeps``.

        Each sweep evaluates every class for every word, one batch at a time. Moves that help individually can hurt
        in combination, so every other move is deferred to the next sweep until the remainder is an improvement.
        The likelihood therefore never decreases.
        """
        for _ in range(max_sweeps):
            previous_assignments = assignments
            for batch_id in range(_BATCHES):
                blocks_df = self.table.where(col("block") % _BATCHES == batch_id)
                proposed = self._propose(blocks_df, assignments, class_bigrams)
                while len(moved_words := np.flatnonzero(proposed != assignments)):
                    proposed_bigrams = class_bigrams + self._change(
                        blocks_df, assignments, proposed, len(class_bigrams)
                    )
                    if log_likelihood(proposed_bigrams) > log_likelihood(class_bigrams):
                        assignments = proposed
                        class_bigrams = proposed_bigrams
                    else:
                        proposed[moved_words[::2]] = assignments[moved_words[::2]]
            if assignments is previous_assignments:
                break
        return assignments, class_bigrams

    def _propose(
        self, blocks_df: DataFrame, assignments: np.ndarray, class_bigrams: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``assignments`` with each word in these blocks independently moved to its best class."""
        layout = self.layout
        num_classes = len(class_bigrams)
        broadcast_assignments = blocks_df.sparkSession.sparkContext.broadcast(
            assignments
        )

        def assign_best_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in layout.read(batches):
                block_classes = broadcast_assignments.value[
                    block.number :: layout.blocks
                ]
                # Both words of a self-bigram move together, so count these under an extra class.
                neighbour_classes = broadcast_assignments.value[
                    block.neighbours
                ].astype(np.int64)
                neighbour_classes[
                    block.neighbours == block.places * layout.blocks + block.number
                ] = num_classes
                flat_indices = (
                    block.ahead * (num_classes + 1) + neighbour_classes
                ) * len(block_classes) + block.places
                right_counts, left_counts = np.bincount(
                    flat_indices,
                    block.counts,
                    2 * (num_classes + 1) * len(block_classes),
                ).reshape(2, -1, len(block_classes))
                best_classes = find_best_classes(
                    class_bigrams,
                    block_classes,
                    right_counts[:-1].T,
                    left_counts[:-1].T,
                    right_counts[-1],
                )
                yield pa.record_batch(
                    {"block": [block.number], "classes": [best_classes.tobytes()]}
                )

        proposed = assignments.copy()
        for block_id, packed_classes in blocks_df.mapInArrow(
            assign_best_classes, "block long, classes binary"
        ).collect():
            proposed[block_id :: layout.blocks] = np.frombuffer(
                packed_classes, assignments.dtype
            )
        broadcast_assignments.destroy()
        return proposed

    def _change(
        self,
        blocks_df: DataFrame,
        old_assignments: np.ndarray,
        new_assignments: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Compute the change in class bigram counts from reassigning words in these blocks."""
        num_blocks = self.layout.blocks

        def accumulate_deltas(
            flat_counts: np.ndarray,
            block: _BigramBlock,
            stacked_assignments: np.ndarray,
        ) -> None:
            block_classes = stacked_assignments[:, block.number :: num_blocks].astype(
                np.int64
            )
            affected = np.flatnonzero(
                (block_classes[0] != block_classes[1])[block.places]
            )
            word_indices = block.places[affected]
            is_left = block.ahead[affected]
            neighbour_classes = stacked_assignments.take(block.neighbours[affected], 1)
            # If both words moved, count the bigram only under its first word to avoid double counting.
            counts = block.counts[affected] * (
                ~is_left | (neighbour_classes[0] == neighbour_classes[1])
            )
            for sign, word_class, neighbour_class in zip(
                (-1, 1),
                block_classes.take(word_indices, 1),
                neighbour_classes.astype(np.int64),
            ):
                np.add.at(
                    flat_counts,
                    np.where(
                        is_left,
                        neighbour_class * num_classes + word_class,
                        word_class * num_classes + neighbour_class,
                    ),
                    sign * counts,
                )

        return self._tally(
            blocks_df,
            accumulate_deltas,
            np.stack([old_assignments, new_assignments]),
            num_classes,
        )

    def _tally(
        self,
        blocks_df: DataFrame,
        accumulate: Callable[..., None],
        assignments: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Add each block to a flat count array with ``accumulate``, and sum the results into a class bigram matrix."""
        layout = self.layout
        broadcast_assignments = blocks_df.sparkSession.sparkContext.broadcast(
            assignments
        )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_classes * num_classes, np.int64)
            for block in layout.read(batches):
                accumulate(counts, block, broadcast_assignments.value)
            flat_indices = np.flatnonzero(counts)
            yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})

        partial_counts_df = blocks_df.mapInArrow(
            aggregate_partition, "cell long, count long"
        )
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        broadcast_assignments.destroy()
        flat_counts = np.zeros(num_classes * num_classes)
        for batch in totals.to_batches():
            flat_counts[batch["cell"].to_numpy()] = batch["count"].to_numpy()
        return flat_counts.reshape(num_classes, num_classes)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    return _sum_by_key(keys[order], counts[order])


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise sorted keys and their counts to Parquet. Delta encoding keeps each entry to a few bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"key": keys, "count": counts}),
        sink,
        use_dictionary=["count"],
        column_encoding={"key": "DELTA_BINARY_PACKED"},
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(use_threads=False)
    return table["key"].to_numpy(), table["count"].to_numpy()
