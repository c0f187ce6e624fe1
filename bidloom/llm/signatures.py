"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for finding similar signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, xxhash64

from bidloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

# Batch size small enough for the hashes to stay in the CPU cache while all permutations are applied.
_CACHED_HASHES = 2**15


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. Those of text ``t`` are ``hashes[bounds[t]:bounds[t + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> ShingleSets:
        """Build shingle sets, lowercasing A-Z. A text shorter than a shingle yields one, or none if it has no words."""
        words = TokenizedTexts.of(texts, lower=True)
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        starts = concat_ranges(words.bounds[:-1], counts)
        text_ends = np.repeat(words.bounds[1:], counts)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            hashes = combine_hashes(
                hashes,
                word_hashes[np.where(starts + offset < text_ends, starts + offset, -1)],
            )

        bounds = lengths_to_offsets(counts)
        for begin, end in pairwise(bounds.tolist()):
            hashes[begin:end].sort()
        distinct_mask = run_start_mask(hashes, text_ends)
        return cls(hashes[distinct_mask], lengths_to_offsets(distinct_mask)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def minima(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash value under each permutation, rehashed so that all its bits are uniform."""
        multipliers = splitmix64(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
        min_hashes = np.full(
            (len(self.sizes), n_permutations), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        for begin in range(0, len(set_ids), _CACHED_HASHES):
            hashes, ids = (
                self.hashes[begin : begin + _CACHED_HASHES],
                set_ids[begin : begin + _CACHED_HASHES],
            )
            starts, permuted = np.flatnonzero(run_start_mask(ids)), np.empty_like(
                hashes
            )
            batch_mins = [
                np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
                for factor in multipliers
            ]
            min_hashes[ids[starts]] = np.minimum(
                min_hashes[ids[starts]], np.column_stack(batch_mins)
            )
        return splitmix64(min_hashes)


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over signatures of ``chunks`` times ``width`` symbols.

    A symbol is the low ``bits`` of one MinHash value. Two signatures that differ in more than ``errors`` symbols of
    every chunk are further apart than :attr:`max_distance`. Each chunk is therefore indexed once per combination of
    ``errors`` omitted symbols, which guarantees that any pair within that distance shares a key.

    With the defaults, texts with Jaccard similarity 0.75 differ in 40 of 160 symbols on average, and in more than 63
    with a probability of 2 in 100,000; at similarity 0.8 the probability is 5 in a billion.
    """

    chunks: int = 32
    width: int = 5
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0 and 0 <= self.errors < self.width and 0 < self.bits <= 16
        ):
            raise ValueError(
                "A chunk needs more symbols than errors, and a symbol from 1 to 16 bits"
            )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Build signatures from the low ``bits`` of each MinHash value."""
        return (min_hashes & (2**self.bits - 1)).astype(np.uint16).view(np.int16)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per index ``key`` and drop its ``signature``."""
        chunk = col("chunk")
        keys = (
            xxhash64(
                chunk,
                lit(subset_id),
                *(col("signature")[chunk * self.width + pos] for pos in positions),
            )
            for subset_id, positions in enumerate(
                combinations(range(self.width), self.width - self.errors)
            )
        )
        chunked = df.withColumn(
            "chunk", explode(sequence(lit(0), lit(self.chunks - 1)))
        )
        return chunked.withColumn("key", explode(array(*keys))).drop(
            "chunk", "signature"
        )
