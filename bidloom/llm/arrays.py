"""Words and word hashes of many texts at once, as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at a time. Its arrays take some twenty times as much.
CHUNK_BYTES = 2 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit numbers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of one thing followed by another."""
    return splitmix64(first * _GOLDEN_RATIO + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def find_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value its index in ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    return (
        pc.index_in(pa.array(wanted), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> list[slice]:
    """Cut a column into runs of about ``limit`` bytes. No text is cut, so a longer one makes a longer run."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts = np.flatnonzero(run_start_mask(offsets // limit)).tolist()
    return [slice(first, end) for first, end in pairwise([*firsts, len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for rows in chunk_slices(batch[column], limit):
            yield batch[rows]


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.

    Text ``t`` itself is ``data[offsets[t]:offsets[t + 1] - 1]``; a space follows it.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, *, lower: bool = False
    ) -> TokenizedTexts:
        """Split texts at ASCII white space; ``lower`` folds A-Z. A null text has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        nothing, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        spaced = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(nothing), nothing, space
        )
        _, offset_buffer, data_buffer = (
            pc.ascii_lower(spaced) if lower else spaced
        ).buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
        data = np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        # The padding lets eight bytes be read from the start of any word.
        return cls(
            np.pad(data, (0, 8)),
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        lengths = self.ends - self.starts
        pieces = (lengths + 7) // 8
        offsets = 8 * concat_ranges(np.zeros_like(pieces), pieces)
        foreign_bits = 8 * np.maximum(offsets + 8 - np.repeat(lengths, pieces), 0)
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = eight_bytes_at[
            np.repeat(self.starts, pieces) + offsets
        ] << foreign_bits.view(np.uint64)
        sums = np.add.reduceat(
            combine_hashes(offsets.view(np.uint64), values),
            lengths_to_offsets(pieces)[:-1],
        )
        return combine_hashes(sums, lengths.view(np.uint64))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``length`` words within one text: the text's number and that of the first word."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` items from each position on, in a logarithmic number of steps."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes
