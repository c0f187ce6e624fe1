"""Compact document fingerprints for estimating Jaccard similarity of word shingles. Uses only Spark expressions.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each
bin. Empty bins are filled by optimal densification (Shrivastava, 2017). Only a few low bits of each bin are stored
(b-bit MinHash), and the estimate is corrected for the resulting random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bidloom.llm.text import let, words

_HASH_BITS = 62
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints of ``bins * bits`` bits (128 bytes by default)."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits or more, with bits up to 16"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an array of longs, ignoring case and whitespace differences.

        Text shorter than a shingle is treated as one shingle. Null, empty and blank texts share one fingerprint.
        """
        tokens = transform(words(lower(text)), lambda word: xxhash64(word))
        minima = let(let(tokens, self._sorted_hashes), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null."""
        low_bit_mask = (
            sum(1 << offset for offset in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = (
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        mismatch_count = aggregate(
            zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - mismatch_count / (self.bins * (1 - 2.0**-self.bits))
        return let(
            similarity, lambda estimate: when(estimate < 0, 0.0).otherwise(estimate)
        )

    @property
    def _rank_bits(self) -> int:
        """Number of low bits that rank a hash within its bin. The high bits are the bin index."""
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def _sorted_hashes(self, tokens: Column) -> Column:
        """Return sorted shingle hashes, with each bin's maximum value added as a sentinel so every bin appears."""

        def hash_shingle(start: Column) -> Column:
            # Inside a lambda, ``slice`` would copy the whole array each time.
            shingle_tokens = (
                get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle_tokens), 64 - _HASH_BITS)

        hashes = transform(
            sequence(lit(0), greatest(size(tokens) - self.shingle_words, lit(0))),
            hash_shingle,
        )
        width = 1 << self._rank_bits
        return sort_array(
            concat(hashes, sequence(lit(width - 1), lit(2**_HASH_BITS - 1), lit(width)))
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for bins with no shingles."""
        max_rank = (1 << self._rank_bits) - 1
        minima = F.filter(
            hashes,
            lambda value, i: (i == 0)
            | (value.bitwiseXOR(get(hashes, i - 1)) > max_rank),
        )
        return transform(
            minima, lambda value: when(value.bitwiseAND(max_rank) != max_rank, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in a probe sequence seeded only by its index.

        Several missed probes suggest that few bins are non-empty, so ranking those is faster than further probing.
        """

        def get_fill_value(bin_index: Column, filled_bins: Column) -> Column:
            probes = (
                F.hash(bin_index, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            )
            ranked = transform(
                filled_bins,
                lambda other: xxhash64(bin_index, other).bitwiseAND(-self.bins) + other,
            )
            fallback_bin = array_min(ranked).bitwiseAND(self.bins - 1).cast("int")
            return coalesce(*(minima[probe] for probe in probes), minima[fallback_bin])

        return let(
            F.filter(
                sequence(lit(0), lit(self.bins - 1)), lambda i: minima[i].isNotNull()
            ),
            lambda filled_bins: transform(
                minima, lambda value, i: coalesce(value, get_fill_value(i, filled_bins))
            ),
        )

    def _packed(self, values: Column) -> Column:
        """Pack low bits into longs, rehashing each value with its bin index so densified bins collide independently."""
        bins_per_long = 64 // self.bits

        def append_bin(acc: Column, i: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                xxhash64(values[i], i).bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)),
            lambda start: aggregate(
                sequence(start, start + bins_per_long - 1),
                lit(0).cast("long"),
                append_bin,
            ),
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text`` during the scan, without a shuffle.

    Preserves all rows, including duplicates, and all other columns. An existing ``fingerprint`` column is replaced.
    Null text is treated as empty, and texts are never truncated.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )
