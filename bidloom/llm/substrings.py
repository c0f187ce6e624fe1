"""Exact substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

1. *Index.* Split each document into anchors: non-overlapping blocks of half the minimum repeat length. Any repeat
   contains a complete anchor of its source document.
2. *Probe.* Look up every rolling window of that length among the anchors. Text with no hits needs no further work.
3. *Extend.* Extend each hit in both directions, one word at a time, to every surrounding span of the minimum repeat
   length. A span is matched only to its earliest occurrence, so the number of matches is linear rather than
   quadratic in the number of copies. Spans that are consecutive in both documents are merged into one repeat.

Spans are compared by a 64-bit hash within size-bounded buckets, which are assigned by a second hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from bidloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    find_indices,
    rolling_hashes,
    run_start_mask,
)
from bidloom.llm.shards import (
    PACKED_RECORDS_SCHEMA,
    ShuffleRecords,
    to_bucket_keys,
    unpack_duplicate_keys,
    find_duplicate_keys,
    pack_occurrences,
    text_bytes,
    with_shards,
)

MIN_REPEAT_WORDS = 50

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_doc_id: long, source_start: long>>"
)
_SPAN_DTYPE = np.dtype(
    [("key", "<u8"), ("start", "<u4"), ("doc_id", "<i8"), ("repeated", "?")]
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Spans are matched against the input, not the deduplicated output. Every row is returned with its other columns,
    the remaining ``text`` (whitespace outside removed spans is preserved), the original ``n_words``, ``n_removed`` and
    ``repeats``: each repeat's zero-based word offset, its length, and the document and offset of its first occurrence.
    Repeats from different sources may overlap. Input columns with these names are replaced.

    Null or empty text has no words and is unchanged. Repeats within a document are kept, and rows that share an id
    count as one document. Null ids sort last. Empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = docs.drop(*result_schema.names).columns
    passthrough = struct(
        *(col("`" + name.replace("`", "``") + "`") for name in passthrough_cols)
    )
    input_df = docs.select(
        col("doc_id").cast("long"), "text", passthrough.alias("rest")
    )
    sharded_df, n_buckets = with_shards(input_df, text_bytes(), "doc_id", "text")
    by_shard = sharded_df.groupBy("shard")
    deduplicator = _ShardDeduplicator(min_words, n_buckets)

    hits = find_duplicate_keys(
        by_shard.applyInArrow(
            lambda shard: deduplicator.probe(shard), PACKED_RECORDS_SCHEMA
        )
    )
    spans = by_shard.cogroup(hits).applyInArrow(
        lambda shard, matches: deduplicator.extend(shard, matches),
        PACKED_RECORDS_SCHEMA,
    )
    sources = (
        spans.groupBy("bucket")
        .applyInArrow(_find_first_occurrences, PACKED_RECORDS_SCHEMA)
        .groupBy("shard")
    )
    schema = StructType([input_df.schema["rest"], *result_schema])
    deduplicated = by_shard.cogroup(sources).applyInArrow(
        lambda shard, matches: deduplicator.cut(shard, matches), schema
    )
    return deduplicated.select("rest.*", *result_schema.names)


@dataclass(frozen=True)
class _ShardDeduplicator:
    """The per-shard stages of substring deduplication."""

    min_words: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        """Emit the keys of all block-length rolling windows, marking the block-aligned ones as anchors."""
        words = TokenizedTexts.of(shard["text"])
        doc_idx, starts = words.windows(self.block)
        probes = to_bucket_keys(
            rolling_hashes(words.hashes(), self.block)[starts], self.buckets
        )
        is_anchor = (starts - words.bounds[doc_idx]) % self.block == 0
        return pack_occurrences(shard, probes, indexed=probes[is_anchor])

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit the shard's earliest occurrence of each span that has a hit starting within its first block."""
        words = TokenizedTexts.of(shard["text"])
        hashes = words.hashes()
        probes = to_bucket_keys(rolling_hashes(hashes, self.block), self.buckets)
        cumulative_hits = lengths_to_offsets(
            find_indices(unpack_duplicate_keys(hits), probes) >= 0
        )
        doc_idx, starts = words.windows(self.min_words)
        has_hit = cumulative_hits[starts + self.block] > cumulative_hits[starts]
        doc_idx = doc_idx[has_hit]
        starts = starts[has_hit]

        spans = np.zeros(len(starts), _SPAN_DTYPE)
        spans["key"] = rolling_hashes(hashes, self.min_words)[starts]
        spans["doc_id"], spans["start"] = (
            _get_doc_ids(shard)[doc_idx],
            starts - words.bounds[doc_idx],
        )
        earliest = _first_occurrence_indices(spans)
        spans["repeated"][earliest[spans["doc_id"] > spans["doc_id"][earliest]]] = True
        unique_idx = np.flatnonzero(earliest == np.arange(len(earliest)))
        buckets = (
            rolling_hashes(~hashes, self.min_words)[starts[unique_idx]] % self.buckets
        )
        order = np.argsort(buckets, kind="stable")
        return ShuffleRecords.sent_by(
            shard, buckets[order], spans[unique_idx[order]]
        ).pack()

    def cut(self, shard: pa.Table, sources: pa.Table) -> pa.Table:
        """Merge the matched spans into maximal repeats and remove their words."""
        words = TokenizedTexts.of(shard["text"])
        doc_idx, starts, source = self._matches(
            words,
            _get_doc_ids(shard),
            ShuffleRecords.unpack(sources, _SPAN_DTYPE).records,
        )
        match_idx = np.arange(len(starts))
        run_starts = np.flatnonzero(
            run_start_mask(
                doc_idx,
                starts - match_idx,
                source["doc_id"],
                source["start"] - match_idx,
            )
        )
        lengths = np.diff(run_starts, append=len(starts)) + self.min_words - 1
        doc_idx = doc_idx[run_starts]
        starts = starts[run_starts]
        source = source[run_starts]
        repeats = pa.StructArray.from_arrays(
            [
                starts - words.bounds[doc_idx],
                lengths,
                source["doc_id"].copy(),
                source["start"].astype(np.int64),
            ],
            ["start", "length", "source_doc_id", "source_start"],
        )
        size = len(words.starts) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )
        is_removed = coverage[:-1] > 0
        n_removed = np.diff(lengths_to_offsets(is_removed)[words.bounds])
        texts = shard["text"].combine_chunks()
        cleaned_texts = pa.array(
            [_remove_words(words, i, is_removed) for i in np.flatnonzero(n_removed)],
            texts.type,
        )
        repeat_bounds = lengths_to_offsets(
            np.bincount(doc_idx, minlength=len(texts))
        ).astype(np.int32)
        return pa.table(
            {
                "rest": shard["rest"],
                "text": pc.replace_with_mask(
                    texts, pa.array(n_removed > 0), cleaned_texts
                ),
                "n_words": words.counts,
                "n_removed": n_removed,
                "repeats": pa.ListArray.from_arrays(repeat_bounds, repeats),
            }
        )

    def _matches(
        self, words: TokenizedTexts, doc_ids: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start position and source of each span that occurs in an earlier document."""
        doc_idx, starts = words.windows(self.min_words)
        source_idx = find_indices(
            sources["key"].copy(),
            rolling_hashes(words.hashes(), self.min_words)[starts],
        )
        matched = np.flatnonzero(source_idx >= 0)
        matched = matched[
            sources["doc_id"][source_idx[matched]] < doc_ids[doc_idx[matched]]
        ]
        return doc_idx[matched], starts[matched], sources[source_idx[matched]]


def _get_doc_ids(shard: pa.Table) -> np.ndarray:
    return shard["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()


def _first_occurrence_indices(spans: np.ndarray) -> np.ndarray:
    """For each span, return the index of the earliest span with the same key."""
    order = np.lexsort((spans["start"], spans["doc_id"], spans["key"]))
    is_run_start = run_start_mask(spans["key"][order])
    earliest = np.empty_like(order)
    earliest[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return earliest


def _find_first_occurrences(bucket: pa.Table) -> pa.Table:
    """Emit each span's earliest occurrence to every shard that has the span in a later document."""
    candidates = ShuffleRecords.unpack(bucket, _SPAN_DTYPE)
    earliest = candidates.records[_first_occurrence_indices(candidates.records)]
    has_duplicate = candidates.records["repeated"] | (
        candidates.records["doc_id"] > earliest["doc_id"]
    )
    return (
        ShuffleRecords(candidates.shards, candidates.buckets, earliest)
        .where(has_duplicate)
        .pack()
    )


def _remove_words(words: TokenizedTexts, doc_idx: int, is_removed: np.ndarray) -> str:
    """Return one document's text without the flagged words and their trailing whitespace."""
    doc_slice = slice(words.bounds[doc_idx], words.bounds[doc_idx + 1])
    begin = words.offsets[doc_idx]
    end = words.offsets[doc_idx + 1] - 1
    keep_mask = np.repeat(
        np.append(True, ~is_removed[doc_slice]),
        np.diff(words.starts[doc_slice], prepend=begin, append=end),
    )
    remaining = words.data[begin:end][keep_mask].tobytes()
    return (remaining.rstrip() if is_removed[doc_slice][-1] else remaining).decode(
        errors="replace"
    )
