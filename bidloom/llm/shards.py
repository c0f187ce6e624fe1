"""Compare hashes across a corpus without shuffling one row per word.

Documents are partitioned into *shards* of a few megabytes, and hashes into *buckets* of similar size. Each shard
deduplicates its hashes before the shuffle, so even a hash found in a third of all documents is not a hot key. All
records sent from one shard to one bucket, or back, are packed into a single row. Shard assignments are either
derived from the row's data or materialized, so a retried task emits the same packed rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from bidloom.functions.numeric import total
from bidloom.llm.arrays import run_start_mask
from bidloom.llm.joins import broadcast_if_small
from bidloom.session import materialize, get_shuffle_partitions

PACKED_RECORDS_SCHEMA = "shard int, bucket int, records binary"
SHARD_BYTES = 4 * 2**20

_SHARDS_PER_BUCKET = 3
_ROW_BYTES = 64
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("flags", "u1")])
_INDEXED, _REPEATED = 1, 2


def text_bytes() -> Column:
    """Estimate a row's size in bytes as the length of its ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)) + _ROW_BYTES


def with_shards(
    df: DataFrame, row_size: Column, *key_cols: str, shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``shard`` column hashed from ``key_cols``, and the number of buckets.

    Shards are sized using ``row_size``. A key is *skewed* if it has multiple rows that would overflow a shard, such as
    a row repeated a million times. Its rows are spread across all shards instead, and materialized so that every
    later pass sees the same assignment.
    """
    key_hash = xxhash64(*key_cols)
    key_sizes = df.groupBy(key_hash.alias("hashed")).agg(
        F.sum(row_size).alias("size"), count("*").alias("rows")
    )
    is_skewed = (col("size") > shard_bytes) & (col("rows") > 1)
    total_bytes, n_skewed_keys = key_sizes.agg(
        total(col("size")), count_if(is_skewed)
    ).first()
    n_partitions = get_shuffle_partitions(df.sparkSession)
    min_shards = math.ceil(total_bytes / shard_bytes)
    n_buckets = max(n_partitions, min_shards // _SHARDS_PER_BUCKET)

    def assign_shards(subset: DataFrame, hash_col: Column) -> DataFrame:
        return subset.withColumn(
            "shard", pmod(hash_col, lit(max(n_partitions, min_shards))).cast("int")
        )

    if not n_skewed_keys:
        return assign_shards(df, key_hash), n_buckets
    skewed_keys = broadcast_if_small(key_sizes.where(is_skewed).select("hashed"))
    join_cond = key_hash == col("hashed")
    skewed_df = materialize(
        assign_shards(
            df.join(skewed_keys, join_cond, "semi"),
            xxhash64(monotonically_increasing_id()),
        )
    )
    return (
        assign_shards(df.join(skewed_keys, join_cond, "anti"), key_hash).union(
            skewed_df
        ),
        n_buckets,
    )


@dataclass(frozen=True)
class ShuffleRecords:
    """Records tagged with the shard and bucket they are shuffled between."""

    shards: np.ndarray
    buckets: np.ndarray
    records: np.ndarray

    @classmethod
    def sent_by(
        cls, shard: pa.Table, buckets: np.ndarray, records: np.ndarray
    ) -> ShuffleRecords:
        """Build a shard's outgoing records. The records should be sorted by bucket."""
        return cls(
            np.full(len(records), shard["shard"][0].as_py(), np.int32),
            buckets.astype(np.int32),
            records,
        )

    @classmethod
    def unpack(cls, table: pa.Table, dtype: np.dtype) -> ShuffleRecords:
        """Deserialize records from ``PACKED_RECORDS_SCHEMA`` rows."""
        counts = pc.binary_length(table["records"]).to_numpy() // dtype.itemsize
        records = np.frombuffer(b"".join(table["records"].to_pylist()), dtype)
        return cls(
            *(
                np.repeat(table[name].to_numpy(), counts)
                for name in ("shard", "bucket")
            ),
            records,
        )

    def where(self, mask: np.ndarray) -> ShuffleRecords:
        """Return the records selected by ``mask``."""
        return ShuffleRecords(self.shards[mask], self.buckets[mask], self.records[mask])

    def pack(self) -> pa.Table:
        """Serialize the records into ``PACKED_RECORDS_SCHEMA`` rows."""
        run_starts = np.flatnonzero(run_start_mask(self.shards, self.buckets))
        offsets = (
            np.append(run_starts, len(self.records)) * self.records.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.records.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
        return pa.table(
            {
                "shard": self.shards[run_starts],
                "bucket": self.buckets[run_starts],
                "records": packed,
            }
        )


def to_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Convert hashes to bucket keys: a bucket id in the high 32 bits, followed by the low 32 bits of the hash.

    Equal hashes have equal keys. Bucket size is bounded, so fewer than one in a thousand distinct hashes collide.
    """
    return ((hashes >> 32) % n_buckets << 32) | (hashes & 0xFFFFFFFF)


def pack_occurrences(
    shard: pa.Table, keys: np.ndarray, indexed: np.ndarray | None = None
) -> pa.Table:
    """Pack one record per distinct bucket key in a shard. ``indexed`` is the subset to search for (default: all)."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    records = np.empty(len(unique_keys), _OCCURRENCE_DTYPE)
    records["key"] = unique_keys & 0xFFFFFFFF
    records["flags"] = _REPEATED * (counts > 1)
    records["flags"][
        slice(None) if indexed is None else np.searchsorted(unique_keys, indexed)
    ] |= _INDEXED
    return ShuffleRecords.sent_by(shard, unique_keys >> 32, records).pack()


def find_duplicate_keys(packed_df: DataFrame) -> GroupedData:
    """Filter :func:`pack_occurrences` output to duplicate keys indexed by at least one shard, grouped by shard."""

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        occurrences = ShuffleRecords.unpack(bucket, _OCCURRENCE_DTYPE)
        flags = occurrences.records["flags"]
        _, key_idx, shard_counts = np.unique(
            occurrences.records["key"], return_inverse=True, return_counts=True
        )
        is_indexed = np.zeros(len(shard_counts), bool)
        is_indexed[key_idx[flags & _INDEXED > 0]] = True
        return occurrences.where(
            is_indexed[key_idx]
            & ((shard_counts > 1)[key_idx] | (flags & _REPEATED > 0))
        ).pack()

    return (
        packed_df.groupBy("bucket")
        .applyInArrow(filter_bucket, PACKED_RECORDS_SCHEMA)
        .groupBy("shard")
    )


def unpack_duplicate_keys(packed: pa.Table) -> np.ndarray:
    """Return the bucket keys in one shard's group of :func:`find_duplicate_keys` output."""
    occurrences = ShuffleRecords.unpack(packed, _OCCURRENCE_DTYPE)
    return (occurrences.buckets.astype(np.uint64) << 32) | occurrences.records["key"]
