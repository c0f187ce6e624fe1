"""Join per-entity lookup tables to a large table.

Publisher and ad tables grow with the log, so their size is estimated before broadcasting. Tables over the
broadcast limit use a salted shuffle join, which spreads each hot key across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from bidloom.functions.numeric import total
from bidloom.session import get_shuffle_partitions

BROADCAST_BYTES_KEY = "spark.bidloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Per-row overhead in a broadcast hash table, excluding the key string.
_ROW_OVERHEAD_BYTES = 96
_HOT_KEY_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 4


def row_bytes(key: str) -> Column:
    """Conservatively estimate the broadcast size in bytes of a row with a string key and a few numeric columns."""
    return 2 * octet_length(key) + _ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a unique string join ``key`` and an estimated broadcast size."""

    table: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> Lookup:
        """Create a lookup and estimate its size. Every join rereads ``table``, so store or materialize it first."""
        return cls(table, key, table.agg(total(row_bytes(key))).first()[0])


def join_lookups(
    df: DataFrame, *lookups: Lookup, budget_share: float = 1.0
) -> DataFrame:
    """Left-join each lookup on its key. No rows are dropped or duplicated; unmatched rows get nulls.

    The lookups share one broadcast budget, smallest first. Use ``budget_share`` to split it across calls in a plan.
    """
    limit = get_broadcast_limit(df.sparkSession) * budget_share
    indices_by_size = sorted(range(len(lookups)), key=lambda i: lookups[i].size_bytes)
    cumulative_bytes = dict(
        zip(indices_by_size, accumulate(lookups[i].size_bytes for i in indices_by_size))
    )
    joined_df = df
    for i, lookup in enumerate(lookups):
        if cumulative_bytes[i] <= limit:
            joined_df = joined_df.join(broadcast(lookup.table), lookup.key, "left")
        else:
            joined_df = _salted_join(joined_df, lookup, df.select(lookup.key))
    return joined_df


def prepare_join_keys(batch_df: DataFrame, *keys: str) -> DataFrame:
    """Select the string ``keys`` of a stored or materialized batch for a semi- or anti-join with a large table.

    Keys that fit the budget are broadcast to avoid shuffling the large table; otherwise both sides are shuffled.
    """
    size_bytes = batch_df.agg(total(sum(map(row_bytes, keys)))).first()[0]
    keys_df = batch_df.select(*keys)
    return (
        broadcast(keys_df)
        if size_bytes <= get_broadcast_limit(batch_df.sparkSession)
        else keys_df.distinct()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or 0 if broadcast joins are disabled for the session."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def _salted_join(df: DataFrame, lookup: Lookup, keys_df: DataFrame) -> DataFrame:
    """Left-join a lookup, salting each hot key and replicating its lookup row to every salt bucket.

    The salt is derived from the input partition ID. Unlike a row hash, this separates exact duplicates;
    unlike a random salt, it is stable across task retries.
    """
    num_buckets = _salt_bucket_count(keys_df, lookup.key)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = lookup.table.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [lookup.key, "_salt"], "left"
    ).drop("_salt")


def _salt_bucket_count(keys_df: DataFrame, key: str) -> Column:
    """Return the number of salt buckets each key, including null, needs to avoid overloading a task.

    The number of hot keys is bounded by the total bucket count, a few per task. Hot keys are estimated from a
    sample, which affects only partitioning, never the join result.
    """
    counts_df = keys_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    share = col("count") / counts_df.agg(F.sum("count")).scalar()
    log2_buckets = ceil(
        log2(
            share
            * (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(keys_df.sparkSession))
        )
    ).alias("doublings")
    hot_key_groups = (
        counts_df.select(key, log2_buckets).where("doublings > 0").groupBy("doublings")
    )
    cases = [
        when(col(key).isin(hot_keys) | (isnull(key) & lit(has_null)), 2**exponent)
        for exponent, hot_keys, has_null in hot_key_groups.agg(
            collect_list(key), bool_or(isnull(key))
        ).collect()
    ]
    return coalesce(*cases, lit(1))
