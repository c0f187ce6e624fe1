"""Exact row numbers, running sums and cut points within groups of any size.

A window partitioned by group sorts each group in a single task. These functions range-partition the rows
instead, so a large group spans many ranges. They compute results within each range and then add offsets from
the preceding ranges. The ranges, or their sampled boundaries, are checkpointed because they must be stable
across task retries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from bidloom.session import materialize, get_shuffle_partitions

# Maximum number of rows to sort in a single task when the row count is known in advance.
TASK_SORT_ROWS = 200_000

_RANGE_ID_COLUMN = "_slice"
_SAMPLES_PER_RANGE = 100


def with_tie_breaker(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID so that a large set of exact duplicates can be spread across range partitions.

    Each partition is sorted first to keep the IDs stable across task retries.
    """
    return rows.sortWithinPartitions(*rows.columns).withColumn(
        name, monotonically_increasing_id()
    )


def with_row_numbers(
    rows: DataFrame,
    *,
    order: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per ``by`` group, sorted by ``order``. ``size`` names an optional group count column.

    Tied rows land in the same range partition, so ``order`` should be unique. One offset per range and group is
    broadcast, so ``by`` must have a known, low cardinality (for example, column names).
    """
    keys = [*by, *order]
    ranged_df = materialize(
        rows.repartitionByRange(*keys)
        .withColumn(_RANGE_ID_COLUMN, spark_partition_id())
        .sortWithinPartitions(*keys)
        .withColumns({"_row": monotonically_increasing_id(), "_group": struct(*by)})
    )
    stats_df = ranged_df.groupBy(_RANGE_ID_COLUMN, "_group").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy("_group").orderBy(_RANGE_ID_COLUMN)
    offsets_df = stats_df.select(
        _RANGE_ID_COLUMN,
        "_group",
        (F.sum("_rows").over(group_window) - col("_rows") - col("_first") + 1).alias(
            "_offset"
        ),
        F.sum("_rows").over(_unbounded_frame(group_window)).alias("_size"),
    )
    return ranged_df.join(broadcast(offsets_df), [_RANGE_ID_COLUMN, "_group"]).select(
        *rows.columns,
        (col("_row") + col("_offset")).alias(name),
        *([col("_size").alias(size)] if size else []),
    )


def with_running_sums(
    rows: DataFrame,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    peaks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative columns per ``by`` group, in ascending ``order``. Supports any number and size of groups.

    Each mapping is from output column to source column: ``sums`` are running sums including the current row,
    ``peaks`` are running maximums and ``totals`` are group totals. Rows that tie in ``order`` land in the same
    range partition, so aggregate them first. The input is materialized once and shuffled once.
    """
    totals, peaks = totals or {}, peaks or {}
    ranged_df, num_ranges = _assign_range_ids(materialize(rows), [*by, *order])

    range_window = Window.partitionBy(_RANGE_ID_COLUMN, *by).orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggs = {
        **{name: F.sum(source).over(running_window) for name, source in sums.items()},
        **{name: F.max(source).over(running_window) for name, source in peaks.items()},
        **{
            name: F.sum(source).over(_unbounded_frame(range_window))
            for name, source in totals.items()
        },
    }
    if num_ranges <= 1:
        return ranged_df.coalesce(1).withColumns(local_aggs).drop(_RANGE_ID_COLUMN)

    def get_offset(name: str) -> Column:
        return col("_carried")[name]

    return (
        ranged_df.repartitionById(num_ranges, _RANGE_ID_COLUMN)
        .withColumns({**local_aggs, "_group": struct(*by)})
        .join(
            broadcast(_compute_range_offsets(ranged_df, by, sums, totals, peaks)),
            [_RANGE_ID_COLUMN, "_group"],
            "left",
        )
        .select(
            *rows.columns,
            *(
                (col(name) + coalesce(get_offset(name), lit(0))).alias(name)
                for name in sums
            ),
            *(greatest(name, get_offset(name)).alias(name) for name in peaks),
            *(coalesce(get_offset(name), name).alias(name) for name in totals),
        )
    )


def _assign_range_ids(
    materialized_df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Assign range IDs by binary search over sampled boundaries, without a shuffle. Also return the range count."""
    num_rows = materialized_df.count()
    num_ranges = get_shuffle_partitions(materialized_df.sparkSession)
    ranged_df = materialized_df.withColumn(_RANGE_ID_COLUMN, lit(0))
    if num_rows <= TASK_SORT_ROWS or num_ranges == 1:
        return ranged_df, 1
    key = struct(*keys)
    sample_df = materialized_df.sample(
        min(_SAMPLES_PER_RANGE * num_ranges / num_rows, 1.0), seed=0
    )
    sorted_keys_df = sample_df.agg(sort_array(collect_list(key)).alias("keys"))
    range_ids = sequence(lit(1), lit(num_ranges - 1))
    quantiles = transform(
        range_ids, lambda i: get("keys", (i / num_ranges * F.size("keys")).cast("int"))
    )
    boundaries = materialize(sorted_keys_df).select(quantiles).scalar()
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = col(_RANGE_ID_COLUMN) + 2**bit
        ranged_df = ranged_df.withColumn(
            _RANGE_ID_COLUMN,
            when(key >= get(boundaries, candidate_id - 1), candidate_id).otherwise(
                col(_RANGE_ID_COLUMN)
            ),
        )
    return ranged_df, num_ranges


def _compute_range_offsets(
    df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, str],
    totals: Mapping[str, str],
    peaks: Mapping[str, str],
) -> DataFrame:
    """Compute, per range and group, the sums and maximums of the preceding ranges and the group totals.

    Only the first and last group of a range can span other ranges, so the result has at most two rows per range.
    """
    stats_df = df.groupBy(_RANGE_ID_COLUMN, *by).agg(
        *(F.sum(source).alias(name) for name, source in {**sums, **totals}.items()),
        *(F.max(source).alias(name) for name, source in peaks.items()),
    )
    group_window = Window.partitionBy(*by).orderBy(_RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.max(name).over(preceding_window).alias(name) for name in peaks),
        *(
            F.sum(name).over(_unbounded_frame(group_window)).alias(name)
            for name in totals
        ),
    )
    spans_ranges = F.count("*").over(_unbounded_frame(group_window)) > 1
    return (
        stats_df.select(
            _RANGE_ID_COLUMN,
            struct(*by).alias("_group"),
            offsets.alias("_carried"),
            spans_ranges.alias("_spans"),
        )
        .where("_spans")
        .drop("_spans")
    )


def _unbounded_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def get_top_n(
    rows: DataFrame, count: int, *, ascending: Sequence[Column | str], name: str
) -> DataFrame:
    """Return the ``count`` rows with the lowest keys, ranked from 1. Each task emits only its local top N."""
    keyed_row = struct(
        struct(*ascending).alias("key"), struct(*rows.columns).alias("row")
    )
    top_df = (
        rows.orderBy(*ascending)
        .limit(count)
        .agg(sort_array(collect_list(keyed_row)).alias("best"))
    )
    return top_df.select(posexplode("best.row")).select(
        (col("pos") + 1).alias(name), "col.*"
    )


@dataclass(frozen=True)
class CutPoint:
    """A split position in a sorted group, identified by the sort key of the first row after it.

    ``copies`` is the number of rows with that key, of which ``copies_before`` precede the cut.
    """

    key: Column
    copies: int
    copies_before: int


@dataclass(frozen=True)
class GroupCutPoints:
    """A group's row count and its cut points, in the order requested."""

    rows: int
    cuts: list[CutPoint]


def find_cut_points(
    rows: DataFrame,
    *,
    order: Sequence[str],
    bucket: Column,
    places: Callable[[int], Sequence[int]],
    by: Sequence[str] = (),
) -> dict[tuple, GroupCutPoints]:
    """Find exact cut points for a small number of ``by`` groups, without sorting or shuffling the full table.

    ``places`` maps a group size n to the number of rows (less than n) before each cut. ``bucket`` is a coarse,
    low-cardinality form of ``order``, such as a timestamp truncated to the hour. Per-bucket row counts identify
    the buckets that contain a cut, and only those are sorted. Compare ``struct(*order)`` with a cut's key to
    find which side a row falls on. Keys must not be null.
    """
    bucketed_df = rows.select(*by, bucket.alias("_bucket"), *order)
    bucket_cols = [*by, "_bucket"]
    counts = defaultdict(dict)
    for *group, bucket_value, count in (
        bucketed_df.groupBy(*bucket_cols).count().collect()
    ):
        counts[tuple(group)][bucket_value] = count
    if not counts:
        return {}

    cut_buckets = {
        group: _locate_cut_buckets(bucket_sizes, places)
        for group, bucket_sizes in counts.items()
    }
    targets = [
        ((*group, value), offset)
        for group, locations in cut_buckets.items()
        for value, offset in locations
    ]
    max_bucket_rows = max(counts[values[:-1]][values[-1]] for values, _ in targets)
    cuts = iter(
        _find_cuts_in_buckets(bucketed_df, bucket_cols, order, targets, max_bucket_rows)
    )
    return {
        group: GroupCutPoints(
            sum(counts[group].values()), [next(cuts) for _ in cut_buckets[group]]
        )
        for group in cut_buckets
    }


def _locate_cut_buckets(
    bucket_sizes: Mapping, places: Callable[[int], Sequence[int]]
) -> list[tuple]:
    """Return the bucket and within-bucket offset of the first row after each cut."""
    buckets = sorted(bucket_sizes)
    starts = [0, *accumulate(bucket_sizes[bucket] for bucket in buckets)]
    locations = [
        (bisect_right(starts, position) - 1, position)
        for position in places(starts[-1])
    ]
    return [(buckets[index], position - starts[index]) for index, position in locations]


def _find_cuts_in_buckets(
    df: DataFrame,
    block: list[str],
    order: Sequence[str],
    targets: list[tuple[tuple, int]],
    max_bucket_rows: int,
) -> list[CutPoint]:
    """Find cut points by sorting the target buckets, with range partitioning if ``max_bucket_rows`` is too large."""
    filters = [
        reduce(and_, (col(name) == value for name, value in zip(block, values)))
        for values, _ in targets
    ]
    keys_df = (
        df.where(reduce(or_, filters))
        .groupBy(*block, *order)
        .agg(F.count("*").alias("_copies"))
    )
    if max_bucket_rows <= TASK_SORT_ROWS:
        keys_df = keys_df.withColumn(
            "_upto", F.sum("_copies").over(Window.partitionBy(*block).orderBy(*order))
        )
    else:
        keys_df = with_running_sums(
            keys_df, by=block, order=order, sums={"_upto": "_copies"}
        )

    start = col("_upto") - col("_copies")
    copies_before = array(
        *(
            when(in_bucket, offset - start)
            for in_bucket, (_, offset) in zip(filters, targets)
        )
    )
    # Collect keys as strings so that timestamps are not converted to the local time zone.
    string_keys = [col(name).cast("string") for name in order]
    cuts_df = keys_df.select(
        posexplode(copies_before).alias("_target", "_before"), "_copies", *string_keys
    )
    cuts_df = cuts_df.where(col("_before").between(0, col("_copies") - 1))
    fields = [df.schema[name] for name in order]
    return [
        CutPoint(
            struct(
                *(
                    lit(text).cast(f.dataType).alias(f.name)
                    for text, f in zip(key, fields)
                )
            ),
            copies,
            num_before,
        )
        for _, num_before, copies, *key in sorted(cuts_df.collect())
    ]
