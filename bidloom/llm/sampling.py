"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

# Fixed per-row overhead, so the byte limit also bounds the row count.
_ROW_BYTES = 256


def bounded_sample(
    df: DataFrame, key: str, row_size: Column, max_bytes: int, by: str | None = None
) -> DataFrame:
    """Sample up to about ``max_bytes`` of total ``row_size`` for each value of the low-cardinality column ``by``.

    Rows are selected by a hash of ``key``, so the sample does not depend on row order or partitioning. The added
    ``stands_for`` column is the sample weight: the inverse of the row's inclusion probability.
    """
    group = col(by) if by else lit(True)
    group_sizes = df.groupBy(group).agg(F.sum(row_size + _ROW_BYTES)).collect()
    weights = (
        when(group.eqNullSafe(value), max(group_bytes / max_bytes, 1.0))
        for value, group_bytes in group_sizes
    )
    weighted = df.withColumn("stands_for", coalesce(*weights, lit(1.0)))
    return weighted.where(
        shiftrightunsigned(xxhash64(key, lit("sample")), 11) * col("stands_for")
        < 2.0**53
    )
