"""Price and audience distributions: histograms, kernel density estimates, quantiles and reach."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from bidloom.functions.numeric import count_edges_below, present
from bidloom.session import create_literal_df

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# Bins per bandwidth when pre-aggregating values for KDE; binning changes the curve by less than 0.2%.
_CELLS_PER_BANDWIDTH = 64
# Beyond this many bandwidths a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_RADIUS = 10
# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# HyperLogLog sketches of 2^13 registers have a standard error of 1.2%.
_SKETCH_BITS = 13


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into (``column_name``, ``value``) rows, dropping nulls and NaNs."""
    numeric_df = df.select(*keep, *(present(name).alias(name) for name in columns))
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return count (``n``), min (``low``), max (``high``) and sample stddev (``deviation``) per non-empty column."""
    stats_aggs = [
        struct(
            count(value).alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            stddev_samp(value).alias("deviation"),
        )
        for value in map(present, columns)
    ]
    return {
        name: stats
        for name, stats in zip(columns, df.agg(*stats_aggs).first())
        if stats.n
    }


def _column_stat_expr(
    column_stats: Mapping[str, Row],
    stat_fn: Callable[[Row], Column | float],
    data_type: str,
) -> Column:
    """Build an expression that selects ``stat_fn(stats)`` for each row's ``column_name``."""
    cases = (
        when(col("column_name") == name, stat_fn(stats))
        for name, stats in column_stats.items()
    )
    return coalesce(*cases, lit(None).cast(data_type))


def _build_slot_grid(
    df: DataFrame, column_stats: Mapping[str, Row], num_slots: int
) -> DataFrame:
    """Build every (``column_name``, ``slot``) pair so that empty slots appear in the output."""
    return create_literal_df(
        df.sparkSession,
        product(column_stats, range(num_slots)),
        "column_name string, slot int",
    )


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    *,
    upper_edge_included: bool = False,
    spreads: Mapping[str, Row] | None = None,
) -> DataFrame:
    """Compute a histogram per column with ``num_bins`` equal-width bins between its minimum and maximum.

    A value on an inner edge goes to the upper bin, or to the lower bin if ``upper_edge_included`` is set.
    Pass the result of :func:`compute_column_stats` as ``spreads`` to avoid an extra scan.
    """
    spreads = spreads or compute_column_stats(df, columns)

    def get_bin_width(stats: Row) -> float:
        return (stats.high - stats.low) / num_bins

    def assign_bin(stats: Row) -> Column:
        inner_edges = [
            stats.low + index * get_bin_width(stats) for index in range(1, num_bins)
        ]
        return count_edges_below("value", inner_edges, or_equal=not upper_edge_included)

    def build_edge_expr(index: Column) -> Column:
        def compute_edge(stats: Row) -> Column:
            return when(index == num_bins, stats.high).otherwise(
                stats.low + index * get_bin_width(stats)
            )

        return _column_stat_expr(spreads, compute_edge, "double")

    binned_df = unpivot_numeric(df, columns).select(
        "column_name", _column_stat_expr(spreads, assign_bin, "int"), lit(1)
    )
    counts = (
        _build_slot_grid(df, spreads, num_bins)
        .withColumn("auctions", lit(0))
        .union(binned_df)
    )
    bin_index = col("slot")
    return (
        counts.groupBy("column_name", "slot")
        .agg(F.sum("auctions").alias("auctions"))
        .withColumns(
            {
                "lower_edge": build_edge_expr(bin_index),
                "upper_edge": build_edge_expr(bin_index + 1),
            }
        )
        .select(
            "column_name",
            bin_index.alias("bin"),
            "lower_edge",
            "upper_edge",
            "auctions",
        )
    )


def estimate_densities(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = 200,
    *,
    spreads: Mapping[str, Row] | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per column on an evenly spaced grid, using Scott's rule.

    Values are pre-aggregated into narrow bins without sampling, so the kernel is evaluated per bin
    rather than per row. Columns with fewer than two distinct values are skipped.
    """
    spreads = spreads or compute_column_stats(df, columns)
    spreads = {name: stats for name, stats in spreads.items() if stats.low < stats.high}
    min_value = _column_stat_expr(spreads, lambda stats: stats.low, "double")
    step = _column_stat_expr(
        spreads, lambda stats: (stats.high - stats.low) / (num_points - 1), "double"
    )
    bandwidth = _column_stat_expr(
        spreads, lambda stats: stats.deviation * stats.n**-0.2, "double"
    )
    value_count = _column_stat_expr(spreads, lambda stats: float(stats.n), "double")
    price = min_value + col("slot") * step

    binned_df = (
        unpivot_numeric(df, columns)
        .where(col("column_name").isin(list(spreads)))
        .groupBy(
            "column_name",
            floor((col("value") - min_value) / bandwidth * _CELLS_PER_BANDWIDTH),
        )
        .agg(avg("value").alias("centre"), count("*").alias("weight"))
    )
    grid_position = (col("centre") - min_value) / step
    radius = _KERNEL_RADIUS * bandwidth / step
    grid_indices = sequence(
        greatest(floor(grid_position - radius), lit(0)),
        least(ceil(grid_position + radius), lit(num_points - 1)),
    )
    kernel = exp(-(((price - col("centre")) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    contributions = binned_df.withColumn(
        "slot", explode(grid_indices.cast("array<int>"))
    ).select("column_name", "slot", col("weight") / value_count * kernel)
    return (
        _build_slot_grid(df, spreads, num_points)
        .withColumn("density", lit(0.0))
        .union(contributions)
        .groupBy("column_name", "slot")
        .agg(F.sum("density").alias("density"))
        .select(
            "column_name",
            col("slot").alias("grid_index"),
            price.alias("price"),
            "density",
        )
    )


def estimate_quantiles(
    df: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Approximate the :data:`QUANTILES` of each column per ``group_key``, with a rank error of at most 0.1%."""
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        unpivot_numeric(df.where(col(group_key).isNotNull()), columns, keep=[group_key])
        .groupBy(group_key, "column_name")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_reach(auctions: DataFrame, entity_types: Sequence[str]) -> DataFrame:
    """Count impressions and approximate distinct users per entity; only HyperLogLog sketches are shuffled."""
    # Hash the ID first because the sketch ignores empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id")).alias("user")
    sketch = hll_sketch_agg("user", _SKETCH_BITS)
    # A merged sketch is estimated from its registers alone, so row order and duplicates cannot affect the result.
    distinct_users = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        auctions.select(user_hash, *entity_types)
        .unpivot("user", list(entity_types), "entity_type", "entity_id")
        .where(col("entity_id").isNotNull())
        .groupBy("entity_type", "entity_id")
        .agg(count("*").alias("impressions"), distinct_users.alias("users"))
    )
