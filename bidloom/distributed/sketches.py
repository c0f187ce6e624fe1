"""Compare two distributions using quantile sketches when an exact sort is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    percentile_approx,
    posexplode,
    split,
    when,
)


def sketch_distributions(
    df: DataFrame, *, by: Sequence[str], value: str, is_first: Column, points: int
) -> DataFrame:
    """Sketch the distribution of ``value`` for two samples per group and align them on their pooled quantiles.

    Each sample is approximated by ``points`` evenly spaced quantiles, which bounds its CDF error by
    ``1 / points`` everywhere, even with ties. The result has one row per group and distinct point. For the
    samples ``first`` and ``second``, it holds the exact count ``<sample>_n``, the probability mass ``<sample>_at``
    and the inclusive cumulative probability ``<sample>_upto``. Both probabilities are null for an empty sample.
    """
    samples = {
        "first": when(is_first, col(value)),
        "second": when(~is_first, col(value)),
    }
    # Pass the levels as one string, because a list literal costs one JVM call per element.
    levels = split(
        lit(" ".join(str((step + 0.5) / points) for step in range(points))), " "
    ).cast("array<double>")
    count_cols = [f"{sample}_n" for sample in samples]
    sketches_df = df.groupBy(*by).agg(
        *(count(values).alias(f"{sample}_n") for sample, values in samples.items()),
        *(
            percentile_approx(values, levels, 4 * points).alias(sample)
            for sample, values in samples.items()
        ),
    )
    pooled_df = (
        sketches_df.select(
            *by, *count_cols, posexplode(array(*samples)).alias("side", "sketch")
        )
        .select(*by, *count_cols, "side", explode_outer("sketch").alias("point"))
        .groupBy(*by, *count_cols, "point")
        .agg(
            *(
                count_if(col("side") == i).alias(sample)
                for i, sample in enumerate(samples)
            )
        )
    )
    # A group has at most 2 * points rows here.
    running_window = Window.partitionBy(*by).orderBy("point")

    def to_probability(sample: str, point_count: Column) -> Column:
        return when(col(f"{sample}_n") > 0, point_count / points)

    return pooled_df.select(
        *by,
        *count_cols,
        *(
            to_probability(sample, col(sample)).alias(f"{sample}_at")
            for sample in samples
        ),
        *(
            to_probability(sample, F.sum(sample).over(running_window)).alias(
                f"{sample}_upto"
            )
            for sample in samples
        ),
    )
