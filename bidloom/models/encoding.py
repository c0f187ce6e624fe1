"""Encode requests as Spark ML feature vectors and build training sets from labelled requests."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, struct, when

from bidloom.functions.numeric import total
from bidloom.operators.features import (
    LABEL,
    FeatureState,
    get_feature_column_name,
    with_stateless_features,
)
from bidloom.operators.splits import balanced_weight
from bidloom.session import materialize, run_concurrently

# Nullable features that need imputation; all others have their own fallback values.
OPTIONAL_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "floor_price",
    "bid_price",
    "bid_to_floor_ratio",
    "bid_surplus",
)

_MAX_ROWS_PER_TASK = 1_000_000


def task_count(num_rows: int) -> int:
    """Return the number of partitions to use for ``num_rows`` feature vectors.

    Spark's tree learners sample per partition, so the result depends only on the row count, never on cluster size.
    Training makes hundreds of passes, so partition count and size grow together to amortise task start-up overhead.
    """
    return max(
        math.ceil(num_rows / _MAX_ROWS_PER_TASK), math.ceil(math.sqrt(num_rows) / 50), 2
    )


@dataclass(frozen=True)
class Encoder:
    """The preprocessing needed for inference: fitted feature state and imputation values."""

    state: FeatureState
    fills: Mapping[str, float]

    @classmethod
    def fit(cls, history_df: DataFrame, features: Sequence[str]) -> Encoder:
        """Fit the feature state on ``history_df`` and compute each optional feature's mean for imputation."""
        spark = history_df.sparkSession
        optional_features = [name for name in features if name in OPTIONAL_FEATURES]
        means_df = with_stateless_features(history_df).agg(
            array(*map(avg, optional_features))
        )
        (means,), state = run_concurrently(
            spark, means_df.first, lambda: FeatureState.fit(history_df, features)
        )
        # Round the means so that floating-point summation order cannot change the model.
        fill_values = {
            name: float(f"{mean or 0:.6g}")
            for name, mean in zip(optional_features, means)
        }
        return cls(state, fill_values)

    def encode(self, requests_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column, leaving the input columns unchanged."""
        feature_columns = [
            coalesce(get_feature_column_name(name), lit(self.fills.get(name, 0.0)))
            for name in self.state.features
        ]
        enriched_df = self.state.apply(requests_df.withColumn("_request", struct("*")))
        return enriched_df.select(
            "_request.*", array_to_vector(array(*feature_columns)).alias("features")
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``features``, ``label`` and a class-balancing ``weight``."""

    rows: DataFrame
    misses: int
    clicks: int

    @property
    def size(self) -> int:
        """The row count, which equals the total sample weight."""
        return self.misses + self.clicks

    @classmethod
    def of(
        cls, history_df: DataFrame, encoder: Encoder, frequency_col: str | None = None
    ) -> TrainingSet:
        """Encode the labelled rows of ``history_df``, with optional frequency weights from ``frequency_col``.

        Spark ML sampling depends on row position within a partition, so rows are partitioned and sorted by request
        ID. This makes training reproducible regardless of the input's storage layout.
        """
        labelled_df = history_df.where(col(LABEL).isin(0, 1))
        frequency = col(frequency_col) if frequency_col else lit(1)
        non_clicks, clicks = labelled_df.agg(
            *(total(when(col(LABEL) == label, frequency)) for label in (0, 1))
        ).first()
        label = col(LABEL).cast("double")
        weight = balanced_weight(non_clicks, clicks) * frequency
        training_df = (
            encoder.encode(labelled_df)
            .repartition(task_count(non_clicks + clicks), "request_id")
            .sortWithinPartitions("request_id")
            .select("features", label.alias("label"), weight.alias("weight"))
        )
        return cls(materialize(training_df), non_clicks, clicks)

    def require_rows(self) -> DataFrame:
        """Return the training rows, or raise ``ValueError`` if there are none."""
        if not self.size:
            raise ValueError(
                "A click model cannot be trained: there are no labelled training requests."
            )
        return self.rows
