"""Feature engineering for click prediction.

The fitted state (category codes, frequencies, publisher CTRs) is a single table computed in one scan. It is
applied through lookup joins, so a request's features never depend on other rows in its batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    try_divide,
    when,
)

from bidloom.distributed.lookup import Lookup, join_lookups, row_bytes
from bidloom.distributed.ordering import with_row_numbers
from bidloom.functions.calendar import time_bucket, weekend_flag
from bidloom.functions.numeric import present, ratio_or_zero, total
from bidloom.operators.cleaning import fill_unknown_ids
from bidloom.session import materialize, create_literal_df
from bidloom.sources import files
from bidloom.sources.schemas import require_columns

LABEL = "actual_click"

# Request columns used to build features, and the ordered baseline and improved feature lists.
CATEGORICAL_FEATURES = (
    "publisher_id",
    "exchange_id",
    "device_type",
    "os",
    "country",
    "campaign_id",
    "ad_id",
)
REQUEST_INPUT_COLUMNS = (
    *CATEGORICAL_FEATURES,
    "hour_of_day",
    "day_of_week",
    "floor_price",
    "bid_price",
)
LABEL_ENCODED_COLUMNS = (*CATEGORICAL_FEATURES, "pub_device")
FREQUENCY_ENCODED_COLUMNS = ("publisher_id", "ad_id", "campaign_id")
_BASE_NUMERIC_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "floor_price",
    "bid_price",
)
FREQUENCY_FEATURES = tuple(f"{column}_freq" for column in FREQUENCY_ENCODED_COLUMNS)
PUBLISHER_CTR = "publisher_mean_ctr"
DERIVED_NUMERIC_FEATURES = (
    "bid_to_floor_ratio",
    "bid_surplus",
    "time_bucket",
    *FREQUENCY_FEATURES,
    PUBLISHER_CTR,
)
BASELINE_FEATURES = (*CATEGORICAL_FEATURES, *_BASE_NUMERIC_FEATURES)
IMPROVED_FEATURES = (
    *LABEL_ENCODED_COLUMNS,
    *_BASE_NUMERIC_FEATURES,
    *DERIVED_NUMERIC_FEATURES,
)

# Defaults for null categories, unseen categories, and training data with no labels.
MISSING_CATEGORY = "nan"
UNSEEN_CODE = -1
UNSEEN_FREQUENCY = 1.0
PRIOR_CTR = 0.06

_FLOOR_EPSILON = 1e-6
_STATE_SCHEMA = "column_name string, category string, code int, freq double, labelled_rows bigint, ctr double"


class _FeatureSource(NamedTuple):
    """The request column and state field that a fitted feature is looked up from."""

    column: str
    field: str


_FITTED_FEATURE_SOURCES = {
    **{column: _FeatureSource(column, "code") for column in LABEL_ENCODED_COLUMNS},
    **{
        name: _FeatureSource(column, "freq")
        for name, column in zip(FREQUENCY_FEATURES, FREQUENCY_ENCODED_COLUMNS)
    },
    PUBLISHER_CTR: _FeatureSource("publisher_id", "ctr"),
}


def _text(column: str) -> Column:
    return coalesce(column, lit(MISSING_CATEGORY))


def with_stateless_features(requests_df: DataFrame) -> DataFrame:
    """Add the row-level features that need no fitted state."""
    require_columns(requests_df, REQUEST_INPUT_COLUMNS, "Building features")
    bid = present("bid_price")
    floor = present("floor_price")
    return fill_unknown_ids(requests_df).withColumns(
        {
            "floor_price": floor,
            "bid_price": bid,
            "is_weekend": weekend_flag(col("day_of_week")),
            "bid_to_floor_ratio": try_divide(bid, floor + _FLOOR_EPSILON),
            "bid_surplus": bid - floor,
            "time_bucket": time_bucket(col("hour_of_day")),
            "pub_device": concat(_text("publisher_id"), lit("_"), _text("device_type")),
        }
    )


def get_feature_column_name(feature: str) -> str:
    """Return the name of the column that :meth:`FeatureState.apply` writes a feature to."""
    return f"{feature}_code" if feature in LABEL_ENCODED_COLUMNS else feature


@dataclass(frozen=True)
class FeatureState:
    """Fitted per-category encodings and statistics needed to compute the ordered ``features``.

    ``categories`` has one row per column and value. Nulls share a ``code`` with the literal string ``nan``
    but do not contribute to its ``freq``, ``labelled_rows`` or ``ctr``. ``column_bytes`` holds the measured
    size of each column's lookup, and ``budget_share`` is the fraction of the broadcast budget the lookups may use.
    """

    features: Sequence[str]
    categories: DataFrame
    global_ctr: float | None
    column_bytes: Mapping[str, int]
    budget_share: float = 1.0

    @classmethod
    def fit(
        cls, history_df: DataFrame, features: Sequence[str] = IMPROVED_FEATURES
    ) -> FeatureState:
        """Fit the state on labelled auctions. Each column's values are label-encoded in code point order."""
        require_columns(
            history_df, [*REQUEST_INPUT_COLUMNS, LABEL], "Fitting the feature state"
        )
        columns = list(
            dict.fromkeys(
                _FITTED_FEATURE_SOURCES[name].column
                for name in features
                if name in _FITTED_FEATURE_SOURCES
            )
        )
        category_label = when(col("value").isNotNull(), col(LABEL))
        stats_df = (
            with_stateless_features(history_df)
            .unpivot(LABEL, columns, "column_name", "value")
            .groupBy("column_name", _text("value").alias("category"))
            .agg(
                nullif(count("value"), lit(0)).cast("double").alias("freq"),
                count(category_label).alias("labelled_rows"),
                avg(category_label).alias("ctr"),
                count(LABEL).alias("labels"),
                F.sum(LABEL).alias("clicks"),
            )
        )
        if set(features) & set(LABEL_ENCODED_COLUMNS):
            stats_df = materialize(
                with_row_numbers(
                    stats_df, by=["column_name"], order=["category"], name="position"
                )
            )
        else:
            stats_df = materialize(stats_df).withColumn("position", lit(None))
        global_ctr = try_divide(F.sum("clicks"), F.sum("labels")).alias("ctr")
        summary = (
            stats_df.groupBy("column_name")
            .agg(F.sum(row_bytes("category")).alias("bytes"), global_ctr)
            .collect()
        )
        code = (col("position") - 1).cast("int").alias("code")
        return cls(
            features=list(features),
            categories=stats_df.select(
                "column_name", "category", code, "freq", "labelled_rows", "ctr"
            ),
            global_ctr=summary[0].ctr if summary else None,
            column_bytes=dict.fromkeys(columns, 0)
            | {row.column_name: row.bytes for row in summary},
        )

    def save(self, path: str) -> None:
        """Write the state to a new directory. The summary is written last and acts as the completion marker."""
        self.categories.write.parquet(f"{path}/categories")
        summary = {
            "features": self.features,
            "global_ctr": self.global_ctr,
            "column_bytes": self.column_bytes,
        }
        files.write_json(self.categories.sparkSession, f"{path}/summary.json", summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Load a saved state. Raises ``FileNotFoundError`` instead of refitting if it is missing or incomplete."""
        for artifact in ("summary.json", "categories"):
            if not files.exists(spark, f"{path}/{artifact}"):
                raise FileNotFoundError(
                    f"The feature state at {path} lacks its {artifact}"
                )
        categories_df = spark.read.schema(_STATE_SCHEMA).parquet(f"{path}/categories")
        return cls(
            categories=categories_df, **files.read_json(spark, f"{path}/summary.json")
        )

    def codes(self) -> DataFrame:
        """Return the ordinal code of each category."""
        return self.categories.select("column_name", "category", "code")

    def frequencies(self) -> DataFrame:
        """Return the row count of each publisher, ad and campaign."""
        frequencies_df = self.categories.where(
            col("column_name").isin(*FREQUENCY_ENCODED_COLUMNS)
            & col("freq").isNotNull()
        )
        return frequencies_df.select("column_name", "category", "freq")

    def publisher_rates(self) -> DataFrame:
        """Return each publisher's CTR along with the global CTR."""
        publishers_df = self.categories.where(
            (col("column_name") == "publisher_id") & col("freq").isNotNull()
        )
        global_ctr = lit(self.global_ctr).cast("double").alias("global_ctr")
        return publishers_df.select(
            col("category").alias("publisher_id"), "labelled_rows", "ctr", global_ctr
        )

    def apply(self, requests_df: DataFrame) -> DataFrame:
        """Add the feature columns, keeping the input columns. Label-encoded features are named ``<column>_code``."""
        defaults = {
            "code": UNSEEN_CODE,
            "freq": UNSEEN_FREQUENCY,
            "ctr": PRIOR_CTR if self.global_ctr is None else self.global_ctr,
        }
        fitted_sources = {
            get_feature_column_name(name): _FITTED_FEATURE_SOURCES[name]
            for name in self.features
            if name in _FITTED_FEATURE_SOURCES
        }

        def build_lookup(column: str) -> Lookup:
            fields = (
                col(source.field).alias(name)
                for name, source in fitted_sources.items()
                if source.column == column
            )
            categories_df = self.categories.where(col("column_name") == column)
            join_key = f"_{column}_text"
            return Lookup(
                categories_df.select(col("category").alias(join_key), *fields),
                join_key,
                self.column_bytes[column],
            )

        def fill_default(name: str, source: _FeatureSource) -> Column:
            lookup_value = (
                col(name)
                if source.field == "code"
                else when(col(source.column).isNotNull(), col(name))
            )
            return coalesce(lookup_value, lit(defaults[source.field]))

        lookups = {column: build_lookup(column) for column in self.column_bytes}
        join_keys = {lookup.key: _text(column) for column, lookup in lookups.items()}
        keyed_df = with_stateless_features(requests_df).withColumns(join_keys)
        joined_df = join_lookups(
            keyed_df, *lookups.values(), budget_share=self.budget_share
        )
        return joined_df.withColumns(
            {
                name: fill_default(name, source)
                for name, source in fitted_sources.items()
            }
        ).drop(*join_keys)

    def matrix(self, requests_df: DataFrame, key: str = "request_id") -> DataFrame:
        """Return the feature matrix: ``key``, the ordered features, and the label if present."""
        label_columns = [LABEL] if LABEL in requests_df.columns else []
        return self.apply(requests_df).select(
            key,
            *(col(get_feature_column_name(name)).alias(name) for name in self.features),
            *label_columns,
        )


def summarize_unseen_categories(
    auctions_df: DataFrame, is_current: Column
) -> DataFrame:
    """For each label-encoded column, report how many current rows have categories absent from the reference rows."""
    category_counts_df = (
        with_stateless_features(auctions_df)
        .withColumn("is_current", is_current)
        .unpivot("is_current", list(LABEL_ENCODED_COLUMNS), "column_name", "value")
        .groupBy("column_name", _text("value"))
        .agg(
            count_if("is_current").alias("rows"), bool_and("is_current").alias("unseen")
        )
        .select("column_name", "rows", "unseen")
    )
    zero_counts_df = create_literal_df(
        auctions_df.sparkSession,
        [(name, 0, False) for name in LABEL_ENCODED_COLUMNS],
        category_counts_df.schema.toDDL(),
    )
    return (
        category_counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            total("rows").alias("current_rows"),
            total(when(col("unseen"), col("rows"))).alias("unseen_rows"),
            count_if("unseen").alias("unseen_values"),
        )
        .withColumn("unseen_share", ratio_or_zero("unseen_rows", "current_rows"))
    )
