"""Feature engineering and dataset split queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bidloom.operators import features, splits
from bidloom.operators.click_rates import with_trailing_ctr
from bidloom.operators.features import (
    BASELINE_FEATURES,
    IMPROVED_FEATURES,
    FeatureState,
)
from bidloom.operators.frequencies import FrequencyEncoder
from bidloom.operators.responses import with_assumed_price
from bidloom.queries import inputs
from bidloom.session import new_scratch_path
from bidloom.sources.bid_requests import judge_messages, valid_requests
from bidloom.sources.tables import read_table


def _fit_and_reload_state(
    history_df: DataFrame, feature_names: Sequence[str] = IMPROVED_FEATURES
) -> FeatureState:
    """Fit and save the feature state, then reload it as a later batch would."""
    state_path = new_scratch_path(history_df.sparkSession)
    FeatureState.fit(history_df, feature_names).save(state_path)
    return FeatureState.load(history_df.sparkSession, state_path)


def frequency_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved auction counts per publisher, ad and campaign."""
    return _fit_and_reload_state(
        inputs.processed_log(spark, folder), features.FREQUENCY_FEATURES
    ).frequencies()


def custom_frequency_encoding(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = ("user_id", "publisher_id", "country"),
) -> DataFrame:
    """Frequency-encode ``columns`` in processed and served auctions, using counts saved from the processed log."""
    history_df = inputs.processed_log(spark, folder)
    encoder_path = new_scratch_path(spark)
    FrequencyEncoder.fit(history_df, columns).save(encoder_path)
    encoder = FrequencyEncoder.load(spark, encoder_path)
    log_df, served_df = (
        encoder.apply(batch_df).withColumn("batch_name", lit(name))
        for name, batch_df in {
            "history": history_df,
            "served": inputs.served(spark, folder),
        }.items()
    )
    freq_columns = (f"{name}_freq" for name in encoder.column_bytes)
    return log_df.unionByName(served_df, allowMissingColumns=True).select(
        "batch_name", "request_id", *freq_columns
    )


def publisher_ctr_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved CTR per publisher and the global CTR used for unseen publishers."""
    return _fit_and_reload_state(
        inputs.processed_log(spark, folder), [features.PUBLISHER_CTR]
    ).publisher_rates()


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved ordinal code for each categorical feature value."""
    return _fit_and_reload_state(inputs.processed_log(spark, folder)).codes()


def advanced_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price, time, frequency, CTR and interaction features for each processed auction."""
    processed_df = inputs.processed_log(spark, folder)
    enriched_df = FeatureState.fit(
        processed_df, features.DERIVED_NUMERIC_FEATURES
    ).apply(processed_df)
    return enriched_df.select(
        "request_id", *features.DERIVED_NUMERIC_FEATURES, "pub_device"
    )


def feature_matrix_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 12 baseline features and the label for each processed auction."""
    processed_df = inputs.processed_log(spark, folder)
    return FeatureState.fit(processed_df, BASELINE_FEATURES).matrix(processed_df)


def feature_matrix_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 improved features and the label for each processed auction."""
    processed_df = inputs.processed_log(spark, folder)
    return FeatureState.fit(processed_df, IMPROVED_FEATURES).matrix(processed_df)


def apply_feature_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features for the current period using state saved from the preceding reference period."""
    periods = splits.split_periods(inputs.processed_log(spark, folder))
    return _fit_and_reload_state(periods.only(splits.REFERENCE)).matrix(
        periods.only(splits.CURRENT)
    )


def unseen_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize current-period traffic with unseen categories, per categorical feature."""
    periods = splits.split_periods(inputs.processed_log(spark, folder))
    return features.summarize_unseen_categories(
        periods.rows, col("period_name") == splits.CURRENT
    )


def bid_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20 features for each valid bid request using state saved from the processed log."""
    requests_df = with_assumed_price(
        valid_requests(judge_messages(read_table(spark, folder, "bid_requests")))
    )
    return _fit_and_reload_state(inputs.processed_log(spark, folder)).matrix(
        requests_df, key="message_id"
    )


def rolling_publisher_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the publisher's CTR over the 72 hours preceding each auction."""
    return with_trailing_ctr(inputs.processed_log(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled requests to a stratified 60/20/20 split, with class weights for the training set."""
    labels_df = inputs.processed_log(spark, folder).select("request_id", "actual_click")
    return splits.split_stratified(labels_df).with_weights()


def holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the 20% replay holdout and the 30% experiment holdout."""
    auctions_df = inputs.processed_log(spark, folder).select(
        "request_id", "timestamp", "publisher_id", "actual_click"
    )
    return splits.sample_holdouts(
        auctions_df, splits.REPLAY_HOLDOUT, splits.EXPERIMENT_HOLDOUT
    )


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number processed auctions chronologically and mark the first 70% as the reference period."""
    return splits.assign_time_positions(inputs.processed_log(spark, folder))
