"""Queries that publish results as CSV at fixed paths and read them back."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from bidloom.models.recipes import IMPROVED
from bidloom.plans import bidding, publishing
from bidloom.plans.supply import store_scores
from bidloom.queries import inputs
from bidloom.session import new_scratch_path, run_concurrently
from bidloom.sources import csv_files
from bidloom.sources.store import Store


def publish_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the supply, replay and experiment reports, and return each record's key and a value to validate."""
    return inputs.run_with_models(
        spark, folder, IMPROVED, partial(_read_published_records, spark, folder)
    )


def _read_published_records(
    spark: SparkSession, folder: str, store: Store
) -> DataFrame:
    inputs.ensure_processed_log(store, folder)
    output_dir = new_scratch_path(spark)
    run_concurrently(
        spark,
        lambda: store_scores(inputs.read_raw_log(spark, folder), store),
        lambda: bidding.replay_strategies(store),
        lambda: bidding.run_experiment(store),
    )
    publishing.publish_reports(store, output_dir)
    check_column_by_path = {
        publishing.PUBLISHER_FILE: "quality_score",
        publishing.EXCHANGE_FILE: "quality_score",
        publishing.REPLAY_FILE: "auctions_participated",
        publishing.EXPERIMENT_FILE: "control_mean",
    }

    def read_report(path: str) -> DataFrame:
        # Multiline CSV is not splittable, so one task reads the whole file and record numbers are sequential.
        report_df = csv_files.read(spark, f"{output_dir}/{path}")
        return report_df.select(
            lit(path).alias("report_path"),
            (monotonically_increasing_id() + 1).alias("record_no"),
            lit(",".join(report_df.columns)).alias("header"),
            report_df[0].alias("record_key"),
            col(check_column_by_path[path]).cast("double").alias("check_value"),
        )

    return reduce(DataFrame.union, map(read_report, check_column_by_path))


def export_processed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the processed log to CSV and read it back."""
    store = inputs.ensure_processed_log(inputs.create_empty_store(spark), folder)
    return publishing.export_processed_log(store, new_scratch_path(spark))
