"""Input loaders and store setup shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from bidloom.distributed.lookup import Lookup
from bidloom.models.recipes import Recipe
from bidloom.operators import supply
from bidloom.operators.cleaning import preprocess
from bidloom.plans.preprocess import PROCESSED_TABLE, preprocess_log
from bidloom.plans.training import FittedRun, train, train_together
from bidloom.session import new_scratch_path, get_shared_dir, run_concurrently
from bidloom.sources.store import Store
from bidloom.sources.tables import read_table, get_tables_version


def read_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw auction log."""
    return read_table(spark, folder, "auction_log")


def processed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read and preprocess the raw log without materializing the result."""
    return preprocess(read_raw_log(spark, folder))


def served(spark: SparkSession, folder: str) -> DataFrame:
    """Read the served auctions, renaming ``served_ctr`` to ``predicted_ctr``."""
    return read_table(spark, folder, "served_auctions").withColumnRenamed(
        "served_ctr", "predicted_ctr"
    )


def publisher_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute publisher quality scores from the raw log."""
    return supply.score_entities(read_raw_log(spark, folder), [supply.PUBLISHER])


def load_publisher_quality(spark: SparkSession, folder: str) -> Lookup:
    """Build a lookup of publisher quality scores for enriching auctions."""
    return supply.build_publisher_quality_lookup(publisher_scores(spark, folder))


def load_served_with_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Load served auctions with the publisher quality columns required by the built-in strategies."""
    return supply.with_quality(
        served(spark, folder), load_publisher_quality(spark, folder)
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the application's shared directory."""
    return Store(spark, new_scratch_path(spark))


def create_model_store(spark: SparkSession, folder: str) -> Store:
    """Create a store that shares saved models with this application's other queries on the same log."""
    log_version = get_tables_version(spark, folder, "auction_log")
    return Store(
        spark,
        new_scratch_path(spark),
        models_root=f"{get_shared_dir(spark)}/log-{log_version}",
    )


def ensure_processed_log(store: Store, folder: str) -> Store:
    """Preprocess the log in ``folder`` into ``store`` if the processed table is missing, and return the store."""
    if not store.table(PROCESSED_TABLE).exists():
        preprocess_log(read_raw_log(store.spark, folder), store)
    return store


def run_with_recipes(
    spark: SparkSession,
    folder: str,
    recipes: Sequence[Recipe],
    job: Callable[[Store], DataFrame],
) -> DataFrame:
    """Run ``job`` on a store from :func:`create_model_store`, first training any ``recipes`` without saved models."""
    store = create_model_store(spark, folder)
    run_job_once = cache(lambda: job(store))
    if untrained := [
        recipe for recipe in recipes if not store.models(recipe.name).exists()
    ]:
        train_together(
            ensure_processed_log(store, folder), untrained, once_saved=[run_job_once]
        )
    return run_job_once()


def run_with_models(
    spark: SparkSession,
    folder: str,
    recipe: Recipe,
    job: Callable[[Store], DataFrame],
    prepare: Callable[[Store], object] = lambda store: None,
) -> DataFrame:
    """Run ``job`` on a store from :func:`create_model_store`, training the models first if they are missing.

    The job starts once the models are saved, without waiting for the training reports. ``prepare`` writes the job's
    other inputs beforehand, concurrently with model fitting if training is needed.
    """
    store = create_model_store(spark, folder)
    run_job_once = cache(lambda: job(store))
    if store.models(recipe.name).exists():
        prepare(store)
    else:
        processed_df = ensure_processed_log(store, folder).table(PROCESSED_TABLE).read()
        fitted_run, _ = run_concurrently(
            spark, partial(FittedRun.of, processed_df, recipe), partial(prepare, store)
        )
        train(store, recipe, fitted_run, once_saved=[run_job_once])
    return run_job_once()
