"""Streaming sources and exactly-once micro-batch processing with ``foreachBatch``."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidloom.session import new_scratch_path
from bidloom.sources import files
from bidloom.sources.schemas import INPUT_SCHEMAS
from bidloom.sources.store import STREAM_PREFIX, LoadId, Store
from bidloom.sources.tables import read_table, resolve_table_path


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using the input table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .options(**options)
        .parquet(input_dir)
    )


def read_backfill_stream(
    spark: SparkSession, input_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored input table in about ``num_batches`` micro-batches to backfill a streaming job.

    The file source reads whole files, so a table that has too few files, or is not Parquet with the declared
    schema, is first rewritten to the shared scratch directory and split into enough files.
    """
    path = resolve_table_path(spark, input_dir, table)
    df = read_table(spark, input_dir, table)
    has_enough_parquet_files = (
        path.endswith(".parquet") and len(df.inputFiles()) >= num_batches
    )
    if not (
        has_enough_parquet_files
        and spark.read.parquet(path).schema == INPUT_SCHEMAS[table]
    ):
        path = new_scratch_path(spark)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_file_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, LoadId], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its load ID.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it the query processes the available data
    and stops. The checkpoint is kept in the store. On restart Spark replays the unfinished batch with the same
    batch ID, so processing is exactly-once if ``handler`` records the load ID with its writes and skips committed
    loads. The load ID also identifies the checkpoint, because a new checkpoint restarts batch IDs from 0.
    """
    checkpoint = f"{store.root}/streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(store.spark, f"{checkpoint}/metadata")["id"]
        handler(batch_df, LoadId(f"{STREAM_PREFIX}{name}", batch_id, query_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
