"""Tests for streaming jobs, including crash recovery and handling of late and duplicate rows."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bidloom.operators.click_rates import count_clicks_by_window
from bidloom.operators.cleaning import preprocess
from bidloom.plans.preprocess import PROCESSED_TABLE, preprocess_log, read_processed_log
from bidloom.sources.store import Store, VersionedDirectory
from bidloom.sources.tables import read_table
from bidloom.streaming import jobs
from bidloom.streaming.batches import (
    read_file_stream,
    read_backfill_stream,
    for_each_batch,
)
from tests.helpers import (
    START_TIME,
    make_auction_rows,
    auctions,
    column,
    count_shuffled_rows,
    session_settings,
    write_table,
)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, odd_folder, monkeypatch):
    """Stream a table as two files, failing the second micro-batch right after its first commit and then retrying it."""

    def run(job, table, store):
        rows = pq.read_table(odd_folder / f"{table}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def process_available_files():
            job(
                read_file_stream(spark, str(landing_dir), table, files_per_batch=1),
                store,
            ).awaitTermination()

        def commit_and_crash(
            directory, manifest, original_commit=VersionedDirectory.commit
        ):
            original_commit(directory, manifest)
            raise OSError("the machine is gone")

        pq.write_table(rows[: len(rows) // 2], landing_dir / "early.parquet")
        process_available_files()
        pq.write_table(rows[len(rows) // 2 :], landing_dir / "late.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine is gone"
        ):
            patch.setattr(VersionedDirectory, "commit", commit_and_crash)
            process_available_files()
        process_available_files()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one auction to the landing directory and run a streaming job until it has processed all available files."""

    def run(job, store, request_id):
        rows = make_auction_rows({"request_id": request_id})
        write_table(tmp_path / "landing" / f"{request_id}.parquet", "auction_log", rows)
        job(
            read_file_stream(spark, str(tmp_path / "landing"), "auction_log"), store
        ).awaitTermination()

    return run


def test_batch_job_cannot_overwrite_stream_owned_table(spark, store, deliver):
    deliver(jobs.clean_auctions, store, "first")
    with pytest.raises(ValueError, match="belongs to stream:auction_processed"):
        preprocess_log(auctions(spark, {}), store)
    deliver(jobs.clean_auctions, store, "second")
    assert sorted(column(read_processed_log(store), "request_id")) == [
        "first",
        "second",
    ]


def test_stream_fails_when_tables_are_restored_without_checkpoint(
    spark, tmp_path, store, deliver
):
    deliver(jobs.clean_auctions, store, "first")
    shutil.copytree(f"{store.root}/tables", tmp_path / "restored" / "tables")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(jobs.clean_auctions, Store(spark, str(tmp_path / "restored")), "second")


def test_deduplicating_small_batch_does_not_shuffle_stored_ids(spark, store):
    preprocess_log(auctions(spark, *[{}] * 5_000), store)
    batch_df = preprocess(auctions(spark, {}, {"request_id": "new"}))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        new_requests_df = jobs.filter_new_requests(
            batch_df, store.table(PROCESSED_TABLE)
        )
        assert (
            column(new_requests_df, "request_id") == ["new"]
            and count_shuffled_rows(new_requests_df) == 3
        )


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_is_split_into_micro_batches(spark, tmp_path, store, files):
    for part in range(files):
        rows = make_auction_rows(*[{}] * (12 // files))
        write_table(
            tmp_path / "auction_log.parquet" / f"{part}.parquet", "auction_log", rows
        )
    batch_sizes = []
    stream_df = read_backfill_stream(spark, str(tmp_path), "auction_log")
    for_each_batch(
        stream_df, store, "sizes", lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()
    assert batch_sizes == [4, 4, 4]


def test_window_counts_support_streaming_with_watermark(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sink_dir = str(tmp_path / "closed")
    for part, hours in enumerate([[0, 0, 5], [0, 9]]):
        rows = make_auction_rows(
            *({"timestamp": START_TIME + timedelta(hours=hour)} for hour in hours)
        )
        write_table(landing_dir / f"{part}.parquet", "auction_log", rows)
        stream_df = read_file_stream(spark, str(landing_dir), "auction_log")
        events_df = stream_df.withColumn(
            "timestamp", stream_df.timestamp.cast("timestamp")
        )
        writer = count_clicks_by_window(
            events_df.withWatermark("timestamp", "1 hour"), "1 hour"
        ).writeStream
        writer.trigger(availableNow=True).start(
            sink_dir, checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()
    assert column(
        spark.read.parquet(sink_dir).orderBy("window_start"), "impressions"
    ) == [2, 1]
