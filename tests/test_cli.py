import shutil

import pytest

from bidloom import cli
from bidloom.queries import exploration_sql, ingestion_sql, inputs_sql
from bidloom.streaming.jobs import ARM_TOTALS_TABLE
from tests.helpers import assert_matches_sql


@pytest.fixture
def run(spark, store):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([*map(str, args), "--output", store.root])
    )


def test_downstream_job_reads_upstream_output(run, store, odd_folder):
    assert_matches_sql(
        run("preprocess", "--input", odd_folder), inputs_sql.PROCESSED_LOG, odd_folder
    )
    assert_matches_sql(run("explore"), exploration_sql.EXPLORATION_REPORT, odd_folder)
    assert [
        store.report(name).read().count()
        for name in ("price_histograms", "price_densities")
    ] == [100, 400]


def test_export_filters_by_start_date(run, odd_folder, tmp_path):
    run("preprocess", "--input", odd_folder)
    run("compact", "auction_processed")
    expected_sql = (
        f"SELECT * FROM ({inputs_sql.PROCESSED_LOG}) WHERE timestamp >= '2025-06-01'"
    )
    assert_matches_sql(
        run("export", tmp_path / "csv", "--first-day", "2025-06-01"),
        expected_sql,
        odd_folder,
    )


def test_deliveries_are_merged(run, odd_folder):
    assert_matches_sql(
        run("merge", "--input", odd_folder), ingestion_sql.MERGED_LOG, odd_folder
    )


def test_query_result_is_saved_under_query_name(run, store, odd_folder):
    run("query", "device_share", "--input", odd_folder)
    assert_matches_sql(
        store.table("device_share").read(), exploration_sql.DEVICE_SHARES, odd_folder
    )


def test_missing_input_exits_with_clear_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="auction_log is missing"):
        cli.main(["supply", "--input", str(tmp_path), "--output", str(tmp_path)])
