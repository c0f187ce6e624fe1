import csv
import logging

import pytest

from bidloom.plans import publishing
from bidloom.plans.preprocess import preprocess_log
from bidloom.queries import inputs
from bidloom.queries.publishing import publish_reports_job
from tests.helpers import assert_same_rows, auctions, column


def records(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_smaller_export_removes_stale_rows_and_preserves_unrelated_files(
    spark, store, odd_folder, tmp_path, caplog
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "notes.txt").write_text("mine")
    preprocess_log(inputs.read_raw_log(spark, str(odd_folder)), store)
    publishing.export_processed_log(store, str(export_dir))
    assert len(list(export_dir.glob("*.csv"))) > 1

    os_values = [
        "",
        " NA ",
        'a, "b"',
        "back\\slash\\",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "#é",
    ]
    processed_df = preprocess_log(
        auctions(spark, *({"os": value, "country": None} for value in os_values)), store
    )
    with caplog.at_level(logging.INFO, "bidloom"):
        assert_same_rows(
            publishing.export_processed_log(store, str(export_dir)), processed_df
        )
    assert "Exported 8 rows" in caplog.text
    exported = [
        record
        for part_file in export_dir.glob("*.csv")
        for record in records(part_file)
    ]
    assert sorted(record["os"] for record in exported) == sorted(os_values)
    assert {record["timestamp"] for record in exported} == {
        "2025-05-26 00:00:00.000000"
    }
    assert all(
        part_file.read_text().startswith("request_id,timestamp,")
        for part_file in export_dir.glob("*.csv")
    )
    assert (export_dir / "notes.txt").read_text() == "mine" and not any(
        path.is_dir() for path in export_dir.iterdir()
    )
