from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from bidloom.sources import files
from bidloom.sources import store as store_module
from bidloom.sources.store import DayRange, LoadId, Store
from tests.helpers import START_TIME, assert_same_rows, column, make_df

DAYS = [date(2025, 6, day) for day in (1, 2, 3)]


def test_reading_missing_table_raises_file_not_found(store):
    assert not store.table("scores").exists()
    with pytest.raises(FileNotFoundError, match="scores"):
        store.table("scores").read()


def test_replace_keeps_previous_snapshot_readable(spark, tmp_path):
    table = Store(spark, str(tmp_path / "a folder")).table("numbers")
    table.replace(spark.range(2))
    previous_df = table.read()
    table.replace(spark.range(5, 6))
    assert column(table.read(), "id") == [5]
    assert sorted(column(previous_df, "id")) == [0, 1]
    (superseded_folder,) = table.superseded_folders()
    assert spark.read.parquet(superseded_folder).count() == 2


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) as id"),
            loads=[LoadId("b")],
        )
    assert column(table.read(), "id") == [0]
    assert not table.holds(LoadId("b"))


def test_day_partitions_are_replaced_and_read_independently(spark, store):
    table = store.table("daily")
    day_col = col("on_day")
    schema = "on_day date, amount int"
    table.replace(make_df(spark, [(day, 1) for day in DAYS], schema), day_col)
    first_day_files = table.read(DAYS[:1]).inputFiles()
    table.replace_days(make_df(spark, [(DAYS[1], 2)], schema), day_col, DAYS[1:])
    table.append(make_df(spark, [(DAYS[1], 3)], schema), day_col)
    assert_same_rows(table.read(), [(DAYS[0], 1), (DAYS[1], 2), (DAYS[1], 3)])
    assert table.read(DAYS[:1]).inputFiles() == first_day_files
    assert table.read(DAYS[2:]).collect() == []


def test_writes_one_file_per_day_and_range_read_prunes_partitions(
    spark, store, either_size
):
    table = store.table("daily")
    df = spark.range(600, numPartitions=16).withColumn(
        "on_day", date_add(lit(DAYS[0]), expr("int(id % 3)"))
    )
    table.replace(df, col("on_day"))
    assert len(table.read().inputFiles()) == 3
    recent_df = table.read(DayRange(first=DAYS[1]))
    assert sorted(Path(file).parent.name for file in recent_df.inputFiles()) == [
        f"day={day}" for day in DAYS[1:]
    ]
    assert recent_df.count() == 400


def test_finds_latest_version_without_listing_manifests(store, monkeypatch):
    progress = store.progress("busy")
    manifest_dir = Path(progress.path, "manifests")
    manifest_dir.mkdir(parents=True)
    for version in range(1, 1_001):
        (manifest_dir / f"{version:08d}.json").write_text(f'{{"number": {version}}}')
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "names_in")
    assert progress.manifest() == {"number": 1_000} and exists_spy.call_count <= 22
    exists_spy.reset_mock()
    assert progress.commit({"number": 1_001}) == 1_001 and exists_spy.call_count == 2
    monkeypatch.setitem(store_module._seen_versions, progress.path, 5_000)
    assert progress.manifest() == {"number": 1_001}


@pytest.mark.parametrize("by_day", [True, False])
def test_compaction_preserves_rows_load_ids_and_owner(spark, store, by_day):
    table = store.table("streamed")
    day_col = col("on_day") if by_day else None
    rows = [(DAYS[0], 0), (DAYS[1], 1), (DAYS[1], 2), (DAYS[1], 3)]
    for batch_id, row in enumerate(rows):
        table.append(
            make_df(spark, [row], "on_day date, amount int"),
            day_col,
            [LoadId("stream:s", batch_id)],
        )
    assert (table.compact(), table.compact()) == (4 - by_day, 0)
    assert len(table.manifest()["folders"]) == 1 + by_day
    assert_same_rows(table.read(), rows)
    assert (
        table.holds(LoadId("stream:s", 3)) and table.manifest()["owner"] == "stream:s"
    )


def test_table_tracks_committed_load_ids(spark, store):
    table = store.table("numbers")
    table.append(spark.range(1), loads=[LoadId("stream", 4)])
    table.append(spark.range(1), loads=[LoadId("monday")])
    load_ids = [
        LoadId("stream", 3),
        LoadId("stream", 4),
        LoadId("monday"),
        LoadId("stream", 5),
        LoadId("tuesday"),
    ]
    assert [table.holds(load_id) for load_id in load_ids] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_csv_report_round_trip_preserves_values(spark, store):
    texts = [
        None,
        "",
        " padded ",
        'a, "b"',
        "two\nlines",
        "back\\slash",
        "null",
        "#note",
        "🧭",
    ]
    rows = [
        (text, None if text == "" else 0.1 + 0.2, START_TIME.replace(microsecond=7))
        for text in texts
    ]
    store.report("odd").replace(
        make_df(spark, rows, "text string, amount double, at timestamp_ntz")
    )
    assert sorted(
        map(repr, map(tuple, store.report("odd").read().collect()))
    ) == sorted(map(repr, rows))
    assert (
        next(Path(store.root).rglob("*.csv")).read_text().startswith("text,amount,at\n")
    )


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"größe": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"größe": 1}


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "one").write_text("1")
    initial_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "two").write_text("2")
    assert files.fingerprint(spark, str(tmp_path)) != initial_fingerprint
