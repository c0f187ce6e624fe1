"""Test helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.distributed import fanout, ordering
from bidloom.distributed.lookup import BROADCAST_BYTES_KEY
from bidloom.sources.schemas import INPUT_SCHEMAS

START_TIME = datetime(2025, 5, 26)

DEFAULT_AUCTION = {
    "request_id": "r",
    "timestamp": START_TIME,
    "user_id": "u",
    "ad_id": "ad",
    "campaign_id": "campaign",
    "publisher_id": "pub",
    "exchange_id": "ex",
    "device_type": "mobile",
    "os": "ios",
    "country": "US",
    "hour_of_day": 0,
    "day_of_week": 0,
    "floor_price": 0.5,
    "bid_price": 1.0,
    "actual_click": 0,
    "conversion": 0,
    "cost": 0.1,
    "revenue": 0.0,
    "fraud_flag": 0,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_df(spark, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts, preserving NaN values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_make_arrow_table(rows, schema), schema)


def _make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_auction_rows(*overrides: dict) -> list[dict]:
    """Build one auction row per override dict, starting from the default values and a unique request ID."""
    return [
        {**DEFAULT_AUCTION, "request_id": f"r{i:04d}", **override}
        for i, override in enumerate(overrides)
    ]


def auctions(spark, *overrides: dict) -> DataFrame:
    return make_df(spark, make_auction_rows(*overrides), INPUT_SCHEMAS["auction_log"])


def write_table(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(rows, INPUT_SCHEMAS[table]), path)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by ``keys``, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, input_dir: Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = input_dir / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a floating-point tolerance for summation order."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    left_rows, right_rows = (
        sorted(map(tuple, rows), key=sort_key) for rows in collected
    )
    assert len(left_rows) == len(
        right_rows
    ), f"{len(left_rows)} rows instead of {len(right_rows)}"
    for left, right in zip(left_rows, right_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(result: DataFrame, sql: str, input_dir: Path) -> None:
    expected = run_sql(sql, input_dir)
    types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} instead of {expected.columns} {types}"
    assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark):
    """Force the large-table code paths on small inputs: multi-partition sorts, salted joins and multiple passes."""
    settings = {
        BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, settings),
        patch.object(ordering, "TASK_SORT_ROWS", 0),
        patch.object(fanout, "SETTINGS_PER_PASS", 6),
    ):
        yield
