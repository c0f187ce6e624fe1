"""Read input tables by name from a directory and validate them against their schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import StructField

from bidloom.sources import files
from bidloom.sources.deliveries import read_delivery_files
from bidloom.sources.schemas import (
    BIGINT,
    INPUT_SCHEMAS,
    INT,
    NULL_MARKERS,
    require_columns,
)

# Subdirectory of raw CSV deliveries, which may be provided instead of the auction_csv_lines table.
DELIVERIES_DIR = "deliveries"


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return a table's path in ``input_dir``: ``<name>.parquet`` or ``<name>.csv``, as a file or a directory."""
    csv_name = DELIVERIES_DIR if name == "auction_csv_lines" else f"{name}.csv"
    candidates = [f"{input_dir}/{name}.parquet", f"{input_dir}/{csv_name}"]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"Input table {name} is missing: found neither {' nor '.join(candidates)}"
    )


def get_tables_version(spark: SparkSession, input_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever the files of the named tables change."""
    return files.fingerprint(
        spark, *(resolve_table_path(spark, input_dir, name) for name in names)
    )


def read_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table, selecting the columns in its schema and casting them to their declared types.

    Raises ``ValueError`` if any of the ``required`` columns (default: all schema columns) is missing.
    """
    path = resolve_table_path(spark, input_dir, name)
    schema = INPUT_SCHEMAS[name]
    if path.endswith(DELIVERIES_DIR):
        return read_delivery_files(spark, path)
    is_csv = path.endswith(".csv")
    df = (
        spark.read.csv(path, header=True, escape='"', enforceSchema=False)
        if is_csv
        else spark.read.parquet(path)
    )
    if df.schema == schema:
        return df
    require_columns(df, schema.names if required is None else required, f"Table {name}")

    def cast_field(field: StructField) -> Column:
        return (
            (_normalize_csv_value(field) if is_csv else col(field.name))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(
        [cast_field(field) for field in schema if field.name in df.columns]
    )


def _normalize_csv_value(field: StructField) -> Column:
    text = when(~col(field.name).isin(*NULL_MARKERS), col(field.name))
    # Exports write integers as floats (e.g. 1.0) when the column contains nulls.
    return (
        regexp_replace(text, r"\.0$", "") if field.dataType in (INT, BIGINT) else text
    )
