"""Read and write CSV at fixed paths for downstream consumers that do not use the store.

Files are UTF-8 with a header row. Strings are quoted if they are empty or contain a comma, quote or line break, nulls
are written as empty fields, and doubles and timestamps keep full precision, so all values round-trip.

Spark's overwrite mode would delete the caller's entire directory. Instead, files are staged next to their destination
and committed individually to file names reserved for this module.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidloom.sources import files

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Set nullValue to an unused sentinel so an empty field is read as null while a quoted "" stays an empty string.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": True, "nullValue": "\0"}


def write_file(rows: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write a single CSV file to ``path``, sorted by ``order``. Runs in one task, so use it only for small reports."""
    spark = rows.sparkSession
    with files.draft_folder(spark, path.rpartition("/")[0] or ".") as staging_dir:
        (staged_path,) = _write_staging_files(
            rows.repartition(1).sortWithinPartitions(*order), f"{staging_dir}/rows"
        )
        files.commit_file(spark, staged_path, path)


def write_part_files(rows: DataFrame, folder: str, name: str) -> None:
    """Write a DataFrame of any size as numbered part files (``<name>-00000.csv``, ...) directly in ``folder``.

    Stale parts from a previous, larger export are replaced with header-only files. Other files are left untouched.
    Parts are committed sequentially, so the export is not atomic and readers should wait until the call returns.
    """
    spark = rows.sparkSession
    is_part_file = re.compile(rf"{re.escape(name)}-\d{{5,}}\.csv").fullmatch
    existing_parts = set(filter(is_part_file, files.names_in(spark, folder)))
    with files.draft_folder(spark, folder) as staging_dir:
        staged_parts = {
            f"{name}-{i:05d}.csv": path
            for i, path in enumerate(_write_staging_files(rows, f"{staging_dir}/rows"))
        }
        for stale_part in existing_parts - staged_parts.keys():
            (staged_parts[stale_part],) = _write_staging_files(
                rows.limit(0), f"{staging_dir}/{stale_part}"
            )
        for part_name, staged_path in staged_parts.items():
            files.commit_file(spark, staged_path, f"{folder}/{part_name}")


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files matching a path or glob. Without ``schema``, columns are strings named from the header."""
    return spark.read.options(**READ_OPTIONS).csv(path, schema)


def _write_staging_files(rows: DataFrame, staging_dir: str) -> list[str]:
    rows.write.options(**WRITE_OPTIONS).csv(staging_dir)
    return [
        f"{staging_dir}/{name}"
        for name in files.names_in(rows.sparkSession, staging_dir)
        if name.endswith(".csv")
    ]
