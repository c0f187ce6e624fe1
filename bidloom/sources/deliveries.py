"""Read auction CSV deliveries into a table of raw lines and validate each line.

Spark's CSV reader is permissive: it repairs unclosed quotes, pads short records and accepts ``1d`` as a number.
The loader must reject those, so each line's structure and each typed field's format are validated as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    split,
    struct,
    substring_index,
    unix_date,
    when,
)

from bidloom.distributed.lookup import Lookup, join_lookups
from bidloom.distributed.ordering import with_row_numbers
from bidloom.functions.barrier import computed_once
from bidloom.session import materialize
from bidloom.sources.schemas import (
    AUCTION_COLUMNS,
    AUCTION_LOG_SCHEMA,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    NULL_MARKERS,
    TIME,
    require_columns,
)

HEADER = ",".join(AUCTION_COLUMNS)
LINE_COLUMNS = tuple(INPUT_SCHEMAS["auction_csv_lines"].names)
REJECT_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(AUCTION_COLUMNS) - 1}}}\z"
)
_TYPE_PATTERNS = {
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
    INT: r"\A-?\d++(?:\.0)?\z",
    DOUBLE: r"\A[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z",
}
_TYPED_FIELDS = [
    field for field in AUCTION_LOG_SCHEMA if field.dataType in _TYPE_PATTERNS
]
_TEXT_SCHEMA = ", ".join(f"`{name}` string" for name in AUCTION_COLUMNS)


def read_delivery_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the CSV files under ``input_dir/delivery_date=YYYY-MM-DD/`` as one row per line.

    ``line_id`` increases by date, then file name, then line number. It does not depend on other dates,
    so partitions that are already merged can be archived to avoid scanning them in later runs.
    """
    lines_df = spark.read.text(input_dir).select(
        col("delivery_date").cast("date").alias("delivery_date"),
        concat_ws("/", "delivery_date", "_metadata.file_name").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("line"),
    )
    numbered_df = with_row_numbers(
        lines_df, by=["delivery_date"], order=["file_name", "place"], name="position"
    )
    file_starts_df = numbered_df.groupBy("file_name").agg(
        F.min("position").alias("file_start")
    )
    return join_lookups(numbered_df, Lookup.of(file_starts_df, "file_name")).select(
        (
            shiftleft(unix_date("delivery_date").cast("long"), 40) + col("position")
        ).alias("line_id"),
        "file_name",
        "delivery_date",
        (col("position") - col("file_start") + 1).alias("line_no"),
        "line",
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its header validity, missing and extra columns, and body line count."""
    is_header = col("line_no") == 1
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_if(~is_header).alias("body_lines")
    )
    headers_df = (
        lines_df.where(is_header)
        .groupBy("file_name")
        .agg(min_by("line", "line_id").alias("header"))
    )
    actual_columns = coalesce(split("header", ","), array())
    expected_columns = split(lit(HEADER), ",")

    def format_missing_names(available: Column, candidates: Column) -> Column:
        return array_join(
            F.filter(candidates, lambda name: ~array_contains(available, name)), ","
        )

    return line_counts_df.join(headers_df, "file_name", "left").select(
        "file_name",
        col("header").eqNullSafe(HEADER).alias("header_ok"),
        format_missing_names(actual_columns, expected_columns).alias("missing_columns"),
        format_missing_names(expected_columns, actual_columns).alias("extra_columns"),
        "body_lines",
    )


def validate_lines(lines_df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Parse valid lines into typed fields and tag invalid lines with a ``reason``, preserving their raw text.

    The reason is the first match among ``bad_header`` (rejects the whole file), ``malformed`` (quoting or field
    count), ``missing_key`` and ``bad_value``. Empty lines and header lines are dropped from files with a valid
    header. Lines that do not satisfy ``predicate`` are also dropped.
    """
    require_columns(lines_df, LINE_COLUMNS, "Loading deliveries")
    line = col("line")
    headers_by_file = lines_df.where(col("line_no") == 1).groupBy("file_name")
    header_ok_df = materialize(
        headers_by_file.agg(min_by(line == HEADER, "line_id").alias("header_ok"))
    )
    header_ok = col("header_ok").eqNullSafe(True)

    record = when(
        header_ok & line.rlike(_RECORD_PATTERN),
        from_csv(line, _TEXT_SCHEMA, {"escape": '"'}),
    )
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    parsed_df = (
        join_lookups(
            lines_df if predicate is None else lines_df.where(predicate),
            Lookup.of(header_ok_df, "file_name"),
        )
        .where(~(header_ok & line.isin("", HEADER)))
        .withColumn("record", record)
        .selectExpr(
            "*",
            *(
                f"if(record.{c} in ({null_literals}), null, record.{c}) as {c}"
                for c in AUCTION_COLUMNS
            ),
        )
    )
    typed = struct(
        *(
            _try_cast_column(field.name, field.dataType).alias(field.name)
            for field in _TYPED_FIELDS
        )
    )
    cast_failed = " or ".join(
        f"({field.name} is not null and typed.{field.name} is null)"
        for field in _TYPED_FIELDS
    )
    reason = (
        when(~header_ok, "bad_header")
        .when(col("record").isNull(), "malformed")
        .when(col("request_id").isNull() | col("timestamp").isNull(), "missing_key")
        .when(expr(cast_failed), "bad_value")
    )
    values = [
        f"typed.{field.name}" if field in _TYPED_FIELDS else field.name
        for field in AUCTION_LOG_SCHEMA
    ]
    validated_df = parsed_df.withColumn("typed", typed).select(
        *LINE_COLUMNS, computed_once(reason.alias("reason"), *values)
    )
    return validated_df.withColumn("line", when(col("reason").isNotNull(), line))


def _try_cast_column(name: str, data_type) -> Column:
    """Cast a string column to ``data_type``, returning null for malformed, out-of-range or non-finite values."""
    text = substring_index(name, ".", 1) if data_type == INT else col(name)
    value = text.try_cast(data_type)
    matches_format = col(name).rlike(_TYPE_PATTERNS[data_type])
    return when(
        (
            matches_format & (F.abs(value) < float("inf"))
            if data_type == DOUBLE
            else matches_format
        ),
        value,
    )


def get_accepted_rows(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed rows that passed validation, including any ``extra_columns``."""
    return validated_df.where(col("reason").isNull()).select(
        "line_id", *AUCTION_COLUMNS, "delivery_date", *extra_columns
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return validated_df.where(col("reason").isNotNull()).select(
        *REJECT_COLUMNS, "delivery_date"
    )
