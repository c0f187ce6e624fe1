"""Input table schemas and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME, DATE = TimestampNTZType(), DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AUCTION_LOG_SCHEMA = _build_schema(
    request_id=TEXT,
    timestamp=TIME,
    user_id=TEXT,
    ad_id=TEXT,
    campaign_id=TEXT,
    publisher_id=TEXT,
    exchange_id=TEXT,
    device_type=TEXT,
    os=TEXT,
    country=TEXT,
    hour_of_day=INT,
    day_of_week=INT,
    floor_price=DOUBLE,
    bid_price=DOUBLE,
    actual_click=INT,
    conversion=INT,
    cost=DOUBLE,
    revenue=DOUBLE,
    fraud_flag=INT,
)
AUCTION_COLUMNS = tuple(AUCTION_LOG_SCHEMA.names)

INPUT_SCHEMAS = {
    "auction_log": AUCTION_LOG_SCHEMA,
    "auction_csv_lines": _build_schema(
        line_id=BIGINT, file_name=TEXT, delivery_date=DATE, line_no=BIGINT, line=TEXT
    ),
    "bid_requests": _build_schema(message_id=BIGINT, received_at=TIME, payload=TEXT),
    "served_auctions": _build_schema(
        request_id=TEXT,
        timestamp=TIME,
        user_id=TEXT,
        campaign_id=TEXT,
        publisher_id=TEXT,
        model=TEXT,
        served_ctr=DOUBLE,
        floor_price=DOUBLE,
        bid_price=DOUBLE,
        actual_click=INT,
        conversion=INT,
        revenue=DOUBLE,
    ),
    "experiment_log": _build_schema(
        request_id=TEXT,
        experiment_id=BIGINT,
        timestamp=TIME,
        user_id=TEXT,
        variant=TEXT,
        won=INT,
        actual_click=INT,
        conversion=INT,
        cost=DOUBLE,
        revenue=DOUBLE,
    ),
    "experiments": _build_schema(
        experiment_id=BIGINT,
        experiment_name=TEXT,
        salt=TEXT,
        id_col=TEXT,
        split_ratio=DOUBLE,
        control_strategy_id=BIGINT,
        treatment_strategy_id=BIGINT,
    ),
    "bid_strategies": _build_schema(
        strategy_id=BIGINT,
        strategy=TEXT,
        default_bid=DOUBLE,
        base_bid=DOUBLE,
        target_ctr=DOUBLE,
        cpa_goal=DOUBLE,
        avg_cvr=DOUBLE,
    ),
}

# Strings that represent null in CSV exports.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def require_columns(df: DataFrame, required: Iterable[str], needed_by: str) -> None:
    """Fail fast with a ``ValueError`` listing any missing required columns."""
    available = set(df.columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"{needed_by} needs columns that the input lacks: {', '.join(missing)}"
        )
