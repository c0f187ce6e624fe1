"""Preprocessing job that transforms the raw log into the processed log used by most downstream jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from bidloom.functions.calendar import event_date
from bidloom.operators.cleaning import preprocess
from bidloom.session import run_concurrently
from bidloom.sources.store import DayRange, Store

logger = logging.getLogger(__name__)

PROCESSED_TABLE = "auction_processed"


def preprocess_log(raw_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite the date-partitioned processed log, log the number of dropped rows, and return the stored rows."""
    processed_df = preprocess(raw_df)
    table = store.table(PROCESSED_TABLE)
    fraud_flag = col("fraud_flag")
    counts_df = raw_df.agg(
        count_if(fraud_flag == 0),
        count_if(fraud_flag != 0),
        count_if(fraud_flag.isNull()),
    )
    flag_counts, _ = run_concurrently(
        store.spark, counts_df.first, lambda: table.replace(processed_df, event_date())
    )
    logger.info(
        "Kept %d rows; removed %d fraud rows and %d rows without a fraud flag",
        *flag_counts,
    )
    return table.read()


def read_processed_log(store: Store, days: DayRange = DayRange()) -> DataFrame:
    """Read the processed log, optionally for a date range. Raises ``FileNotFoundError`` if preprocessing hasn't run."""
    return store.table(PROCESSED_TABLE).read(days)
