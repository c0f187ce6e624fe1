"""Date and time expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

# Weekdays are numbered from Monday = 0.
SATURDAY, SUNDAY = 5, 6


def event_date(timestamp_col: str = "timestamp") -> Column:
    """Return the date of a timestamp column."""
    return col(timestamp_col).cast("date")


def epoch_hour(timestamp_col: str = "timestamp") -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(event_date(timestamp_col)) * 24 + F.hour(timestamp_col)


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for any other value, including null."""
    return when(day_of_week.isin(SATURDAY, SUNDAY), 1).otherwise(0)


def time_bucket(hour: Column) -> Column:
    """Bucket an hour into night (0), morning (1), afternoon (2) or evening (3). Null or invalid hours map to 0."""
    return when(hour.between(0, 23), (hour / 6).cast("int")).otherwise(0)
