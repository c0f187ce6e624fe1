"""Incrementally update stored aggregates with each load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.splits import collect_distinct_dates
from bidloom.session import materialize
from bidloom.sources.store import LoadId, Table


def upsert_totals(
    table: Table,
    increments_df: DataFrame,
    keys: Sequence[str],
    load_id: LoadId,
    partition_date: Column | None = None,
    merges: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Upsert ``increments_df`` into a table of totals grouped by ``keys``, skipping loads already applied.

    The totals and the load ID are committed atomically, so retrying an interrupted run is idempotent.
    If ``partition_date`` is given, the table is partitioned by day and only affected partitions are read and written.
    ``merges`` maps column names to aggregate functions to use instead of the default sum.
    """
    if table.holds(load_id):
        return
    if not table.exists():
        table.replace(increments_df, partition_date, [load_id])
        return

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        agg_exprs = (
            (merges or {}).get(name, F.sum)(name).alias(name)
            for name in new_df.columns
            if name not in keys
        )
        return existing_df.unionByName(new_df).groupBy(*keys).agg(*agg_exprs)

    if partition_date is None:
        table.replace(merge_totals(table.read(), increments_df), loads=[load_id])
    else:
        increments_df = materialize(increments_df)
        days = collect_distinct_dates(increments_df, partition_date)
        table.replace_days(
            merge_totals(table.read(days), increments_df),
            partition_date,
            days,
            [load_id],
        )
