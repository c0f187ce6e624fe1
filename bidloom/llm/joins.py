"""Join helpers for lookup tables that grow with the corpus and need a size check before being broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import StringType

from bidloom.distributed.lookup import Lookup, join_lookups, get_broadcast_limit
from bidloom.functions.numeric import total
from bidloom.session import materialize

# Estimated memory needed to collect, hash and serialise a row of a few numeric columns for a broadcast.
_ROW_BYTES = 256


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(df)
    string_columns = [
        field.name
        for field in materialized_df.schema
        if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (2 * coalesce(octet_length(name), lit(0)) for name in string_columns),
        lit(_ROW_BYTES),
    )
    return materialized_df, materialized_df.agg(total(row_bytes)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a table of numeric and string columns, and add a broadcast hint if it fits the session's limit."""
    materialized_df, size_bytes = _materialize_with_size(df)
    return (
        broadcast(materialized_df)
        if size_bytes <= get_broadcast_limit(df.sparkSession)
        else materialized_df
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table of numeric and string columns. Broadcast it if small; otherwise salt the hot keys."""
    materialized_df, size_bytes = _materialize_with_size(lookup_df)
    return join_lookups(df, Lookup(materialized_df, join_key, size_bytes))
