"""Frequency encoding for arbitrary columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays

from bidloom.distributed.lookup import Lookup, join_lookups, row_bytes
from bidloom.operators.features import FREQUENCY_ENCODED_COLUMNS, UNSEEN_FREQUENCY
from bidloom.session import materialize
from bidloom.sources import files

_SCHEMA = "column_name string, category string, freq double"


@dataclass(frozen=True)
class FrequencyEncoder:
    """Fitted value counts for a set of columns, with the measured size of each column's lookup."""

    counts: DataFrame
    column_bytes: Mapping[str, int]

    @classmethod
    def fit(
        cls, history_df: DataFrame, columns: Sequence[str] = FREQUENCY_ENCODED_COLUMNS
    ) -> FrequencyEncoder:
        """Compute value counts for all ``columns`` in one scan, skipping nulls and columns missing from the input."""
        available_columns = [
            name for name in dict.fromkeys(columns) if name in history_df.columns
        ]
        value_map = map_from_arrays(
            lit(available_columns),
            array(*(col(name).cast("string") for name in available_columns)),
        )
        counts_df = materialize(
            history_df.select(
                explode(value_map.cast("map<string, string>")).alias(
                    "column_name", "category"
                )
            )
            .dropna()
            .groupBy("column_name", "category")
            .agg(count("*").cast("double").alias("freq"))
        )
        sizes = (
            counts_df.groupBy("column_name").agg(F.sum(row_bytes("category"))).collect()
        )
        return cls(counts_df, dict.fromkeys(available_columns, 0) | dict(sizes))

    def save(self, path: str) -> None:
        """Write the counts to a new directory. The sizes file is written last and acts as the completion marker."""
        self.counts.write.parquet(f"{path}/counts")
        files.write_json(
            self.counts.sparkSession, f"{path}/sizes.json", self.column_bytes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FrequencyEncoder:
        """Load saved counts. Raises ``FileNotFoundError`` if they are missing or incomplete."""
        if not files.exists(spark, f"{path}/sizes.json"):
            raise FileNotFoundError(f"There are no complete frequencies at {path}")
        counts_df = spark.read.schema(_SCHEMA).parquet(f"{path}/counts")
        return cls(counts_df, files.read_json(spark, f"{path}/sizes.json"))

    def apply(self, batch_df: DataFrame) -> DataFrame:
        """Add ``<column>_freq`` for each fitted column in the batch. Null and unseen values default to 1."""
        output_columns = {
            name: f"{name}_freq"
            for name in self.column_bytes
            if name in batch_df.columns
        }

        def build_lookup(name: str) -> Lookup:
            counts_df = self.counts.where(col("column_name") == name).select(
                "category", "freq"
            )
            return Lookup(
                counts_df.toDF(f"_{name}_text", output_columns[name]),
                f"_{name}_text",
                self.column_bytes[name],
            )

        lookups = {name: build_lookup(name) for name in output_columns}
        join_keys = {
            lookup.key: col(name).cast("string") for name, lookup in lookups.items()
        }
        joined_df = join_lookups(
            batch_df.drop(*output_columns.values()).withColumns(join_keys),
            *lookups.values(),
        )
        return joined_df.drop(*join_keys).fillna(
            UNSEEN_FREQUENCY, list(output_columns.values())
        )
