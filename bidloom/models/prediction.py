"""Vectorised batch inference for saved boosted trees, which is much faster than row-by-row traversal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, get

from bidloom.models.histograms import (
    Tree,
    chunks,
    extract_feature_columns,
    tree_outputs,
)

# Each tree node costs a few NumPy calls, and Spark's Arrow batches are too small to amortise that overhead.
_CHUNK_ROWS = 50_000


def read_trees(
    spark: SparkSession, folder: str, weights: Sequence[float]
) -> list[Tree]:
    """Read the trees of the Spark model saved in ``folder``. Assumes continuous features with threshold splits."""
    nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    split_columns = (
        "leftChild",
        "rightChild",
        "split.featureIndex",
        get("split.leftCategoriesOrThreshold", 0),
    )
    nodes_by_tree = defaultdict(dict)
    for tree_id, node_id, prediction, *split_fields in nodes_df.select(
        "treeID", "id", "prediction", *split_columns
    ).collect():
        nodes_by_tree[tree_id][node_id] = (weights[tree_id] * prediction, *split_fields)
    return [
        [node for _, node in sorted(nodes_by_tree[tree_id].items())]
        for tree_id in range(len(weights))
    ]


def click_probability(trees: Sequence[Tree], features: str = "features") -> Column:
    """Return the click probability predicted by the tree ensemble for the ``features`` vector column."""

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"features": vectors}) for vectors in batches), _CHUNK_ROWS
        ):
            margins = np.zeros(len(chunk))
            for output in tree_outputs(trees, extract_feature_columns(chunk)):
                margins += output
            yield pa.array(1 - 1 / (1 + np.exp(2 * margins)))

    return arrow_udf(predict_batches, "double")(vector_to_array(features))
