"""Connected components at scale, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from bidloom.llm.joins import join_lookup
from bidloom.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected (``node``, ``root``) edges and return them as a star forest.

    Returns one row for every node except the smallest in each component, which becomes the ``root``. Only minima are
    aggregated and joined, so there is no limit on node degree.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = materialize(input_edges.select(*endpoints).where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    node_roles = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    violates_star = (F.sum("roots") > 1) | (F.min("roots") < F.max("roots"))
    return (
        node_roles.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return edges_with_min.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, _get_min_neighbours(edges), "node")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
