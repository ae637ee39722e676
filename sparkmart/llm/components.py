"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al.)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.joins import skew_join_aggregate
from sparkmart.llm.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum node.

    ``input_edges`` must have two non-null node columns. Each step aggregates and joins, so no
    adjacency list is ever materialized. The number of steps is logarithmic in the component size.
    """
    endpoints = [
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    ]
    edges = scratch.store(
        input_edges.select(*endpoints).where("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges, prev_edges = scratch.store(_small_star(_large_star(edges))), edges
        scratch.drop(prev_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    min_neighbor_df = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges.root).alias("least")
    )
    joined_df = skew_join_aggregate(edges, min_neighbor_df, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined_df = skew_join_aggregate(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.where("points = 1 AND edges > 1").count() == 0
