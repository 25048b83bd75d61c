"""Distributed connected components, computed with iterative aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from gaugeflow.llm.skew import salted_join
from gaugeflow.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's smallest id.

    Edges point from the larger id to the smaller. Each iteration links a node's other parents to
    its smallest parent, then redirects every edge to its parent's smallest parent (pointer
    jumping), which halves long paths. Iteration stops once the graph is a star forest. Each
    iteration is materialized in shared scratch storage.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("root").alias("smallest"))
        relinked_edges = salted_join(edges, min_parents, "node", "root").select(
            expr("if(root = smallest, node, root)").alias("node"),
            col("smallest").alias("root"),
        )
        grandparents = min_parents.select(col("node").alias("root"), "smallest")
        with_grandparents = salted_join(
            relinked_edges, grandparents, "root", "node", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "node", coalesce("smallest", "root").alias("root")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()
