"""Connected components for graphs whose edges link spatially nearby nodes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor

from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize

CELL = ("cell_x", "cell_y", "cell_z")

# Initial tile side length in cells, and the factor it grows by on each pass.
INITIAL_TILE_SIZE = 32
TILE_GROWTH_FACTOR = 8


def label_connected_components(
    edges: DataFrame, tile: int = INITIAL_TILE_SIZE
) -> DataFrame:
    """For each `graph` and `node` with an edge, return its component's smallest node as `label`.

    Each edge has `graph`, `node`, `other` and the integer `CELL` coordinates of a location near
    both endpoints. Cells have few edges, so the edge count per tile is bounded and one task can
    compute a tile's components. Each component is then contracted to a single node, leaving only
    cross-tile edges, and the algorithm recurses with larger tiles. The number of passes is
    logarithmic in the spatial extent, regardless of graph diameter.
    """
    register_pickle_by_value(__name__)
    tile_keys = [floor(col(axis) / tile + 0.5).alias(f"tile_{axis}") for axis in CELL]
    edges = edges.select("graph", "node", "other", *CELL)
    star_edges = materialize(
        edges.groupBy("graph", *tile_keys).applyInPandas(_to_star_edges, edges.schema)
    )

    # A boundary node appears in several tiles, so it connects their component roots.
    parents = star_edges.groupBy("graph", "node").agg(F.min("other").alias("label"))
    cross_tile_edges = (
        star_edges.join(parents, ["graph", "node"])
        .where("other != label")
        .select("graph", col("label").alias("node"), "other", *CELL)
    )
    if cross_tile_edges.isEmpty():
        return parents
    merged_labels = label_connected_components(
        cross_tile_edges, tile * TILE_GROWTH_FACTOR
    ).toDF("graph", "label", "merged_label")
    return lookup_join(
        parents, merged_labels, ["graph", "label"], ["node"], how="left"
    ).select("graph", "node", coalesce("merged_label", "label").alias("label"))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Replace a tile's edges with one edge from each node to the smallest node in its component."""
    endpoints = pd.concat([edges, edges.assign(node=edges["other"])], ignore_index=True)
    codes, nodes = pd.factorize(endpoints["node"], sort=True)
    src, dst = np.split(codes, 2)

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        min_root = np.minimum(root[src], root[dst])
        max_root = np.maximum(root[src], root[dst])
        np.minimum.at(root, max_root, min_root)
        while (root != root[root]).any():
            root = root[root]
    return endpoints.assign(other=nodes[root[codes]]).drop_duplicates("node")
