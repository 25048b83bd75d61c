"""Hotspot detection: spatial clustering of stations with high readings on the same day.

Stations are converted to 3D Cartesian points, where Euclidean distance orders pairs just as
great-circle distance does and neither the poles nor the date line need special handling. The points
are bucketed into cubic grid cells small enough that all points in a cell are linked. Hotspots are
the connected components of the graph of linked cells, in which even a dense cell is a single node.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    rint,
    sin,
    struct,
)

from gaugeflow.functions.times import date_from_key
from gaugeflow.operators.components import CELL, label_connected_components
from gaugeflow.operators.joins import lookup_join
from gaugeflow.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Two boxes are compared point by point once each holds at most this many positions.
MAX_POINTS_PER_BOX = 32

# A box over that limit is subdivided into this many parts along each axis.
SPLIT_FACTOR = 4


def find_hotspots(
    levels: DataFrame, stations: DataFrame, link_km: float = 5.0
) -> DataFrame:
    """Return the hotspot id and size for each day and station with a high reading.

    Stations at most `link_km` apart are linked. The id is the hotspot's smallest station key.
    """
    if link_km <= 0:
        raise ValueError("link_km must be positive")
    max_chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(link_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    # Just under max_chord_km / sqrt(3), the size at which a cell's diagonal equals max_chord_km.
    cell_size = max_chord_km * 0.577

    high_days = (
        levels.filter("is_high_risk = 1").select("time_key", "station_key").distinct()
    )
    points = materialize(
        high_days.join(_compute_grid_positions(stations, cell_size), "station_key")
    )
    cell_key = ["time_key", *CELL]
    nodes = points.groupBy(*cell_key).agg(F.min("station_key").alias("node"))
    members = lookup_join(points, nodes, cell_key, ["station_key"], how="inner")
    members = materialize(members.withColumnRenamed("time_key", "graph"))

    labels = label_connected_components(
        _find_linked_cells(members, cell_size, max_chord_km)
    )
    labelled = lookup_join(
        members, labels, ["graph", "node"], ["station_key"], "left"
    ).select("graph", "station_key", coalesce("label", "node").alias("hotspot_id"))
    sizes = labelled.groupBy("graph", "hotspot_id").agg(
        count("*").alias("hotspot_size")
    )
    return lookup_join(
        labelled, sizes, ["graph", "hotspot_id"], ["station_key"], "inner"
    ).select(
        date_from_key(col("graph")).alias("full_date"),
        "station_key",
        "hotspot_id",
        "hotspot_size",
    )


def _compute_grid_positions(stations: DataFrame, cell_size: float) -> DataFrame:
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    coords = {axis: EARTH_RADIUS_KM * value for axis, value in zip(AXES, unit_vector)}
    cell = {name: floor(col(axis) / cell_size) for name, axis in zip(CELL, AXES)}
    return (
        stations.withColumns(coords)
        .withColumns(cell)
        .select("station_key", *AXES, *CELL)
    )


def _find_linked_cells(
    members: DataFrame, cell_size: float, max_chord_km: float
) -> DataFrame:
    """Find the pairs of cells that have two points within `max_chord_km` of each other.

    A pair of boxes is pruned if their bounds are out of range, and linked if any of their sampled
    points are in range. A dense box samples only one point. If the result is inconclusive, both
    boxes are subdivided and the check is repeated on their child boxes.
    """
    positions = members.drop("station_key").distinct()
    pairs = _find_nearby_cell_pairs(
        _build_bounding_boxes(positions, cell_size, depth=0)
    )
    edge_key = ["graph", "node", "other"]
    edges_by_depth, depth = [], 0
    while True:
        candidates = materialize(_prune_box_pairs(pairs, max_chord_km))
        edges_by_depth.append(
            candidates.filter("is_linked").select(*edge_key, *CELL).distinct()
        )
        unresolved = candidates.filter("NOT is_linked")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges_by_depth)
        depth += 1
        child_boxes = _build_bounding_boxes(positions, cell_size, depth)
        pairs = unresolved.join(edges_by_depth[-1], edge_key, "left_anti").select(
            "graph", "a_id", "b_id"
        )
        for side in ("a", "b"):
            pairs = pairs.join(
                child_boxes.toDF("graph", f"{side}_id", side), ["graph", f"{side}_id"]
            )


def _build_bounding_boxes(
    positions: DataFrame, cell_size: float, depth: int
) -> DataFrame:
    """Subdivide each cell `depth` times and return the non-empty boxes with bounds and points."""

    def compute_box_id(num_splits: int) -> Column:
        # Store the integer indices as doubles to avoid overflow at any depth.
        scaled = [
            col(axis) / cell_size * float(SPLIT_FACTOR**num_splits) for axis in AXES
        ]
        return array(*(rint(value - pmod(value, lit(1))) for value in scaled))

    key = ["graph", "node", *CELL, "parent", "id"]
    bucketed = positions.withColumns(
        {"parent": compute_box_id(depth - 1), "id": compute_box_id(depth)}
    )
    bounds = bucketed.groupBy(*key).agg(
        (count("*") <= MAX_POINTS_PER_BOX).alias("is_small"),
        F.min(struct(*AXES)).alias("first"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    is_sampled = col("is_small") | (struct(*AXES) == col("first"))
    sampled = lookup_join(bucketed, bounds, key, spread_by=AXES, how="inner").filter(
        is_sampled
    )
    boxes = sampled.groupBy(*key, "is_small", "low", "high").agg(
        collect_list(struct(*AXES)).alias("points")
    )
    box = struct("id", "node", *CELL, "is_small", "low", "high", "points")
    return boxes.select("graph", "parent", box.alias("box"))


def _find_nearby_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each pair of cells at most two apart on every axis once, as boxes `a` and `b`.

    Cells are joined on 4x4x4 blocks, and each cell's neighbourhood overlaps eight blocks.
    """
    left = cells.select("graph", col("box").alias("a"))
    right = cells.select("graph", col("box").alias("b"))
    for axis in CELL:
        left = left.withColumn(axis, floor(col("a")[axis] / 4))
        lower_block = floor((col("b")[axis] - 2) / 4)
        right = right.withColumn(axis, explode(array(lower_block, lower_block + 1)))
    return left.join(right, ["graph", *CELL]).filter("a.node < b.node")


def _prune_box_pairs(pairs: DataFrame, max_chord_km: float) -> DataFrame:
    """Keep the box pairs that are linked, or that could be linked through unsampled points."""
    a, b = col("a"), col("b")

    def is_in_range(deltas: list[Column]) -> Column:
        return sum(delta * delta for delta in deltas) <= max_chord_km * max_chord_km

    def is_linked_to_b(point: Column) -> Column:
        return exists(
            b["points"], lambda other: is_in_range([point[i] - other[i] for i in AXES])
        )

    bound_gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    ]
    return (
        pairs.filter(is_in_range(bound_gaps))
        .withColumn("is_linked", exists(a["points"], is_linked_to_b))
        .filter("is_linked OR NOT (a.is_small AND b.is_small)")
        .select(
            "graph",
            a["node"].alias("node"),
            b["node"].alias("other"),
            *(a[axis].alias(axis) for axis in CELL),
            a["id"].alias("a_id"),
            b["id"].alias("b_id"),
            "is_linked",
        )
    )
