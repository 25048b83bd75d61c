"""Tests comparing polygons, hotspots and connected components with brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugeflow.operators import components, hotspots, polygons
from tests.build import make_df, collect_tuples

STATIONS_DDL = (
    "station_id string, longitude double, latitude double, station_name string"
)
AREAS_DDL = (
    "area_id string, boundary array<struct<lon double, lat double>>, county string"
)


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def distance_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def is_point_in_polygon(lon, lat, ring):
    """Check containment by casting a ray north and applying the even-odd rule."""
    edges = [
        (a, b) for a, b in pairwise([*ring, ring[0]]) if (a[0] > lon) != (b[0] > lon)
    ]
    return (
        sum(lat < a[1] + (lon - a[0]) / (b[0] - a[0]) * (b[1] - a[1]) for a, b in edges)
        % 2
    )


def random_points(rng, count, centre, max_offset):
    return [
        tuple(value + rng.uniform(-max_offset, max_offset) for value in centre)
        for _ in range(count)
    ]


def assert_hotspots_are_exact(spark, positions):
    station_positions = {f"S{i:04d}": position for i, position in enumerate(positions)}
    high_risk_by_day = {
        20250101: list(station_positions),
        20250102: list(station_positions)[::2],
    }
    expected = []
    for keys in high_risk_by_day.values():
        edges = [
            pair
            for pair in combinations(keys, 2)
            if distance_km(*map(station_positions.get, pair)) <= 5
        ]
        labels = connected_components(keys, edges)
        sizes = Counter(labels.values())
        expected += [(key, labels[key], sizes[labels[key]]) for key in keys]

    risk_rows = [
        (day, key, int(key in keys))
        for day, keys in high_risk_by_day.items()
        for key in station_positions
    ]
    result_df = hotspots.find_hotspots(
        make_df(
            spark, "time_key int, station_key string, is_high_risk int", risk_rows * 2
        ),
        make_df(
            spark,
            "station_key string, latitude double, longitude double",
            [(key, *position) for key, position in station_positions.items()],
        ),
    )
    assert [row[1:] for row in collect_tuples(result_df)] == expected


@pytest.mark.usefixtures("either_join")
def test_spatial_join_handles_polygons_of_any_size_and_shape(spark):
    rng = random.Random(1)
    extents = (0.0005, 0.01, 0.3, 5, 80)
    rings = {
        f"{extent}/{n}": random_points(rng, n, (0, 0), extent)
        for extent in extents
        for n in (3, 9)
    }
    rings["closed"] = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
    invalid_rings = {
        "none": None,
        "empty": [],
        "line": [(-9, -9), (9, 9)],
        "null corner": [(-9, -9), (9, -9), None, (0, 9)],
        "off the earth": [(-9, -9), (9, -9), (0, 91)],
        "not a number": [(-9, -9), (9, -9), (0, 9), (math.nan, 0)],
    }
    points = [
        point for extent in extents for point in random_points(rng, 30, (0, 0), extent)
    ] * 2
    stations = [(f"S{i}", *point) for i, point in enumerate(points)]

    result_df = polygons.stations_in_areas(
        make_df(spark, STATIONS_DDL, stations),
        make_df(spark, AREAS_DDL, (rings | invalid_rings).items()),
    )
    assert collect_tuples(result_df, "area_id", "station_id") == sorted(
        (area, station)
        for area, ring in rings.items()
        for station, lon, lat in stations
        if is_point_in_polygon(lon, lat, ring)
    )


def test_hotspots_are_correct_at_antimeridian_and_pole(spark):
    rng = random.Random(2)
    antimeridian_points = [
        (lat, lon % 360 - 180) for lat, lon in random_points(rng, 60, (0, 0), 0.2)
    ]
    polar_points = [
        (90 - rng.uniform(0, 0.2), rng.uniform(-180, 180)) for _ in range(40)
    ]
    assert_hotspots_are_exact(
        spark,
        random_points(rng, 150, (52, 0), 0.4) + antimeridian_points + polar_points,
    )


def test_dense_clusters_merge_only_if_a_station_pair_is_within_radius(spark):
    rng, positions = random.Random(3), []
    for i, degrees_apart in enumerate((0.047, 0.0505, 0.0515, 0.054)):
        for offset in (0, degrees_apart):
            positions += random_points(rng, 90, (30 + i + offset, 40), 0.0033)
    assert_hotspots_are_exact(spark, positions + positions[:1] * 50)


def test_long_chain_forms_single_hotspot(spark):
    chain = [(10.0, step * 0.04) for step in range(700)]
    random.Random(4).shuffle(chain)
    assert_hotspots_are_exact(spark, chain)


def test_large_hotspot_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    stations_df = spark.range(4000).selectExpr(
        "string(id) AS station_key", "50 + id / 1e7 AS latitude", "1D AS longitude"
    )
    high_risk_df = stations_df.selectExpr(
        "20250101 AS time_key", "station_key", "1 AS is_high_risk"
    )
    result_df = hotspots.find_hotspots(high_risk_df, stations_df)
    partition_counts = collect_tuples(
        result_df.groupBy("hotspot_size", spark_partition_id()).count()
    )
    assert {size for size, _, _ in partition_counts} == {4000}
    assert max(row_count for _, _, row_count in partition_counts) < 4000 / 2


def test_components_merge_across_tiles(spark):
    rng = random.Random(5)
    cells = [(x, y) for x in range(-12, 12) for y in range(-12, 12)]
    node_ids = dict(zip(cells, map(str, rng.sample(range(1000, 9999), len(cells)))))
    edge_rows = [
        (1, node_ids[x, y], node_ids[neighbour], x, y, 0)
        for x, y in cells
        for neighbour in ((x + 1, y), (x, y + 1))
        if neighbour in node_ids and rng.random() < 0.5
    ]
    edges = [row[1:3] for row in edge_rows]
    ddl = "graph int, node string, other string, cell_x long, cell_y long, cell_z long"
    result_df = components.label_connected_components(
        make_df(spark, ddl, edge_rows), tile=2
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert collect_tuples(result_df, "node", "label") == sorted(expected.items())
