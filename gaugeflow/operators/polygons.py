"""Point-in-polygon spatial join between stations and flood areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    forall,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    try_divide,
)

from gaugeflow.operators.joins import lookup_join
from gaugeflow.sources.scratch import materialize

# Grid cells are 2 ** level degrees wide. The finest are about 100 m; 18 levels cover any area size.
MIN_GRID_LEVEL = -10


def stations_in_areas(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per area and station inside its boundary, using the even-odd rule.

    Each area is indexed at the grid level matching its size, where it covers at most 5 x 5 cells,
    and each point is looked up once per level in use. Large areas therefore need no more cells
    than small ones, and each ring is only tested against nearby points. Station coordinates are
    deduplicated before testing.
    """
    rings = areas.filter(_is_valid_ring(col("boundary"))).select(
        "area_id", "county", "boundary"
    )
    area_cells = materialize(_explode_covering_cells(rings))
    grid_levels = [row.level for row in area_cells.select("level").distinct().collect()]

    coord_cols = ["longitude", "latitude"]
    point_cells = (
        stations.select(*coord_cols)
        .distinct()
        .withColumn("level", explode(lit(grid_levels).cast("array<int>")))
        .withColumns({"x": _cell_index("longitude"), "y": _cell_index("latitude")})
    )

    lon, lat = col("longitude"), col("latitude")
    candidates = (
        lookup_join(
            point_cells, area_cells, ["level", "x", "y"], coord_cols, how="inner"
        )
        .filter(lon.between(col("west"), col("east")))
        .filter(lat.between(col("south"), col("north")))
        .select("area_id", *coord_cols)
    )
    contained_points = (
        lookup_join(
            candidates,
            rings,
            ["area_id"],
            spread_by=coord_cols,
            how="inner",
            bulky=True,
        )
        .filter(_ring_contains(col("boundary"), lon, lat))
        .drop("boundary")
    )
    matches = lookup_join(
        stations, materialize(contained_points), coord_cols, ["station_id"], how="inner"
    )
    return matches.select("area_id", "station_id", "county", "station_name")


def _is_valid_ring(ring: Column) -> Column:
    def is_valid_vertex(vertex: Column) -> Column:
        in_range = vertex["lon"].between(-180, 180) & vertex["lat"].between(-90, 90)
        return coalesce(in_range, lit(False))

    return (size(ring) >= 3) & forall(ring, is_valid_vertex)


def _explode_covering_cells(rings: DataFrame) -> DataFrame:
    """Explode each area's bounding box into one row per intersecting cell at its grid level."""
    extent = greatest(col("east") - col("west"), col("north") - col("south"))
    grid_level = greatest(ceil(log2(extent / 4)), lit(MIN_GRID_LEVEL))
    return (
        rings.select(
            "area_id",
            array_min("boundary.lon").alias("west"),
            array_max("boundary.lon").alias("east"),
            array_min("boundary.lat").alias("south"),
            array_max("boundary.lat").alias("north"),
        )
        .withColumn("level", grid_level.cast("int"))
        .withColumn("x", explode(sequence(_cell_index("west"), _cell_index("east"))))
        .withColumn("y", explode(sequence(_cell_index("south"), _cell_index("north"))))
    )


def _cell_index(coord_col: str) -> Column:
    return floor(col(coord_col) / F.pow(2, "level"))


def _ring_contains(ring: Column, lon: Column, lat: Column) -> Column:
    """Test containment by ray casting: true if an eastward ray crosses an odd number of edges."""

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = get(ring, (index + 1) % size(ring))
        fraction = try_divide(lat - start["lat"], end["lat"] - start["lat"])
        spans_latitude = (start["lat"] > lat) != (end["lat"] > lat)
        return spans_latitude & (
            lon < start["lon"] + fraction * (end["lon"] - start["lon"])
        )

    return size(F.filter(ring, ray_crosses_edge)) % 2 == 1
