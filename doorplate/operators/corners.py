"""Street intersections derived from address points.

A *road* is a distinct combination of street, direction, type and ZIP code. Roads are joined on grid cells before
their points are paired, so points on the same street are never compared, regardless of their density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.values import finite_or_null
from doorplate.model import Vocabulary
from doorplate.operators.joins import many_to_many_join
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import materialize, reuse

MAX_CORNER_GAP_FEET = 150.0
# Cell indices are clamped to this magnitude so that they fit in 64 bits.
_MAX_CELL = 2**40


def find_street_corners(
    gazetteer: DataFrame,
    vocabulary: Vocabulary,
    max_distance: float = MAX_CORNER_GAP_FEET,
) -> DataFrame:
    """Return one row per pair of roads with different street names within ``max_distance`` feet of each other.

    Each row describes the closest pair of points: left_id and right_id (lower id first), left_street, right_street,
    distance_feet, and the midpoint (corner_x, corner_y). Ties are broken by lowest id. Points without a street or
    finite coordinates are ignored.
    """
    points = materialize(
        _get_road_points(gazetteer, vocabulary, cell_size=max_distance + 1)
    )
    left = points.selectExpr("road", "cell", "struct(id, road.street, x, y) AS one")
    right = points.selectExpr(
        "road AS other_road",
        "cell AS other_cell",
        "struct(id, road.street, x, y) AS other",
    )
    candidates = reuse(
        many_to_many_join(
            left, materialize(_find_adjacent_road_cells(points)), ["road", "cell"]
        )
    )
    pairs = many_to_many_join(
        candidates, right, ["other_road", "other_cell"]
    ).selectExpr(
        "road",
        "other_road",
        "sqrt((one.x - other.x) * (one.x - other.x) + (one.y - other.y) * (one.y - other.y)) AS distance_feet",
        "least(one, other) AS low",
        "greatest(one, other) AS high",
    )
    by_road_pair = pairs.where(F.col("distance_feet") <= max_distance).groupBy(
        "road", "other_road"
    )
    closest = by_road_pair.agg(
        F.expr("min(struct(distance_feet, low, high)) AS closest")
    ).select("closest.*")
    return closest.selectExpr(
        "low.id AS left_id",
        "high.id AS right_id",
        "low.street AS left_street",
        "high.street AS right_street",
        "distance_feet",
        "low.x / 2 + high.x / 2 AS corner_x",
        "low.y / 2 + high.y / 2 AS corner_y",
    )


def _get_road_points(
    gazetteer: DataFrame, vocabulary: Vocabulary, cell_size: float
) -> DataFrame:
    """Return (road, x, y, id, cell), deduplicated by road and coordinates, keeping the lowest id."""
    coordinates = [finite_or_null(f"{axis}_coordinate").alias(axis) for axis in "xy"]
    road = F.col("profile").dropFields("number").alias("road")
    points = with_profile(gazetteer, vocabulary).select("id", road, *coordinates)
    valid_points = points.where(
        "road.street IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
    )
    indices = (
        f"floor(greatest(-{_MAX_CELL}, least({axis} / {cell_size}, {_MAX_CELL}))) AS {axis}"
        for axis in "xy"
    )
    cell = F.struct(*map(F.expr, indices))
    return (
        valid_points.groupBy("road", "x", "y")
        .agg(F.min("id").alias("id"))
        .withColumn("cell", cell)
    )


def _find_adjacent_road_cells(points: DataFrame) -> DataFrame:
    """Return (road, cell, other_road, other_cell) once per pair for different streets in the same or adjacent cells."""
    road_cells = reuse(points.select("road", "cell").distinct())
    neighbours_sql = ", ".join(
        f"struct(cell.x + {dx} AS x, cell.y + {dy} AS y)"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    )
    neighbour_cells = road_cells.selectExpr(
        "*", f"explode(array({neighbours_sql})) AS other_cell"
    )
    adjacent = many_to_many_join(
        neighbour_cells, road_cells.toDF("other_road", "other_cell"), ["other_cell"]
    )
    return adjacent.where("road.street < other_road.street")
