"""Reverse geocoding: find the nearest address point to each query location.

Each location is joined to the grid cells within its search radius. Sparse cells are scanned point by point. A dense
cell is subdivided into a finer grid only if its bounding box is within the current upper bound on the nearest
distance. The result is exact, and dense areas cost little more than sparse ones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup_join
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.spatial import filter_valid_coordinates, explode_grid_cells
from doorplate.storage.scratch import materialize, reuse, repartition_small_input

SEARCH_RADIUS_FEET = 500.0
POINTS_PER_CELL = 128
CELLS_PER_SIDE = 4
MIN_CELL_SIZE = 2.0**-20

_CELL_COLUMNS = ["cell_x", "cell_y"]
_PLACE_COLUMNS = ["place_x", "place_y"]


def find_nearest_points(
    locations: DataFrame, gazetteer: DataFrame, radius: float = SEARCH_RADIUS_FEET
) -> DataFrame:
    """Add point_id and distance_feet of the nearest point within ``radius``, breaking ties by lowest id.

    Both tables need x_coordinate and y_coordinate. Every location is returned, with nulls if no point is in range.
    """
    points = materialize(
        filter_valid_coordinates(gazetteer)
        .groupBy("x", "y")
        .agg(F.min("id").alias("point_id"))
    )
    cell_size = 2.0 ** math.ceil(math.log2(max(radius, MIN_CELL_SIZE)))
    distinct_locations = repartition_small_input(
        filter_valid_coordinates(locations)
        .selectExpr("x AS place_x", "y AS place_y")
        .distinct()
    )
    search_boxes = distinct_locations.withColumn(
        "bound", F.lit(float(radius))
    ).selectExpr(
        "*",
        *(
            f"place_{axis} {sign} bound AS {edge}_{axis}"
            for edge, sign in zip(("min", "max"), "-+")
            for axis in "xy"
        ),
    )
    candidate_dfs = []
    while True:
        search_cells = reuse(
            explode_grid_cells(search_boxes, cell_size).select(
                *_PLACE_COLUMNS, "bound", *_CELL_COLUMNS
            )
        )
        points = points.withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xy"}
        )
        dense_cells = reuse(_find_dense_cells(points))
        if cell_size <= MIN_CELL_SIZE or dense_cells.isEmpty():
            candidate_dfs.append(
                lookup_join(search_cells, points, _CELL_COLUMNS, "inner")
            )
            break
        candidate_dfs.append(
            lookup_join(
                search_cells,
                lookup_join(points, dense_cells, _CELL_COLUMNS, "left_anti"),
                _CELL_COLUMNS,
                "inner",
            )
        )
        points = materialize(
            lookup_join(points, dense_cells, _CELL_COLUMNS, "left_semi")
        )
        search_boxes = materialize(
            _prune_candidate_cells(
                lookup_join(search_cells, dense_cells, _CELL_COLUMNS, "inner")
            )
        )
        cell_size /= CELLS_PER_SIDE
    candidates = reduce(DataFrame.unionByName, candidate_dfs).withColumn(
        "distance_feet", _distance("x", "y")
    )
    within_bound = candidates.where("distance_feet <= bound").select(
        *_PLACE_COLUMNS, "point_id", "distance_feet"
    )
    nearest = top_n_per_key(
        within_bound, _PLACE_COLUMNS, ["distance_feet", "point_id"], 1
    )
    coordinate_cols = ["x_coordinate", "y_coordinate"]
    return lookup_join(
        locations,
        nearest.withColumnsRenamed(dict(zip(_PLACE_COLUMNS, coordinate_cols))),
        coordinate_cols,
    )


def _distance(x: str, y: str) -> Column:
    return F.expr(
        f"sqrt(({x} - place_x) * ({x} - place_x) + ({y} - place_y) * ({y} - place_y))"
    )


def _find_dense_cells(points: DataFrame) -> DataFrame:
    """Return the cells with more than ``POINTS_PER_CELL`` points, with the bounding box of those points."""
    bbox_aggs = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xy"
    ]
    return (
        points.groupBy(*_CELL_COLUMNS)
        .agg(F.count("*").alias("n"), *bbox_aggs)
        .where(F.col("n") > POINTS_PER_CELL)
        .drop("n")
    )


def _prune_candidate_cells(candidate_cells: DataFrame) -> DataFrame:
    """Tighten each location's distance bound and keep the dense cells that could contain its nearest point."""
    lower_bound = _distance(
        "greatest(min_x, least(place_x, max_x))",
        "greatest(min_y, least(place_y, max_y))",
    )
    # Each edge of the bounding box contains a point, which is no further away than that edge's far endpoint.
    near_x, near_y, far_x, far_y = (
        f"IF(place_{axis} - min_{axis} {op} max_{axis} - place_{axis}, min_{axis}, max_{axis})"
        for op in ("<", ">")
        for axis in "xy"
    )
    upper_bound = F.least("bound", _distance(near_x, far_y), _distance(far_x, near_y))
    return candidate_cells.withColumn(
        "bound", F.min(upper_bound).over(Window.partitionBy(*_PLACE_COLUMNS))
    ).where(lower_bound <= F.col("bound"))
