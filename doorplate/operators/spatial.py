"""Spatial joins on footprints, implemented as equi-joins on grid cells.

Footprints vary too much in size for a single grid, so each *level* has its own, with cells 4**level units wide.
A bounding box is assigned to the finest level whose cells are at least its size, where it intersects at most four.
Join candidates then lie within a few box widths, so the cost scales with the output size even in dense areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.geometry import BBOX_COLUMNS, bounding_box, polygon_contains
from doorplate.functions.values import finite_or_null
from doorplate.operators.joins import (
    join_with_broadcast_guard,
    lookup_join,
    many_to_many_join,
)
from doorplate.operators.sets import union_sizes
from doorplate.session import run_concurrently
from doorplate.storage.scratch import materialize, reuse

INDEX_CELL_SIZE = 250.0
_CELL = ["level", "cell_x", "cell_y"]


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a finite x_coordinate and y_coordinate, and add those values as x and y."""
    return df.withColumns(
        {"x": finite_or_null("x_coordinate"), "y": finite_or_null("y_coordinate")}
    ).dropna(subset=["x", "y"])


def get_bounding_boxes(footprints: DataFrame, *columns: Column | str) -> DataFrame:
    return footprints.select("id", *(f"geom.{edge}" for edge in BBOX_COLUMNS), *columns)


def explode_grid_cells(
    boxes: DataFrame, cell_size: Column | float, axes: str = "xy"
) -> DataFrame:
    """Return one row per box and intersected cell (cell_x, cell_y). Cell boundaries belong to the higher cell."""
    for axis in axes:
        first_cell, last_cell = (
            F.floor(F.col(f"{bound}_{axis}") / cell_size) for bound in ("min", "max")
        )
        boxes = boxes.withColumn(
            f"cell_{axis}", F.explode(F.sequence(first_cell, last_cell))
        )
    return boxes


def find_points_in_footprints(
    gazetteer: DataFrame, footprints: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return (point_id, address_id, footprint_id) for each point and footprint that contains it.

    ``carry`` lists footprint columns to pass through. Points with the same coordinates, such as a building's units,
    are tested only once.
    """
    points = filter_valid_coordinates(gazetteer).selectExpr(
        "id AS point_id", "address_id", "x", "y"
    )
    polygons = footprints.selectExpr(
        "id AS footprint_id", *carry, "explode(geom.polygons) AS polygon"
    )
    polygons = materialize(
        _with_grid_level(polygons.select("*", *bounding_box("polygon[0]")))
    )
    locations = (
        points.select("x", "y")
        .distinct()
        .withColumn("level", F.explode(_levels_in_use(polygons)))
    )
    locations = locations.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / _cell_size()) for axis in "xy"}
    )
    matches = (
        many_to_many_join(locations, explode_grid_cells(polygons, _cell_size()), _CELL)
        .where("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .where(polygon_contains("polygon", "x", "y"))
        .select("x", "y", "footprint_id", *carry)
    )
    return many_to_many_join(points, reuse(matches.distinct()), ["x", "y"]).drop(
        "x", "y"
    )


def find_overlapping_footprints(footprints: DataFrame) -> DataFrame:
    """Return unique footprint pairs whose boxes overlap, with the overlap area and its share of the smaller box.

    Each pair is joined at the grid level of its larger box and kept only in the cell containing the overlap's
    lower-left corner, which avoids a shuffle for deduplication.
    """
    boxes = get_bounding_boxes(
        footprints, finite_or_null("building_id").alias("building_id")
    ).where("min_x < max_x AND min_y < max_y")
    boxes = materialize(_with_grid_level(boxes))
    probe_levels = F.filter(
        _levels_in_use(boxes), lambda level: level >= F.col("level")
    )
    indexed_boxes = boxes.withColumn("a", F.struct("*"))
    probe_boxes = boxes.withColumn("b", F.struct("*")).withColumn(
        "level", F.explode(probe_levels)
    )
    pairs = many_to_many_join(
        explode_grid_cells(probe_boxes, _cell_size()).select(*_CELL, "b"),
        explode_grid_cells(indexed_boxes, _cell_size()).select(*_CELL, "a"),
        _CELL,
    ).where("b.level < a.level OR b.id < a.id")
    for axis in "xy":
        overlap_start = F.greatest(f"a.min_{axis}", f"b.min_{axis}")
        pairs = pairs.where(
            F.floor(overlap_start / _cell_size()) == F.col(f"cell_{axis}")
        )
        pairs = pairs.withColumn(
            f"shared_{axis}", F.least(f"a.max_{axis}", f"b.max_{axis}") - overlap_start
        )
    smaller_area_sql = "least((a.max_x - a.min_x) * (a.max_y - a.min_y), (b.max_x - b.min_x) * (b.max_y - b.min_y))"
    return pairs.where("shared_x > 0 AND shared_y > 0").selectExpr(
        "least(a.id, b.id) AS left_id",
        "greatest(a.id, b.id) AS right_id",
        "shared_x * shared_y AS overlap_sq_feet",
        f"try_divide(shared_x * shared_y, {smaller_area_sql}) AS overlap_share",
        "coalesce(a.building_id = b.building_id, false) AS same_building",
    )


def count_records_per_footprint(
    linked: DataFrame, owner_column: str, gazetteer: DataFrame, footprints: DataFrame
) -> DataFrame:
    """Aggregate linked records by the building footprints that contain their addresses.

    Every footprint gets point_count, record_count, newly_linked and owner_count (the distinct count of
    ``owner_column``). Records are pre-aggregated by address and identical geometries are deduplicated, so neither
    skewed addresses nor duplicate footprints cause join fan-out.
    """
    hashed_footprints = reuse(
        footprints.select(
            "id", "geom", F.sha2(F.col("geom").cast("string"), 256).alias("outline")
        )
    )

    def count_points_by_outline_and_address() -> DataFrame:
        outlines = hashed_footprints.selectExpr("outline AS id", "geom").distinct()
        grouped = find_points_in_footprints(gazetteer, outlines).groupBy(
            F.expr("footprint_id AS outline"), "address_id"
        )
        return materialize(grouped.agg(F.expr("count(*) AS point_count")))

    def count_records_by_address_and_owner() -> DataFrame:
        counts = map(
            F.expr, ["count(*) AS record_count", "count_if(NOT kept) AS newly_linked"]
        )
        return materialize(
            linked.where("address_id IS NOT NULL")
            .groupBy("address_id", owner_column)
            .agg(*counts)
        )

    def sum_columns(names: list[str]) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    point_counts, by_owner = run_concurrently(
        linked.sparkSession,
        count_points_by_outline_and_address,
        count_records_by_address_and_owner,
    )
    additive_columns = ["point_count", "record_count", "newly_linked"]
    by_address = by_owner.groupBy("address_id").agg(*sum_columns(additive_columns[1:]))
    totals = (
        lookup_join(point_counts, by_address, ["address_id"])
        .groupBy("outline")
        .agg(*sum_columns(additive_columns))
    )
    owner_counts = union_sizes(
        point_counts.drop("point_count"),
        by_owner.select("address_id", owner_column).dropna(),
        "owner_count",
    )
    by_outline = join_with_broadcast_guard(totals, owner_counts, ["outline"], "left")
    by_footprint = lookup_join(
        hashed_footprints.selectExpr("id AS footprint_id", "outline"),
        by_outline,
        ["outline"],
    )
    return by_footprint.drop("outline").fillna(0, [*additive_columns, "owner_count"])


def _with_grid_level(boxes: DataFrame) -> DataFrame:
    return boxes.withColumn(
        "level", F.expr("INT(ceil(log(4, greatest(max_x - min_x, max_y - min_y, 1))))")
    )


def _cell_size() -> Column:
    return F.pow(4, "level")


def _levels_in_use(boxes: DataFrame) -> Column:
    """Return the boxes' distinct grid levels as an array. A map three million feet wide has at most twelve."""
    levels = boxes.agg(F.sort_array(F.collect_set("level"))).first()[0]
    return F.lit(levels).cast("array<int>")
