"""Curation and data quality checks for the gazetteer, the reference address points used for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.geometry import MAX_COORDINATE
from doorplate.functions.projection import STATE_PLANE_SRID, point_to_degrees
from doorplate.functions.text import compose_address
from doorplate.functions.values import read_finite
from doorplate.model import Vocabulary
from doorplate.operators.joins import join_with_broadcast_guard, lookup_join
from doorplate.operators.parsing import with_components
from doorplate.sources.schemas import POINT_FIELDS
from doorplate.storage.scratch import reuse

# An incoming row counts as changed if it differs in a column that links or geocoding responses depend on.
CHANGE_DETECTION_COLUMNS = ("address_id", "complete_address", "longitude", "latitude")
DEGREE_TOLERANCE = 0.0001


def curate_points(points: DataFrame) -> DataFrame:
    """Build the 56-column gazetteer from raw address points: rename columns, parse lon/lat and add complete_address."""
    columns = [field.curated_name for field in POINT_FIELDS]
    columns.insert(columns.index("city_state_zipcode") + 1, "complete_address")
    renamed = points.selectExpr(
        *(f"{field.raw_name} AS {field.curated_name}" for field in POINT_FIELDS)
    )
    derived = {
        "complete_address": compose_address(
            ["complete_street_address", "city_state_zipcode"]
        ),
        "longitude": read_finite(F.col("longitude")),
        "latitude": read_finite(F.col("latitude")),
    }
    return renamed.withColumns(derived).selectExpr(*columns)


def detect_delivery_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return (id, change_kind, old_address) for each incoming row. change_kind is 'added', 'changed' or 'same'."""
    tracked_struct = f"struct({', '.join(CHANGE_DETECTION_COLUMNS)})"
    previous = existing.selectExpr("id", f"{tracked_struct} AS old")
    joined = join_with_broadcast_guard(
        incoming.selectExpr("id", f"{tracked_struct} AS new"), previous, ["id"], "left"
    )
    return joined.selectExpr(
        "id",
        "CASE WHEN old IS NULL THEN 'added' WHEN old <=> new THEN 'same' ELSE 'changed' END AS change_kind",
        "old.complete_address AS old_address",
    )


def aggregate_points_by(
    gazetteer: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Return one row per non-null ``key`` with its point_count and the id and ``columns`` of its lowest-id point."""
    grouped = gazetteer.where(F.isnotnull(key)).groupBy(key)
    points = grouped.agg(
        F.count("*").alias("point_count"),
        F.min(F.struct("id", *columns)).alias("first"),
    )
    return points.select(key, "point_count", "first.*")


def find_duplicate_points(gazetteer: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return points that share a parsed address, including the unit, with each group's lowest id and size."""
    parsed = with_components(gazetteer, vocabulary).where("parts.street IS NOT NULL")
    points = reuse(
        parsed.select(
            "id",
            "address_id",
            F.col("parts").dropFields("city", "state").alias("address"),
        )
    )
    per_address_id = points.groupBy("address", "address_id").agg(
        F.min("id").alias("id"), F.count("*").alias("points")
    )
    groups = per_address_id.groupBy("address").agg(
        F.min("id").alias("keep_id"),
        F.sum("points").alias("group_size"),
        F.count("address_id").alias("address_id_count"),
    )
    duplicates = lookup_join(
        points.drop("address_id"), groups.where("group_size > 1"), ["address"], "inner"
    )
    return duplicates.drop("address")


def find_coordinate_mismatches(
    gazetteer: DataFrame,
    srid: int = STATE_PLANE_SRID,
    tolerance: float = DEGREE_TOLERANCE,
) -> DataFrame:
    """Return points whose lon/lat and projected coordinates are missing or inconsistent, with the expected lon/lat."""

    def is_within_tolerance(longitude: str, latitude: str) -> Column:
        return (
            F.expr(
                f"greatest(abs({longitude} - expected.x), abs({latitude} - expected.y))"
            )
            <= tolerance
        )

    in_bounds = F.col("x_coordinate").between(0, MAX_COORDINATE) & F.col(
        "y_coordinate"
    ).between(0, MAX_COORDINATE)
    expected = F.when(in_bounds, point_to_degrees("x_coordinate", "y_coordinate", srid))
    problem = (
        F.when(F.isnull("expected"), "no_position")
        .when(F.isnull("longitude") | F.isnull("latitude"), "no_degrees")
        .when(is_within_tolerance("longitude", "latitude"), None)
        .when(is_within_tolerance("latitude", "longitude"), "swapped")
        .otherwise("off")
    )
    checked = gazetteer.withColumn("expected", evaluate_once(expected)).withColumn(
        "problem", problem
    )
    return checked.where("problem IS NOT NULL").selectExpr(
        "id",
        "problem",
        "longitude",
        "latitude",
        "expected.x AS expected_longitude",
        "expected.y AS expected_latitude",
    )
