"""Coordinate interpolation for house numbers missing from the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.geometry import MAX_COORDINATE
from doorplate.functions.projection import STATE_PLANE_SRID, point_to_degrees
from doorplate.model import Vocabulary
from doorplate.operators.joins import lookup_join
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import reuse

# A block face is one side of a street within a hundred block, so it has at most 50 house numbers.
_BLOCK_FACE = "struct(street, direction, street_type, number DIV 100 AS hundred, number % 2 AS parity) AS face"


def interpolate_numbers(
    records: DataFrame,
    gazetteer: DataFrame,
    vocabulary: Vocabulary,
    key: str,
    srid: int = STATE_PLANE_SRID,
) -> DataFrame:
    """Estimate coordinates for records whose house number is missing from its block face but between two known ones.

    Returns the neighbours lower_id and upper_id, and coordinates linearly interpolated between them by house number.
    A record without a ZIP code is interpolated only if its block face occurs in exactly one ZIP code.
    """
    in_bounds = F.col("x_coordinate").between(0, MAX_COORDINATE) & F.col(
        "y_coordinate"
    ).between(0, MAX_COORDINATE)
    points = (
        with_profile(gazetteer.where(in_bounds), vocabulary)
        .selectExpr("id", "x_coordinate AS x", "y_coordinate AS y", "profile.*")
        .where("street IS NOT NULL")
        .selectExpr(_BLOCK_FACE, "zip", "number", "id", "x", "y")
    )
    houses = top_n_per_key(points, ["face", "zip", "number"], ["id"], 1).groupBy(
        "face", "zip"
    )
    faces = reuse(
        houses.agg(F.expr("collect_list(struct(number, id, x, y)) AS houses"))
    )
    single_zip_faces = (
        faces.groupBy("face")
        .agg(F.expr("count(*) AS zips"), F.expr("first(houses) AS houses"))
        .where("zips = 1")
    )
    lookup = faces.where("zip IS NOT NULL").unionByName(
        single_zip_faces.selectExpr("face", "'' AS zip", "houses")
    )

    targets = with_profile(records, vocabulary).select(key, "profile.*")
    targets = reuse(
        targets.selectExpr(key, _BLOCK_FACE, "coalesce(zip, '') AS zip", "number")
    )
    bracketed = (
        lookup_join(targets, lookup, ["face", "zip"], "inner")
        .withColumn(
            "lower",
            F.expr("array_max(filter(houses, house -> house.number <= number))"),
        )
        .withColumn(
            "upper",
            F.expr("array_min(filter(houses, house -> house.number >= number))"),
        )
        .where("lower.number < upper.number")
    )
    fraction = "(number - lower.number) / (upper.number - lower.number)"
    coordinates = [
        f"lower.{axis} + {fraction} * (upper.{axis} - lower.{axis}) AS {axis}_coordinate"
        for axis in "xy"
    ]
    return (
        bracketed.selectExpr(
            key, "lower.id AS lower_id", "upper.id AS upper_id", *coordinates
        )
        .withColumn(
            "degrees",
            evaluate_once(point_to_degrees("x_coordinate", "y_coordinate", srid)),
        )
        .selectExpr(
            "* EXCEPT (degrees)", "degrees.x AS longitude", "degrees.y AS latitude"
        )
    )
