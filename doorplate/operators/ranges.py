"""Range joins between house-number ranges and address points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.values import finite_or_null
from doorplate.model import Vocabulary
from doorplate.operators.joins import many_to_many_join
from doorplate.operators.parsing import with_components, with_profile
from doorplate.storage.scratch import materialize, reuse

BITS_PER_LEVEL = 4


def range_join_points(
    ranges_df: DataFrame, points_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ranges to points on ``join_keys`` where ``number`` is between ``low`` and ``high``, inclusive.

    Ranges must satisfy ``low`` <= ``high``. Joining on the street alone would pair every range with every point on
    a long street, so numbers are also bucketed by their high-order bits. Each range uses a bucket width at which it
    spans at most two buckets.
    """
    level_expr = f"ceil(length(bin(high - low)) / {BITS_PER_LEVEL})"
    ranges_df = ranges_df.withColumn(
        "_shift", F.expr(f"INT(least({level_expr} * {BITS_PER_LEVEL}, 63))")
    )
    shifts = F.lit(ranges_df.agg(F.collect_set("_shift")).first()[0]).cast("array<int>")
    bucketed_ranges_df = ranges_df.withColumn(
        "_bucket",
        F.expr("explode(sequence(shiftright(low, _shift), shiftright(high, _shift)))"),
    )
    bucketed_points_df = points_df.withColumn("_shift", F.explode(shifts)).withColumn(
        "_bucket", F.expr("shiftright(number, _shift)")
    )
    pairs_df = many_to_many_join(
        bucketed_points_df, bucketed_ranges_df, [*join_keys, "_shift", "_bucket"]
    )
    return pairs_df.where("number BETWEEN low AND high").drop("_shift", "_bucket")


def expand_number_ranges(
    records: DataFrame, gazetteer: DataFrame, vocabulary: Vocabulary, key: str
) -> DataFrame:
    """Expand an address like '198-04 w maple ave' to every point from 198 to 204 on the same side of the street.

    The digits after the hyphen replace the same number of trailing digits in the house number, carrying if needed.
    """
    parsed_df = with_components(records, vocabulary).select(key, "parts.*")
    parsed_df = parsed_df.where(
        r"number_rest RLIKE r'\A-[0-9]{1,9}\z' AND street IS NOT NULL"
    ).selectExpr(
        "*",
        "try_cast(substring(number_rest, 2) AS BIGINT) AS digits",
        "BIGINT(pow(10, least(length(number_rest) - 1, 9))) AS step",
    )
    range_end_expr = "IF(number < step, digits, number + pmod(digits - number, step))"
    side_key_expr = "struct(street, direction, number % 2 AS parity) AS side"
    ranges_df = parsed_df.selectExpr(
        key,
        side_key_expr,
        "street_type AS range_type",
        "number AS low",
        f"{range_end_expr} AS high",
    )
    points_df = (
        with_profile(gazetteer, vocabulary)
        .select("id", "profile.*")
        .where("street IS NOT NULL")
    )
    points_df = points_df.selectExpr(
        "id AS point_id", side_key_expr, "street_type", "number"
    )
    pairs_df = range_join_points(
        materialize(ranges_df.where("low <= high")), reuse(points_df), ["side"]
    )
    return pairs_df.where("coalesce(range_type = street_type, true)").selectExpr(
        key,
        "point_id",
        "low AS range_start",
        "high AS range_end",
        "number AS point_number",
    )


def find_footprint_range_points(
    footprints_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return the points in each building's house-number range and on its side of the street, with their distances.

    Street type and city are not compared, so a large distance_feet suggests a different street with the same name.
    """

    def normalize(column: str) -> str:
        return f"trim(lower(coalesce({column}, '')))"

    def build_side_key(street: str, direction: str, number: str) -> str:
        return f"struct({street} AS street, left({normalize(direction)}, 1) AS direction, {number} % 2 AS parity) AS side"

    ranges_df = footprints_df.where("from_address > 0 AND to_address > 0").selectExpr(
        "id AS footprint_id",
        build_side_key(normalize("street_name"), "street_direction", "from_address"),
        "least(from_address, to_address) AS low",
        "greatest(from_address, to_address) AS high",
        "x_coordinate AS from_x",
        "y_coordinate AS from_y",
    )
    points_df = gazetteer.selectExpr(
        "id AS point_id",
        build_side_key(
            f"trim(concat({normalize('stnameprt')}, ' ', {normalize('street_name')}))",
            "stnameprd",
            "address_number",
        ),
        "address_number AS number",
        "x_coordinate",
        "y_coordinate",
    )
    pairs_df = range_join_points(
        ranges_df.where("side.street != ''"), points_df, ["side"]
    )
    distance = F.hypot(
        finite_or_null("x_coordinate") - finite_or_null("from_x"),
        finite_or_null("y_coordinate") - finite_or_null("from_y"),
    )
    return pairs_df.select(
        "footprint_id",
        "point_id",
        F.col("number").alias("house_number"),
        distance.alias("distance_feet"),
    )
