"""Resolve addresses not in 'number street' form: intersections, PO boxes, fractional numbers and street-only text.

Standard matching relies on the house number, so it cannot handle these. Each kind has a resolver that returns a
candidate point and its ``precision`` level. Addresses that remain unresolved fall back to the centre of their zip
or city. Each distinct address string is processed only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.geometry import BBOX_COLUMNS
from doorplate.functions.text import fuzzy_join_keys, join_address_tokens
from doorplate.functions.values import finite_or_null
from doorplate.model import Model
from doorplate.operators.blocking import explode_block_keys
from doorplate.operators.joins import lookup_join, many_to_many_join
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.matching import Matcher
from doorplate.operators.parsing import PROFILE_COMPONENTS, with_components
from doorplate.session import run_concurrently, map_concurrently
from doorplate.storage.scratch import materialize, reuse

PRECISION_LEVELS = ("address", "box", "corner", "street", "locality")
MIN_PLAUSIBLE_CONFIDENCE = 0.5
CORNER_RADIUS_FEET = 1000.0
MIN_LENGTH_FOR_TYPO = 5

_POST_BOX = r"\A(?:p ?o ?b(?:ox)?|post office box|box) ?#? ?0*([0-9]+)(.*)"
_FRACTION = r"\A([0-9]{1,9})(?:[ -][1-7]/[2-8]| ?[¼½¾])( .*)"
_CORNER = r"\A(?:corner of |corner )?(.+?)(?: ?[&@] ?| / | and | at )(.+)"
_HOUSE_NUMBER = r"\A[0-9]++(?!(?:st|nd|rd|th)\b| ?[&@] ?[^0-9]| and [^0-9]| at )"


def resolve_irregular(
    records: DataFrame, gazetteer: DataFrame, model: Model, key: str
) -> DataFrame:
    """Return kind, precision, point_id and confidence for each record with an irregular address.

    kind is 'post_box', 'fraction', 'corner' or 'no_number'. The last three columns are null when there is no
    plausible match; confidence is also null when no street was compared.
    """
    line = F.col("line")
    kind = (
        F.when(line.rlike(_POST_BOX), "post_box")
        .when(line.rlike(_FRACTION), "fraction")
        .when((line == "") | line.rlike(_HOUSE_NUMBER), None)
        .when(line.rlike(_CORNER), "corner")
        .otherwise("no_number")
    )
    lines = records.select(
        key, evaluate_once(join_address_tokens("complete_address")).alias("line")
    )
    coordinates = [finite_or_null(f"{axis}_coordinate").alias(axis) for axis in "xy"]
    parsed_points = with_components(gazetteer, model.vocabulary).select(
        "id", "parts", "usps_box_id", *coordinates
    )
    spark = records.sparkSession
    irregular, points = run_concurrently(
        spark,
        lambda: materialize(lines.withColumn("kind", kind).where("kind IS NOT NULL")),
        lambda: materialize(parsed_points),
    )
    mentions = materialize(
        _mentions(irregular.select("line", "kind").distinct(), model)
    )
    resolvers = (
        _resolve_fractions,
        _resolve_post_boxes,
        _resolve_streets_and_corners,
        _resolve_localities,
    )
    resolver_results = map_concurrently(
        spark,
        lambda resolver: materialize(resolver(mentions, points, model)),
        resolvers,
    )
    candidates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), resolver_results
    )
    precision_rank = F.array_position(F.lit(list(PRECISION_LEVELS)), F.col("precision"))
    best_matches = top_n_per_key(
        candidates, ["line"], [precision_rank, F.desc("confidence"), "point_id"], 1
    )
    return lookup_join(irregular, best_matches, ["line"]).select(
        key, "kind", "precision", "point_id", "confidence"
    )


def _mentions(lines: DataFrame, model: Model) -> DataFrame:
    """Rewrite each line as a standard address and parse it into ``parts``. Intersections get one row per ``side``."""

    def rewrite_line(pattern: str, replacement: str) -> Column:
        return F.regexp_replace("line", pattern, replacement)

    kind = F.col("kind")
    standardized_address = (
        F.when(kind == "post_box", rewrite_line(_POST_BOX, "1 box$2"))
        .when(kind == "fraction", rewrite_line(_FRACTION, "$1$2"))
        .when(kind == "corner", rewrite_line(_CORNER, "1 $2"))
        .otherwise(F.concat(F.lit("1 "), "line"))
    )
    parsed = with_components(lines, model.vocabulary, standardized_address, "closing")
    parsed = with_components(
        parsed,
        model.vocabulary,
        F.when(kind == "corner", rewrite_line(_CORNER, "1 $1")),
        "opening",
    )
    sides = parsed.selectExpr(
        "*", "posexplode(array(closing, opening)) AS (side, named)"
    )
    # In an intersection, the city and zip follow the second street but apply to both.
    parts = (
        F.col("named")
        .withField("city", F.col("closing.city"))
        .withField("zip", F.col("closing.zip"))
    )
    return sides.where("named.street IS NOT NULL").select(
        "line", "kind", "side", parts.alias("parts")
    )


def _explode_areas(df: DataFrame, parts_col: str, anywhere: bool = False) -> DataFrame:
    """Explode to one row per ``area``, by increasing ``breadth``: zip, city and, if ``anywhere``, a wildcard."""
    areas = [f"{parts_col}.zip", f"{parts_col}.city", *(["''"] if anywhere else [])]
    return df.selectExpr(
        "*", f"posexplode(array({', '.join(areas)})) AS (breadth, area)"
    ).where("area IS NOT NULL")


def _find_centre_points(points: DataFrame, group_col: str) -> DataFrame:
    """Return each group's point count, its bounding box and the point_id nearest the centre of that box."""
    extents = points.groupBy(group_col).agg(
        F.count("*").alias("points"),
        *(F.expr(f"{edge[:3]}({edge[-1]}) AS {edge}") for edge in BBOX_COLUMNS),
    )
    distance_order = F.expr(
        "hypot(x - (min_x + max_x) / 2, y - (min_y + max_y) / 2)"
    ).asc_nulls_last()
    centre_points = top_n_per_key(
        lookup_join(points, extents, [group_col], "inner"),
        [group_col],
        [distance_order, "id"],
        1,
    )
    return centre_points.select(
        group_col, "points", *BBOX_COLUMNS, F.col("id").alias("point_id")
    )


def _resolve_fractions(
    mentions: DataFrame, points: DataFrame, model: Model
) -> DataFrame:
    """Match fractional addresses to the whole number on the same lot, e.g. '12 1/2 oak st' to '12 oak st'."""
    profile = F.struct(*(f"parts.{part}" for part in PROFILE_COMPONENTS)).alias(
        "profile"
    )
    matcher = Matcher(
        explode_block_keys(points.select("id", profile), model),
        model,
        threshold=MIN_PLAUSIBLE_CONFIDENCE,
    )
    matched = matcher.match(mentions.where("kind = 'fraction'").select("line", profile))
    return matched.selectExpr(
        "line", "'address' AS precision", "canonical_id AS point_id", "confidence"
    )


def _resolve_post_boxes(
    mentions: DataFrame, points: DataFrame, model: Model
) -> DataFrame:
    """Match PO boxes by box number within the same zip, falling back to the same city."""
    box_points = _explode_areas(points.where("usps_box_id IS NOT NULL"), "parts")
    box_points = box_points.groupBy(
        "area", F.expr("trim(LEADING '0 ' FROM rtrim(usps_box_id)) AS box")
    ).agg(F.min("id").alias("point_id"))
    box_mentions = _explode_areas(
        mentions.where("kind = 'post_box'"), "parts"
    ).withColumn("box", F.regexp_extract("line", _POST_BOX, 1))
    matched = top_n_per_key(
        lookup_join(box_mentions, box_points, ["area", "box"], "inner"),
        ["line"],
        ["breadth"],
        1,
    )
    return matched.selectExpr("line", "'box' AS precision", "point_id")


def _resolve_localities(
    mentions: DataFrame, points: DataFrame, model: Model
) -> DataFrame:
    centre_points = _find_centre_points(
        _explode_areas(points, "parts").select("area", "id", "x", "y"), "area"
    )
    matched = top_n_per_key(
        lookup_join(
            _explode_areas(mentions, "parts"), centre_points, ["area"], "inner"
        ),
        ["line"],
        ["breadth"],
        1,
    )
    return matched.selectExpr("line", "'locality' AS precision", "point_id")


def _resolve_streets_and_corners(
    mentions: DataFrame, points: DataFrame, model: Model
) -> DataFrame:
    """Return each street's centre point and, where two cross streets come close, the point nearest their intersection.

    A segment (the ``stretch`` column) is one street within one city and zip.
    """
    segment = (
        F.col("parts")
        .dropFields("number_rest", "unit", "state")
        .withField("number", F.lit(1))
    )
    street_points = points.where("parts.street IS NOT NULL").select(
        segment.alias("stretch"), "id", "x", "y"
    )
    street_mentions = mentions.where("kind IN ('corner', 'no_number')")
    best_segments = materialize(
        _select_best_segments(
            street_mentions, reuse(_find_centre_points(street_points, "stretch")), model
        )
    )

    intersection_coords = [
        F.expr(f"(max(min_{axis}) + min(max_{axis})) / 2 AS meet_{axis}")
        for axis in "xy"
    ]
    corners = best_segments.groupBy("line").agg(
        F.collect_set("stretch").alias("stretches"),
        F.min("confidence").alias("confidence"),
        *intersection_coords,
    )
    corners = (
        corners.where("size(stretches) = 2")
        .withColumn("stretch", F.explode("stretches"))
        .drop("stretches")
    )
    distinct_points = street_points.groupBy("stretch", "x", "y").agg(
        F.min("id").alias("point_id")
    )
    distance = F.expr("hypot(x - meet_x, y - meet_y)")
    nearby_points = many_to_many_join(
        reuse(distinct_points), reuse(corners), ["stretch"]
    ).where(distance <= CORNER_RADIUS_FEET)
    corner_matches = top_n_per_key(nearby_points, ["line"], [distance, "point_id"], 1)
    return corner_matches.selectExpr(
        "line", "'corner' AS precision", "point_id", "confidence"
    ).unionByName(
        best_segments.selectExpr(
            "line", "'street' AS precision", "point_id", "confidence"
        )
    )


def _select_best_segments(
    mentions: DataFrame, segments: DataFrame, model: Model
) -> DataFrame:
    """Select one segment per line and side, by highest confidence, then narrowest area, then most points."""
    street_cols = ["stretch.direction", "stretch.street", "stretch.street_type"]
    # Segments with the same name in an area differ only in size, so deduplicate to the one with the most points.
    candidates = top_n_per_key(
        _explode_areas(segments, "stretch", anywhere=True),
        ["area", *street_cols],
        [F.desc("points"), "point_id"],
        1,
    )
    pairs = many_to_many_join(
        _explode_areas(mentions, "parts", anywhere=True).withColumn(
            "spelling", _explode_street_keys("parts.street")
        ),
        reuse(candidates.drop("breadth")).withColumn(
            "spelling", _explode_street_keys("stretch.street")
        ),
        ["area", "spelling"],
    )
    # Direction and street type are often omitted, so fill them from the candidate to avoid lowering the score.
    filled_parts = F.col("parts")
    for part in ("direction", "street_type"):
        filled_parts = filled_parts.withField(
            part, F.coalesce(f"parts.{part}", f"stretch.{part}")
        )
    scored = pairs.withColumn("named", filled_parts).withColumn(
        "confidence", model.classifier.confidence("named", "stretch")
    )
    order_by = [F.desc("confidence"), "breadth", F.desc("points"), "point_id"]
    best_segments = top_n_per_key(
        scored.where(F.col("confidence") > MIN_PLAUSIBLE_CONFIDENCE),
        ["line", "side"],
        order_by,
        1,
    )
    return best_segments.select(
        "line", "stretch", "confidence", "point_id", *BBOX_COLUMNS
    )


def _explode_street_keys(street_col: str) -> Column:
    """Explode a street name into its fuzzy join keys. Short and numbered names require an exact match."""
    allow_fuzzy = F.expr(
        f"length({street_col}) >= {MIN_LENGTH_FOR_TYPO} AND NOT {street_col} RLIKE '^[0-9]'"
    )
    return F.explode(
        F.when(allow_fuzzy, fuzzy_join_keys(street_col)).otherwise(F.array(street_col))
    )
