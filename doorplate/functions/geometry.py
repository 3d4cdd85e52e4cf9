"""Multipolygon operations on nested arrays, implemented with Spark's higher-order functions.

A ring is an array of (x, y) points, a polygon is an outer ring followed by its holes, and a *geometry* is the
struct (srid, polygons, min_x, min_y, max_x, max_y). Storing the bounding box in scalar fields lets bounding box
queries skip data using Parquet statistics. The functions take their input columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.functions.quoting import double_literal

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"
BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
MAX_COORDINATE = 3_000_000


def has_valid_rings(rings: str, max_coordinate: float = MAX_COORDINATE) -> Column:
    """Check that ``rings`` is non-empty and every ring is closed, has at least four points and is within bounds."""
    in_bounds = f"BETWEEN 0 AND {double_literal(max_coordinate)}"
    return F.expr(f"""
        coalesce(size({rings}) > 0 AND forall({rings}, ring ->
            size(ring) >= 4
            AND get(ring, 0).x = try_element_at(ring, -1).x
            AND get(ring, 0).y = try_element_at(ring, -1).y
            AND forall(ring, point -> point.x {in_bounds} AND point.y {in_bounds})
        ), false)""")


def signed_area(ring: str) -> Column:
    """Return the signed area of a closed ring, negative if the ring is clockwise."""
    return F.expr(_signed_area_sql(ring))


def _signed_area_sql(ring: str) -> str:
    # Use coordinates relative to the first point to keep the products small and preserve precision.
    return f"""
        aggregate(sequence(1, size({ring}) - 2), 0D, (total, i) -> total
            + ({ring}[i].x - {ring}[0].x) * ({ring}[i + 1].y - {ring}[0].y)
            - ({ring}[i + 1].x - {ring}[0].x) * ({ring}[i].y - {ring}[0].y)
        ) / 2"""


def group_rings(rings: str) -> Column:
    """Group valid rings into polygons. The first ring and each clockwise ring start a polygon; the rest are holes."""
    start_indices = f"filter(sequence(0, size({rings}) - 1), n -> n = 0 OR {_signed_area_sql(f'{rings}[n]')} < 0)"
    return F.expr(f"""
        transform(array({start_indices}), starts -> transform(starts, (start, k) ->
            slice({rings}, start + 1, coalesce(get(starts, k + 1), size({rings})) - start)
        ))[0]""")


def bounding_box(points: str) -> list[Column]:
    """Return the four ``BBOX_COLUMNS`` for an array of points. They are null if the array is empty."""
    return [
        F.expr(f"array_{bound}({points}.{axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xy"
    ]


def multipolygon(polygons: str, srid: Column) -> Column:
    """Build the geometry struct for an array of polygons."""
    bbox = bounding_box(f"flatten(flatten({polygons}))")
    return F.struct(srid.alias("srid"), F.col(polygons).alias("polygons"), *bbox)


def polygon_contains(polygon: str, x: str, y: str) -> Column:
    """Check whether a point is inside the outer ring and outside every hole, using the even-odd rule per ring."""
    crosses_edge = f"""
        CASE WHEN (ring[i].y > {y}) = (ring[i + 1].y > {y}) THEN false
        ELSE {x} < ring[i].x + ({y} - ring[i].y) / (ring[i + 1].y - ring[i].y) * (ring[i + 1].x - ring[i].x) END"""
    inside_ring = f"aggregate(sequence(0, size(ring) - 2), false, (odd, i) -> odd != ({crosses_edge}))"
    return F.expr(
        f"array_min(transform({polygon}, (ring, n) -> {inside_ring} = (n = 0)))"
    )


def to_ewkt(geometry: str) -> Column:
    """Serialize a geometry as EWKT, 'SRID=n;MULTIPOLYGON(...)', with coordinates that round-trip exactly."""

    def build_list_sql(items: str, item_var: str, item_sql: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_var} -> {item_sql}), ','), ')')"

    ring_sql = build_list_sql(
        "ring", "point", "concat(CAST(point.x AS STRING), ' ', CAST(point.y AS STRING))"
    )
    polygons_sql = build_list_sql(
        f"{geometry}.polygons", "polygon", build_list_sql("polygon", "ring", ring_sql)
    )
    return F.expr(
        f"concat('SRID=', CAST({geometry}.srid AS STRING), ';MULTIPOLYGON', {polygons_sql})"
    )


def parse_ewkt_srid(ewkt: str) -> Column:
    return F.regexp_extract(ewkt, r"\ASRID=([0-9]+);", 1).try_cast("int")


def parse_ewkt_polygons(ewkt: str) -> Column:
    """Parse the polygons of a MULTIPOLYGON string, ignoring extra whitespace."""
    compact_ewkt = rf"regexp_replace({ewkt}, r'\s++(?=[(),])|(?<=[(),])\s++', '')"
    body = rf"nullif(regexp_extract({compact_ewkt}, r'(?s)MULTIPOLYGON\(\(\((.*)\)\)\)\z', 1), '')"
    return F.expr(rf"""
        transform(split({body}, r'\)\),\(\('), polygon ->
            transform(split(polygon, r'\),\('), ring ->
                transform(split(ring, ','), point -> named_struct(
                    'x', CAST(substring_index(point, ' ', 1) AS DOUBLE),
                    'y', CAST(substring_index(point, ' ', -1) AS DOUBLE)))))""")
