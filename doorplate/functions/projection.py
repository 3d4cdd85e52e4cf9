"""Convert transverse Mercator coordinates to longitude and latitude.

Uses the fourth-order Krueger series, as given by Karney, "Transverse Mercator with an accuracy of a few
nanometers" (2011). The error is far below a millimetre anywhere in a state-plane zone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.functions.quoting import double_literal

DEGREES_SRID = 4326
STATE_PLANE_SRID = 3435


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters for a zone: angles in degrees, lengths in metres. The ellipsoid defaults to GRS 80."""

    origin_latitude: float
    origin_longitude: float
    scale: float
    false_easting: float
    false_northing: float
    metres_per_unit: float
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101


# Published zone parameters by SRID. 3435 is Illinois East in US feet.
ZONES = {
    STATE_PLANE_SRID: TransverseMercator(
        36 + 40 / 60, -(88 + 20 / 60), 0.999975, 300_000, 0, 1200 / 3937
    )
}


def point_to_degrees(x: str, y: str, srid: int) -> Column:
    """Convert two projected coordinate columns to an (x, y) struct of longitude and latitude."""
    return F.expr(
        _points_to_degrees_sql(f"array(named_struct('x', {x}, 'y', {y}))", srid) + "[0]"
    )


def polygons_to_degrees(polygons: str, srid: int) -> Column:
    return F.expr(
        f"transform({polygons}, polygon -> transform(polygon, ring -> {_points_to_degrees_sql('ring', srid)}))"
    )


def _points_to_degrees_sql(points: str, srid: int) -> str:
    """Build the inverse projection SQL. One ``transform`` per step computes each intermediate value once per point."""
    if srid not in ZONES:
        raise ValueError(f"unknown SRID {srid}; known are {sorted(ZONES)}")
    for x, y in _inverse_projection_steps(ZONES[srid]):
        points = f"transform({points}, p -> named_struct('x', {x}, 'y', {y}))"
    return points


def _inverse_projection_steps(zone: TransverseMercator) -> list[tuple[str, str]]:
    """Return the (x, y) SQL expressions over a point ``p`` for each step of the inverse projection.

    The steps map to the normalized plane, the conformal sphere, spherical angles and finally the ellipsoid.
    """
    n = 1 / (2 * zone.inverse_flattening - 1)
    radius = zone.scale * zone.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    sphere_coeffs = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
        17 * n**3 / 480 - 37 * n**4 / 840,
        4397 * n**4 / 161280,
    )
    latitude_coeffs = (
        2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
        7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
        56 * n**3 / 15 - 136 * n**4 / 35,
        4279 * n**4 / 630,
    )
    meridian_coeffs = (
        -3 * n / 2 + 9 * n**3 / 16,
        15 * n**2 / 16 - 15 * n**4 / 32,
        -35 * n**3 / 48,
        315 * n**4 / 512,
    )
    origin_lat = math.radians(zone.origin_latitude)
    origin_arc = origin_lat + sum(
        c * math.sin(2 * j * origin_lat) for j, c in enumerate(meridian_coeffs, start=1)
    )
    unit_scale = double_literal(zone.metres_per_unit / radius)
    return [
        (
            f"p.x * {unit_scale} - {double_literal(zone.false_easting / radius)}",
            f"p.y * {unit_scale} + {double_literal(origin_arc - zone.false_northing / radius)}",
        ),
        (
            f"p.x - {_series_sql(sphere_coeffs, 'cos({0} * p.y) * sinh({0} * p.x)')}",
            f"p.y - {_series_sql(sphere_coeffs, 'sin({0} * p.y) * cosh({0} * p.x)')}",
        ),
        ("atan2(sinh(p.x), cos(p.y))", "asin(sin(p.y) / cosh(p.x))"),
        (
            f"degrees(p.x) + {double_literal(zone.origin_longitude)}",
            f"degrees(p.y + {_series_sql(latitude_coeffs, 'sin({0} * p.y)')})",
        ),
    ]


def _series_sql(coefficients: Sequence[float], term: str) -> str:
    return (
        "("
        + " + ".join(
            f"{double_literal(c)} * {term.format(2 * j)}"
            for j, c in enumerate(coefficients, 1)
        )
        + ")"
    )
