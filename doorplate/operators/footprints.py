"""Transformations from raw shapefile records to curated building footprints with addresses and lon/lat geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.geometry import group_rings, has_valid_rings, multipolygon
from doorplate.functions.projection import (
    DEGREES_SRID,
    STATE_PLANE_SRID,
    polygons_to_degrees,
)
from doorplate.functions.values import round_to_long
from doorplate.sources.schemas import FOOTPRINT_FIELDS

DEFAULT_LOCALITY = "Chicago, IL"

# Ids and counts, which a shapefile can store only as floating-point numbers.
INTEGER_COLUMNS = (
    "building_id",
    "from_address",
    "to_address",
    "stories",
    "original_building_id",
    "number_of_units",
    "number_of_stories",
    "year_built",
    "building_square_footage",
)


def with_geometry(shapes: DataFrame, srid: int = STATE_PLANE_SRID) -> DataFrame:
    """Convert ``rings`` to the multipolygon column ``geom``, dropping rows with invalid rings."""
    polygons = (
        shapes.where(has_valid_rings("rings"))
        .withColumn("geom", evaluate_once(group_rings("rings")))
        .drop("rings")
    )
    return polygons.withColumn("geom", multipolygon("geom", F.lit(srid)))


def reproject_to_lon_lat(
    footprints: DataFrame, srid: int = STATE_PLANE_SRID
) -> DataFrame:
    """Reproject ``geom`` to longitude and latitude. Fails if ``srid`` is unknown or a row has a different SRID."""
    srid_error = F.raise_error(
        F.format_string(f"expected SRID {srid} but found %s", "geom.srid")
    )
    validated = footprints.withColumn(
        "geom",
        F.when(F.col("geom.srid") == srid, F.col("geom.polygons")).otherwise(
            srid_error
        ),
    )
    reprojected = validated.withColumn(
        "geom", evaluate_once(polygons_to_degrees("geom", srid))
    )
    return reprojected.withColumn("geom", multipolygon("geom", F.lit(DEGREES_SRID)))


def curate_attributes(shapes: DataFrame, locality: str = DEFAULT_LOCALITY) -> DataFrame:
    """Rename and round the attributes and add complete_address. Any ``rings`` or ``geom`` column is placed last.

    House number ranges are abbreviated, e.g. '198-04'. A from_address of 0 means the building has no address.
    """
    geom_cols = [name for name in ("rings", "geom") if name in shapes.columns]
    renamed = shapes.selectExpr(
        *(f"{field.raw_name} AS {field.curated_name}" for field in FOOTPRINT_FIELDS),
        *geom_cols,
    )
    number = F.expr(
        "concat(from_address, IF(from_address = to_address, '', concat('-', right(to_address, 2))))"
    )
    street = [
        F.expr(f"coalesce({name}, '')")
        for name in ("street_direction", "street_name", "street_type")
    ]
    address = F.concat_ws(" ", number, *street, F.lit(locality))
    return (
        renamed.withColumns(
            {name: round_to_long(F.col(name)) for name in INTEGER_COLUMNS}
        )
        .withColumn(
            "complete_address",
            F.when(F.expr("from_address != 0 AND to_address IS NOT NULL"), address),
        )
        .selectExpr(
            *(field.curated_name for field in FOOTPRINT_FIELDS),
            "complete_address",
            *geom_cols,
        )
    )


def curate_footprints(
    shapes: DataFrame, srid: int = STATE_PLANE_SRID, locality: str = DEFAULT_LOCALITY
) -> DataFrame:
    """Build the 44-column footprint table: curated attributes, complete_address, null address_id and lon/lat geom."""
    attributes = curate_attributes(shapes, locality).withColumn(
        "address_id", F.lit(None).cast("string")
    )
    return reproject_to_lon_lat(with_geometry(attributes, srid), srid)


def street_address(locality: str = DEFAULT_LOCALITY) -> Column:
    """Strip the locality from complete_address so that an unknown city is not parsed as part of the street."""
    return F.left("complete_address", F.length("complete_address") - len(locality) - 1)


def explode_rings(footprints: DataFrame) -> DataFrame:
    """Return (id, srid, polygon_no, ring_no, ring) for each ring. Numbering is 1-based, so holes start at 2."""
    polygons = footprints.selectExpr(
        "id", "geom.srid", "posexplode(geom.polygons) AS (polygon_index, polygon)"
    )
    rings = polygons.selectExpr("*", "posexplode(polygon) AS (ring_index, ring)")
    return rings.selectExpr(
        "id",
        "srid",
        "polygon_index + 1 AS polygon_no",
        "ring_index + 1 AS ring_no",
        "ring",
    )


def explode_vertices(footprints: DataFrame) -> DataFrame:
    """Return (id, polygon_no, ring_no, vertex_no, x, y) for each vertex, including closing vertices."""
    points = explode_rings(footprints).selectExpr(
        "*", "posexplode(ring) AS (vertex_index, point)"
    )
    return points.selectExpr(
        "id",
        "polygon_no",
        "ring_no",
        "vertex_index + 1 AS vertex_no",
        "point.x",
        "point.y",
    )
