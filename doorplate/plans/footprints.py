"""Queries that load building footprints and join them to addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.geometry import bounding_box, signed_area
from doorplate.jobs import footprints as jobs
from doorplate.jobs.tables import GAZETTEER
from doorplate.operators import ranges, spatial
from doorplate.operators.footprints import (
    curate_attributes,
    reproject_to_lon_lat,
    explode_rings,
    explode_vertices,
    with_geometry,
)
from doorplate.operators.gazetteer import curate_points
from doorplate.operators.joins import lookup_join
from doorplate.operators.nearest import find_nearest_points
from doorplate.plans.inputs import Inputs
from doorplate.session import run_concurrently
from doorplate.sources.dbase import POSITION_COLUMNS
from doorplate.sources.exports import export_footprints
from doorplate.sources.schemas import FOOTPRINT_TYPES
from doorplate.storage.scratch import reuse, repartition_small_input

_GEOMETRY_SUMMARY = (
    "size(geom.polygons) AS polygon_count",
    "geom.min_x AS min_longitude",
    "geom.min_y AS min_latitude",
    "geom.max_x AS max_longitude",
    "geom.max_y AS max_latitude",
)


def shapefile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zipped shapefiles into one raw table and return each shape's main attributes and bounding box."""
    inputs = Inputs(spark, data_dir)
    raw = jobs.ingest_shapes(
        inputs.store,
        _shape_inbox(inputs),
        declared={**FOOTPRINT_TYPES, "objectid": "double"},
    )
    attributes = [
        "objectid",
        "f_add1",
        "t_add1",
        "st_name1",
        "bldg_name1",
        "stories",
        "bldg_creat",
    ]
    counts = [
        F.size("rings").alias("ring_count"),
        F.size(F.flatten("rings")).alias("vertex_count"),
    ]
    return raw.select(
        *POSITION_COLUMNS, *attributes, *counts, *bounding_box("flatten(rings)")
    )


def load_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped shapefiles into the curated footprint table and return its main columns."""
    inputs = Inputs(spark, data_dir)
    return jobs.load_footprints(inputs.store, _shape_inbox(inputs)).selectExpr(
        "id",
        "building_id",
        "building_status",
        "stories",
        "building_creation_date",
        "complete_address",
        *_GEOMETRY_SUMMARY,
    )


def curate_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated footprint table from the raw building shapes and return it with a geometry summary."""
    inputs = Inputs(spark, data_dir)
    footprints = jobs.store_footprints(inputs.store, inputs.table("building_shapes"))
    return footprints.selectExpr("* EXCEPT (geom)", *_GEOMETRY_SUMMARY)


def footprint_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's address, with a single house number or a range."""
    return _load_buildings(Inputs(spark, data_dir)).select(
        "id", "from_address", "to_address", "complete_address"
    )


def promote_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rings of each valid geometry, grouped into polygons and holes, with their areas."""
    rings = explode_rings(Inputs(spark, data_dir).footprints)
    measures = [
        F.size("ring").alias("vertex_count"),
        F.abs(signed_area("ring")).alias("area_sq_feet"),
    ]
    return rings.select("id", "polygon_no", "ring_no", *measures, "srid")


def reproject_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each valid geometry, reprojected to longitude and latitude."""
    vertices = explode_vertices(
        reproject_to_lon_lat(Inputs(spark, data_dir).footprints)
    )
    return vertices.withColumnsRenamed({"x": "longitude", "y": "latitude"})


def footprints_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid shapes to CSV with geometry as text, then read them back and summarise them."""
    inputs = Inputs(spark, data_dir)
    reloaded = export_footprints(
        inputs.store,
        "exports/footprints",
        with_geometry(repartition_small_input(inputs.table("building_shapes"))),
    )
    return reloaded.selectExpr(
        *(
            "objectid",
            "st_name1",
            "bldg_name2",
            "comments",
            "bldg_creat",
            "shape_area",
            "geom_text",
        ),
        "size(geom.polygons) AS polygon_count",
        "size(flatten(geom.polygons)) AS ring_count",
        "size(flatten(flatten(geom.polygons))) AS vertex_count",
        "geom.polygons[0][0][0].x AS first_x",
        "geom.polygons[0][0][0].y AS first_y",
    )


def spatial_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the spatial index of 250-foot grid cells that intersect each footprint's bounding box."""
    inputs = Inputs(spark, data_dir)
    return jobs.index_footprints(inputs.store, inputs.footprints)


def link_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the stored footprints to the gazetteer by address."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    shapes = inputs.table("building_shapes")
    run_concurrently(
        spark,
        lambda: inputs.stock_store(GAZETTEER),
        lambda: jobs.store_footprints(store, shapes),
    )
    return jobs.link_footprints(store).select(
        "id", "complete_address", "address_id", "match_confidence"
    )


def points_in_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each address point to every footprint that contains it."""
    inputs = Inputs(spark, data_dir)
    matches = spatial.find_points_in_footprints(
        _load_points(inputs), inputs.footprints, carry=["building_status"]
    )
    return matches.select("point_id", "footprint_id", "address_id", "building_status")


def footprint_range_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address points within each building's house number range."""
    inputs = Inputs(spark, data_dir)
    return ranges.find_footprint_range_points(
        _load_buildings(inputs), _load_points(inputs)
    )


def nearest_address_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's nearest address point within 500 feet."""
    inputs = Inputs(spark, data_dir)
    points = _load_points(inputs)
    nearest = find_nearest_points(
        _load_buildings(inputs).select("id", "x_coordinate", "y_coordinate"), points
    )
    address_lookup = points.selectExpr(
        "id AS point_id", "address_id", "complete_address"
    )
    return lookup_join(reuse(nearest), address_lookup, ["point_id"]).selectExpr(
        "id AS footprint_id", *address_lookup.columns, "distance_feet"
    )


def overlapping_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return footprint pairs with overlapping bounding boxes, which may be duplicate or superseded buildings."""
    shapes = repartition_small_input(Inputs(spark, data_dir).table("building_shapes"))
    return spatial.find_overlapping_footprints(
        with_geometry(
            shapes.selectExpr("objectid AS id", "bldg_id AS building_id", "rings")
        )
    )


def filings_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address points in each building and the filings and filers linked to them."""
    inputs = Inputs(spark, data_dir)
    totals = spatial.count_records_per_footprint(
        inputs.linked_filings("filer_id"),
        "filer_id",
        _load_points(inputs),
        inputs.footprints,
    )
    return totals.withColumnsRenamed(
        {"record_count": "filing_count", "owner_count": "filer_count"}
    )


def _shape_inbox(inputs: Inputs) -> str:
    return inputs.inbox("shape_archives", "archive_id", ".zip")


def _load_buildings(inputs: Inputs) -> DataFrame:
    """Load all buildings, including those without a valid geometry."""
    return curate_attributes(inputs.table("building_shapes"))


def _load_points(inputs: Inputs) -> DataFrame:
    return curate_points(inputs.table("address_points"))
