"""Queries that load, refresh and validate the gazetteer and build its block table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.jobs import workflows
from doorplate.jobs import gazetteer as jobs
from doorplate.jobs.deliveries import report_unreadable
from doorplate.jobs.tables import (
    GAZETTEER,
    block_table_name,
    read_blocks,
    update_blocks,
)
from doorplate.model import load_model
from doorplate.operators import gazetteer as operators
from doorplate.operators.blocking import with_block_key_sets
from doorplate.plans.inputs import ALL_COLUMNS, Inputs
from doorplate.session import run_concurrently
from doorplate.sources.archives import list_members, unpack_records
from doorplate.sources.dbase import POSITION_COLUMNS, compare_headers
from doorplate.sources.schemas import POINT_TYPES

# Fields that only some regions provide.
OPTIONAL_POINT_TYPES = {
    "field_chk": "boolean",
    "elev_ft": "double",
    "batch_no": "double",
}


def zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the DBF and shapefile members of every downloaded archive, with size and digest."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store

    def list_readable_members(archive_kind: str, table: str) -> DataFrame:
        members = list_members(inputs.table(table))
        report_unreadable(store, table, members)
        return (
            members.where("problem IS NULL")
            .select(F.lit(archive_kind).alias("archive_kind"), "*")
            .drop("problem")
        )

    point_members, shape_members = run_concurrently(
        spark,
        lambda: list_readable_members("points", "point_archives"),
        lambda: list_readable_members("shapes", "shape_archives"),
    )
    return point_members.unionByName(shape_members)


def dbf_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of each delivered DBF file, flagging the fields common to all files."""
    fields = compare_headers(
        unpack_records(Inputs(spark, data_dir).table("point_archives"))
    )
    type_columns = ["dbf_type", "width", "decimals"]
    return fields.select(
        "archive_id",
        "field_no",
        "raw_name",
        "column_name",
        *type_columns,
        "data_type",
        "in_all_files",
    )


def dbf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest zipped DBF files with differing schemas into one raw table and return its main columns."""
    inputs = Inputs(spark, data_dir)
    raw = jobs.ingest_points(
        inputs.store, _point_inbox(inputs), {**POINT_TYPES, **OPTIONAL_POINT_TYPES}
    )
    address_columns = [
        "objectid",
        "addressid",
        "addrno",
        "stname",
        "zip5",
        "cmpaddabrv",
        "addrlastli",
    ]
    return raw.select(
        *POSITION_COLUMNS,
        *address_columns,
        "xposition",
        "yposition",
        "longitude",
        "edittime",
        *OPTIONAL_POINT_TYPES,
    )


def gazetteer_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw address points to the 56-column gazetteer schema."""
    return operators.curate_points(Inputs(spark, data_dir).table("address_points"))


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gazetteer from only the delivered archives and return its main columns."""
    inputs = Inputs(spark, data_dir)
    return jobs.build_gazetteer(inputs.store, _point_inbox(inputs)).select(
        "id",
        "address_id",
        "street_name",
        "zipcode",
        "pin",
        "edit_time",
        "complete_address",
        "longitude",
        "latitude",
    )


def refresh_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered archives into a gazetteer built from the address points; return each row's change type."""
    inputs = Inputs(spark, data_dir)
    merged = load_and_merge_delivery(
        inputs, lambda: inputs.save(GAZETTEER, ALL_COLUMNS)
    )
    return merged.select(
        "id", *operators.CHANGE_DETECTION_COLUMNS, "change_kind", "old_address"
    )


def block_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gazetteer's block keys using the default model."""
    return (
        Inputs(spark, data_dir)
        .stock_store(GAZETTEER)
        .read(block_table_name(GAZETTEER))
        .select("block_key", "id")
    )


def update_block_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored block table after a refresh and return the inserted and deleted keys."""
    inputs = Inputs(spark, data_dir)
    load_and_merge_delivery(
        inputs, lambda: inputs.stock_store(GAZETTEER, columns=ALL_COLUMNS)
    )
    changes = update_blocks(inputs.store, GAZETTEER)
    return changes.where("change_kind != 'update'").select(
        "block_key", "id", "change_kind"
    )


def prepare_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, train a model, build the block table and return each point's learned block keys."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    _, inbox = run_concurrently(
        spark, lambda: inputs.save(GAZETTEER, ALL_COLUMNS), lambda: _point_inbox(inputs)
    )
    training_input = workflows.TrainingInput(
        inputs.vocabulary, inputs.table("labelled_pairs"), inputs.table("label_files")
    )
    workflows.prepare_gazetteer(
        store, load=inbox, train=training_input, messy=inputs.filings, block=True
    )

    model = load_model(store)
    points_with_keys = with_block_key_sets(
        store.read(GAZETTEER), read_blocks(store, GAZETTEER, model)
    )
    return points_with_keys.select(
        "id", "complete_address", "block_keys", F.lit(model.model_id).alias("model_id")
    )


def gazetteer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points with duplicate addresses, which cause an address's links to be split across points."""
    inputs = Inputs(spark, data_dir)
    return operators.find_duplicate_points(inputs.gazetteer, inputs.vocabulary)


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points whose longitude and latitude disagree with their state-plane position, with expected values."""
    return operators.find_coordinate_mismatches(Inputs(spark, data_dir).gazetteer)


def street_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and store the street intersections in ``grid_points``, with the closest pair of points for each."""
    inputs = Inputs(spark, data_dir)
    return jobs.store_corners(
        inputs.store,
        operators.curate_points(inputs.table("grid_points")),
        inputs.vocabulary,
    )


def load_and_merge_delivery(
    inputs: Inputs, init_gazetteer: Callable[[], object]
) -> DataFrame:
    """Load the delivery while ``init_gazetteer`` writes the initial gazetteer, then merge the two."""
    store = inputs.store
    _, delivery = run_concurrently(
        inputs.spark,
        init_gazetteer,
        lambda: jobs.load_delivery(store, _point_inbox(inputs)),
    )
    return jobs.merge_delivery(store, delivery)


def _point_inbox(inputs: Inputs) -> str:
    return inputs.inbox("point_archives", "archive_id", ".zip")
