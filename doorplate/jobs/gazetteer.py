"""Build and refresh the stored gazetteer from zipped DBF exports of address points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.jobs.deliveries import (
    get_latest_records,
    get_discarded_records,
    unpack_folder,
)
from doorplate.jobs.reports import write_report
from doorplate.jobs.tables import GAZETTEER, store_table
from doorplate.model import Vocabulary
from doorplate.operators.corners import find_street_corners
from doorplate.operators.gazetteer import curate_points, detect_delivery_changes
from doorplate.operators.joins import join_with_broadcast_guard
from doorplate.operators.keys import upsert
from doorplate.session import run_concurrently
from doorplate.sources.dbase import parse_typed_records
from doorplate.sources.schemas import POINT_TYPES
from doorplate.storage.scratch import materialize
from doorplate.storage.store import TableLayout, Store

RAW_POINTS = "raw_points"
CORNERS = "corners"
GAZETTEER_CHANGES = "reports/gazetteer/changes"
GAZETTEER_LAYOUT = TableLayout(search_by=["address_id", "pin", "id"])


def ingest_points(
    store: Store, folder: str, declared: Mapping[str, str] = POINT_TYPES
) -> DataFrame:
    """Overwrite the raw point table with all records and fields from the folder's archives."""
    return store.replace(
        RAW_POINTS,
        parse_typed_records(unpack_folder(store, folder, RAW_POINTS), declared),
    )


def store_gazetteer(store: Store, gazetteer: DataFrame, **properties) -> DataFrame:
    """Overwrite the gazetteer with curated points, using a layout optimized for ``find_points``."""
    return store_table(
        store, GAZETTEER, gazetteer, "id", GAZETTEER_LAYOUT, **properties
    )


def load_delivery(store: Store, folder: str) -> DataFrame:
    """A folder's archives as curated points, one per id. The other records go to reports/gazetteer/set_aside."""
    raw_df = ingest_points(store, folder)
    delivery, _ = run_concurrently(
        store.spark,
        lambda: materialize(curate_points(get_latest_records(raw_df))),
        lambda: write_report(
            store, "reports/gazetteer/set_aside", get_discarded_records(raw_df)
        ),
    )
    return delivery


def build_gazetteer(store: Store, folder: str) -> DataFrame:
    """Overwrite the gazetteer with the points from a folder's archives."""
    return store_gazetteer(store, load_delivery(store, folder))


def merge_delivery(store: Store, delivery: DataFrame) -> DataFrame:
    """Upsert delivered points by id, and return the gazetteer with each row's change_kind and old_address."""
    existing_df = store.read(GAZETTEER)
    changes = store.replace(
        GAZETTEER_CHANGES, detect_delivery_changes(existing_df, delivery)
    )
    merged_df = store_gazetteer(
        store,
        upsert(existing_df, delivery, ["id"]),
        previous_load_id=store.properties(GAZETTEER)["load_id"],
        merged_rows=GAZETTEER_CHANGES,
    )
    return join_with_broadcast_guard(merged_df, changes, ["id"], "left").withColumns(
        {
            "change_kind": F.expr("coalesce(change_kind, 'kept')"),
            "old_address": F.expr(
                "IF(change_kind IS NULL, complete_address, old_address)"
            ),
        }
    )


def store_corners(
    store: Store, gazetteer: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Overwrite the corners table with the result of ``find_street_corners``, optimized for lookup by either street."""
    layout = TableLayout(search_by=["left_street", "right_street"])
    return store.replace(CORNERS, find_street_corners(gazetteer, vocabulary), layout)


def find_points(
    store: Store, pin: str | None = None, address_id: str | None = None
) -> DataFrame:
    """Look up gazetteer rows by parcel number or business key, skipping files that do not contain the value."""
    points = store.read(GAZETTEER)
    for column, value in (("pin", pin), ("address_id", address_id)):
        points = points if value is None else points.where(F.col(column) == value)
    return points
