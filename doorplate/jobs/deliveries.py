"""Steps shared by the jobs that load a folder of zip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.jobs.reports import write_report
from doorplate.operators.keys import top_n_per_key
from doorplate.sources.archives import get_archive_errors, unpack_records
from doorplate.sources.dbase import POSITION_COLUMNS
from doorplate.sources.files import read_files
from doorplate.storage.store import Store


class EmptyDeliveryError(ValueError):
    """Raised when a folder meant to replace a stored table contains no readable archive."""


def unpack_folder(
    store: Store, folder: str, table: str, with_shapes: bool = False
) -> DataFrame:
    """The record runs of a folder's archives. Unreadable ones are listed in reports/<table>/unreadable_archives."""
    archives = read_files(store.spark, folder, ".zip").withColumnRenamed(
        "file_id", "archive_id"
    )
    batches = unpack_records(archives, with_shapes)
    report_unreadable(store, table, batches)
    if store.exists(table) and batches.where("problem IS NULL").isEmpty():
        raise EmptyDeliveryError(
            f"{folder} has no readable archive, so the stored tables are left as they are"
        )
    return batches


def report_unreadable(store: Store, table: str, unpacked_df: DataFrame) -> None:
    write_report(
        store, f"reports/{table}/unreadable_archives", get_archive_errors(unpacked_df)
    )


def get_latest_records(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by objectid, keeping the last record from the newest archive. Null objectids are dropped."""
    return top_n_per_key(
        raw_df.where("objectid IS NOT NULL"),
        ["objectid"],
        [F.desc(name) for name in POSITION_COLUMNS],
        1,
    )


def get_discarded_records(raw_df: DataFrame) -> DataFrame:
    """Return (archive_id, record_no, objectid, reason) for the records that ``get_latest_records`` drops."""
    record_ids = raw_df.select(*POSITION_COLUMNS, "objectid")
    discarded_df = record_ids.join(
        get_latest_records(record_ids), list(POSITION_COLUMNS), "left_anti"
    )
    return discarded_df.withColumn(
        "reason", F.expr("IF(objectid IS NULL, 'no id', 'superseded')")
    )
