"""Load uploaded CSV datasets into the store."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.text import slugify
from doorplate.jobs.linking import store_messy_table
from doorplate.jobs.reports import write_report
from doorplate.operators.uploads import (
    MAX_JOBS,
    RECORD_KEY,
    Upload,
    describe_uploads,
    parse_files,
    get_rejected_records,
    build_typed_table,
)
from doorplate.session import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from doorplate.sources.files import read_files
from doorplate.sources.schemas import TABLE_SCHEMAS
from doorplate.storage import filesystem
from doorplate.storage.store import Store

log = logging.getLogger(__name__)

QUARANTINE = "reports/uploads/quarantine"
REJECTED_JOBS = "reports/uploads/refused"


class RejectedUploadError(ValueError):
    """Raised when a dataset is unreadable, is missing a configured column, or has an empty or duplicate key."""


def get_upload_table_names(jobs: DataFrame) -> dict[int, str]:
    """Map each job_id to its stored table name. Names include the ID because job name slugs can collide."""
    job_rows = collect_bounded(
        jobs.select("job_id", "job_name"), MAX_JOBS, "upload jobs"
    )
    return {
        job_id: _upload_table_name(job_id, slugify(name))
        for job_id, name in sorted(job_rows)
    }


def read_upload_folder(
    spark: SparkSession, folder: str, job_ids: Iterable[int]
) -> DataFrame:
    """Read <folder>/<job_id>/*.csv for the given jobs with ``files.read_files``, adding a job_id column."""

    def read_job_files(job_id: int) -> DataFrame:
        files = read_files(spark, f"{folder}/{job_id}", ".csv")
        return files.select(
            "file_id", F.lit(job_id), "uri", "file_name", "payload", "too_large"
        )

    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    subfolders = set(filesystem.list_names(spark, folder))
    job_files = map_concurrently(
        spark,
        read_job_files,
        [job_id for job_id in job_ids if str(job_id) in subfolders],
    )
    schema = "file_id bigint, job_id bigint, uri string, file_name string, payload binary, too_large boolean"
    return reduce(DataFrame.union, job_files, create_small_dataframe(spark, [], schema))


def load_uploads(
    store: Store,
    jobs: DataFrame,
    files: DataFrame,
    lossless: bool = False,
    free_form_dates: bool = False,
) -> list[Upload]:
    """Overwrite each job's typed table and return the upload metadata for all jobs.

    ``jobs`` may specify quote_char and text_encoding; see ``describe_uploads`` for the options. A rejected job
    keeps its existing table, if any, and is reported with the reason in reports/uploads/refused. Records that do
    not match their job's header are written to reports/uploads/quarantine.
    """
    parsed = parse_files(jobs, files)
    uploads, _ = run_concurrently(
        store.spark,
        lambda: describe_uploads(jobs, parsed, lossless, free_form_dates),
        lambda: write_report(store, QUARANTINE, get_rejected_records(parsed)),
    )
    rejection_reasons = {
        upload.job_id: upload.refusal for upload in uploads if upload.refusal
    }
    store.note(REJECTED_JOBS, reasons=rejection_reasons)
    for job_id, reason in rejection_reasons.items():
        log.warning("job %s is refused: %s", job_id, reason)

    def load_upload(upload: Upload) -> None:
        store_messy_table(
            store,
            _upload_table_name(upload.job_id, upload.table_name),
            build_typed_table(upload, parsed),
            RECORD_KEY,
        )

    map_concurrently(
        store.spark, load_upload, [upload for upload in uploads if not upload.refusal]
    )
    return uploads


def load_csv(
    store: Store,
    name: str,
    path: str,
    address_fields: Sequence[str],
    key_field: str | None = None,
    delimiter: str = ",",
    encoding: str = "utf-8",
    lossless: bool = False,
    quote: str | None = '"',
    free_form_dates: bool = False,
) -> str:
    """Load one dataset from a CSV file or folder and return its table name. Raise if the upload is rejected."""
    settings = (
        0,
        name,
        key_field,
        list(address_fields),
        delimiter,
        quote,
        encoding.lower(),
    )
    job = create_small_dataframe(store.spark, [settings], TABLE_SCHEMAS["legacy_jobs"])
    files = read_files(store.spark, path, suffix="").withColumn(
        "job_id", F.lit(0).cast("bigint")
    )
    [upload] = load_uploads(store, job, files, lossless, free_form_dates)
    if upload.refusal:
        raise RejectedUploadError(f"{name} was not loaded: {upload.refusal}")
    return _upload_table_name(upload.job_id, upload.table_name)


def _upload_table_name(job_id: int, table_name: str) -> str:
    return f"uploads/{job_id}_{re.sub('[^a-z0-9_]', '', table_name)[:100]}"
