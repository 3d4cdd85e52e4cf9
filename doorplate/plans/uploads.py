"""Queries over the uploaded CSV datasets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier
from doorplate.functions.text import slug
from doorplate.jobs import workflows
from doorplate.jobs.reports import write_report
from doorplate.jobs.tables import GAZETTEER
from doorplate.jobs.uploads import (
    QUARANTINE,
    load_uploads,
    read_upload_folder,
    get_upload_table_names,
)
from doorplate.operators.dates import detect_date_columns
from doorplate.operators.joins import lookup_join
from doorplate.operators.linking import link
from doorplate.operators.review import count_rows_by_address
from doorplate.operators.uploads import (
    describe_uploads,
    infer_schemas,
    get_job_cells,
    get_job_columns,
    parse_files,
    get_rejected_records,
    build_typed_table,
)
from doorplate.plans.inputs import Inputs
from doorplate.session import run_concurrently, create_small_dataframe
from doorplate.storage.scratch import repartition_small_input

_SHARED_COLUMNS = """
    job_id bigint, file_id bigint, record_no bigint, record_key string, complete_address string, null_cells int,
    address_id string, match_confidence double"""
_LOADED_COLUMNS = (
    "job_id",
    "table_name",
    "file_id",
    "record_no",
    "record_key",
    "complete_address",
    "null_cells",
)


def split_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV record's cells, flagging and quarantining records whose field count differs from the header's."""
    inputs = Inputs(spark, data_dir)
    parsed = _parse_uploads(inputs)
    write_report(inputs.store, QUARANTINE, get_rejected_records(parsed))
    return parsed.where("record_no > 0").select(
        "file_id", "record_no", "job_id", "cells", "field_count", "well_formed"
    )


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's column names and types from all of its files."""
    return infer_schemas(_parse_uploads(Inputs(spark, data_dir))).selectExpr(
        "job_id",
        "column_no",
        "raw_name",
        "column_name",
        "inferred_type",
        "value_count AS record_count",
    )


def infer_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each column of each dataset holds free-form dates, timestamps or neither."""
    parsed = _parse_uploads(Inputs(spark, data_dir))
    join_keys = ["job_id", "column_no"]
    return get_job_columns(parsed).join(
        detect_date_columns(repartition_small_input(get_job_cells(parsed)), join_keys),
        join_keys,
    )


def load_messy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset as a typed, keyed table and return the records of all accepted datasets."""
    inputs = Inputs(spark, data_dir)
    tables = workflows.link_uploads(
        inputs.store, inputs.table("upload_jobs"), load=_write_to_inbox(inputs)
    )
    return _union_job_tables(inputs, tables).select(*_LOADED_COLUMNS)


def load_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load datasets with custom quoting, encodings and date formats, and return each record with its dates."""
    inputs = Inputs(spark, data_dir)
    jobs = inputs.table("legacy_jobs")
    table_names = get_upload_table_names(jobs)
    inbox = _write_to_inbox(inputs, "legacy_files")
    uploads = load_uploads(
        inputs.store,
        jobs,
        read_upload_folder(spark, inbox, table_names),
        free_form_dates=True,
    )
    tables = {
        upload.job_id: table_names[upload.job_id]
        for upload in uploads
        if not upload.refusal
    }
    return _union_job_tables(inputs, tables, "legacy_jobs").select(
        *_LOADED_COLUMNS, "date_values"
    )


def link_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, block and link every dataset with the stock model, and return the records with their address matches."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    jobs = inputs.table("upload_jobs")
    run_concurrently(
        spark,
        lambda: inputs.stock_store(GAZETTEER),
        lambda: workflows.link_uploads(store, jobs, load=_write_to_inbox(inputs)),
    )
    tables = workflows.link_uploads(store, jobs, block=True, link=True)
    return _union_job_tables(inputs, tables).select(
        "job_id",
        "table_name",
        "record_key",
        "complete_address",
        "address_id",
        "match_confidence",
    )


def join_tables_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings, uploaded records and distinct datasets linked to each address."""
    inputs = Inputs(spark, data_dir)
    parsed = _parse_uploads(inputs)
    address_columns = ["complete_address", "address_id"]
    datasets = [
        inputs.filings.selectExpr(
            *address_columns, "'filing' AS kind", "BIGINT(NULL) AS data_set"
        )
    ] + [
        build_typed_table(upload, parsed).selectExpr(
            *address_columns, "'upload' AS kind", f"{upload.job_id} AS data_set"
        )
        for upload in describe_uploads(inputs.table("upload_jobs"), parsed)
        if not upload.refusal
    ]
    address_counts = (
        reduce(DataFrame.unionByName, datasets)
        .groupBy(*address_columns, "kind", "data_set")
        .count()
    )
    linked = link(address_counts, inputs.gazetteer, inputs.stock_model)
    return count_rows_by_address(linked, inputs.gazetteer, kinds=["filing", "upload"])


def _parse_uploads(inputs: Inputs) -> DataFrame:
    return parse_files(inputs.table("upload_jobs"), inputs.table("upload_files"))


def _write_to_inbox(inputs: Inputs, files_table: str = "upload_files") -> str:
    return inputs.inbox(files_table, "file_id", ".csv", subfolder="job_id")


def _union_job_tables(
    inputs: Inputs, tables: Mapping[int, str], jobs_table: str = "upload_jobs"
) -> DataFrame:
    """Union the job tables on their shared columns, adding job_id, table_name and date_values as strings."""
    empty_df = create_small_dataframe(
        inputs.spark, [], f"{_SHARED_COLUMNS}, date_values array<string>"
    )

    def select_shared_columns(job_id: int, df: DataFrame) -> DataFrame:
        date_columns = [
            identifier(name)
            for name, dtype in df.dtypes
            if dtype in ("date", "timestamp_ntz")
        ]
        date_values = F.array(
            *(F.expr(f"nvl(STRING({name}), '')") for name in date_columns)
        )
        return df.select(F.lit(job_id), *empty_df.columns[1:-1], date_values)

    job_dfs = (
        select_shared_columns(job_id, inputs.store.read(table))
        for job_id, table in tables.items()
    )
    table_names = inputs.table(jobs_table).select(
        "job_id", slug("job_name").alias("table_name")
    )
    return lookup_join(
        reduce(DataFrame.union, job_dfs, empty_df), table_names, ["job_id"]
    )
