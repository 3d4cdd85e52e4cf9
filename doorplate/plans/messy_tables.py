"""Queries for profiling, type casting, key generation and validation, and address parsing on messy tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions import text
from doorplate.operators import ordering
from doorplate.operators.keys import find_key_violations
from doorplate.operators.parsing import with_components
from doorplate.operators.profiling import (
    cast_columns,
    profile_columns,
    rejections_by_type,
)
from doorplate.plans.inputs import FILINGS, Inputs, with_filing_address
from doorplate.storage.scratch import repartition_small_input

FILING_TYPES = {
    "house_no": "integer",
    "amount": "integer",
    "spare": "integer",
    "fee": "float",
    "exempt": "boolean",
    "recorded_at": "timestamp",
    "filed_on": "date",
    "closed_at": "date",
}
PROPOSED_KEYS = (
    ("address_points", "objectid"),
    ("address_points", "addressid"),
    (FILINGS, "filing_id"),
    ("geocode_requests", "request_id"),
)


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures for each string column of the filings and each candidate type."""
    return rejections_by_type(_profile_filings(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the first compatible type for each string column of the filings, plus a lossless fallback if needed."""
    return _profile_filings(spark, data_dir).select(
        "column_name", "inferred_type", "lossless_type", "empty_count"
    )


def cast_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the filings' string columns to their declared types and count cast failures per row."""
    typed = cast_columns(
        repartition_small_input(Inputs(spark, data_dir).table(FILINGS)), FILING_TYPES
    )
    return typed.select("filing_id", *FILING_TYPES, "rejected_cells")


def add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the requests, including redeliveries, in order of receipt."""
    return ordering.add_surrogate_key(
        Inputs(spark, data_dir).table("geocode_requests"), ["received_at", "request_id"]
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in each of the ``PROPOSED_KEYS``."""
    inputs = Inputs(spark, data_dir)
    violations = (
        find_key_violations(inputs.table(table), key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, key in PROPOSED_KEYS
    )
    return reduce(DataFrame.unionByName, violations)


def compose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each filing's address fields into a single string for matching."""
    return with_filing_address(Inputs(spark, data_dir).table(FILINGS)).select(
        "filing_id", "complete_address"
    )


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spaces, line breaks, surrounding quotes and case in each request's address."""
    requests = Inputs(spark, data_dir).requests()
    return requests.select(
        "request_id", text.normalize_address("address").alias("normalized")
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each filing's address into standardized components."""
    inputs = Inputs(spark, data_dir)
    return with_components(inputs.filings, inputs.vocabulary).select(
        "filing_id", "parts.*"
    )


def _profile_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    filings = repartition_small_input(Inputs(spark, data_dir).table(FILINGS))
    return profile_columns(
        filings,
        [
            name
            for name, dtype in filings.dtypes
            if dtype == "string" and name != "address_id"
        ],
    )
