"""Queries that stream all available rows of a table and return the contents of the sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorplate.jobs.tables import GAZETTEER
from doorplate.operators.labels import PAIR_COLUMNS
from doorplate.operators.linking import link_state
from doorplate.plans.inputs import FILINGS, Inputs, with_filing_address
from doorplate.storage.store import Store
from doorplate.streaming import labels, linking, requests


def geocode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each request exactly once and return its status, match IDs and the best match's coordinates."""
    store = _run_request_stream(Inputs(spark, data_dir), requests.start_geocoding)
    return requests.replies(store).selectExpr(
        "request_id",
        "status",
        "message",
        "matches.id AS match_ids",
        "get(matches, 0).confidence AS best_confidence",
        "get(matches, 0).longitude AS longitude",
        "get(matches, 0).latitude AS latitude",
    )


def request_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request, error and match counts and mean confidence by hour received, including all late data."""
    store = _run_request_stream(
        Inputs(spark, data_dir), requests.start_counting_outcomes
    )
    return requests.hourly_outcomes(store)


def unmatched_addresses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate unmatched request addresses as candidates for labelling."""
    store = _run_request_stream(
        Inputs(spark, data_dir), requests.start_listing_unmatched
    )
    return requests.unmatched_addresses(store)


def link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link filings as they arrive, producing the same final table as a batch run."""
    inputs = Inputs(spark, data_dir)
    store = inputs.stock_store(GAZETTEER)
    linking.start_linking_stream(
        store, FILINGS, with_filing_address(inputs.stream(FILINGS)), "filing_id"
    ).awaitTermination()
    linked = linking.read_linked_table(store, FILINGS, "filing_id")
    return linked.select("filing_id", "address_id", "match_confidence", link_state())


def label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest label files as they arrive and return each pair's latest label and its source file."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.table("labelled_pairs")
    files = inputs.stream("label_files")
    labels.start_label_stream(inputs.store, pairs, files).awaitTermination()
    return labels.read_current_labels(inputs.store).select(
        *PAIR_COLUMNS, "is_match", "file_id", "saved_at"
    )


def _run_request_stream(
    inputs: Inputs, start_query: Callable[[Store, DataFrame], StreamingQuery]
) -> Store:
    start_query(
        inputs.stock_store(GAZETTEER), inputs.stream("geocode_requests")
    ).awaitTermination()
    return inputs.store
