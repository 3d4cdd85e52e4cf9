"""Streaming queries over geocode requests: replies, hourly outcomes and unmatched addresses.

Requests may be redelivered or arrive days late, but must be counted exactly once. Watermarks cannot guarantee this,
and without one the state store grows unbounded, so requests are deduplicated against a ledger table of processed IDs.
Duplicates keep their original timestamp and the ledger is sorted by time, so each batch scans only its own dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorplate.functions.text import normalize_address
from doorplate.jobs.tables import GAZETTEER, load_matcher
from doorplate.operators.geocoding import geocode_requests, is_address_missing
from doorplate.operators.matching import GEOCODE_THRESHOLD, Matcher
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import materialize, reuse, repartition_small_input
from doorplate.storage.store import Store
from doorplate.streaming.running import IncrementalTable, start_stream

MAX_DAYS_NAMED = 50
_OUTCOME_COLUMNS = ("request_count", "error_count", "matched_count", "unmatched_count")


def start_geocoding(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Geocode each request once against the stored gazetteer, appending each batch's results to ``replies``."""
    matcher = load_matcher(store, GEOCODE_THRESHOLD)
    points_df = store.read(GAZETTEER).select(
        "id", "address_id", "complete_address", "longitude", "latitude"
    )
    return _start_request_stream(
        _get_replies_table(store),
        requests,
        lambda new_requests_df: geocode_requests(new_requests_df, matcher, points_df),
        every,
    )


def replies(store: Store) -> DataFrame:
    """Return all processed requests with their status, message and list of matches."""
    return _get_replies_table(store).read()


def start_counting_outcomes(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``hourly_outcomes``. Late requests count towards the hour of their received_at."""
    matcher = load_matcher(store, GEOCODE_THRESHOLD, count=1)

    def compute_outcomes(new_requests_df: DataFrame) -> DataFrame:
        return (
            _with_best_match(new_requests_df, matcher)
            .withColumn("is_error", is_address_missing())
            .selectExpr(
                "timestampadd(HOUR, hour(received_at), CAST(DATE(received_at) AS TIMESTAMP_NTZ)) AS hour_start",
                "1L AS request_count",
                "BIGINT(is_error) AS error_count",
                "BIGINT(confidence IS NOT NULL) AS matched_count",
                "BIGINT(confidence IS NULL AND NOT is_error) AS unmatched_count",
                # Decimal sums are order-independent, so batching cannot change the mean.
                "CAST(confidence AS DECIMAL(38, 18)) AS confidence_sum",
            )
        )

    return _start_request_stream(
        _get_outcomes_table(store), requests, compute_outcomes, every
    )


def hourly_outcomes(store: Store) -> DataFrame:
    mean_confidence_sql = (
        "try_divide(DOUBLE(confidence_sum), matched_count) AS mean_confidence"
    )
    return (
        _get_outcomes_table(store)
        .read()
        .selectExpr("hour_start", *_OUTCOME_COLUMNS, mean_confidence_sql)
    )


def start_listing_unmatched(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``unmatched_addresses``."""
    matcher = load_matcher(store, GEOCODE_THRESHOLD, count=1)

    def get_unmatched_requests(new_requests_df: DataFrame) -> DataFrame:
        unmatched_df = _with_best_match(
            new_requests_df, matcher, "left_anti"
        ).withColumn("normalized", normalize_address("address"))
        return unmatched_df.where("normalized != ''").selectExpr(
            "normalized",
            "caller",
            "1L AS request_count",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )

    return _start_request_stream(
        _get_unmatched_table(store), requests, get_unmatched_requests, every
    )


def unmatched_addresses(store: Store) -> DataFrame:
    """Return the request count, caller count and first and last seen times per unmatched normalized address."""
    return _aggregate_unmatched(
        _get_unmatched_table(store).read(),
        ["normalized"],
        F.count("caller").alias("caller_count"),
    )


def _get_replies_table(store: Store) -> IncrementalTable:
    return IncrementalTable(store, "replies")


def _get_outcomes_table(store: Store) -> IncrementalTable:
    sum_aggs = [
        F.sum(name).alias(name) for name in (*_OUTCOME_COLUMNS, "confidence_sum")
    ]
    return IncrementalTable(
        store, "hourly_outcomes", lambda df: df.groupBy("hour_start").agg(*sum_aggs)
    )


def _get_unmatched_table(store: Store) -> IncrementalTable:
    """Return the table keyed by address and caller, allowing exact caller counts without an unbounded set per row."""
    return IncrementalTable(
        store,
        "unmatched_addresses",
        lambda df: _aggregate_unmatched(df, ["normalized", "caller"]),
    )


def _aggregate_unmatched(
    df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("request_count").alias("request_count"),
        *extra_aggs,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _with_best_match(
    requests: DataFrame, matcher: Matcher, how: str = "left"
) -> DataFrame:
    return matcher.match(
        reuse(with_profile(requests, matcher.model.vocabulary, "address")), how
    )


def _start_request_stream(
    table: IncrementalTable,
    requests: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that deduplicates requests, applies ``transform_fn`` and appends the result to ``table``."""
    store = table.store
    ledger = IncrementalTable(
        store, f"ledgers/{table.name}", lambda df: df.orderBy("received_at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.has(batch_id):
            return
        new_requests_df = materialize(batch_df.distinct())
        if store.exists(ledger.name):
            new_requests_df = materialize(
                new_requests_df.join(
                    _filter_to_batch_dates(store.read(ledger.name), new_requests_df),
                    "request_id",
                    "left_anti",
                )
            )
        # Commit the ledger last, so a replay after a failure between the two writes sees the same requests as new.
        table.add(batch_id, transform_fn(repartition_small_input(new_requests_df)))
        ledger.add(batch_id, new_requests_df.select("request_id", "received_at"))

    return start_stream(store, table.name, requests, process_batch, every)


def _filter_to_batch_dates(ledger_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter the ledger to the batch's dates. At ``MAX_DAYS_NAMED`` dates, the oldest range has no lower bound."""
    latest_dates_df = (
        batch_df.selectExpr("DATE(received_at) AS day")
        .distinct()
        .orderBy(F.desc("day"))
        .limit(MAX_DAYS_NAMED)
    )
    date_ranges = (
        latest_dates_df.selectExpr("STRING(day)", "STRING(day + 1)").dropna().collect()
    )
    received_at = F.col("received_at")
    predicate = F.lit(False)
    for rank, bounds in enumerate(date_ranges, start=1):
        start, end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        predicate |= (received_at < end) & (
            (received_at >= start) | (rank == MAX_DAYS_NAMED)
        )
    return ledger_df.where(predicate)
