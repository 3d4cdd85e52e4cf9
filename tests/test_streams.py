"""Check that streaming results equal batch results regardless of batch boundaries, ordering or mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorplate.jobs.labels import merge_labels
from doorplate.jobs.linking import link_stored_table, store_messy_table
from doorplate.jobs.tables import GAZETTEER, TableWriterConflictError, build_blocks
from doorplate.operators.linking import link_state
from doorplate.plans import labels_sql, streams_sql
from doorplate.plans.inputs import Inputs, with_filing_address
from doorplate.session import create_small_dataframe
from doorplate.sources.schemas import TABLE_SCHEMAS
from doorplate.storage.store import Store
from doorplate.streaming import labels, linking, requests
from doorplate.streaming.running import IncrementalTable, stream_files
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def prepared(spark, odd_data_dir):
    return Inputs(spark, odd_data_dir).stock_store(GAZETTEER)


@pytest.fixture
def arriving(spark, odd_data_dir, tmp_path):
    """Return a helper that streams a table as three shuffled, overlapping files to simulate late and duplicate rows."""

    def create_stream(table_name):
        table = pq.read_table(f"{odd_data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        for n in range(3):
            pq.write_table(
                table.take(shuffled_indices[n::3] + shuffled_indices[:5]),
                tmp_path / f"{n}.parquet",
            )
        return stream_files(
            spark, str(tmp_path), TABLE_SCHEMAS[table_name], files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a helper that fails a stream after its second micro-batch's first append, then reruns it to completion."""

    def run(start_query):
        original_append = Store.append

        def append_then_fail(self, *args, batch_id):
            original_append(self, *args, batch_id=batch_id)
            if batch_id == 1:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Store, "append", append_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_each_request_gets_exactly_one_reply(
    prepared, arriving, run_with_a_stop, odd_data_dir
):
    stream = arriving("geocode_requests")
    run_with_a_stop(lambda: requests.start_geocoding(prepared, stream))
    replies = requests.replies(prepared).selectExpr(
        "request_id", "status", "message", "matches.id AS match_ids"
    )
    assert_same_table(
        replies,
        run_sql(odd_data_dir, streams_sql.GEOCODE_STREAM).select(replies.columns),
    )


def test_late_requests_update_hourly_aggregates(
    prepared, arriving, run_with_a_stop, odd_data_dir, monkeypatch
):
    monkeypatch.setattr(requests, "MAX_DAYS_NAMED", 2)
    stream = arriving("geocode_requests")
    run_with_a_stop(lambda: requests.start_counting_outcomes(prepared, stream))
    assert_same_table(
        requests.hourly_outcomes(prepared),
        run_sql(odd_data_dir, streams_sql.REQUEST_OUTCOMES_STREAM),
    )


def test_unmatched_addresses_are_aggregated_across_batches(
    prepared, arriving, run_with_a_stop, odd_data_dir
):
    stream = arriving("geocode_requests")
    run_with_a_stop(lambda: requests.start_listing_unmatched(prepared, stream))
    expected = run_sql(odd_data_dir, streams_sql.UNMATCHED_ADDRESSES_STREAM)
    assert_same_table(requests.unmatched_addresses(prepared), expected)


def test_streamed_links_equal_batch_links(
    prepared, arriving, run_with_a_stop, odd_data_dir
):
    stream = with_filing_address(arriving("filings"))
    run_with_a_stop(
        lambda: linking.start_linking_stream(prepared, "filings", stream, "filing_id")
    )
    linked = linking.read_linked_table(prepared, "filings", "filing_id")
    actual = linked.select("filing_id", "address_id", "match_confidence", link_state())
    assert_same_table(actual, run_sql(odd_data_dir, streams_sql.LINK_STREAM))


def test_streaming_and_batch_jobs_cannot_share_a_table(
    spark, prepared, arriving, odd_data_dir
):
    stream = with_filing_address(arriving("filings"))
    filings = Inputs(spark, odd_data_dir).filings
    loaded_ids = collect_sorted_tuples(
        store_messy_table(prepared, "loaded", filings, "filing_id"), "filing_id"
    )
    with pytest.raises(TableWriterConflictError):
        linking.start_linking_stream(prepared, "loaded", stream, "filing_id")
    build_blocks(prepared, "loaded")
    assert (
        collect_sorted_tuples(link_stored_table(prepared, "loaded"), "filing_id")
        == loaded_ids
    )

    IncrementalTable(prepared, "streamed").add(0, prepared.read("loaded"))
    with pytest.raises(TableWriterConflictError):
        build_blocks(prepared, "streamed")


def test_late_label_file_does_not_overwrite_newer_labels(
    spark, prepared, arriving, run_with_a_stop, odd_data_dir
):
    stream = arriving("label_files")
    pairs = Inputs(spark, odd_data_dir).table("labelled_pairs")
    run_with_a_stop(lambda: labels.start_label_stream(prepared, pairs, stream))
    expected = run_sql(odd_data_dir, streams_sql.LABEL_STREAM)
    assert_same_table(
        labels.read_current_labels(prepared).select(*expected.column_names), expected
    )
    expected_training_labels = run_sql(odd_data_dir, labels_sql.MERGE_LABELS)
    assert_same_table(
        merge_labels(prepared).select(*expected_training_labels.column_names),
        expected_training_labels,
    )
    assert (
        len(
            {
                *collect_sorted_tuples(
                    prepared.read(labels.STREAMED_LABEL_ERRORS_TABLE).where(
                        "problem = 'unreadable file'"
                    )
                )
            }
        )
        == 7
    )


def test_incremental_table_compacts_folders_and_ignores_replayed_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr("doorplate.storage.store.FOLDERS_PER_MERGE", 2)
    totals = IncrementalTable(
        store, "totals", lambda df: df.groupBy("key").sum("n").toDF("key", "n")
    )
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        totals.add(
            batch_id,
            create_small_dataframe(spark, [(batch_id % 2, 1)], "key int, n bigint"),
        )
    assert collect_sorted_tuples(totals.read()) == [(0, 3), (1, 2)]
    assert len(store.folders("totals")) == 2
