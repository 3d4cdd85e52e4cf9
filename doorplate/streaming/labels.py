"""Streaming label upserts from label files, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorplate.jobs.labels import LABEL_HISTORY, as_history
from doorplate.operators.labels import newest_labels
from doorplate.session import run_concurrently, map_concurrently
from doorplate.sources.label_files import (
    get_valid_labels,
    parse_label_entries,
    get_label_errors,
)
from doorplate.storage.scratch import materialize
from doorplate.storage.store import Store
from doorplate.streaming.running import IncrementalTable, start_stream

STREAMED_LABELS_TABLE = "streamed_labels"
STREAMED_LABEL_ERRORS_TABLE = "reports/streamed_labels/problems"
_INITIAL_LOAD_BATCH_ID = -1


def start_label_stream(
    store: Store, pairs_df: DataFrame, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Initialize the labels table from labelled pairs, then upsert a stream of label files into it.

    Labels are ordered by file save time, so a late-arriving file never overwrites a newer label. Unreadable files
    and incomplete entries are reported in reports/streamed_labels/problems. All labels are also appended to the
    store's label history for the next training run. Use ``read_current_labels`` to read the result.
    """
    labels_table = _get_labels_table(store)
    errors_table = IncrementalTable(store, STREAMED_LABEL_ERRORS_TABLE)
    history_table = IncrementalTable(store, LABEL_HISTORY, as_history)
    map_concurrently(
        store.spark,
        lambda table: table.add(_INITIAL_LOAD_BATCH_ID, pairs_df),
        [labels_table, history_table],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(parse_label_entries(batch_df))
        run_concurrently(
            entries_df.sparkSession,
            lambda: labels_table.add(batch_id, get_valid_labels(entries_df)),
            lambda: history_table.add(batch_id, entries_df),
            lambda: errors_table.add(batch_id, get_label_errors(entries_df)),
        )

    return start_stream(store, STREAMED_LABELS_TABLE, files_df, process_batch, every)


def read_current_labels(store: Store) -> DataFrame:
    """Return the latest label for each pair, along with its source."""
    return _get_labels_table(store).read()


def _get_labels_table(store: Store) -> IncrementalTable:
    return IncrementalTable(store, STREAMED_LABELS_TABLE, newest_labels)
