"""Streaming record linkage for messy address records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorplate.jobs.tables import TableWriterConflictError, load_matcher
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.linking import link_with_matcher
from doorplate.operators.matching import LINK_THRESHOLD
from doorplate.storage.scratch import materialize, repartition_small_input
from doorplate.storage.store import Store
from doorplate.streaming.running import IncrementalTable, start_stream


def start_linking_stream(
    store: Store,
    table_name: str,
    records_df: DataFrame,
    key_col: str,
    every: str | None = None,
) -> StreamingQuery:
    """Link a stream of records with a complete_address column and upsert them into ``table_name`` by ``key_col``.

    The stream must own the table. A table written by a batch job is rejected before any data is written.
    """
    _require_stream_owned_table(store, table_name)
    matcher = load_matcher(store, LINK_THRESHOLD, count=1)
    target_table = _get_upsert_table(store, table_name, key_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _require_stream_owned_table(store, table_name)
        if not target_table.has(batch_id):
            linked_df = link_with_matcher(
                repartition_small_input(materialize(batch_df)), matcher
            )
            target_table.add(
                batch_id,
                linked_df.withColumn("_batch_id", F.lit(batch_id).cast("bigint")),
            )

    return start_stream(store, table_name, records_df, process_batch, every)


def read_linked_table(store: Store, table_name: str, key_col: str) -> DataFrame:
    """Return the latest version of each record, in the output format of ``operators.linking.link``."""
    return _get_upsert_table(store, table_name, key_col).read().drop("_batch_id")


def _get_upsert_table(store: Store, table_name: str, key_col: str) -> IncrementalTable:
    return IncrementalTable(
        store,
        table_name,
        lambda df: top_n_per_key(df, [key_col], [F.desc("_batch_id")], 1),
    )


def _require_stream_owned_table(store: Store, table_name: str) -> None:
    if store.exists(table_name) and "batch_id" not in store.properties(table_name):
        raise TableWriterConflictError(
            f"{table_name} was stored by a batch job; let the stream keep a table of another name"
        )
