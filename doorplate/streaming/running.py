"""Shared streaming utilities: file sources and tables with exactly-once micro-batch writes."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorplate.storage.scratch import scratch_scope
from doorplate.storage.store import Store

# Cap the batch size so that the first batch of a large backlog is cheap to retry after a failure.
MAX_BYTES_PER_BATCH = 64 * 1024**3


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder or glob pattern."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.load(path, "parquet", schema, **rate_limit_options)


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, with trigger interval ``every`` or ``availableNow`` if unset.

    The checkpoint is kept in the store because it must stay consistent with the tables' committed batch IDs.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
        **trigger
    )
    return writer.start(checkpointLocation=store.path("checkpoints", name))


@dataclass(frozen=True)
class IncrementalTable:
    """A streaming sink table whose update cost scales with the batch size rather than the table size.

    Each batch is appended, and ``fold`` reduces rows across batches to one per key, e.g. by keeping the latest for
    an upsert or summing counts. It also runs during compaction and on read, so its result must not depend on how
    the rows are grouped. The batch ID is committed with the data, which makes replays idempotent.
    """

    store: Store
    name: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def has(self, batch_id: int) -> bool:
        return (
            self.store.exists(self.name)
            and self.store.properties(self.name).get("batch_id", -math.inf) >= batch_id
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        if not self.has(batch_id):
            self.store.append(self.name, self.fold(df), self.fold, batch_id=batch_id)

    def read(self) -> DataFrame:
        df = self.store.read(self.name)
        return self.fold(df) if len(self.store.folders(self.name)) > 1 else df
