"""Count keys in texts, such as words or byte n-grams, and score texts against a lookup table too large to broadcast.

At most ``MAX_COMMON_KEYS`` keys can have a relative frequency of ``1 / MAX_COMMON_KEYS`` or more. These are sent to
every task and serve nearly all lookups. Only rare keys are joined, so the hottest keys cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import (
    KeyIndex,
    RaggedArray,
    lengths_to_offsets,
    find_run_starts,
)
from doorplate.llm.corpus import split_into_chunks, map_documents
from doorplate.storage.scratch import materialize

MAX_COMMON_KEYS = 1 << 22
# A task counts this many keys at a time, and flushes its partial counts once it holds this many distinct keys.
KEYS_IN_MEMORY = 1 << 21

# Yields the 64-bit keys of a batch of texts in chunks, in text order; each chunk has one list per text.
KeyExtractor = Callable[[pa.Array], Iterator[RaggedArray]]


def count_keys(docs: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return (key, n) counts over all texts. Each task pre-aggregates its counts before the shuffle."""
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(
        partial(_count_batches, keys_of), "key bigint, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def sum_by_key(
    docs: DataFrame,
    keys_of: KeyExtractor,
    lookup_table: DataFrame,
    total_count: int,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return (row, kept, n_keys, total, unknown) for each row of ``docs``, using ``lookup_table`` (key, n, value).

    ``total_count`` is the sum of the table's ``n``. ``total`` sums the values of a text's keys, and ``unknown`` lists
    the keys missing from the table. ``row`` is a unique id, and ``kept`` is a struct of ``keep_cols``.
    """
    common_keys = (
        lookup_table.where(F.col("n") >= total_count / MAX_COMMON_KEYS)
        .select("key", "value")
        .toArrow()
    )
    sum_common = partial(
        _sum_common_keys,
        keys_of,
        KeyIndex(common_keys["key"].to_numpy()),
        common_keys["value"].to_numpy(),
    )
    schema_ddl = "n_keys bigint, common double, rare array<bigint>"
    common_sums = map_documents(
        docs, sum_common, schema_ddl, [F.struct(*keep_cols).alias("kept")]
    )
    # Materialize so the row ids stay stable even if an executor is lost.
    rows = materialize(common_sums.withColumn("row", F.monotonically_increasing_id()))
    rare_values = rows.select("row", F.explode("rare").alias("key")).join(
        lookup_table.select("key", "value"), "key", "left"
    )
    rare_sums = rare_values.groupBy("row").agg(
        F.sum("value").alias("rest"),
        F.collect_list(F.when(F.isnull("value"), F.col("key"))).alias("unknown"),
    )
    return rows.join(rare_sums, "row", "left").selectExpr(
        "row",
        "kept",
        "n_keys",
        "common + nvl(rest, 0) AS total",
        "nvl(unknown, array()) AS unknown",
    )


def _count_batches(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_chunks = (
        keys.values
        for batch in batches
        for rows in split_into_chunks(batch[0])
        for keys in keys_of(batch[0][rows])
    )
    keys = counts = empty = np.empty(0, np.int64)
    for new_keys in _buffer_and_sort_keys(key_chunks):
        run_starts = find_run_starts(new_keys)
        keys, counts = np.append(keys, new_keys[run_starts]), np.append(
            counts, np.diff(run_starts, append=len(new_keys))
        )
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        keys, counts = keys[order[run_starts]], np.add.reduceat(
            counts[order], run_starts
        )
        if len(keys) >= KEYS_IN_MEMORY:
            yield pa.record_batch({"key": keys, "n": counts})
            keys = counts = empty
    yield pa.record_batch({"key": keys, "n": counts})


def _buffer_and_sort_keys(key_chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for chunk in key_chunks:
        buffer.append(chunk.view(np.int64))
        if sum(map(len, buffer)) >= KEYS_IN_MEMORY:
            yield np.sort(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield np.sort(np.concatenate(buffer))


def _sum_common_keys(
    keys_of: KeyExtractor, index: KeyIndex, values: np.ndarray, texts: pa.Array
) -> dict:
    values_with_default = np.append(values, 0.0)
    sums = np.zeros(len(texts))
    n_keys = 0
    n_rare = 0
    rare_keys = []
    for keys in keys_of(texts):
        positions = index.find(keys.values)
        missing = np.flatnonzero(positions < 0)
        sums += np.bincount(keys.owners, values_with_default[positions], len(texts))
        n_keys += keys.lengths
        n_rare += np.diff(np.searchsorted(missing, keys.offsets))
        rare_keys.append(keys.values[missing])
    return {
        "n_keys": n_keys,
        "common": sums,
        "rare": RaggedArray(
            np.concatenate(rare_keys), lengths_to_offsets(n_rare)
        ).to_arrow(),
    }
