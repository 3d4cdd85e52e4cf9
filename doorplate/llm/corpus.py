"""Spark helpers shared by the operators: vectorized text UDFs, sampling, and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorplate.llm.arrays import split_by_size

CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 100

BatchFunction = Callable[..., Mapping[str, Any]]


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Split a batch at row boundaries into slices of about ``CHUNK_BYTES`` to limit memory usage."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, CHUNK_BYTES
    )


def make_text_udf(batch_fn: BatchFunction, schema_ddl: str) -> Callable[..., Column]:
    """Build an Arrow UDF from ``batch_fn``, which takes Arrow arrays (texts first) and returns one column per field."""
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            batch_fn(texts[rows], *(array[rows] for array in extra_arrays))
            for rows in split_into_chunks(texts)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(columns), arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return F.arrow_udf(process_batch, return_type)


def map_documents(
    docs: DataFrame,
    batch_fn: BatchFunction,
    schema_ddl: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with ``keep_cols`` and the fields that ``batch_fn`` computes from its text.

    Expanding the struct with a generator prevents the optimizer from re-evaluating the UDF in downstream filters.
    """
    return docs.select(
        *keep_cols,
        F.inline(
            F.array(make_text_udf(batch_fn, schema_ddl)(F.col("text").cast("string")))
        ),
    )


def rows_to_columns(rows: Sequence[Sequence], names: Sequence[str]) -> dict[str, tuple]:
    """Transpose one tuple per text into the column mapping that ``make_text_udf`` expects."""
    return dict(zip(names, zip(*rows), strict=True))


def bound(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once; inlined in a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), fn)[0]


def row_key() -> Column:
    """Return a hash key that distinguishes null or duplicate ``doc_id`` rows; rows with equal id and text share it."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Join ``results`` on ``doc_id`` and ``row_key``, nesting documents in a ``doc`` struct to avoid name collisions."""
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.struct("doc_id").alias("id_or_null"),
        (row_key() if key is None else key).alias("row_key"),
    )
    return keyed_docs.join(
        results.withColumn("id_or_null", F.struct("doc_id")),
        ["id_or_null", "row_key"],
        how,
    )


def hash_sample(df: DataFrame, max_rows: int, *cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``cols``, deterministically across runs and partitionings."""
    return df.orderBy(F.xxhash64(*cols), *cols).limit(max_rows)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
