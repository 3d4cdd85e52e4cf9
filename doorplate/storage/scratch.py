"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from doorplate.storage import filesystem

MIN_BYTES_PER_TASK = 100_000
# Rows take 10-20x more space in a hash table than in Parquet.
MAX_SMALL_TABLE_BYTES = 4_000_000
# Applied during ``materialize_stage``: clean up shuffle files after each job and cap the Arrow batch size.
LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="doorplate-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` (if any) or the application exits."""
    return filesystem.make_temporary_folder(
        spark, _scope.get() or get_scratch_root(spark), f"doorplate-{purpose}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate results on exit, so that they do not accumulate in long runs."""
    with filesystem.temporary_folder(
        spark, get_scratch_root(spark), "doorplate-scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch space and read them back. Unlike a checkpoint, this allows column pruning."""
    return _write_and_reload(
        make_scratch_folder(rows.sparkSession, "rows"), rows, partition_by
    )


def materialize_stage(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate results.

    Each step's shuffle files are removed once its output is written, so only one step's are on disk at a time.
    """
    return materialize_stage_outputs(spark, lambda: [build_fn()])[0]


def materialize_stage_outputs(
    spark: SparkSession, build_fn: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Like ``materialize_stage``, but for multiple outputs that share intermediate results."""
    folder = make_scratch_folder(spark, "rows")
    with scratch_scope(spark), _use_low_resource_settings(spark):
        return [
            _write_and_reload(f"{folder}/{index}", rows)
            for index, rows in enumerate(build_fn())
        ]


def iterate_until(
    rows: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step_fn`` repeatedly until the result satisfies ``until``. At most two iterations are kept on disk."""
    spark = rows.sparkSession
    iterations_folder = make_scratch_folder(spark, "passes")
    folder, cleanup = filesystem.make_disposable_folder(
        spark, iterations_folder, "pass"
    )
    rows = _write_and_reload(folder, rows)
    while not until(rows):
        cleanup_previous = cleanup
        folder, cleanup = filesystem.make_disposable_folder(
            spark, iterations_folder, "pass"
        )
        with scratch_scope(spark):
            rows = _write_and_reload(folder, step_fn(rows))
        cleanup_previous()
    return rows


def reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for repeated reads, unless the input is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def is_small(rows: DataFrame) -> bool:
    """Return whether the source tables together fit the broadcast threshold and each is safe to load in memory."""
    sizes = _estimate_table_sizes(rows)
    threshold = _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return sum(sizes) <= threshold and max(sizes) <= MAX_SMALL_TABLE_BYTES


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    return estimated_bytes(rows) <= _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``: the compressed file size, reduced by column pruning."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to increase parallelism before expensive per-row work."""
    spark = rows.sparkSession
    input_bytes = source_bytes(rows)
    parallelism = spark.sparkContext.defaultParallelism
    if input_bytes > parallelism * _get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return rows
    num_partitions = min(parallelism, input_bytes // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and num_partitions > count_input_files(rows)
        else rows
    )


def source_bytes(rows: DataFrame) -> int:
    """Return the total source table size from plan statistics. Spark reports a huge value for unknown sizes."""
    return sum(_estimate_table_sizes(rows))


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` in the JVM, without transferring their paths to Python."""
    return len(rows._jdf.inputFiles())


def _estimate_table_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return [int(leaf.stats().sizeInBytes()) for leaf in tables.values()]


def _write_and_reload(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", partitionBy=list(partition_by) or None)
    reloaded_df = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    return reloaded_df.select(*rows.columns) if partition_by else reloaded_df


@contextmanager
def _use_low_resource_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``LOW_RESOURCE_SETTINGS``, then restore only the values this call changed, so calls may nest or overlap."""
    previous_settings = {
        name: old
        for name, new in LOW_RESOURCE_SETTINGS.items()
        if (old := spark.conf.get(name)) != new
    }
    for name in previous_settings:
        spark.conf.set(name, LOW_RESOURCE_SETTINGS[name])
    try:
        yield
    finally:
        for setting in previous_settings.items():
            spark.conf.set(*setting)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")
