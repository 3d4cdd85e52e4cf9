"""Global row numbers and running totals, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier
from doorplate.session import get_shuffle_partitions, create_small_dataframe
from doorplate.storage.scratch import materialize

COPIES_PER_RUN = 10_000
_RANGE_COLUMNS = ("_range", "_place", "_offsets")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using one shuffle. ``order_by`` must have no ties."""
    partitioned_df, _ = _range_partition_with_offsets(df, order_by, [F.lit(1)])
    return partitioned_df.withColumn(
        output_col, F.expr("_offsets[0] + _place + 1")
    ).drop(*_RANGE_COLUMNS)


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive integer running total for each entry in ``amounts``; return the result and the grand totals.

    ``order_by`` must have no ties.
    """
    partitioned_df, totals = _range_partition_with_offsets(
        df, order_by, list(amounts.values())
    )
    window = Window.partitionBy("_range").orderBy("_place")
    # Use one task per range; hash partitioning would give some tasks several ranges and leave others empty.
    cumulative_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    ).withColumns(
        {
            name: F.col("_offsets")[i] + F.sum(amount).over(window)
            for i, (name, amount) in enumerate(amounts.items())
        }
    )
    return cumulative_df.drop(*_RANGE_COLUMNS), dict(zip(amounts, totals))


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], amounts: list[Column]
) -> tuple[DataFrame, list[int]]:
    """Range-partition ``df`` and return it together with the grand totals of ``amounts``.

    Each row gets its partition id, its index within the partition and the sums over all preceding partitions.
    Range boundaries are sampled, so the rows are materialized to keep them stable even if executors are lost.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    row_index_expr = f"monotonically_increasing_id() % {2**33} AS _place"
    partitioned_df = materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS _range", row_index_expr)
    )
    totals, offsets = [0] * len(amounts), []
    for partition_id, *subtotals in sorted(
        partitioned_df.groupBy("_range").agg(*map(F.sum, amounts)).collect()
    ):
        offsets.append((partition_id, totals))
        totals = [total + subtotal for total, subtotal in zip(totals, subtotals)]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _offsets array<bigint>"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range"), totals


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id"
) -> DataFrame:
    """Prepend a gapless, 1-based id column. Ties in ``order_by`` are broken by the remaining columns.

    Range partitioning cannot split duplicate rows, so they are collapsed into one row with a count, numbered and
    then exploded again in batches that are distributed across the cluster.
    """
    columns = [identifier(column) for column in df.columns]
    sort_cols = list(dict.fromkeys([*map(identifier, order_by), *columns]))
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    numbered_df, _ = compute_running_totals(
        counts_df, sort_cols, {"_last": F.col("_copies")}
    )
    batches_df = numbered_df.withColumn(
        "_first",
        F.explode(F.expr(f"sequence(_last - _copies + 1, _last, {COPIES_PER_RUN})")),
    )
    ids = F.expr(f"sequence(_first, least(_first + {COPIES_PER_RUN - 1}, _last))")
    return batches_df.repartition("_first").select(
        F.explode(ids).alias(output_col), *columns
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``rank_col``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
