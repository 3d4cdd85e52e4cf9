"""Primary key validation, deduplication by key and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier


class PrimaryKeyError(ValueError):
    """Raised when a primary key column is missing or contains nulls or duplicates."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row (key_value, problem, row_count) per duplicated value of ``key``, plus one for any nulls."""
    if key not in df.columns:
        raise PrimaryKeyError(f"key {key!r} is not among the columns {df.columns}")
    counts = df.groupBy(F.col(identifier(key)).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.where("key_value IS NULL OR row_count > 1").selectExpr(
        "CAST(key_value AS STRING) AS key_value",
        "IF(key_value IS NULL, 'missing', 'repeated') AS problem",
        "row_count",
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    violation = find_key_violations(df, key).first()
    if violation:
        value, problem, row_count = violation
        raise PrimaryKeyError(f"key {key!r} is {problem} in {row_count} rows: {value}")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the top ``n`` rows per key, with their row number in ``rank_col`` if one is given.

    Spark applies the limit within each partition before the shuffle, so hot keys do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= n).drop("_rank")


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the ``existing`` rows whose key is not in ``updates``."""
    return updates.unionByName(
        existing.join(updates.select(*keys), list(keys), "left_anti")
    )
