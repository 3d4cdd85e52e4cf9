"""Skew-resistant equi-joins.

If one side is small and has few rows per key, Spark broadcasts it and skew is harmless. Otherwise rows are counted
per key, and each hot key is salted into tiles that run in separate tasks. The result always equals the plain join.
Counting scans the input a second time, so pass expensive inputs through ``scratch.reuse`` first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier
from doorplate.session import get_shuffle_partitions, create_small_dataframe
from doorplate.storage.scratch import (
    estimated_bytes,
    is_small,
    is_broadcastable,
    materialize,
    source_bytes,
)

ROWS_PER_TILE = 10_000
PAIRS_PER_TILE = 250_000
# Caps the broadcast list of hot keys. Any key left out accounts for less than 1/10,000 of the work.
MAX_HEAVY_KEYS = 10_000
TILES_PER_PARTITION = 4
MAX_PUSHED_KEYS = 1_000
# Source file size is a poor estimate for an input that has been exploded to one row per key.
MAX_BROADCAST_ROWS = 200_000


def join_with_broadcast_guard(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames without broadcasting a side whose size Spark underestimates.

    Spark may estimate a narrow projection of a wide table at a few megabytes and collect millions of rows on the driver.
    """
    build_sides = (right, left) if how == "inner" else (right,)
    if not all(map(is_small, build_sides)):
        smallest_side = min(build_sides, key=estimated_bytes)
        if is_broadcastable(smallest_side) and not is_small(smallest_side):
            right = right.hint("merge")
    return left.join(right, list(keys), how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with only a few rows per key.

    ``how`` is left, inner, left_semi or left_anti. ``key_counts`` optionally gives a precomputed ``count`` per key.
    """
    if is_small(lookup):
        return join_with_broadcast_guard(df, lookup, keys, how)
    if key_counts is None:
        sizes = df.groupBy(_key_hash(keys)).agg(
            F.count("*").alias("left_rows"), F.lit(1).alias("right_rows")
        )
    else:
        hot_keys = key_counts.where(F.col("count") >= ROWS_PER_TILE)
        sizes = hot_keys.select(
            _key_hash(keys),
            F.col("count").alias("left_rows"),
            F.lit(1).alias("right_rows"),
        )
    return _tiled_join(df, lookup, keys, how, sizes)


def join_with_key_counts(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Inner join ``df`` to ``groups``, which has one row per key and that key's row count in the ``count`` column."""
    if is_small(groups):
        return join_with_broadcast_guard(df, groups, keys)
    sizes = groups.select(
        _key_hash(keys), F.col(count).alias("left_rows"), F.lit(1).alias("right_rows")
    )
    return _tiled_join(df, groups, keys, "inner", sizes)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_right_rows: int | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    A few kilobytes of Parquet can repeat a key a million times, so rows are counted even on a small side.
    ``max_right_rows`` is an upper bound on the rows per key in ``right``; a low bound skips that count.
    """
    if (
        max_right_rows is not None
        and max_right_rows <= _tile_side()
        and is_small(right)
    ):
        return join_with_broadcast_guard(left, right, keys)
    for side in sorted((left, right), key=source_bytes):
        if _is_broadcastable_without_skew(side, keys):
            left, right = (
                (left, F.broadcast(right))
                if side is right
                else (F.broadcast(left), right)
            )
            return left.join(right, list(keys))
    key_hashes = left.select(_key_hash(keys), F.lit(True).alias("is_left")).unionByName(
        right.select(_key_hash(keys), F.lit(False).alias("is_left"))
    )
    sizes = key_hashes.groupBy("_key_hash").agg(
        F.expr("greatest(count_if(is_left), 1) AS left_rows"),
        F.expr("greatest(count_if(NOT is_left), 1) AS right_rows"),
    )
    return _tiled_join(left, right, keys, "inner", sizes, multiplies=True)


def prefilter_by_keys(table: DataFrame, key: str, probes: DataFrame) -> DataFrame:
    """Prefilter a large ``table`` to the ``key`` values in ``probes`` before a join. Unmatched rows may remain.

    A few keys are pushed down as a filter so the scan can skip files. More keys use a semi join if ``probes`` is small.
    """
    if is_small(table):
        return table
    keys = probes.select(key)
    if len(key_rows := keys.take(MAX_PUSHED_KEYS + 1)) <= MAX_PUSHED_KEYS:
        return table.where(F.col(key).isin(list({value for (value,) in key_rows})))
    return (
        materialize(table.join(keys.distinct(), key, "left_semi"))
        if is_small(probes)
        else table
    )


def compute_tile_grid(
    left_rows: int, right_rows: int, max_tiles: int
) -> tuple[int, int]:
    """Return the number of salt buckets for each side of one key. Square tiles minimize row replication."""
    target_tiles = max(
        left_rows * right_rows / PAIRS_PER_TILE,
        (left_rows + right_rows) / ROWS_PER_TILE,
    )
    num_tiles = min(math.ceil(target_tiles), max_tiles)
    right_buckets = min(
        max(round(math.sqrt(num_tiles * right_rows / left_rows)), 1),
        num_tiles,
        right_rows,
    )
    return math.ceil(num_tiles / right_buckets), right_buckets


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_key_hash")


def _tile_side() -> int:
    return math.isqrt(PAIRS_PER_TILE)


def _is_broadcastable_without_skew(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` can be broadcast with a join fan-out no greater than that of a tile."""
    if not is_small(df):
        return False
    total_rows, max_rows_per_key = (
        df.groupBy(_key_hash(keys)).count().agg(F.sum("count"), F.max("count")).first()
    )
    return not total_rows or (
        total_rows <= MAX_BROADCAST_ROWS and max_rows_per_key <= _tile_side()
    )


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sizes: DataFrame,
    multiplies: bool = False,
) -> DataFrame:
    """Join with hot keys salted into tiles.

    If the join ``multiplies`` rows, tiles are small but expensive, so Spark is kept from coalescing their partitions.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"join keys {list(keys)} must have the same types on both sides"
        )
    spark = left.sparkSession
    tiles_needed = F.expr(
        f"greatest(DOUBLE(left_rows) * right_rows / {PAIRS_PER_TILE}, (left_rows + right_rows) / {ROWS_PER_TILE})"
    )
    hot_keys = (
        sizes.where(tiles_needed > 1).orderBy(tiles_needed.desc()).take(MAX_HEAVY_KEYS)
    )
    if not hot_keys:
        return (
            left.join(right.hint("merge"), list(keys), how)
            if multiplies
            else join_with_broadcast_guard(left, right, keys, how)
        )
    max_tiles = TILES_PER_PARTITION * get_shuffle_partitions(spark)
    grid_rows = [
        (key_hash, *compute_tile_grid(left_rows, right_rows, max_tiles))
        for key_hash, left_rows, right_rows in hot_keys
    ]
    grids = create_small_dataframe(
        spark, grid_rows, "_key_hash bigint, _left_parts int, _right_parts int"
    )
    salt_cols = ["_left_part", "_right_part"]
    left_salted = _salt_and_replicate(
        left,
        keys,
        grids,
        *salt_cols,
        is_cut=any(count > 1 for _, count, _ in grid_rows),
    )
    right_salted = _salt_and_replicate(
        right,
        keys,
        grids,
        *reversed(salt_cols),
        is_cut=any(count > 1 for _, _, count in grid_rows),
    )
    if multiplies:
        num_partitions = get_shuffle_partitions(spark)
        left_salted, right_salted = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left_salted, right_salted)
        )
        return left_salted.join(
            right_salted.hint("merge"), [*keys, *salt_cols], how
        ).drop(*salt_cols)
    return join_with_broadcast_guard(
        left_salted, right_salted, [*keys, *salt_cols], how
    ).drop(*salt_cols)


def _salt_and_replicate(
    df: DataFrame,
    keys: Sequence[str],
    grids: DataFrame,
    salt_col: str,
    other: str,
    is_cut: bool,
) -> DataFrame:
    """Assign each row a salt in ``salt_col`` and replicate it for every salt value of the other side.

    The salt is derived from the row's position in its partition, so duplicate rows are spread out too. Rows with hot
    keys are first sorted by content hash, so a retried task assigns the same salts regardless of input order.
    """
    with_grid = df.select("*", _key_hash(keys)).join(
        F.broadcast(grids), "_key_hash", "left"
    )
    salt = F.lit(0)
    if is_cut:
        content_hash = F.xxhash64(
            *(identifier(name) for name, dtype in df.dtypes if "map<" not in dtype)
        )
        with_grid = with_grid.sortWithinPartitions(
            F.when(F.col(f"{salt_col}s") > 1, content_hash)
        )
        salt = F.expr(
            f"INT(pmod(xxhash64(monotonically_increasing_id()), coalesce({salt_col}s, 1)))"
        )
    other_salts = F.explode(F.expr(f"sequence(0, coalesce({other}s, 1) - 1)"))
    return (
        with_grid.withColumn(salt_col, salt)
        .withColumn(other, other_salts)
        .drop(*grids.columns)
    )
