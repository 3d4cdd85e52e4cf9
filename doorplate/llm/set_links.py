"""Exact Jaccard verification of the clusters produced by a candidate search.

The returned links give the same connected components as all similar pairs within the clusters would, with only about
one link per set. Candidate pairs are never shuffled:

1. Clusters covering the same neighbourhood are merged into one group, so each set is loaded about once.
2. Each group is split into blocks of bounded size, and a task compares a block's sets with a matrix product. The
   group's most central set, the pivot, is replicated to every block. Sets connected to the pivot are marked
   ``settled`` and need not be compared with each other, so a large group of near-duplicates takes linear time.
3. In multi-block groups, a set is pruned if too many of its shingles are unique to it for any match to be possible.
   This eliminates texts that only share a template, regardless of how many there are.
4. The remaining unsettled sets are compared with all other sets in their group, one block pair (tile) at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import RaggedArray, distinct, label_connected_components
from doorplate.llm.corpus import map_documents
from doorplate.llm.private_shingles import prune_unmatchable_members
from doorplate.llm.words import build_shingle_sets
from doorplate.operators.joins import lookup_join
from doorplate.storage.scratch import materialize

SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 19
_COLUMN_BATCH_SIZE = 4096


def verify_candidate_links(
    clusters: DataFrame,
    items: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Return (item, other) links connecting all items in a cluster whose Jaccard similarity is at least ``threshold``.

    ``clusters`` has one (leader, item, members) row per item per cluster, where ``leader`` is the cluster's minimum
    item and ``members`` is its size. ``items`` has ``item``, the ``size`` of its set, and the columns that
    ``add_shingles`` needs to derive the set itself as the ``shingles`` column.
    """
    limit = Fraction(threshold).limit_denominator(10**6)
    block_members = add_shingles(
        _assign_blocks(materialize(_group_clusters(clusters).join(items, "item")))
    )
    blocks = block_members.groupBy("group", "block").agg(
        F.collect_list(F.struct("group", "block", "item", "pivot", "shingles")).alias(
            "members"
        )
    )
    schema = "group bigint, item bigint, other bigint, settled boolean, size bigint, shingles array<bigint>"
    block_results = materialize(
        blocks.select("members").mapInArrow(partial(_compare_blocks, limit), schema)
    )
    links = block_results.where("item != other").select("item", "other")
    if block_results.where("NOT settled").isEmpty():
        return links
    large_group_members = block_results.where("settled IS NOT NULL")
    candidates = prune_unmatchable_members(large_group_members, limit)
    if candidates.where("NOT settled").isEmpty():
        return links
    tiles = _tiles(candidates, large_group_members.select("group", "item", "shingles"))
    return links.unionByName(
        tiles.mapInArrow(partial(_compare_tiles, limit), links.schema)
    )


def with_shingle_sets(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` column."""
    other_cols = [name for name in df.columns if name != "text"]
    schema = "shingles array<bigint>"
    return map_documents(
        df,
        lambda texts: {"shingles": build_shingle_sets(texts, shingle_words).to_arrow()},
        schema,
        other_cols,
    )


def _group_clusters(clusters: DataFrame) -> DataFrame:
    """Return (group, item, centrality), grouping each cluster under the minimum item clustered with its leader."""
    merged = materialize(
        clusters.groupBy("leader", "item").agg(F.sum("members").alias("centrality"))
    )
    leader_groups = (
        merged.groupBy("item")
        .agg(F.min("leader").alias("group"))
        .withColumnRenamed("item", "leader")
    )
    return (
        lookup_join(merged, leader_groups, ["leader"])
        .groupBy("group", "item")
        .agg(F.sum("centrality").alias("centrality"))
    )


def _required_block_count(condition: Column) -> Column:
    """Return the number of blocks needed for the sets in a group that satisfy ``condition``."""
    effective_size = F.greatest("size", F.lit(SHINGLES_PER_BLOCK // SETS_PER_BLOCK))
    return F.ceil(
        F.sum(F.when(condition, effective_size).otherwise(0)) / SHINGLES_PER_BLOCK
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``, replicating the pivot to all blocks. ``pivot`` is null in single-block groups."""
    group_stats = members.groupBy("group").agg(
        _required_block_count(F.lit(True)).alias("blocks"),
        F.expr("max(struct(centrality, item)).item AS pivot"),
    )
    block_ids_sql = "IF(item = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(item), coalesce(blocks, 1))))"
    members_with_stats = lookup_join(
        members, materialize(group_stats.where("blocks > 1")), ["group"]
    )
    return members_with_stats.withColumn(
        "block", F.explode(F.expr(block_ids_sql))
    ).drop("blocks", "centrality")


def _tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (left, right) pairs of each unsettled block with itself, later unsettled blocks and all settled blocks."""
    block_counts = members.groupBy("group").agg(
        _required_block_count(~F.col("settled")).alias("loose"),
        _required_block_count(F.col("settled")).alias("firm"),
    )
    block_id = F.expr(
        "IF(settled, loose + pmod(xxhash64(item), firm), pmod(xxhash64(item), loose)) AS block"
    )
    blocks = materialize(
        lookup_join(
            members, materialize(block_counts.where("loose > 0")), ["group"], "inner"
        )
        .join(sets, ["group", "item"])
        .groupBy("group", "loose", "firm", block_id)
        .agg(F.collect_list(F.struct("other", "shingles")).alias("members"))
    )
    left = blocks.selectExpr(
        "group",
        "block AS low",
        "explode(sequence(block, loose + firm - 1)) AS high",
        "members AS left",
    )
    right = blocks.selectExpr(
        "group",
        "explode(sequence(0L, least(block, loose - 1))) AS low",
        "block AS high",
        "members AS right",
    )
    return left.join(right.hint("merge"), ["group", "low", "high"]).select(
        "left", "right"
    )


def _compare_blocks(
    limit: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each set to the pivot if they are connected within the block, otherwise to the root of its component."""
    for batch in batches:
        members = batch["members"].flatten()
        sets = RaggedArray.from_arrow(members.field("shingles"))
        roots = np.arange(len(members))
        for start, end in pairwise(batch["members"].offsets.to_pylist()):
            block = sets.between(start, end)
            roots[start:end] = start + label_connected_components(
                end - start, *find_similar_pairs(block, block, limit)
            )
        items = members.field("item").to_numpy()
        in_large_group = (
            members.field("pivot").is_valid().to_numpy(zero_copy_only=False)
        )
        pivots = members.field("pivot").fill_null(0).to_numpy()
        is_pivot = in_large_group & (items == pivots)
        connected_to_pivot = np.isin(roots, roots[is_pivot])
        output_columns = {
            "group": members.field("group"),
            "item": items,
            "other": np.where(connected_to_pivot, pivots, items[roots]),
            "settled": pa.array(connected_to_pivot, mask=~in_large_group),
            "size": sets.lengths,
            "shingles": members.field("shingles").take(
                pa.array(np.arange(len(members)), mask=~in_large_group)
            ),
        }
        yield pa.record_batch(output_columns).filter(
            pc.or_(~is_pivot, pc.equal(members.field("block"), 0))
        )


def _compare_tiles(
    limit: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's links, using the members' component representatives as nodes."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            sides = left.values, right.values
            left_idx, right_idx = find_similar_pairs(
                *(RaggedArray.from_arrow(side.field("shingles")) for side in sides),
                limit,
            )
            items, nodes = np.unique(
                np.concatenate([side.field("other") for side in sides]),
                return_inverse=True,
            )
            roots = items[
                label_connected_components(
                    len(items), nodes[left_idx], nodes[len(left) + right_idx]
                )
            ]
            yield pa.record_batch(
                {"item": items[items != roots], "other": roots[items != roots]}
            )


def find_similar_pairs(
    left: RaggedArray, right: RaggedArray, limit: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of the set pairs whose Jaccard similarity is at least ``limit``.

    If both sides are the same object, a set may or may not be paired with itself.
    """
    if left is right:
        shared = _find_duplicate_values(left.values)
        products = (
            matrix @ matrix.T for matrix in _build_incidence_matrices(left, shared)
        )
    else:
        shared = _find_duplicate_values(
            np.concatenate([distinct(left.values), distinct(right.values)])
        )
        products = (
            lhs @ rhs.T
            for lhs, rhs in zip(
                _build_incidence_matrices(left, shared),
                _build_incidence_matrices(right, shared),
            )
        )
    intersection_sizes = sum(
        (product.astype(np.int64) for product in products),
        np.zeros((len(left), len(right)), np.int64),
    )
    union_sizes = left.lengths[:, None] + right.lengths - intersection_sizes
    return np.nonzero(
        intersection_sizes * limit.denominator >= union_sizes * limit.numerator
    )


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return distinct(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def _build_incidence_matrices(
    sets: RaggedArray, shared: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix for the sorted ``shared`` shingles, in bounded column batches."""
    if not len(shared):
        return
    columns = np.minimum(np.searchsorted(shared, sets.values), len(shared) - 1)
    is_shared = shared[columns] == sets.values
    rows = sets.owners[is_shared]
    columns = columns[is_shared]
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(shared) - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        yield matrix
