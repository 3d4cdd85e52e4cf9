"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is reduced to
MinHash tokens. Each tree node samples a few token positions and assigns its sets to child nodes keyed by their
tokens at those positions, so similar sets tend to land in the same node. A node stops splitting when it is small
enough for all-pairs comparison, or when its mean similarity is so high that splitting would not separate its sets.
All trees are built together, one level per Spark pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import (
    RaggedArray,
    matrix_to_arrow_lists,
    label_connected_components,
    mix64,
)
from doorplate.llm.words import compute_minhashes
from doorplate.operators.joins import join_with_key_counts
from doorplate.storage.scratch import materialize

NUM_MINHASHES = 128
SKETCH_BITS_PER_TOKEN = 4
SMALL_NODE = 2048
# A node has BRANCHING_FACTOR / threshold branches. Above 1, a similar pair has a fair chance of colliding at any depth.
BRANCHING_FACTOR = 1.125
# A node is dense if the mean similarity of its sets reaches this fraction of the threshold.
DENSE_NODE_CUTOFF = 0.75
# Number of standard errors by which two sketches may underestimate similarity before the pair is pruned.
SKETCH_TOLERANCE = 4.5
# Broadcast up to this many internal nodes (under 600 bytes each) to avoid shuffling the sets.
MAX_BROADCAST_NODES = 100_000
_PAIR_BATCH_SIZE = 1 << 18

SIGNATURE_FIELDS = "tokens binary, sketch array<bigint>"


def compute_signatures(sets: RaggedArray, seed: int) -> dict[str, pa.Array]:
    """Compute each set's MinHash ``tokens`` (four bytes each) and a ``sketch`` holding a few bits per token."""
    tokens = mix64(compute_minhashes(sets, NUM_MINHASHES, seed)).astype("<u4")
    bit_planes = [
        np.packbits((tokens >> bit & 1).astype(bool), axis=1)
        for bit in range(SKETCH_BITS_PER_TOKEN)
    ]
    return {
        "tokens": pa.array([row.tobytes() for row in tokens]),
        "sketch": matrix_to_arrow_lists(
            np.concatenate(bit_planes, axis=1).view(np.uint64)
        ),
    }


def required_tree_count(threshold: float, recall: float) -> int:
    """Return how many trees a pair at the threshold needs to share a leaf with probability ``recall``, at any depth."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    min_branches, extra_branch_prob = divmod(BRANCHING_FACTOR / threshold, 1)
    miss_prob = 0.0
    for _ in range(NUM_MINHASHES):
        miss_prob = (
            1
            - threshold
            + threshold
            * miss_prob**min_branches
            * (1 - extra_branch_prob + extra_branch_prob * miss_prob)
        )
    return math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1


def find_candidate_clusters(
    items: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Group ``items`` (item, tokens, sketch) into candidate clusters (leader, item, members) covering similar pairs."""
    leaves = _build_leaf_nodes(items, threshold, required_tree_count(threshold, recall))
    small_leaves = leaves.where(F.col("members") <= SMALL_NODE).join(
        items.select("item", "sketch"), "item"
    )
    sets_by_leaf = (
        small_leaves.groupBy("node")
        .agg(F.collect_list(F.struct("item", "sketch")).alias("sets"))
        .select("sets")
    )
    dense_clusters = leaves.where(F.col("members") > SMALL_NODE).select(
        "leader", "item", "members"
    )
    sketch_clusters = sets_by_leaf.mapInArrow(
        partial(_compare_nodes, _max_hamming_distance(threshold)), dense_clusters.schema
    )
    return sketch_clusters.unionByName(dense_clusters)


def _build_leaf_nodes(items: DataFrame, threshold: float, n_trees: int) -> DataFrame:
    """Build the trees and return (node, item, leader, members) for their leaves. Singleton nodes are dropped."""
    root_branches_sql = f"transform(sequence(0, {n_trees - 1}), tree -> tree % {NUM_MINHASHES}) AS branches"
    level = _expand_child_nodes(
        items.selectExpr(
            "*", "0L AS node", "CAST(array() AS array<int>) AS path", root_branches_sql
        )
    )
    # Nearly all first-level nodes are singletons; estimating their similarity would only widen the shuffle.
    similarity = F.lit(0.0)
    assignments, leaves = [], []
    while True:
        nodes = materialize(_aggregate_nodes(level, similarity, threshold))
        assignments.append(level.select("node", "item"))
        leaves.append(
            nodes.where("branches IS NULL").select("node", "leader", "members")
        )
        internal_nodes = nodes.where("branches IS NOT NULL")
        if not (n_internal := internal_nodes.count()):
            break
        if n_internal <= MAX_BROADCAST_NODES:
            active_items = level.drop("path").join(F.broadcast(internal_nodes), "node")
        else:
            active_items = join_with_key_counts(
                assignments[-1], internal_nodes, ["node"], "members"
            ).join(items, "item")
        level = materialize(_expand_child_nodes(active_items))
        similarity = _mean_similarity()
    all_assignments, all_leaves = (
        reduce(DataFrame.union, levels) for levels in (assignments, leaves)
    )
    return materialize(
        join_with_key_counts(all_assignments, all_leaves, ["node"], "members")
    )


def _expand_child_nodes(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr(
        "*", "posexplode(branches) AS (branch, position)"
    ).selectExpr(
        "xxhash64(node, branch, substring(tokens, 4 * position + 1, 4)) AS node",
        "array_append(path, position) AS path",
        "item",
        "tokens",
        "sketch",
    )


def _aggregate_nodes(
    level: DataFrame, similarity: Column, threshold: float
) -> DataFrame:
    """Return the non-singleton nodes. ``branches`` holds token positions not yet on the path, or null for a leaf."""
    node_stats = level.groupBy("node", "path").agg(
        F.count("*").alias("members"),
        F.min("item").alias("leader"),
        similarity.alias("similarity"),
    )
    unused_positions = f"array_except(sequence(0, {NUM_MINHASHES - 1}), path)"
    permuted_positions = f"array_sort(transform({unused_positions}, position -> struct(xxhash64(node, position), position))).position"
    n_branches = f"INT({BRANCHING_FACTOR / threshold} + pmod(node, 1024) / 1024)"
    should_split = f"members > {SMALL_NODE} AND similarity < {DENSE_NODE_CUTOFF * threshold} AND size(path) < {NUM_MINHASHES}"
    return node_stats.where("members > 1").selectExpr(
        "node",
        "path",
        "members",
        "leader",
        f"IF({should_split}, slice({permuted_positions}, 1, {n_branches}), NULL) AS branches",
    )


def _mean_similarity() -> Column:
    """Estimate a group's mean pairwise similarity as the mean squared bias of one bit from each of 64 tokens."""
    bit_biases = ", ".join(
        f"2 * sum(bit_get(sketch[0], {bit})) / count(*) - 1" for bit in range(64)
    )
    return F.expr(
        f"aggregate(array({bit_biases}), 0D, (total, lean) -> total + lean * lean) / 64"
    )


def _max_hamming_distance(threshold: float) -> int:
    """Return the sketch distance allowed at the threshold. Unequal tokens differ in half their bits on average."""
    mean = (1 - threshold) * SKETCH_BITS_PER_TOKEN / 2
    variance = mean * (SKETCH_BITS_PER_TOKEN + 1) / 2 - mean**2
    return math.ceil(
        NUM_MINHASHES * mean + SKETCH_TOLERANCE * math.sqrt(NUM_MINHASHES * variance)
    )


def _compare_nodes(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs in each node and cluster the sets connected by pairs within ``max_distance``."""
    for batch in batches:
        sets = batch["sets"].flatten()
        items = sets.field("item").to_numpy()
        sketches = (
            sets.field("sketch")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(items), -1)
        )
        nodes = RaggedArray(items, batch["sets"].offsets.to_numpy())
        labels = np.arange(len(items))
        for rows in _group_nodes_by_size(nodes):
            labels[rows.ravel()] = rows.ravel()[
                _cluster_sketches(sketches[rows], max_distance)
            ]
        leaders = items.copy()
        np.minimum.at(leaders, labels, items)
        cluster_sizes = np.bincount(labels)[labels]
        yield pa.record_batch(
            {"leader": leaders[labels], "item": items, "members": cluster_sizes}
        ).filter(cluster_sizes > 1)


def _group_nodes_by_size(nodes: RaggedArray) -> Iterator[np.ndarray]:
    """Yield index matrices for equal-sized nodes, one node per row, so pairwise comparisons can be vectorized."""
    for size in np.unique(nodes.lengths).tolist():
        rows = nodes.offsets[:-1][nodes.lengths == size, None] + np.arange(size)
        batch_size = max(_PAIR_BATCH_SIZE // size**2, 1)
        yield from (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )


def _cluster_sketches(sketches: np.ndarray, max_distance: int) -> np.ndarray:
    """Link each set to one neighbor in another cluster until convergence, without building the full edge list."""
    n_nodes, node_size, _ = sketches.shape
    distances = np.zeros((n_nodes, node_size, node_size), np.uint16)
    for word in np.ascontiguousarray(sketches.transpose(2, 0, 1)):
        distances += np.bitwise_count(word[:, :, None] ^ word[:, None, :])
    adjacency = distances <= max_distance
    labels = np.arange(n_nodes * node_size)
    while (
        cross_edges := adjacency
        & (
            labels.reshape(n_nodes, node_size, 1)
            != labels.reshape(n_nodes, 1, node_size)
        )
    ).any():
        src = np.flatnonzero(cross_edges.any(axis=2))
        dst = src // node_size * node_size + cross_edges.argmax(axis=2).ravel()[src]
        labels = label_connected_components(
            n_nodes * node_size, labels[src], labels[dst]
        )[labels]
    return labels
