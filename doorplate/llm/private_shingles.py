"""Exact, linear-time candidate pruning based on private shingles: those that occur in only one set of a group."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import RaggedArray, find_run_starts, split_by_size
from doorplate.operators.joins import join_with_key_counts
from doorplate.storage.scratch import materialize

SHINGLES_PER_SHARD = 1 << 18


def prune_unmatchable_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the ``members`` (group, item, size, shingles) that could reach the Jaccard ``threshold`` in their group.

    A set's intersection with another is bounded above by its shared shingle count. Their union also includes the other
    set's private shingles and any of its shingles outside that intersection. The result omits the ``shingles`` column.
    """
    with_ids = members.withColumn("member", F.xxhash64("group", "item", "shingles"))
    counts = _count_private_shingles(
        with_ids.select("member", "group", "shingles"),
        members.agg(F.sum("size")).first()[0],
    )
    with_counts = materialize(
        with_ids.drop("shingles").join(counts, "member", "left").fillna(0, ["private"])
    )
    group_stats = with_counts.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("private").alias("least_private"),
        F.min("size").alias("least_size"),
    )
    max_intersection = F.col("size") - F.col("private")
    min_union = F.col("size") + F.greatest(
        "least_private", F.col("least_size") - max_intersection
    )
    candidates = join_with_key_counts(
        with_counts, group_stats, ["group"], "members"
    ).where(max_intersection * threshold.denominator >= min_union * threshold.numerator)
    return candidates.select(members.drop("shingles").columns)


def _count_private_shingles(sets: DataFrame, total_size: int) -> DataFrame:
    """Return (member, private) counts for the sets that have private shingles. Shingles are shuffled as arrays."""
    shard_fn = partial(_shard_shingles, total_size // SHINGLES_PER_SHARD + 1)
    shard_parts = sets.mapInArrow(
        shard_fn, "shard bigint, keys array<bigint>, holders array<bigint>"
    )
    shards = shard_parts.groupBy("shard").agg(
        F.collect_list(F.struct("keys", "holders")).alias("parts")
    )
    flattened = shards.select(
        F.flatten("parts.keys").alias("keys"),
        F.flatten("parts.holders").alias("holders"),
    )
    counts = flattened.mapInArrow(_count, "member bigint, private bigint")
    return counts.groupBy("member").agg(F.sum("private").alias("private"))


def _shard_shingles(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shard shingles by key, emitting at most two members per key from each chunk.

    Two members are enough to show that a shingle is not private, and the cap prevents hot keys from skewing a shard.
    """
    for batch in batches:
        for rows in split_by_size(
            batch["shingles"].value_lengths().to_numpy(), SHINGLES_PER_SHARD
        ):
            sets = RaggedArray.from_arrow(batch["shingles"][rows])
            members, groups = (
                np.repeat(batch[name][rows].to_numpy(), sets.lengths)
                for name in ("member", "group")
            )
            order = np.argsort(sets.values + groups)
            keys = (sets.values + groups)[order]
            keep_mask = np.append([True, True], keys[2:] != keys[:-2])[: len(keys)]
            keys = keys[keep_mask]
            member_ids = members[order[keep_mask]]
            shard_ids = (keys >> 32) * shards >> 32
            offsets = np.append(find_run_starts(shard_ids), len(keys))
            columns = {
                "keys": RaggedArray(keys, offsets).to_arrow(),
                "holders": RaggedArray(member_ids, offsets).to_arrow(),
            }
            yield pa.record_batch({"shard": shard_ids[offsets[:-1]], **columns})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, member_ids in zip(batch["keys"], batch["holders"]):
            _, first_indices, counts = np.unique(
                keys.values, return_index=True, return_counts=True
            )
            members, n_private = np.unique(
                member_ids.values.to_numpy()[first_indices[counts == 1]],
                return_counts=True,
            )
            yield pa.record_batch({"member": members, "private": n_private})
