"""Compute the cardinality of set unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup_join, many_to_many_join
from doorplate.operators.keys import top_n_per_key
from doorplate.storage.scratch import materialize, reuse


def union_sizes(
    group_sets_df: DataFrame, set_members_df: DataFrame, output_col: str
) -> DataFrame:
    """Count the distinct members across each group's sets as ``output_col``. Groups with no members are omitted.

    The inputs are distinct (group, set) and (set, member) pairs. Joining them directly would replicate a large set
    for every group that contains it. Instead, each group's largest set contributes its size, and only the members
    of its other sets are expanded and anti-joined against that set.
    """
    group_col, set_col = group_sets_df.columns
    members_df = reuse(set_members_df.toDF("_set", "_member"))
    set_sizes_df = members_df.groupBy("_set").agg(F.count("*").alias("_size"))
    sized_sets_df = materialize(
        lookup_join(
            group_sets_df.withColumnRenamed(set_col, "_set"),
            set_sizes_df,
            ["_set"],
            "inner",
        )
    )
    largest_sets_df = reuse(
        top_n_per_key(
            sized_sets_df, [group_col], [F.desc("_size"), "_set"], 1
        ).withColumnRenamed("_set", "_largest")
    )
    other_sets_df = lookup_join(
        sized_sets_df.drop("_size"), largest_sets_df.drop("_size"), [group_col], "inner"
    ).where("_set != _largest")
    other_members_df = many_to_many_join(
        reuse(other_sets_df), members_df, ["_set"]
    ).select(group_col, F.col("_largest").alias("_set"), "_member")
    extra_members_df = lookup_join(
        reuse(other_members_df.distinct()), members_df, ["_set", "_member"], "left_anti"
    )
    counts_df = largest_sets_df.select(group_col, "_size").unionByName(
        extra_members_df.select(group_col, F.lit(1).alias("_size"))
    )
    return counts_df.groupBy(group_col).agg(F.sum("_size").alias(output_col))
