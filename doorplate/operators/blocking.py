"""Block tables and candidate pair generation.

A block table has one row per record and blocking key: block_key, rule_no (the rule that produced it), id and
profile. It includes the parsed address, so matching does not have to reread or reparse the source records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.comparison import logistic
from doorplate.model import Model
from doorplate.operators.joins import join_with_broadcast_guard, many_to_many_join
from doorplate.operators.ordering import compute_running_totals
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import materialize, reuse


def explode_block_keys(profiles: DataFrame, model: Model) -> DataFrame:
    """Explode each profiled row into one row per blocking key. A rule with a missing part produces no key."""
    keyed = profiles.select(
        F.posexplode(model.block_keys("profile")).alias("rule_no", "block_key"), "*"
    )
    return keyed.where("block_key IS NOT NULL")


def build_block_table(
    records: DataFrame, model: Model, key: str = "id", carry: Sequence[str] = ()
) -> DataFrame:
    """Build a block table from records with a complete_address. ``carry`` lists passthrough columns."""
    profiled = with_profile(records, model.vocabulary)
    return explode_block_keys(
        profiled.select(F.col(key).alias("id"), "profile", *carry), model
    )


def get_distinct_records(blocks: DataFrame, model: Model) -> DataFrame:
    """Deduplicate a block table without a shuffle by keeping only the row for each record's first key."""
    # Stored blocks are sorted by key, so this filter lets the scan skip the data pages of the other rules.
    leading = blocks.where(F.col("rule_no").isin(model.leading_rules))
    return leading.where(
        F.col("rule_no") == model.first_shared_rule("profile", "profile")
    ).drop("rule_no", "block_key")


def with_block_key_sets(
    records: DataFrame, blocks: DataFrame, key: str = "id"
) -> DataFrame:
    """Add each record's sorted ``block_keys`` from the block table (at most one per rule, possibly empty)."""
    keys = blocks.groupBy(F.col("id").alias(key)).agg(
        F.expr("sort_array(collect_set(block_key)) AS block_keys")
    )
    return records.join(keys, key, "left").withColumn(
        "block_keys", F.expr("coalesce(block_keys, array())")
    )


def score_blocked_pairs(
    messy_blocks: DataFrame,
    canonical_blocks: DataFrame,
    model: Model,
    extra_join_keys: Sequence[str] = (),
    largest_block: int | None = None,
) -> DataFrame:
    """Return each distinct pair of rows that share a blocking key, with its log-odds ``z`` and ``confidence``.

    A pair is kept only for its first matching rule, which avoids a shuffle to deduplicate. The right side's id
    and profile are renamed to canonical_id and canonical; other non-key columns must not occur on both sides.
    ``largest_block`` is an optional upper bound on the right side's rows per key.
    """
    canonical = canonical_blocks.withColumnsRenamed(
        {"id": "canonical_id", "profile": "canonical"}
    ).drop("rule_no")
    pairs = many_to_many_join(
        messy_blocks, canonical, ["block_key", *extra_join_keys], largest_block
    )
    return (
        pairs.where(F.col("rule_no") == model.first_shared_rule("profile", "canonical"))
        .drop("rule_no", "block_key")
        .withColumn("z", model.classifier.log_odds("profile", "canonical"))
        .withColumn("confidence", logistic(F.col("z")))
    )


def generate_candidate_pairs(
    records: DataFrame, gazetteer: DataFrame, model: Model, key: str
) -> DataFrame:
    """Return all record-gazetteer pairs that share a blocking key, with both addresses and the pair's score.

    Intended for inspecting the blocking output. Linking does not build these pairs; see ``matching``.
    """
    messy = build_block_table(records, model, key, ["complete_address"])
    canonical = build_block_table(gazetteer, model, carry=["complete_address"])
    pairs = score_blocked_pairs(
        reuse(
            messy.withColumnsRenamed(
                {"id": "messy_id", "complete_address": "messy_address"}
            )
        ),
        reuse(canonical.withColumnRenamed("complete_address", "canonical_address")),
        model,
    )
    shared_keys = model.shared_keys("profile", "canonical").alias("shared_keys")
    return pairs.select(
        "messy_id",
        "canonical_id",
        shared_keys,
        "messy_address",
        "canonical_address",
        "z",
        "confidence",
    )


def block_sizes(messy_blocks: DataFrame, gazetteer_blocks: DataFrame) -> DataFrame:
    """Rank the blocking keys present on both sides by pair count, with their cumulative share of all pairs."""
    combined = messy_blocks.selectExpr("block_key", "true AS is_messy").unionByName(
        gazetteer_blocks.selectExpr("block_key", "false AS is_messy")
    )
    sizes = (
        combined.groupBy("block_key")
        .agg(
            F.expr("count_if(is_messy) AS messy_rows"),
            F.expr("count_if(NOT is_messy) AS gazetteer_rows"),
        )
        .withColumn("pair_count", F.expr("messy_rows * gazetteer_rows"))
        .where("pair_count > 0")
    )
    increments = {"size_rank": F.lit(1), "pairs_so_far": F.col("pair_count")}
    ranked, totals = compute_running_totals(
        sizes, [F.desc("pair_count"), "block_key"], increments
    )
    share = F.try_divide("pairs_so_far", F.lit(totals["pairs_so_far"]))
    return ranked.withColumn("cumulative_share", share).drop("pairs_so_far")


def compute_block_changes(
    old_blocks: DataFrame,
    changed_records: DataFrame,
    model: Model,
    changed_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute the block table changes for inserted or updated records, parsing only those records.

    change_kind is 'insert' for a record's new key, 'delete' for a removed key, and 'update' if the key is unchanged
    but the profile differs. Pass the records' ``changed_ids`` to avoid scanning the records twice.
    """
    changed_ids = changed_records if changed_ids is None else changed_ids
    existing = join_with_broadcast_guard(
        old_blocks, changed_ids.select("id"), ["id"], "left_semi"
    )
    joined = build_block_table(changed_records, model).join(
        existing.selectExpr("block_key", "id", "profile AS old_profile"),
        ["block_key", "id"],
        "full",
    )
    kind = F.expr(
        "CASE WHEN old_profile IS NULL THEN 'insert' WHEN profile IS NULL THEN 'delete' ELSE 'update' END"
    )
    return materialize(
        joined.where("NOT profile <=> old_profile")
        .withColumn("change_kind", kind)
        .drop("old_profile")
    )


def apply_block_changes(blocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``compute_block_changes`` into a block table. The operation is idempotent."""
    unchanged = blocks.join(
        changes.select("block_key", "id"), ["block_key", "id"], "left_anti"
    )
    return unchanged.unionByName(
        changes.where("change_kind != 'delete'").drop("change_kind")
    ).select(*blocks.columns)
