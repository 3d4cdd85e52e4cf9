"""Record linkage: fill each missing address_id in a messy table from the row's best gazetteer match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.model import Model
from doorplate.operators.blocking import build_block_table, get_distinct_records
from doorplate.operators.joins import join_with_broadcast_guard, lookup_join
from doorplate.operators.matching import LINK_THRESHOLD, Matcher
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import reuse

LINK_COLUMNS = {"address_id": "string", "match_confidence": "double"}


def with_link_columns(records: DataFrame) -> DataFrame:
    """Add address_id and match_confidence as null columns if they are missing."""
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINK_COLUMNS.items()
        if name not in records.columns
    }
    return records.withColumns(missing_cols) if missing_cols else records


def filter_unlinked(records: DataFrame) -> DataFrame:
    return records.where("address_id IS NULL")


def link_state() -> Column:
    """Derive the link state ('kept', 'linked' or 'unlinked') from address_id and the ``kept`` flag."""
    return F.expr(
        "CASE WHEN kept THEN 'kept' WHEN address_id IS NULL THEN 'unlinked' ELSE 'linked' END AS link_state"
    )


def link(
    records: DataFrame,
    gazetteer: DataFrame,
    model: Model,
    threshold: float = LINK_THRESHOLD,
) -> DataFrame:
    """Link records to a gazetteer by complete_address in one query plan. See ``link_with_matcher`` for the output."""
    blocks = build_block_table(gazetteer, model, carry=["address_id"])
    return link_with_matcher(records, Matcher(blocks, model, threshold=threshold))


def link_with_matcher(records: DataFrame, matcher: Matcher) -> DataFrame:
    """Link records using a matcher that returns one match per address and includes address_id.

    Each record is returned exactly once, with a ``kept`` flag (already linked, so left unchanged) and the
    canonical_id of any new match.
    """
    records = with_link_columns(records).withColumn("kept", F.isnotnull("address_id"))
    profiled = reuse(
        with_profile(
            records,
            matcher.model.vocabulary,
            F.expr("IF(kept, NULL, complete_address)"),
        )
    )
    best_matches = matcher.rank(profiled).selectExpr(
        "profile", "struct(canonical_id, address_id, confidence) AS _match"
    )
    matched = lookup_join(profiled, best_matches, ["profile"])
    return (
        fill_link_columns(matched)
        .withColumn("canonical_id", F.col("_match.canonical_id"))
        .drop("profile", "_match")
    )


def find_accepted_matches(
    records: DataFrame, messy_blocks: DataFrame, matcher: Matcher, key: str
) -> DataFrame:
    """Return matches for the unlinked records, keyed by messy_id, using their stored block table."""
    unlinked_ids = filter_unlinked(records).select(F.col(key).alias("id"))
    profiled = reuse(
        join_with_broadcast_guard(
            get_distinct_records(messy_blocks, matcher.model),
            unlinked_ids,
            ["id"],
            "left_semi",
        )
    )
    return matcher.match(profiled).withColumnRenamed("id", "messy_id").drop("profile")


def apply_matches(records: DataFrame, best_matches: DataFrame, key: str) -> DataFrame:
    """Update each unlinked record with its best match, also returned in ``_match``. Linked rows bypass the join."""
    matches = best_matches.select(
        F.col("messy_id").alias(key),
        F.expr("struct(canonical_id, address_id, confidence) AS _match"),
    )
    matched = fill_link_columns(
        join_with_broadcast_guard(filter_unlinked(records), matches, [key], "left")
    ).select(*records.columns, "_match")
    return matched.unionByName(
        records.where("address_id IS NOT NULL"), allowMissingColumns=True
    )


def fill_link_columns(matched: DataFrame) -> DataFrame:
    return matched.withColumns(
        {
            "address_id": F.coalesce("address_id", "_match.address_id"),
            "match_confidence": F.coalesce("_match.confidence", "match_confidence"),
        }
    )


def count_link_outcomes(linked: DataFrame, group: str) -> DataFrame:
    """Count ``link`` outcomes per ``group`` and in total. A match with no address_id is 'saved' but not linked."""
    conditions = {
        "row_count": "true",
        "linked_before": "kept",
        "saved": "canonical_id IS NOT NULL",
        "newly_linked": "NOT kept AND address_id IS NOT NULL",
        "still_unlinked": "address_id IS NULL",
    }
    group_counts = reuse(
        linked.groupBy(group).agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    total = group_counts.selectExpr(
        "true AS is_total",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions),
    )
    return group_counts.selectExpr("false AS is_total", "*").unionByName(
        total, allowMissingColumns=True
    )
