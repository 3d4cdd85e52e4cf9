"""Manual labels that record whether a messy address and a gazetteer address match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.operators.components import connected_components
from doorplate.operators.joins import lookup_join
from doorplate.storage.scratch import materialize, reuse

PAIR_COLUMNS = ["messy_address", "canonical_address"]

# Sort keys for label recency, in priority order. Nulls sort lowest, so file labels take precedence over table rows.
# Within one file, a match takes precedence over a non-match.
RECENCY_COLUMNS = {
    "saved_at": "timestamp_ntz",
    "file_id": "bigint",
    "round_no": "int",
    "pair_id": "bigint",
    "is_match": "boolean",
}


def with_recency_columns(labels: DataFrame) -> DataFrame:
    """Add any missing ``RECENCY_COLUMNS`` as nulls, so table labels and file labels have the same sort keys."""
    missing_cols = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in RECENCY_COLUMNS.items()
        if name not in labels.columns
    )
    return labels.selectExpr("*", *missing_cols)


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each exact address pair, with label_count, disputed and from_file."""
    pairs = (
        with_recency_columns(labels)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.max(F.struct(*RECENCY_COLUMNS)).alias("newest"),
            F.expr("count(*) AS label_count"),
            F.expr("min(is_match) != max(is_match) AS disputed"),
        )
    )
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "newest.*",
        "label_count",
        "disputed",
        "newest.file_id IS NOT NULL AS from_file",
    )


def newest_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to the latest label per pair. Safe to apply to batches and then again to the combined results."""
    return get_latest_labels(labels).select(*PAIR_COLUMNS, *RECENCY_COLUMNS)


def build_label_groups(labels: DataFrame) -> DataFrame:
    """Group matched addresses into connected components and count the non-match labels that contradict each group.

    Returns one row per matched (side, address). Multiple canonical addresses in a group suggest an incorrect label.
    """

    def build_node(side: str) -> Column:
        return F.expr(
            f"named_struct('side', '{side}', 'address', {side}_address) AS {side}"
        )

    pairs = materialize(
        labels.select(build_node("messy"), build_node("canonical"), "is_match")
    )
    # 'canonical' sorts before 'messy', so a component's minimum node is its minimum canonical address.
    components = connected_components(pairs.where("is_match"), "messy", "canonical")
    roots = components.selectExpr("component AS node", "component").distinct()
    members = reuse(
        components.unionByName(roots).selectExpr(
            "node", "component.address AS group_address"
        )
    )

    non_matches = lookup_join(
        pairs.where("NOT is_match"),
        members.withColumnRenamed("node", "messy"),
        ["messy"],
        "inner",
    )
    contradictions = lookup_join(
        reuse(non_matches),
        members.withColumnRenamed("node", "canonical"),
        ["canonical", "group_address"],
        "left_semi",
    )
    combined = members.unionByName(
        contradictions.select("group_address"), allowMissingColumns=True
    )
    group_stats = combined.groupBy("group_address").agg(
        F.expr("count(node) AS member_count"),
        F.expr("count_if(node.side = 'canonical') AS canonical_count"),
        F.expr("count_if(node IS NULL) AS contradictions"),
    )
    return lookup_join(members, group_stats, ["group_address"]).select(
        "node.*", *group_stats.columns
    )
