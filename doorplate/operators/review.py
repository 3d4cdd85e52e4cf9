"""Linkage reports: match candidates, diagnostics for unlinked records and audits of existing links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.geometry import BBOX_COLUMNS
from doorplate.functions.text import normalize_address
from doorplate.functions.values import finite_or_null
from doorplate.model import Model
from doorplate.operators.blocking import build_block_table, explode_block_keys
from doorplate.operators.components import connected_components
from doorplate.operators.gazetteer import aggregate_points_by
from doorplate.operators.joins import join_with_broadcast_guard, lookup_join
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.linking import link, filter_unlinked
from doorplate.operators.matching import (
    LINK_THRESHOLD,
    MATCHES_PER_ADDRESS,
    Matcher,
    candidate_counts,
    contenders,
    explode_zip_prefixes,
    shortlist,
    with_namesake_key,
)
from doorplate.operators.parsing import with_profile
from doorplate.operators.sets import union_sizes
from doorplate.storage.scratch import materialize, reuse


def get_top_candidates(
    records: DataFrame,
    gazetteer: DataFrame,
    model: Model,
    key: str,
    count: int = MATCHES_PER_ADDRESS,
) -> DataFrame:
    """Return each unlinked record's top candidates, including low-confidence ones, and its total candidate count.

    A list shorter than ``count`` is already complete, so only lists that hit the limit need a separate count.
    """
    blocks_df = reuse(build_block_table(gazetteer, model, carry=["complete_address"]))
    profiled_df = reuse(
        with_profile(filter_unlinked(records), model.vocabulary).select(key, "profile")
    )
    count_per_profile = F.expr("count(*) OVER (PARTITION BY profile)")
    ranked_df = (
        Matcher(blocks_df, model, count)
        .rank(profiled_df)
        .withColumn("candidate_count", count_per_profile)
    )
    ranked_df = materialize(
        ranked_df.withColumn("is_full", F.col("candidate_count") == count),
        partition_by=["is_full"],
    )
    below_limit_df = ranked_df.where("NOT is_full")
    at_limit_df = ranked_df.where("is_full").drop("candidate_count")
    at_limit_df = join_with_broadcast_guard(
        at_limit_df, candidate_counts(at_limit_df, blocks_df, model), ["profile"]
    )
    return lookup_join(
        profiled_df, below_limit_df.unionByName(at_limit_df), ["profile"], "inner"
    ).select(
        F.col(key).alias("messy_id"),
        "match_rank",
        "canonical_id",
        F.col("complete_address").alias("canonical_address"),
        "confidence",
        (F.col("confidence") > LINK_THRESHOLD).alias("accepted"),
        "candidate_count",
    )


def diagnose_unlinked(
    records: DataFrame, gazetteer: DataFrame, model: Model, key: str
) -> DataFrame:
    """Return the records that would remain unlinked, each with the first linking step that failed."""
    blocks_df = reuse(build_block_table(gazetteer, model, carry=["address_id"]))
    is_blank = (normalize_address("complete_address") == "").alias("blank")
    profiled_df = reuse(
        with_profile(filter_unlinked(records), model.vocabulary).select(
            key, "profile", is_blank
        )
    )
    best_matches_df = (
        Matcher(blocks_df, model)
        .rank(profiled_df)
        .join(candidate_counts(profiled_df, blocks_df, model), "profile")
    )
    reason = (
        F.when(F.col("blank"), "blank")
        .when(model.first_shared_rule("profile", "profile").isNull(), "no_keys")
        .when(F.isnull("canonical_id"), "no_candidates")
        .when(F.col("confidence") <= LINK_THRESHOLD, "low_confidence")
        .when(F.isnull("address_id"), "point_without_id")
    )
    diagnostics_df = (
        lookup_join(profiled_df, best_matches_df, ["profile"])
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
    )
    return diagnostics_df.fillna(0, ["candidate_count"]).select(
        key,
        "reason",
        "candidate_count",
        F.expr("canonical_id AS best_id"),
        F.expr("confidence AS best_confidence"),
    )


def find_ambiguous_matches(
    records: DataFrame, gazetteer: DataFrame, model: Model, key: str
) -> DataFrame:
    """Find unlinked records where several points tie for the best accepted confidence, and report how they differ.

    Points are aggregated into *groups* by namesake key and zip prefix (``reach``). For each namesake key, the most
    specific group matching an address holds the best-scoring points, all of which tie. Group sizes are enough to
    detect ties, so ids and coordinates are fetched afterwards, and only for the tied groups.
    """
    has_coordinates = (
        finite_or_null("x_coordinate").isNotNull()
        & finite_or_null("y_coordinate").isNotNull()
    )
    coordinates = [
        F.when(has_coordinates, F.col(f"{axis}_coordinate")).alias(axis)
        for axis in "xy"
    ]
    points = reuse(
        with_profile(gazetteer, model.vocabulary).select(
            "id", "profile", "address_id", *coordinates
        )
    )
    profiled_df = reuse(
        with_profile(filter_unlinked(records), model.vocabulary).select(key, "profile")
    )
    tied_groups_df = _find_tied_groups(
        contenders(
            profiled_df, _build_group_blocks(points, model), model, LINK_THRESHOLD
        ),
        model,
    )
    members_df = _get_group_members(points, tied_groups_df, model)
    agg_exprs = [
        "min(id) AS id",
        *(f"{bound[:3]}({bound[-1]}) AS {bound}" for bound in BBOX_COLUMNS),
    ]
    group_stats_df = lookup_join(
        tied_groups_df,
        members_df.groupBy("group_no").agg(*map(F.expr, agg_exprs)),
        ["group_no"],
    )
    ties_df = group_stats_df.groupBy(
        "tie_no", "profile", "confidence", "tied_points"
    ).agg(
        F.expr("min(id) AS chosen_id"),
        F.expr(
            "hypot(max(max_x) - min(min_x), max(max_y) - min(min_y)) AS spread_feet"
        ),
    )
    address_ids_df = members_df.select("group_no", "address_id").dropna().distinct()
    id_counts_df = union_sizes(
        tied_groups_df.select("tie_no", "group_no"), address_ids_df, "address_id_count"
    )
    ties_df = join_with_broadcast_guard(
        ties_df, id_counts_df, ["tie_no"], "left"
    ).fillna(0, ["address_id_count"])
    return lookup_join(
        profiled_df, ties_df.drop("tie_no"), ["profile"], "inner"
    ).select(
        key, "confidence", "tied_points", "chosen_id", "address_id_count", "spread_feet"
    )


def _build_group_blocks(points: DataFrame, model: Model) -> DataFrame:
    """Build the groups' block table, with zip prefixes and point counts. It is materialized to keep ids stable.

    A namesake key with only one zip yields the same group at every prefix, so only the broadest prefix is kept.
    """
    profiles_df = with_namesake_key(points.groupBy("profile").count(), model)
    exploded_df = explode_zip_prefixes(
        profiles_df.withColumn(
            "zips", F.expr("count(*) OVER (PARTITION BY namesakes)")
        ),
        model,
    )
    grouped = exploded_df.where("reach = '' OR zips > 1").groupBy("namesakes", "reach")
    groups_df = grouped.agg(
        F.min("profile").alias("profile"), F.sum("count").alias("points")
    ).drop("namesakes")
    return materialize(
        explode_block_keys(
            groups_df.withColumn("id", F.monotonically_increasing_id()), model
        )
    )


def _find_tied_groups(accepted_df: DataFrame, model: Model) -> DataFrame:
    """Return each profile's top-scoring groups, if together they contain more than one point.

    No group outscores a more specific one with the same namesake key, so the best confidence can be selected first
    and later steps reuse that shuffle by profile. The result is materialized to keep each profile's tie_no stable.
    """
    profile_window = Window.partitionBy("profile")
    best_df = accepted_df.withColumn(
        "place", F.rank().over(profile_window.orderBy(F.desc("confidence")))
    ).where("place = 1")
    keyed_df = with_namesake_key(
        best_df.withColumnRenamed("profile", "asked").withColumnRenamed(
            "canonical", "profile"
        ),
        model,
    )
    most_specific_df = top_n_per_key(
        keyed_df.withColumn("profile", F.col("asked")),
        ["profile", "namesakes"],
        [F.desc("reach")],
        1,
    )
    tied_groups_df = most_specific_df.withColumn(
        "row_no", F.monotonically_increasing_id()
    ).select(
        "profile",
        "confidence",
        "namesakes",
        "reach",
        F.col("canonical_id").alias("group_no"),
        F.min("row_no").over(profile_window).alias("tie_no"),
        F.sum("points").over(profile_window).alias("tied_points"),
    )
    return materialize(tied_groups_df.where("tied_points > 1"))


def _get_group_members(
    points: DataFrame, tied_groups_df: DataFrame, model: Model
) -> DataFrame:
    """Return the tied groups' points, keyed by group_no. Other points are dropped before exploding zip prefixes."""
    group_keys = ["namesakes", "reach"]
    tied_keys_df = tied_groups_df.select("namesakes").distinct()
    filtered_df = lookup_join(
        with_namesake_key(points, model), tied_keys_df, ["namesakes"], "left_semi"
    )
    exploded_df = reuse(explode_zip_prefixes(filtered_df, model).drop("profile"))
    return reuse(
        lookup_join(
            exploded_df,
            tied_groups_df.select(*group_keys, "group_no").distinct(),
            group_keys,
            "inner",
        ).drop(*group_keys)
    )


def audit_links(
    records: DataFrame, gazetteer: DataFrame, model: Model, key: str
) -> DataFrame:
    """Classify links as stale, confirmed, contradicted or unsupported using the current gazetteer and model."""
    blocks_df = reuse(build_block_table(gazetteer, model, carry=["address_id"]))
    linked_df = with_profile(records.where("address_id IS NOT NULL"), model.vocabulary)
    profiled_df = reuse(linked_df.select(key, "address_id", "profile"))
    link_keys = ["profile", "address_id"]
    distinct_links_df = reuse(profiled_df.select(*link_keys).distinct())
    # Only the points a link references can confirm it, so join on address_id as well as the block key.
    shortlist_df = reuse(shortlist(blocks_df, model, 1, within=["address_id"]))
    accepted_df = contenders(
        distinct_links_df, shortlist_df, model, LINK_THRESHOLD, within=["address_id"]
    )
    confirmed_df = accepted_df.selectExpr(*link_keys, "true AS confirmed").distinct()
    known_ids_df = gazetteer.selectExpr("address_id", "true AS known").distinct()
    suggestions_df = Matcher(
        blocks_df.drop("address_id"), model, threshold=LINK_THRESHOLD
    ).match(distinct_links_df, "left")
    verdicts_df = lookup_join(
        reuse(suggestions_df.join(confirmed_df, link_keys, "left")),
        known_ids_df,
        ["address_id"],
    ).selectExpr(
        *link_keys,
        """CASE WHEN known IS NULL THEN 'stale'
                WHEN confirmed THEN 'confirmed'
                WHEN canonical_id IS NOT NULL THEN 'contradicted'
                ELSE 'unsupported' END AS verdict""",
        "canonical_id AS suggested_id",
        "confidence AS suggested_confidence",
    )
    return lookup_join(profiled_df, verdicts_df, link_keys).select(
        key, "address_id", "verdict", "suggested_id", "suggested_confidence"
    )


def compare_models(
    records: DataFrame,
    gazetteer: DataFrame,
    old_model: Model,
    new_model: Model,
    key: str,
) -> DataFrame:
    """Return unlinked records that the two models would link differently; change_kind is 'gained', 'lost' or 'moved'."""

    def link_with_model(model: Model, prefix: str) -> DataFrame:
        linked_df = link(
            filter_unlinked(records).select(key, "complete_address"), gazetteer, model
        )
        return linked_df.selectExpr(
            key,
            f"address_id AS {prefix}_address_id",
            f"match_confidence AS {prefix}_confidence",
        )

    change_kind_expr = "CASE WHEN old_address_id IS NULL THEN 'gained' WHEN new_address_id IS NULL THEN 'lost' ELSE 'moved' END"
    joined_df = link_with_model(old_model, "old").join(
        link_with_model(new_model, "new"), key
    )
    return joined_df.where("NOT old_address_id <=> new_address_id").withColumn(
        "change_kind", F.expr(change_kind_expr)
    )


def enrich_links(
    linked_df: DataFrame, gazetteer: DataFrame, columns: list[str]
) -> DataFrame:
    """Add point_count, plus the id and ``columns`` of the lowest-id point for each row's address_id."""
    return lookup_join(
        linked_df, aggregate_points_by(gazetteer, "address_id", columns), ["address_id"]
    ).fillna(0, ["point_count"])


def check_parcels(linked_df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Validate links against the parcel in each row's ``pin``, adding point_count, first_point_id and verdict."""
    with_pin_df = reuse(linked_df.where("pin != ''"))
    # Look up each distinct (pin, address_id) pair once, so the full rows are shuffled only once.
    link_key = F.struct("pin", "address_id").alias("claim")
    distinct_links_df = reuse(with_pin_df.select("pin", link_key).distinct())
    valid_links_df = gazetteer.select(link_key, F.lit(True).alias("agrees")).distinct()
    parcels_df = aggregate_points_by(gazetteer, "pin", []).withColumnRenamed(
        "id", "first_point_id"
    )
    verdicts_df = (
        lookup_join(distinct_links_df, parcels_df, ["pin"])
        .join(valid_links_df, "claim", "left")
        .selectExpr(
            "claim",
            "coalesce(point_count, 0) AS point_count",
            "first_point_id",
            """CASE WHEN first_point_id IS NULL THEN 'unknown_parcel'
                WHEN claim.address_id IS NULL THEN 'unlinked'
                WHEN agrees THEN 'agrees'
                ELSE 'disagrees' END AS verdict""",
        )
    )
    return lookup_join(with_pin_df.select("*", link_key), verdicts_df, ["claim"]).drop(
        "claim"
    )


def count_rows_by_address(
    linked_df: DataFrame, gazetteer: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Aggregate linked datasets by address_id, returning complete_address, <kind>_count per kind and data_set_count.

    Each row of ``linked_df`` represents ``count`` rows of the dataset identified by ``kind`` and ``data_set``.
    """
    by_dataset = linked_df.where("address_id IS NOT NULL").groupBy(
        "address_id", "kind", "data_set"
    )
    dataset_counts_df = by_dataset.agg(F.sum("count").alias("count"))
    kind_totals = [
        F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(
            f"{kind}_count"
        )
        for kind in kinds
    ]
    address_counts_df = dataset_counts_df.groupBy("address_id").agg(
        *kind_totals, F.count("*").alias("data_set_count")
    )
    addresses_df = aggregate_points_by(
        gazetteer, "address_id", ["complete_address"]
    ).select("address_id", "complete_address")
    return addresses_df.join(address_counts_df, "address_id", "right")


def cluster_addresses(records: DataFrame, model: Model, key: str) -> DataFrame:
    """Cluster records that match directly or transitively, and so probably refer to the same location.

    Returns cluster_id (the minimum key), cluster_size and common_spelling for every record with a block key. The
    graph's nodes are profiles, each compared only with the ``shortlist`` of the others. Profiles that differ only
    in zip are connected through the first of them, which yields the same connected components with fewer edges.
    """
    profiled_df = with_profile(records, model.vocabulary).where(
        model.first_shared_rule("profile", "profile").isNotNull()
    )
    members_df = materialize(
        profiled_df.select(
            key, "profile", normalize_address("complete_address").alias("spelling")
        )
    )
    nodes_df = reuse(members_df.groupBy("profile").agg(F.min(key).alias("id")))
    matches_df = contenders(
        nodes_df,
        reuse(shortlist(explode_block_keys(nodes_df, model), model, 1)),
        model,
        LINK_THRESHOLD,
    )
    edges_df = lookup_join(reuse(matches_df), nodes_df, ["profile"], "inner")
    components_df = connected_components(
        edges_df, "id", "canonical_id"
    ).withColumnRenamed("node", "id")
    clusters_df = nodes_df.join(components_df, "id", "left").selectExpr(
        "profile", "coalesce(component, id) AS cluster_id"
    )
    clustered_df = reuse(
        lookup_join(members_df, clusters_df, ["profile"], "inner").drop("profile")
    )
    cluster_stats_df = (
        clustered_df.groupBy("cluster_id", "spelling")
        .count()
        .groupBy("cluster_id")
        .agg(
            F.expr("sum(count) AS cluster_size"),
            F.expr("min(struct(-count, spelling)).spelling AS common_spelling"),
        )
    )
    return lookup_join(clustered_df, cluster_stats_df, ["cluster_id"]).select(
        key, "cluster_id", "cluster_size", "common_spelling"
    )
