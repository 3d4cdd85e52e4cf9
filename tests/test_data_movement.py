"""Tests for the broadcasts, shuffles and file storage of large tables. All addresses and shapes are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doorplate.model import Model, BlockingRule
from doorplate.operators.blocking import build_block_table
from doorplate.operators.footprints import with_geometry
from doorplate.operators.gazetteer import detect_delivery_changes
from doorplate.operators.joins import lookup_join, many_to_many_join
from doorplate.operators.matching import (
    Pairing,
    explode_matching_zip_prefixes,
    shortlist,
)
from doorplate.operators.parsing import with_profile
from doorplate.operators.rule_learning import RuleCost, measure_rule_costs
from doorplate.operators.sampling import label_queue
from doorplate.operators.similarity import find_similar_lines
from doorplate.operators.spatial import find_points_in_footprints
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import materialize, source_bytes
from tests.helpers import collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


@pytest.fixture
def wide_points(spark, configure):
    """Collinear points in a file that exceeds the broadcast threshold, though a narrow projection is estimated below it."""
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    columns = [
        "id",
        "STRING(id) AS address_id",
        "DOUBLE(id) AS x_coordinate",
        "5D AS y_coordinate",
    ]
    padding_columns = (f"STRING(NULL) AS note_{i}" for i in range(90))
    return materialize(
        spark.range(0, 10_000, 1, 1).selectExpr(*columns, *padding_columns)
    )


def test_spatial_join_does_not_broadcast_wide_points_table(spark, wide_points, plan_of):
    corners = [(0.5, 0), (0.5, 10), (3000.5, 10), (3000.5, 0), (0.5, 0)]
    ring = F.array(*(F.expr(f"named_struct('x', {x}D, 'y', {y}D)") for x, y in corners))
    contained_df = find_points_in_footprints(
        wide_points, with_geometry(spark.range(1).withColumn("rings", F.array(ring)))
    )
    assert "BuildLeft" not in plan_of(contained_df)
    assert collect_sorted_tuples(contained_df, "point_id", "footprint_id") == [
        (point_id, 0) for point_id in range(1, 3001)
    ]


def test_lookup_join_does_not_broadcast_wide_table_on_either_side(
    spark, wide_points, plan_of
):
    points_df = wide_points.select("id", "address_id")
    keys_df = spark.range(4000)
    for joined_df in (
        lookup_join(keys_df, points_df, ["id"]),
        lookup_join(points_df, keys_df, ["id"], "inner"),
    ):
        assert "Broadcast" not in plan_of(joined_df)
        assert collect_sorted_tuples(joined_df) == [
            (point_id, str(point_id)) for point_id in range(4000)
        ]
    assert "BuildRight" in plan_of(
        lookup_join(points_df, spark.range(5), ["id"], "inner")
    )


def test_many_to_many_join_does_not_broadcast_exploded_small_table(
    spark, wide_points, plan_of
):
    exploded_df = spark.range(300).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS id"
    )
    pairs_df = many_to_many_join(exploded_df, wide_points, ["id"])
    assert "Broadcast" not in plan_of(pairs_df) and pairs_df.count() == 10_000


def test_lookup_join_does_not_broadcast_large_table_compressed_below_threshold(
    spark, plan_of
):
    counts_df = materialize(
        spark.range(1_500_000).selectExpr("id", "id % 3 AS record_count")
    )
    joined_df = lookup_join(spark.range(3), counts_df, ["id"])
    assert source_bytes(counts_df) < 10_000_000 and "Broadcast" not in plan_of(
        joined_df
    )
    assert collect_sorted_tuples(joined_df) == [(0, 0), (1, 1), (2, 2)]


def test_line_similarity_is_computed_before_pairs_are_shuffled(spark, plan_of):
    lines = [
        f"{number}{street}"
        for number in range(95, 125)
        for street in ("nmapletonave", "nmapleave", "elm")
    ]
    lines_df = create_small_dataframe(spark, enumerate(lines), "id bigint, line string")
    similar_df = find_similar_lines(lines_df, lines_df)
    pair_shuffles = re.findall(r"hashpartitioning\(line, other.*", plan_of(similar_df))
    assert pair_shuffles and all("similarity" in shuffle for shuffle in pair_shuffles)
    trigram_sets = list(
        enumerate({line[i : i + 3] for i in range(len(line) - 2)} for line in lines)
    )
    pairs = [
        (left_id, right_id, len(a & b) / len(a | b))
        for left_id, a in trigram_sets
        for right_id, b in trigram_sets
    ]
    assert collect_sorted_tuples(similar_df) == [
        pair for pair in pairs if pair[2] >= 0.7
    ]


@pytest.fixture
def namesakes(spark):
    addresses = ["1 main 60601", "1 main 60602", "1 main 70001", "2 oak 60601"]
    return create_small_dataframe(
        spark, enumerate(addresses), "id bigint, complete_address string"
    )


def test_addresses_probe_by_zip_only_where_candidates_are_shortlisted_by_zip(
    namesakes, as_on_a_cluster
):
    model = Model({})
    blocks_df = build_block_table(namesakes, model)
    probes_df = explode_matching_zip_prefixes(
        blocks_df, shortlist(blocks_df, model, 1), model
    )
    assert collect_sorted_tuples(probes_df, "id", "reach") == [
        (0, ""),
        (1, ""),
        (1, "60602"),
        (2, ""),
        (2, "70001"),
        (3, ""),
    ]


def test_label_queue_does_not_duplicate_candidates_in_small_blocks(
    spark, namesakes, as_on_a_cluster, monkeypatch
):
    candidate_counts = []

    def pairing_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return Pairing(candidates_df, *args)

    monkeypatch.setattr("doorplate.operators.sampling.Pairing", pairing_spy)
    empty_labels_df = create_small_dataframe(
        spark, [], "messy_address string, canonical_address string"
    )
    queue_df = label_queue(namesakes, namesakes, empty_labels_df, Model({}))
    addresses = [
        address for (address,) in collect_sorted_tuples(namesakes, "complete_address")
    ]
    assert collect_sorted_tuples(queue_df, "messy_address", "canonical_address") == [
        (a, b) for a in addresses for b in addresses if a[0] == b[0]
    ]
    assert candidate_counts == [len(addresses)]


def test_shortlist_ranks_each_record_once_across_block_keys(namesakes, plan_of):
    model = Model(
        {},
        (BlockingRule("a", ("number", "head")), BlockingRule("b", ("number", "zip"))),
    )
    shortlist_df = shortlist(build_block_table(namesakes, model), model, 1)
    assert "hashpartitioning(block_key" not in plan_of(shortlist_df)
    assert collect_sorted_tuples(shortlist_df.where("rule_no = 0"), "id", "reach") == [
        (0, ""),
        (1, "60602"),
        (2, "70001"),
        (3, ""),
    ]
    assert collect_sorted_tuples(shortlist_df.where("rule_no = 1"), "id", "reach") == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, ""),
    ]


def test_stored_tables_use_zstd_compression(store, namesakes):
    assert collect_sorted_tuples(
        store.replace("points", namesakes.coalesce(1))
    ) == collect_sorted_tuples(namesakes)
    (file,) = Path(store.folders("points")[0]).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_delivery_change_detection_does_not_broadcast_gazetteer(wide_points, plan_of):
    gazetteer_df = wide_points.selectExpr(
        "id",
        "address_id",
        "'' AS complete_address",
        "0D AS longitude",
        "0D AS latitude",
    )
    changes_df = detect_delivery_changes(gazetteer_df, gazetteer_df.where("id = 7"))
    assert "Broadcast" not in plan_of(changes_df)
    assert collect_sorted_tuples(changes_df) == [(7, "same", "")]


def test_house_number_rule_costs_are_measured_in_one_shuffle(
    namesakes, plan_of, monkeypatch
):
    plans = []
    original_collect = type(namesakes).collect
    monkeypatch.setattr(
        type(namesakes),
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    rules = [
        BlockingRule("a", ("number", "head")),
        BlockingRule("b", ("number", "zip")),
    ]
    profiles_df = with_profile(namesakes, {})
    costs = measure_rule_costs(profiles_df, profiles_df, rules)
    assert list(costs.values()) == [
        RuleCost(10, 10 / 16, 10, 8, 3 / 4),
        RuleCost(4, 4 / 16, 4, 8, 1 / 4),
    ]
    assert "".join(plans).count("hashpartitioning(number,") == 1
