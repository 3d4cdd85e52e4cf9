"""Tests for edge cases and data movement in the candidate and tie reports. All addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

from doorplate.model import Model
from doorplate.operators import review
from doorplate.operators.blocking import build_block_table
from doorplate.operators.linking import with_link_columns
from doorplate.operators.matching import candidate_counts
from doorplate.operators.parsing import with_profile
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import materialize
from tests.helpers import collect_sorted_tuples
from tests.odd_tables import VOCABULARY

MODEL = Model(VOCABULARY)


@pytest.fixture
def points(spark):
    rows = [
        (1, "1 n main st 60601", "a", 0.0, 0.0),
        (2, "1 n main st 60601", "b", 3.0, 4.0),
        (3, "1 n main st 60602", "b", 6.0, 8.0),
        (4, "2 n oak st 60601", "c", 0.0, 0.0),
        (5, "3 n elm st", None, None, 1.0),
        (5, "3 n elm st", None, float("nan"), 1.0),
        (6, "4 n maple st 60601", "d", 0.0, 0.0),
        (None, "4 n caplo st 60601", "d", 0.0, 2.0),
        (7, None, "e", 0.0, 0.0),
        (8, "", "f", 0.0, 0.0),
    ]
    schema = "id bigint, complete_address string, address_id string, x_coordinate double, y_coordinate double"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture
def messy(spark):
    rows = [
        (10, "1 n main st 60601"),
        (11, "1 n main st 60602"),
        (12, "1 n main st"),
        (12, "2 n oak st 60601"),
        (None, "3 n elm st 60601"),
        (13, "4 n maplo st 60601"),
        (14, "4 n caple st 60601"),
        (14, "4 n caple st 60601"),
        (15, "9 n nowhere st"),
        (16, ""),
        (17, None),
    ]
    return with_link_columns(
        create_small_dataframe(spark, rows, "key bigint, complete_address string")
    )


@pytest.fixture
def arguments_of(monkeypatch):
    """Return a helper that spies on a function in the review module, recording its arguments in a list."""

    def spy_on(name):
        captured_args = []
        original = getattr(review, name)
        monkeypatch.setattr(
            review, name, lambda *args: captured_args.extend(args) or original(*args)
        )
        return captured_args

    return spy_on


def test_candidates_are_counted_separately_only_when_limit_is_reached(
    messy, points, arguments_of, as_on_a_cluster
):
    candidate_counts_args = arguments_of("candidate_counts")
    top_candidates = review.get_top_candidates(messy, points, MODEL, "key", count=2)
    assert collect_sorted_tuples(
        top_candidates, "messy_id", "match_rank", "canonical_id", "candidate_count"
    ) == [
        *[(None, 1, 5, 2), (None, 2, 5, 2)],
        *[(10, 1, 1, 3), (10, 2, 2, 3)],
        *[(11, 1, 3, 3), (11, 2, 1, 3)],
        *[(12, 1, 1, 3), (12, 1, 4, 1), (12, 2, 2, 3)],
        *[(13, 1, None, 2), (13, 2, 6, 2)],
        *[(14, 1, None, 2), (14, 1, None, 2), (14, 2, 6, 2), (14, 2, 6, 2)],
    ]
    assert set(collect_sorted_tuples(candidate_counts_args[0], "profile.number")) == {
        (1,),
        (3,),
        (4,),
    }


def test_candidate_counts_does_not_broadcast_profiles(spark, messy, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    street_points = spark.range(5000).selectExpr(
        "id", "id || ' n main st' AS complete_address"
    )
    profiles = materialize(
        with_profile(messy, VOCABULARY).select("profile").coalesce(1)
    )
    counts = candidate_counts(
        profiles, materialize(build_block_table(street_points, MODEL)), MODEL
    )
    counts.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert (
        collect_sorted_tuples(counts, "profile.number", "candidate_count")
        == [(1, 1)] * 3
    )


def test_returns_no_candidates_when_either_input_is_empty(messy, points):
    assert review.get_top_candidates(
        messy.where(F.lit(False)), points, MODEL, "key"
    ).isEmpty()
    assert review.get_top_candidates(
        messy, points.where(F.lit(False)), MODEL, "key"
    ).isEmpty()


def test_only_tied_points_are_aggregated(messy, points, arguments_of, as_on_a_cluster):
    contenders_args = arguments_of("contenders")
    union_sizes_args = arguments_of("union_sizes")
    ties = review.find_ambiguous_matches(messy, points, MODEL, "key")
    assert collect_sorted_tuples(
        ties, "key", "tied_points", "chosen_id", "address_id_count", "spread_feet"
    ) == [
        (None, 2, 5, 0, None),
        (10, 2, 1, 2, 5.0),
        (12, 3, 1, 2, 10.0),
        (13, 2, 6, 1, 2.0),
        (14, 2, 6, 1, 2.0),
        (14, 2, 6, 1, 2.0),
    ]
    assert set(
        collect_sorted_tuples(
            contenders_args[1].where("reach != ''"), "profile.number", "reach"
        )
    ) == {(1, "60601"), (1, "60602")}
    assert set(collect_sorted_tuples(union_sizes_args[1], "address_id")) == {
        ("a",),
        ("b",),
        ("d",),
    }


def test_returns_no_ties_when_either_input_is_empty(messy, points):
    assert review.find_ambiguous_matches(
        messy.where(F.lit(False)), points, MODEL, "key"
    ).isEmpty()
    assert review.find_ambiguous_matches(
        messy, points.where(F.lit(False)), MODEL, "key"
    ).isEmpty()
