"""Tests for matcher optimisations, JSON replies and irregular address resolution."""

import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from doorplate.model import DEFAULT_CLASSIFIER, Classifier, Model, BlockingRule
from doorplate.operators.blocking import build_block_table, generate_candidate_pairs
from doorplate.operators.irregular import resolve_irregular
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.labels import PAIR_COLUMNS
from doorplate.operators.linking import link, with_link_columns
from doorplate.operators.matching import (
    Matcher,
    Pairing,
    candidate_counts,
    contenders,
    shortlist,
)
from doorplate.operators.parsing import with_profile
from doorplate.operators.review import find_ambiguous_matches
from doorplate.operators.sampling import label_queue
from doorplate.plans import geocoding, review
from doorplate.plans.inputs import Inputs
from doorplate.plans.inputs_sql import ADDRESSES, GEOCODES
from doorplate.session import create_small_dataframe
from tests.helpers import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_tables import VOCABULARY

# Approximates trained weights: an edit distance of up to three counts as a typo, unless a short street name is replaced.
LENIENT_CLASSIFIER = Classifier(
    4.0,
    {
        "street_differs": -1.0,
        "street_over_three_edits": -6.0,
        "short_street_replaced": -6.0,
    },
)


def addresses(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "id bigint, complete_address string"
    )


@pytest.fixture(
    params=[(-1.0, -2.0), (-3.5, 0.0), (0.0, -1.0), (0.0, 0.0), (1.0, -2.0)], ids=str
)
def namesakes(request, spark):
    """Return a model with parametrized ZIP weights, two tables of one address in many ZIPs, and all candidate pairs."""
    weights = {
        **DEFAULT_CLASSIFIER.weights,
        **dict(zip(("zip_differs", "zip_area_differs"), request.param)),
    }
    rules = (
        BlockingRule("z", ("number", "zip")),
        BlockingRule("h", ("head",)),
        BlockingRule("n", ("number",)),
    )
    model = Model(VOCABULARY, rules, Classifier(4.0, weights))
    zips = ["", *(f"{600 + n * 7 % 5}{n % 4:02}" for n in range(20))]
    points = addresses(
        spark,
        [
            f"10 maple {['st', 'ave', ''][n % 7 % 3]} #{n % 11} {zips[n * n % 19]}"
            for n in range(150)
        ],
    )
    messy = addresses(
        spark,
        [
            f"10 {street} {zip_code}"
            for street in ("maple st", "mable")
            for zip_code in [*zips, "99999"]
        ],
    )
    return model, messy, points, generate_candidate_pairs(messy, points, model, "id")


def test_shortlisted_matches_equal_exhaustive_scoring(namesakes):
    model, messy, points, all_pairs = namesakes
    expected = top_n_per_key(
        all_pairs, ["messy_id"], [F.desc("confidence"), "canonical_id"], 3, "match_rank"
    )
    actual = Matcher(build_block_table(points, model), model, count=3).match(
        with_profile(messy, VOCABULARY)
    )
    assert collect_sorted_tuples(
        actual, "id", "match_rank", "canonical_id"
    ) == collect_sorted_tuples(expected, "messy_id", "match_rank", "canonical_id")


def test_tie_counts_equal_exhaustive_scoring(namesakes):
    model, messy, points, all_pairs = namesakes
    best_pairs = all_pairs.selectExpr(
        "*", "max(confidence) OVER (PARTITION BY messy_id) AS best"
    ).where("confidence = best AND best > 0.8")
    counts = best_pairs.groupBy("messy_id").agg(
        F.expr("count(*) AS n"),
        F.min("canonical_id"),
        F.expr("count(DISTINCT canonical_id % 9)"),
    )
    gazetteer = points.selectExpr(
        "*", "STRING(id % 9) AS address_id", "0D AS x_coordinate", "0D AS y_coordinate"
    )
    actual = find_ambiguous_matches(with_link_columns(messy), gazetteer, model, "id")
    assert collect_sorted_tuples(
        actual, "id", "tied_points", "chosen_id", "address_id_count"
    ) == collect_sorted_tuples(counts.where("n > 1"))


def test_label_queue_equals_exhaustive_ranking(spark, namesakes):
    model, messy, points, all_pairs = namesakes
    pair_counts = all_pairs.groupBy(*PAIR_COLUMNS, "z").count()
    ranked = [
        pair[2:]
        for pair in collect_sorted_tuples(
            pair_counts, "abs(z)", "-count", *PAIR_COLUMNS
        )
    ]
    labelled = create_small_dataframe(
        spark, ranked[:7], "messy_address string, canonical_address string"
    )
    queue = collect_sorted_tuples(
        label_queue(messy, points, labelled, model, length=3),
        "queue_rank",
        *PAIR_COLUMNS,
    )
    assert [row[1:] for row in queue] == ranked[7:10]


def test_address_in_many_zips_needs_at_most_two_comparisons_per_zip(spark):
    model = Model(VOCABULARY)
    df = addresses(
        spark, [f"100 n main st apt {n} {60000 + n % 1000}" for n in range(5000)]
    )
    comparisons = contenders(
        with_profile(df, VOCABULARY),
        shortlist(build_block_table(df, model), model, 1),
        model,
        None,
    )
    assert comparisons.count() <= 2 * 1000


@pytest.fixture
def crowded(spark, monkeypatch):
    """Return two tables whose short and very long street names share an oversized block, at varied edit distances."""
    monkeypatch.setattr("doorplate.operators.matching.CROWDED_BLOCK", 20)
    rng = random.Random(8)

    def generate_addresses(count):
        suffixes = (
            "".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(count)
        )
        return [
            f"{rng.choice([1, 1, 1, 2])} n quo{rng.choice(['', 'x' * 35])}{suffix} st"
            for suffix in suffixes
        ]

    return addresses(spark, [*generate_addresses(150), "1 n quotidian st"]), addresses(
        spark, generate_addresses(400)
    )


@pytest.mark.parametrize("threshold", [0.75, None])
@pytest.mark.parametrize(
    "classifier", [DEFAULT_CLASSIFIER, LENIENT_CLASSIFIER], ids=["stock", "lenient"]
)
def test_oversized_block_matches_equal_exhaustive_scoring(
    crowded, classifier, threshold
):
    (messy, points), model = crowded, Model(VOCABULARY, classifier=classifier)
    accepted = generate_candidate_pairs(messy, points, model, "id").where(
        F.col("confidence") > (threshold or -1)
    )
    expected = top_n_per_key(
        accepted, ["messy_id"], [F.desc("confidence"), "canonical_id"], 5, "match_rank"
    )
    actual = Matcher(build_block_table(points, model), model, 5, threshold).match(
        with_profile(messy, VOCABULARY)
    )
    match_columns = ["match_rank", "canonical_id"]
    assert collect_sorted_tuples(actual, "id", *match_columns) == collect_sorted_tuples(
        expected, "messy_id", *match_columns
    )


@pytest.mark.parametrize("length", [20, 20_000])
def test_oversized_block_label_queue_equals_exhaustive_ranking(spark, crowded, length):
    model = Model(VOCABULARY)
    empty_labels = create_small_dataframe(
        spark, [], "messy_address string, canonical_address string"
    )
    pair_counts = (
        generate_candidate_pairs(*crowded, model, "id")
        .groupBy(*PAIR_COLUMNS, "z")
        .count()
    )
    queue = collect_sorted_tuples(
        label_queue(*crowded, empty_labels, model, length), "queue_rank", *PAIR_COLUMNS
    )
    assert [row[1:] for row in queue] == [
        pair[2:]
        for pair in collect_sorted_tuples(
            pair_counts, "abs(z)", "-count", *PAIR_COLUMNS
        )[:length]
    ]


def test_oversized_block_comparisons_scale_linearly_at_edit_distance_three(spark):
    rng = random.Random(9)
    model = Model(
        VOCABULARY, (BlockingRule("t", ("number", "type")),), LENIENT_CLASSIFIER
    )
    for count in (500, 2000):
        street_names = (
            "".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(7, 14)))
            for _ in range(count)
        )
        blocks = build_block_table(
            addresses(spark, [f"100 {name} st" for name in street_names]), model
        )
        pairing = Pairing(blocks, model, [])
        assert (
            count
            <= pairing.pairs(blocks, max(pairing.useful_limits)).count()
            < 1.2 * count
        )


def test_candidate_counts_equal_exhaustive_pair_counts(namesakes):
    model, messy, points, all_pairs = namesakes
    profiled = with_profile(messy, VOCABULARY)
    actual = profiled.join(
        candidate_counts(profiled, build_block_table(points, model), model), "profile"
    )
    assert collect_sorted_tuples(
        actual, "id", "candidate_count"
    ) == collect_sorted_tuples(all_pairs.groupBy("messy_id").count())


def test_link_plan_avoids_expensive_operators_and_prunes_columns(
    spark, small_data_dir, capsys
):
    inputs = Inputs(spark, small_data_dir)
    link(inputs.filings, inputs.gazetteer, inputs.stock_model).select(
        "filing_id", "address_id"
    ).explain("formatted")
    plan = capsys.readouterr().out
    for forbidden in (
        "CartesianProduct",
        "NestedLoop",
        "Python",
        "SinglePartition",
        "remarks",
        "longitude",
    ):
        assert forbidden not in plan


def test_replies_contain_full_gazetteer_rows_in_rank_order(spark, any_data_dir):
    def to_expected_json(value):
        if isinstance(value, float):
            return pytest.approx(value, rel=1e-12) if math.isfinite(value) else None
        return value.isoformat() if isinstance(value, date) else value

    matches_by_request = {}
    for match in run_sql(
        any_data_dir,
        f"WITH {GEOCODES} SELECT * EXCLUDE match_rank FROM geocoded ORDER BY match_rank",
    ).to_pylist():
        matches_by_request.setdefault(match.pop("request_id"), []).append(
            {name: to_expected_json(value) for name, value in match.items()}
        )
    address_by_request = {
        request["request_id"]: request["address"]
        for request in read_table(any_data_dir, "geocode_requests")
    }
    replies = records(geocoding.geocode_replies(spark, any_data_dir))
    assert sorted(row["request_id"] for row in replies) == sorted(address_by_request)
    for row in replies:
        expected_matches = matches_by_request.get(row["request_id"], [])
        reply = json.loads(row["reply"])
        assert (row["status"], row["message"]) == (reply["status"], reply["message"])
        if address_by_request[row["request_id"]]:
            assert reply == dict(status="ok", message="", matches=expected_matches)
            assert row["match_count"] == len(expected_matches)
        else:
            assert (
                reply == dict(status="error", message="address is required")
                and row["match_count"] is None
            )


def test_resolves_irregular_addresses(spark):
    maple_points = [
        (n, f"{10 + n} n maple st elmton il 60601", 0.0, 100.0 * n, None)
        for n in range(9)
    ]
    cross_street_points = [
        (20 + n, f"{n + 1} w 42nd pl elmton il 60601", 100.0 * n - 150, 690.0, None)
        for n in range(5)
    ]
    distant_points = [
        (30, "5 n maple st oakby il 60700", 9e3, 9e3, "0077"),
        (31, "5 s quarry ave oakby il 60700", 9e4, 9e4, None),
    ]
    schema = "id bigint, complete_address string, x_coordinate double, y_coordinate double, usps_box_id string"
    expected = {
        "12 1/2 North Maple Street": ("fraction", "address", 2),
        "13½ maple st": ("fraction", "address", 3),
        "P.O. Box 77, Oakby IL": ("post_box", "box", 30),
        "PO Box 77 60601": ("post_box", "locality", 4),
        "42nd & Maple, Elmton": ("corner", "corner", 7),
        "corner of mapel st and w 42nd": ("corner", "corner", 7),
        "maple & nowhere, oakby": ("corner", "street", 30),
        "N Maple St": ("no_number", "street", 4),
        "maple st 60700": ("no_number", "street", 30),
        "42nd pl": ("no_number", "street", 22),
        "see attached": ("no_number", None, None),
    }
    messy = addresses(spark, [*expected, "12 n maple st apt 1 & 2", "", None])
    gazetteer = create_small_dataframe(
        spark, maple_points + cross_street_points + distant_points, schema
    )
    resolved = resolve_irregular(
        messy, gazetteer, Model(VOCABULARY), "complete_address"
    )
    assert_same_rows(
        collect_sorted_tuples(resolved.drop("confidence")),
        [(text, *resolution) for text, resolution in expected.items()],
    )


def test_irregular_filings_resolve_to_their_stated_street_or_zip(spark, data_dir):
    sql = f"""
        WITH {ADDRESSES}
        SELECT count(*) = count(DISTINCT filing_id) AS once, count(DISTINCT kind) AS kinds,
            avg(contains(replace(f.complete_address, ' ', ''), p.street)::INT)
                FILTER (r.precision IN ('address', 'corner', 'street')) AS on_street,
            avg((point_id NOT NULL)::INT) FILTER (kind IN ('post_box', 'corner')) AS placed,
            avg(contains(f.complete_address, p.zip)::INT) FILTER (r.precision = 'locality') AS in_zip
        FROM result r JOIN filing_texts f USING (filing_id) LEFT JOIN point_parts p ON id = point_id"""
    [metrics] = run_sql(
        data_dir, sql, result=review.match_irregular_addresses(spark, data_dir)
    ).to_pylist()
    assert metrics["once"] and metrics["kinds"] == 4
    assert min(metrics["on_street"], metrics["placed"], metrics["in_zip"]) >= 0.9
