"""Tests for the membership and uniformity of random samples and the error bounds of sketches."""

from collections import Counter

import pytest

from doorplate.operators.sampling import sample_pairs, shuffle_sample
from doorplate.plans import geocoding, labels, linking
from doorplate.plans.inputs import Inputs
from doorplate.plans.inputs_sql import ADDRESSES, normalized
from tests.helpers import assert_same_table, records, run_sql, collect_sorted_tuples

PLAUSIBLE_PAIRS = f"""
    WITH {ADDRESSES}
    SELECT filing_id AS messy_id, id AS canonical_id, f.complete_address AS messy_address,
        p.complete_address AS canonical_address
    FROM filing_parts f JOIN point_parts p ON f.number = p.number OR f.street = p.street WHERE f.address_id IS NULL"""


def test_shuffle_sample_is_uniform_and_deterministic(spark, data_dir):
    eligible_sql = f"""
        WITH {ADDRESSES} SELECT id, ntile(4) OVER (ORDER BY id) FROM gazetteer WHERE trim(complete_address) != ''"""
    quartile_by_id = dict(zip(*run_sql(data_dir, eligible_sql).to_pydict().values()))
    sample = collect_sorted_tuples(
        labels.shuffle_sample(spark, data_dir), "draw_no", "id"
    )
    assert [draw_no for draw_no, _ in sample] == list(
        range(1, min(2500, len(quartile_by_id)) + 1)
    )
    assert len({point_id for _, point_id in sample} & quartile_by_id.keys()) == len(
        sample
    )
    assert all(
        200 < count < 300
        for count in Counter(
            quartile_by_id[point_id] for _, point_id in sample[:1000]
        ).values()
    )

    points = (
        Inputs(spark, data_dir)
        .gazetteer.where("trim(complete_address) != ''")
        .repartition(3)
    )
    assert (
        collect_sorted_tuples(shuffle_sample(points, "id", 40), "draw_no", "id")
        == sample[:40]
    )
    assert (
        collect_sorted_tuples(shuffle_sample(points, "id", 40, seed=1), "draw_no", "id")
        != sample[:40]
    )


def test_sampled_pairs_are_plausible_and_uniform(spark, data_dir):
    population = {
        tuple(row.values()) for row in run_sql(data_dir, PLAUSIBLE_PAIRS).to_pylist()
    }
    sample = collect_sorted_tuples(labels.sample_pairs(spark, data_dir))
    assert len(sample) == len(population & set(sample)) == 30_000
    filing_ids = sorted({pair[0] for pair in population})
    quartile_by_id = {
        filing_id: 4 * position // len(filing_ids)
        for position, filing_id in enumerate(filing_ids)
    }
    population_counts, sample_counts = (
        Counter(quartile_by_id[pair[0]] for pair in pairs)
        for pairs in (population, sample)
    )
    assert all(
        sample_counts[q] / len(sample)
        == pytest.approx(population_counts[q] / len(population), abs=0.02)
        for q in range(4)
    )


def test_oversized_sample_returns_entire_population(
    spark, odd_data_dir, as_on_a_cluster
):
    inputs = Inputs(spark, odd_data_dir)
    sample = sample_pairs(
        inputs.filings.where("address_id IS NULL"),
        inputs.gazetteer,
        inputs.vocabulary,
        "filing_id",
        10**6,
    )
    assert_same_table(sample, run_sql(odd_data_dir, PLAUSIBLE_PAIRS))


def test_sampled_pairs_do_not_depend_on_partitioning(spark, odd_data_dir):
    inputs = Inputs(spark, odd_data_dir)
    first, second = (
        collect_sorted_tuples(
            sample_pairs(
                inputs.filings.repartition(n),
                inputs.gazetteer.repartition(n),
                inputs.vocabulary,
                "filing_id",
                7,
            )
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 7


def test_heavy_hitter_estimates_are_within_error_bounds(spark, any_data_dir):
    sql = f"""
        WITH {ADDRESSES},
        parts AS (SELECT direction, street[:3] AS head, number::VARCHAR AS number, street, street[-3:] AS tail,
            street_type AS type, zip FROM filing_parts)
        SELECT count(*) / (SELECT count(*) FROM filings) AS share, any_value(estimated_rows) - count(*) AS error
        FROM (UNPIVOT parts ON COLUMNS(*) INTO NAME part_name VALUE part_value)
        FULL JOIN result USING (part_name, part_value)
        GROUP BY part_name, part_value"""
    for row in run_sql(
        any_data_dir, sql, result=linking.approx_heavy_blocks(spark, any_data_dir)
    ).to_pylist():
        assert (
            row["share"] < 0.01
            if row["error"] is None
            else row["share"] >= 0.005 and abs(row["error"]) <= 1
        )


def test_distinct_address_estimates_are_within_error_bounds(spark, any_data_dir):
    sql = f"""
        SELECT DISTINCT received_at::DATE AS day, count(DISTINCT request_id) OVER (PARTITION BY day) AS requests,
            count(DISTINCT text) OVER (PARTITION BY day) AS today, count(DISTINCT text) OVER (ORDER BY day) AS so_far
        FROM (SELECT *, nullif({normalized("address")}, '') AS text FROM geocode_requests) ORDER BY day"""
    estimates = records(
        geocoding.approx_distinct_addresses(spark, any_data_dir).orderBy("request_day")
    )
    for estimate, exact in zip(
        estimates, run_sql(any_data_dir, sql).to_pylist(), strict=True
    ):
        assert (estimate["request_day"], estimate["request_count"]) == (
            exact["day"],
            exact["requests"],
        )
        assert estimate["day_addresses"] == pytest.approx(
            exact["today"], rel=0.03, abs=1
        )
        assert estimate["addresses_so_far"] == pytest.approx(
            exact["so_far"], rel=0.03, abs=1
        )
