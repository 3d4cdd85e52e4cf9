"""Learned models have no fixed expected output, so these tests check accuracy thresholds and invariants."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.functions.comparison import STANDARD_FEATURES
from doorplate.jobs.training import rule_report_name, train
from doorplate.model import Model
from doorplate.operators.linking import link
from doorplate.operators.matching import GEOCODE_THRESHOLD
from doorplate.operators.training import score_labels
from doorplate.plans import geocoding, learning, learning_sql
from doorplate.plans.inputs import Inputs
from doorplate.plans.inputs_sql import (
    ADDRESSES,
    GEOCODES,
    LINKS,
    VERDICTS,
    score_pairs_sql,
    normalized,
    parse_address_sql,
)
from doorplate.session import create_small_dataframe
from doorplate.sources.schemas import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_tables import write_tables

QUERIES = [
    learning.train_model,
    learning.retrain_residual,
    geocoding.geocode_with_trained_model,
    learning.cross_validate_matcher,
    learning.active_learning_rounds,
    geocoding.learn_address_parser,
    learning.train_and_link,
    learning.compare_model_links,
    learning.relink_until_stable,
]
SAME_ADDRESS_CONDITION = " AND ".join(
    f"m.{part} = p.{part}" for part in ("number", "direction", "street", "street_type")
)


def query_first_row(folder, sql, **frames):
    return run_sql(folder, sql, **frames).to_pylist()[0]


def compute_baseline_accuracy(folder, labels_table):
    scoring_sql = score_pairs_sql("m.is_match", "m JOIN c USING (n)")
    sql = f"""
        WITH {ADDRESSES}, {VERDICTS}, given AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM {labels_table}),
        m AS ({parse_address_sql("given", "messy_address")}), c AS ({parse_address_sql("given", "canonical_address")})
        SELECT avg(((confidence > 0.8) = is_match)::INT) AS accuracy, count(*) AS labels FROM ({scoring_sql})"""
    return query_first_row(folder, sql)


def accuracy(scored_rows):
    return np.mean(
        [(row["confidence"] > 0.5) == row["is_match"] for row in scored_rows]
    )


def build_match_quality_sql(messy_sql, join_key):
    """Build SQL measuring how well the matched points in ``result`` agree with the parsed rows of ``messy_sql``."""
    return f"""
        SELECT count(p.id) AS matches, avg((m.number = p.number)::INT) AS same_number,
            avg((({SAME_ADDRESS_CONDITION}) IS TRUE)::INT) FILTER (plain) AS plain_found,
            count(*) FILTER (p.id NOT NULL AND result.address_id IS DISTINCT FROM p.address_id) AS wrong_ids,
            count(DISTINCT (text, p.id)) - count(DISTINCT text) AS split_texts,
            count(p.id) FILTER (text = '') AS blank_matches
        FROM (SELECT *, EXISTS (FROM point_parts p WHERE {SAME_ADDRESS_CONDITION}) AS plain FROM ({messy_sql}) m) m
        LEFT JOIN result USING ({join_key}) LEFT JOIN point_parts p ON p.id = result.canonical_id"""


def assert_good_matches(metrics):
    assert metrics["same_number"] >= 0.99 and metrics["plain_found"] >= 0.95
    assert metrics["matches"] >= 0.9 * metrics["stock_matches"]
    assert (
        metrics["wrong_ids"] == metrics["split_texts"] == metrics["blank_matches"] == 0
    )


def test_trained_model_is_as_accurate_as_stock_model(spark, result_of, data_dir):
    scored_rows = records(result_of(learning.train_model, data_dir))
    baseline = compute_baseline_accuracy(data_dir, "verdicts")
    assert len(scored_rows) == baseline["labels"]
    assert accuracy(scored_rows) >= baseline["accuracy"] - 0.01
    assert np.mean([row["covered"] for row in scored_rows if row["is_match"]]) >= 0.92

    model = Inputs(spark, data_dir).train()
    assert {row["model_id"] for row in scored_rows} == {model.model_id}
    pair_shares = {
        r["rule_name"]: r["pair_share"]
        for r in run_sql(data_dir, learning_sql.BLOCKING_RULE_COVERAGE).to_pylist()
    }
    assert all(pair_shares[rule.name] < 0.01 for rule in model.rules)


def test_hot_address_in_both_tables_does_not_reduce_recall(
    spark, store, small_data_dir
):
    inputs = Inputs(spark, small_data_dir)
    skewed_address_expr = "IF(hash(complete_address) % 2 = 0, '1 n maple st 60601', complete_address) AS complete_address"
    messy_df = inputs.filings.selectExpr(skewed_address_expr)
    points_df = inputs.gazetteer.selectExpr(skewed_address_expr)
    model = train(store, inputs.vocabulary, messy_df, points_df, inputs.labelled_pairs)
    assert (
        np.mean(
            collect_sorted_tuples(
                score_labels(inputs.labelled_pairs.where("is_match"), model), "covered"
            )
        )
        >= 0.9
    )
    report = store.properties(rule_report_name(model))
    assert list(report["pair_shares"]) == [rule.name for rule in model.rules]
    assert (
        max(report["pair_shares"].values()) <= 0.1
        and not report["over_limit"]
        and not report["stock_rules_kept"]
    )


def test_fallback_to_stock_rules_is_reported_and_logs_warning(
    spark, store, small_data_dir, caplog
):
    inputs = Inputs(spark, small_data_dir)
    single_building_df = spark.range(500).selectExpr(
        "concat('1 n maple st apt ', id, ' 60601') AS complete_address"
    )
    model = train(
        store,
        inputs.vocabulary,
        single_building_df,
        single_building_df,
        inputs.labelled_pairs,
    )
    expected = {
        "pair_shares": {"a": 1.0, "b": 1.0},
        "over_limit": ["a", "b"],
        "stock_rules_kept": True,
    }
    assert store.properties(rule_report_name(model)) == expected
    assert (
        "keeps the stock rules" in caplog.text
        and "rule a admits 100% of all pairs" in caplog.text
    )


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_trained_model_links_typos_but_not_different_short_street_names(
    spark, request, folder
):
    def create_addresses_df(*streets):
        rows = [
            (n, f"{n + 1}00 n {street} st 60601") for n, street in enumerate(streets)
        ]
        return create_small_dataframe(spark, rows, "id bigint, complete_address string")

    model = Inputs(spark, request.getfixturevalue(folder)).train()
    points_df = create_addresses_df(
        "elm", "lake", "park", "washington", "pennsylvania"
    ).withColumn("address_id", F.lit("found"))
    linked_df = link(
        create_addresses_df("oak", "park", "oak", "washingtn", "pennsylvnaia"),
        points_df,
        model,
        GEOCODE_THRESHOLD,
    )
    assert collect_sorted_tuples(linked_df.where("address_id IS NOT NULL"), "id") == [
        (3,),
        (4,),
    ]
    assert model.classifier.best_confidence_beyond(3) < 0.5


@pytest.fixture(scope="module")
def odd_rows_with_true_labels(odd_data_dir, data_dir, tmp_path_factory):
    """Edge-case tables with valid labels. Their own are random, so a model trained on those correctly matches nothing."""
    tables = {name: read_table(odd_data_dir, name) for name in TABLE_SCHEMAS}
    tables.update(
        {
            name: read_table(data_dir, name)
            for name in ("labelled_pairs", "address_terms")
        }
    )
    return write_tables(tmp_path_factory.mktemp("true labels"), **tables)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_unique_rows_on_edge_cases_with_hot_keys_split(
    result_of, odd_rows_with_true_labels, as_on_a_cluster, query
):
    rows = collect_sorted_tuples(result_of(query, odd_rows_with_true_labels))
    assert rows and len(set(rows)) == len(rows)


def test_training_without_negative_labels_returns_stock_model(
    spark, store, odd_data_dir
):
    inputs = Inputs(spark, odd_data_dir)
    positive_labels_df = inputs.table("labelled_pairs").where("is_match")
    assert train(
        store, inputs.vocabulary, inputs.filings, inputs.gazetteer, positive_labels_df
    ) == Model(inputs.vocabulary)


@pytest.mark.parametrize(
    "query", [learning.train_and_link, learning.relink_until_stable]
)
def test_learned_links_meet_quality_thresholds(result_of, data_dir, query):
    messy_sql = f"SELECT *, {normalized('complete_address')} AS text FROM filing_parts WHERE address_id IS NULL"
    sql = f"""
        WITH {LINKS}
        SELECT *, (SELECT count(*) FROM linked WHERE link_state = 'linked') AS stock_matches,
            (SELECT count(*) FROM filings f FULL JOIN result r USING (filing_id) WHERE (
                kept = (f.address_id NOT NULL) AND CASE WHEN canonical_id IS NULL
                    THEN (f.address_id, f.match_confidence) IS NOT DISTINCT FROM (r.address_id, r.match_confidence)
                    ELSE NOT kept AND r.match_confidence > 0.8 END) IS NOT TRUE) AS broken_rows
        FROM ({build_match_quality_sql(messy_sql, "filing_id")})"""
    metrics = query_first_row(data_dir, sql, result=result_of(query, data_dir))
    assert_good_matches(metrics)
    assert metrics["broken_rows"] == 0


def test_compare_model_links_returns_exactly_the_changed_links(result_of, data_dir):
    sql = f"""
        WITH {LINKS}
        SELECT filing_id, a.address_id AS old_address_id, b.address_id AS new_address_id,
            CASE WHEN a.address_id IS NULL THEN 'gained' WHEN b.address_id IS NULL THEN 'lost'
                 ELSE 'moved' END AS change_kind
        FROM linked a JOIN learned b USING (filing_id) WHERE a.address_id IS DISTINCT FROM b.address_id"""
    expected = run_sql(
        data_dir, sql, learned=result_of(learning.train_and_link, data_dir)
    )
    assert expected.num_rows > 0
    assert_same_table(
        result_of(learning.compare_model_links, data_dir).select(expected.column_names),
        expected,
    )


def test_retraining_adds_links_and_preserves_existing_ones(result_of, data_dir):
    sql = f"""
        WITH {LINKS}
        SELECT count(*) FILTER (link_round = 2) AS added, bool_and((retried = (link_state = 'unlinked') AND CASE
            WHEN NOT retried THEN link_round = (link_state = 'linked')::INT AND r.address_id = l.address_id
            WHEN link_round IS NULL THEN r.address_id IS NULL
            ELSE link_round = 2 AND r.match_confidence > 0.8
                AND EXISTS (FROM point_parts p WHERE p.address_id = r.address_id AND p.number = l.number) END
        ) IS TRUE) AS sound
        FROM linked l FULL JOIN result r USING (filing_id)"""
    metrics = query_first_row(
        data_dir, sql, result=result_of(learning.retrain_residual, data_dir)
    )
    assert metrics["sound"] and metrics["added"] > 0


def test_geocoding_with_trained_model_returns_accurate_ranked_matches(
    result_of, data_dir
):
    matches_df = result_of(geocoding.geocode_with_trained_model, data_dir)
    messy_sql = f"SELECT *, {normalized('address')} AS text FROM request_parts"
    sql = f"""
        WITH {GEOCODES}, result AS (SELECT *, id AS canonical_id FROM matches WHERE match_rank = 1)
        SELECT *, (SELECT count(DISTINCT request_id) FROM geocoded) AS stock_matches,
            (SELECT count(*) FROM (FROM matches QUALIFY confidence <= 0.75 OR match_rank > 5
                OR match_rank != row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, id))) AS misranked
        FROM ({build_match_quality_sql(messy_sql, "request_id")})"""
    metrics = query_first_row(data_dir, sql, matches=matches_df)
    assert_good_matches(metrics)
    assert metrics["misranked"] == 0


def test_fitted_weights_minimize_regularized_log_loss(spark, any_data_dir):
    weights = {
        row["feature"]: row
        for row in records(learning.train_matcher(spark, any_data_dir))
    }
    examples = run_sql(
        any_data_dir,
        f"FROM ({learning_sql.PAIR_FEATURES}) JOIN labelled_pairs USING (pair_id)",
    ).to_pandas()
    features = examples[list(STANDARD_FEATURES)].to_numpy()
    coefficients = np.array([weights[name]["weight"] for name in STANDARD_FEATURES])
    residuals = (
        np.exp(
            -np.logaddexp(
                0, -(features @ coefficients + weights["intercept"]["weight"])
            )
        )
        - examples.is_match.to_numpy()
    )
    gradient = [
        residuals.mean(),
        *(features.T @ residuals / len(residuals) + 2 * 0.0005 * coefficients),
    ]
    assert np.abs(gradient).max() < 1e-4
    assert {(r["example_count"], r["match_count"]) for r in weights.values()} == {
        (len(examples), examples.is_match.sum())
    }


def test_blocking_rules_are_chosen_greedily(spark, any_data_dir):
    sql = f"""
        WITH {ADDRESSES},
        m AS ({parse_address_sql("labelled_pairs", "messy_address")}), c AS ({parse_address_sql("labelled_pairs", "canonical_address")})
        SELECT m.direction = c.direction AS direction, m.street[:3] = c.street[:3] AS head,
            m.number = c.number AS number,
            m.street = c.street AS street, m.street[-3:] = c.street[-3:] AS tail, m.street_type = c.street_type AS type,
            m.zip = c.zip AS zip
        FROM m JOIN c USING (pair_id) WHERE m.is_match"""
    uncovered = matches = run_sql(any_data_dir, sql).to_pylist()
    coverage = (
        run_sql(any_data_dir, learning_sql.BLOCKING_RULE_COVERAGE)
        .sort_by("rule_name")
        .to_pylist()
    )
    pair_counts = {
        rule["rule_name"]: rule["pairs_admitted"]
        for rule in coverage
        if rule["pair_share"] <= 0.1
    }
    expected = []
    while len(uncovered) > 0.01 * len(matches):
        missed_by_rule = {
            name: [
                match for match in uncovered if not all(map(match.get, name.split("+")))
            ]
            for name in pair_counts
        }
        best_rule = max(
            pair_counts,
            key=lambda name: (len(uncovered) - len(missed_by_rule[name]))
            / (pair_counts[name] + 1),
        )
        if missed_by_rule[best_rule] == uncovered:
            break
        gain, uncovered = (
            len(uncovered) - len(missed_by_rule[best_rule]),
            missed_by_rule[best_rule],
        )
        expected.append(
            (
                len(expected) + 1,
                best_rule,
                gain,
                pair_counts[best_rule],
                1 - len(uncovered) / len(matches),
            )
        )
    assert_same_rows(
        collect_sorted_tuples(learning.learn_blocking_rules(spark, any_data_dir)),
        expected,
    )


def test_cross_validation(result_of, data_dir):
    result_df = result_of(learning.cross_validate_matcher, data_dir)
    scored_rows = run_sql(
        data_dir,
        "FROM result JOIN labelled_pairs USING (pair_id, is_match)",
        result=result_df,
    ).to_pylist()
    baseline = compute_baseline_accuracy(data_dir, "labelled_pairs")
    assert (
        len(scored_rows) == baseline["labels"]
        and accuracy(scored_rows) >= baseline["accuracy"] - 0.01
    )
    fold_assignments = {(row["messy_address"], row["fold"]) for row in scored_rows}
    assert len(fold_assignments) == len(dict(fold_assignments))
    fold_sizes = Counter(fold for _, fold in fold_assignments)
    assert all(
        0.1 < fold_sizes[fold] / len(fold_assignments) < 0.3 for fold in range(1, 6)
    )
    assert all(
        r["suspect"]
        == (r["confidence"] < 0.2 if r["is_match"] else r["confidence"] > 0.8)
        for r in scored_rows
    )


def test_active_learning_reaches_target_accuracy_with_few_labels(result_of, data_dir):
    round_metrics = records(
        result_of(learning.active_learning_rounds, data_dir).orderBy("round_no")
    )
    assert [row["label_count"] for row in round_metrics] == [100, 200, 300, 400]
    assert (
        round_metrics[-1]["held_out_accuracy"] >= 0.93
        and round_metrics[-1]["held_out_coverage"] >= 0.9
    )


def test_learned_parser_agrees_with_rule_based_parser_on_clean_addresses(
    result_of, data_dir
):
    sql = rf"""
        WITH {GEOCODES},
        tagged AS (
            SELECT request_id, string_agg(token, ' ' ORDER BY token_no) AS line,
                string_agg(token, '' ORDER BY token_no) FILTER (tag = 'street') AS street,
                min(token) FILTER (tag = 'number') AS number, min(token[:5]) FILTER (tag = 'zip') AS zip,
                count(*) FILTER (tag = 'direction') AS directions, count(*) FILTER (tag = 'street_type') AS types
            FROM result GROUP BY ALL
        )
        SELECT bool_and(coalesce(line, '') = trim(regexp_replace({normalized("address")}, '[.,\s\pZ]+', ' ', 'g')))
                AS whole,
            avg((starts_with(t.street, m.street) AND starts_with(t.number, m.number::VARCHAR) AND directions = 1
                AND types = 1 AND t.zip IS NOT DISTINCT FROM m.zip AND t.street NOT NULL AND t.number NOT NULL)::INT
            ) FILTER (EXISTS (FROM point_parts p WHERE {SAME_ADDRESS_CONDITION})) AS agreement
        FROM request_parts m LEFT JOIN tagged t USING (request_id)"""
    metrics = query_first_row(
        data_dir, sql, result=result_of(geocoding.learn_address_parser, data_dir)
    )
    assert metrics["whole"] and metrics["agreement"] >= 0.97
