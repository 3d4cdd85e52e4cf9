"""Queries that train and evaluate matching models on labelled pairs and use them for record linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.comparison import STANDARD_FEATURES, feature_columns
from doorplate.jobs import training as jobs
from doorplate.jobs.labels import LABELS
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import GAZETTEER, build_all_blocks
from doorplate.model import Model, BlockingRule, save_model
from doorplate.operators import training
from doorplate.operators.classifier import count_patterns, fit_classifier
from doorplate.operators.labels import PAIR_COLUMNS, get_latest_labels
from doorplate.operators.linking import filter_unlinked
from doorplate.operators.parsing import with_pair_profiles, with_profile
from doorplate.operators.review import compare_models
from doorplate.operators.rule_learning import (
    MAX_PAIR_SHARE,
    RuleCost,
    agreement,
    covered,
    greedy_set_cover,
    measure_rule_costs,
)
from doorplate.plans.inputs import FILINGS, Inputs
from doorplate.session import run_concurrently, create_small_dataframe
from doorplate.storage.scratch import materialize, reuse, repartition_small_input


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comparison features for the address components of each labelled pair."""
    inputs = Inputs(spark, data_dir)
    pairs = with_pair_profiles(inputs.labelled_pairs, inputs.vocabulary)
    return pairs.select("pair_id", *feature_columns("messy", "canonical"))


def train_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the standard feature weights. The result is empty if either label class is missing."""
    inputs = Inputs(spark, data_dir)
    patterns = reuse(
        count_patterns(
            with_pair_profiles(inputs.labelled_pairs, inputs.vocabulary),
            STANDARD_FEATURES,
        )
    )
    classifier, label_counts = run_concurrently(
        spark,
        lambda: fit_classifier(patterns, STANDARD_FEATURES),
        inputs.table("labelled_pairs")
        .selectExpr("count(*)", "count_if(is_match)")
        .first,
    )
    weights = {}
    if classifier:
        save_model(inputs.store, Model(inputs.vocabulary, classifier=classifier))
        weights = {"intercept": classifier.intercept, **classifier.weights}
    rows = [(feature, weight, *label_counts) for feature, weight in weights.items()]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, weight double, example_count bigint, match_count bigint",
    )


def blocking_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled pairs covered and the filing-point pairs generated by each candidate blocking rule."""
    matches, non_matches, costs = _collect_rule_statistics(Inputs(spark, data_dir))
    return create_small_dataframe(
        spark,
        [
            (
                rule.name,
                covered(rule, matches),
                covered(rule, non_matches),
                cost.pairs,
                cost.pair_share,
            )
            for rule, cost in costs.items()
        ],
        "rule_name string, matches_covered bigint, distinct_covered bigint, pairs_admitted bigint, pair_share double",
    )


def learn_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select blocking rules by new matches per candidate pair until recall reaches 99%, then save them."""
    inputs = Inputs(spark, data_dir)
    matches, _, costs = _collect_rule_statistics(inputs)
    steps = greedy_set_cover(
        matches,
        {
            rule: cost.pairs
            for rule, cost in costs.items()
            if cost.pair_share <= MAX_PAIR_SHARE
        },
    )
    if steps:
        save_model(
            inputs.store,
            Model(inputs.vocabulary, rules=tuple(step.rule for step in steps)),
        )
    return create_small_dataframe(
        spark,
        [
            (
                step_no,
                step.rule.name,
                step.new_matches,
                costs[step.rule].pairs,
                step.recall,
            )
            for step_no, step in enumerate(steps, 1)
        ],
        "step_no int, rule_name string, new_matches bigint, pairs_admitted bigint, recall double",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock model's precision and recall on the labelled pairs at thresholds from 5% to 95%."""
    inputs = Inputs(spark, data_dir)
    return training.threshold_sweep(inputs.labelled_pairs, inputs.stock_model)


def cross_validate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold score for each labelled pair and flag likely labelling errors."""
    inputs = Inputs(spark, data_dir)
    scored = training.cross_validate(inputs.labelled_pairs, inputs.vocabulary)
    return scored.select("pair_id", "is_match", "fold", "confidence", "suspect")


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labels, sample pairs for further labelling, and score the labelled pairs."""
    inputs = Inputs(spark, data_dir)
    sample_args = inputs.store, inputs.vocabulary, inputs.filings, inputs.gazetteer
    model, _ = run_concurrently(
        spark, inputs.train, lambda: jobs.write_pair_sample(*sample_args)
    )
    scored = training.score_labels(
        repartition_small_input(inputs.store.read(LABELS)), model
    )
    return scored.select(
        *PAIR_COLUMNS,
        "is_match",
        "confidence",
        "covered",
        F.lit(model.model_id).alias("model_id"),
    )


def train_and_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all labels, build the gazetteer and filing block tables with it, and link the filings."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    run_concurrently(
        spark,
        inputs.train,
        lambda: inputs.save(GAZETTEER),
        lambda: inputs.save(FILINGS),
    )
    build_all_blocks(store, FILINGS)
    return link_stored_table(store, FILINGS).select(
        "filing_id", "kept", "canonical_id", "address_id", "match_confidence"
    )


def compare_model_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings that the stock and trained models link differently, for review before switching models."""
    inputs = Inputs(spark, data_dir)
    return compare_models(
        inputs.filings,
        inputs.gazetteer,
        inputs.stock_model,
        inputs.train(),
        "filing_id",
    )


def retrain_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the filings with the stock model, then retry the unlinked ones with a trained model.

    A ``link_round`` of 0 marks a pre-existing link.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.stock_store(GAZETTEER, FILINGS)
    link_stored_table(store, FILINGS, link_round=1)
    linked = jobs.retrain_and_link(
        store,
        FILINGS,
        inputs.table("labelled_pairs"),
        inputs.table("label_files"),
        link_round=2,
    )
    return linked.selectExpr(
        "filing_id",
        "NOT kept AND link_round IS DISTINCT FROM 1 AS retried",
        "IF(kept, 0, link_round) AS link_round",
        "address_id",
        "match_confidence",
    )


def relink_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat training, blocking and linking for each ``round_no`` of the labelled pairs until no links are added."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    run_concurrently(
        spark, lambda: inputs.save(GAZETTEER), lambda: inputs.save(FILINGS)
    )
    linked = jobs.relink_until_stable(
        store, FILINGS, inputs.vocabulary, inputs.table("labelled_pairs")
    )
    return linked.select(
        "filing_id",
        "kept",
        "link_round",
        "canonical_id",
        "address_id",
        "match_confidence",
    )


def active_learning_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate active learning and return one row of model metrics per labelling round.

    Existing labels simulate the annotators' responses, with one fifth held out as the test set. After the last
    round, a labelling queue for human annotators is built from the unlinked filings.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    labels = materialize(
        training.with_fold(
            get_latest_labels(inputs.table("labelled_pairs")).select(
                *PAIR_COLUMNS, "is_match"
            )
        )
    )
    train_labels = labels.where("fold != 1").drop("fold")
    round_metrics = jobs.run_active_learning(
        store,
        inputs.vocabulary,
        inputs.filings,
        inputs.gazetteer,
        pool=repartition_small_input(train_labels.select(*PAIR_COLUMNS)),
        ask=lambda queried_pairs: queried_pairs.join(train_labels, PAIR_COLUMNS),
        held_out=labels.where("fold = 1"),
    )
    jobs.write_label_queue(
        store, filter_unlinked(inputs.filings), inputs.gazetteer, labels
    )
    return round_metrics


def _collect_rule_statistics(
    inputs: Inputs,
) -> tuple[list[Row], list[Row], dict[BlockingRule, RuleCost]]:
    """Collect match and non-match counts by agreement pattern over the seven address components, and rule costs."""
    vocabulary = inputs.vocabulary
    patterns, costs = run_concurrently(
        inputs.spark,
        count_patterns(
            with_pair_profiles(inputs.labelled_pairs, vocabulary), [], agreement()
        ).collect,
        lambda: measure_rule_costs(
            with_profile(inputs.filings, vocabulary),
            with_profile(inputs.gazetteer, vocabulary),
        ),
    )
    return (
        [p for p in patterns if p.is_match],
        [p for p in patterns if not p.is_match],
        costs,
    )
