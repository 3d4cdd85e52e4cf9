"""Model training and evaluation on labeled pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorplate.functions.comparison import FLAG_FEATURES, logistic
from doorplate.model import (
    DEFAULT_CLASSIFIER,
    DEFAULT_RULES,
    Classifier,
    Model,
    BlockingRule,
    Vocabulary,
)
from doorplate.operators.classifier import (
    count_patterns,
    fit_flag_classifier,
    pattern_log_odds,
)
from doorplate.operators.parsing import with_pair_profiles
from doorplate.operators.rule_learning import (
    CANDIDATE_RULES,
    MAX_PAIR_SHARE,
    RuleCost,
    agreement,
    greedy_set_cover,
    recall,
    drop_redundant_rules,
)
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import reuse

# The recall that rule selection targets regardless of cost, and the minimum acceptable recall.
REQUIRED_RECALL, MIN_RECALL = 0.92, 0.9
MAX_BLOCK_SHARE = 0.5
NUM_FOLDS = 5
THRESHOLDS_PCT = range(5, 100, 5)
# A label is suspect if the out-of-fold probability of its class is below 0.2.
SUSPECT_BELOW, SUSPECT_ABOVE = 0.2, 0.8


def count_label_patterns(labels: DataFrame, vocabulary: Vocabulary) -> list[Row]:
    """Count labels by feature flags and matching address parts. These are sufficient statistics for training.

    The flags are interdependent, so there are at most a few thousand patterns regardless of the number of labels.
    """
    return count_patterns(
        with_pair_profiles(labels, vocabulary), FLAG_FEATURES, agreement()
    ).collect()


def learn_model(
    patterns: Sequence[Row],
    costs: Mapping[BlockingRule, RuleCost],
    vocabulary: Vocabulary,
) -> Model | None:
    """Learn a classifier and blocking rules from ``count_label_patterns`` output; return None if a class is missing.

    No learned rule may generate more than ``MAX_PAIR_SHARE`` of all pairs. If the learned rules have insufficient
    recall and the default rules do better, fall back to the defaults to avoid losing matches.
    """
    classifier = fit_flag_classifier(patterns)
    if classifier is None:
        return None
    matches = [pattern for pattern in patterns if pattern.is_match]
    eligible = {
        rule: costs[rule]
        for rule in CANDIDATE_RULES
        if costs[rule].pair_share <= MAX_PAIR_SHARE
    }
    low_skew = {
        rule: cost
        for rule, cost in eligible.items()
        if cost.largest_block_share <= MAX_BLOCK_SHARE
    }
    rules = _learn_rules(
        matches,
        low_skew if recall(list(low_skew), matches) >= MIN_RECALL else eligible,
        classifier,
    )
    has_sufficient_recall = rules and recall(rules, matches) >= min(
        MIN_RECALL, recall(DEFAULT_RULES, matches)
    )
    return Model(
        vocabulary, rules if has_sufficient_recall else DEFAULT_RULES, classifier
    )


def _learn_rules(
    matches: Sequence[Row],
    costs: Mapping[BlockingRule, RuleCost],
    classifier: Classifier,
) -> tuple[BlockingRule, ...]:
    """Select rules in two passes: target ``REQUIRED_RECALL`` regardless of cost, then add low-cost rules for the rest.

    The last few percent of matches are mostly label noise, and covering them requires rules that generate nearly
    all pairs. The second pass therefore considers only matches that the classifier also predicts, and no rule in it
    may cost more than the first-pass rules combined.
    """
    total_costs = {rule: cost.comparisons + cost.keys for rule, cost in costs.items()}
    rules = [
        step.rule for step in greedy_set_cover(matches, total_costs, REQUIRED_RECALL)
    ]
    budget = sum(total_costs[rule] for rule in rules)
    true_positives = [
        pattern for pattern in matches if pattern_log_odds(classifier, pattern) > 0
    ]
    within_budget = {rule: cost for rule, cost in total_costs.items() if cost <= budget}
    return drop_redundant_rules(
        rules
        + [
            step.rule
            for step in greedy_set_cover(true_positives, within_budget, chosen=rules)
        ]
    )


def score_labels(labels: DataFrame, model: Model) -> DataFrame:
    """Score text pairs, adding ``z`` (log-odds), ``confidence`` and ``covered`` (whether the pair passes blocking)."""
    scored = with_pair_profiles(labels, model.vocabulary).withColumns(
        {
            "z": model.classifier.log_odds("messy", "canonical"),
            "covered": model.first_shared_rule("messy", "canonical").isNotNull(),
        }
    )
    return scored.withColumn("confidence", logistic(F.col("z"))).drop(
        "messy", "canonical"
    )


def threshold_sweep(
    labels: DataFrame, model: Model, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold.

    A pair is predicted to match when its confidence is strictly above the threshold.
    """
    outcomes = (
        score_labels(labels, model).groupBy("confidence", "is_match", "covered").count()
    )
    zero_count_row = create_small_dataframe(
        labels.sparkSession, [(None, None, None, 0)], outcomes.schema.simpleString()
    )
    with_thresholds = outcomes.unionByName(zero_count_row).withColumn(
        "threshold_pct", F.explode(F.lit(list(thresholds_pct)))
    )
    metric_conditions = {
        "true_positives": "predicted AND is_match",
        "false_positives": "predicted AND NOT is_match",
        "false_negatives": "NOT predicted AND is_match",
        "true_negatives": "NOT predicted AND NOT is_match",
        "lost_to_blocking": "predicted AND is_match AND NOT covered",
    }
    counts = (
        with_thresholds.withColumn(
            "predicted", F.expr("confidence > threshold_pct / 100")
        )
        .groupBy("threshold_pct")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )
    return counts.selectExpr(
        "* EXCEPT (lost_to_blocking)",
        "try_divide(true_positives, true_positives + false_positives) AS match_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        "lost_to_blocking",
    )


def with_fold(labels: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` column. Labels with the same messy address share a fold to prevent data leakage."""
    return labels.withColumn(
        "fold", F.expr(f"INT(pmod(xxhash64(messy_address), {num_folds}) + 1)")
    )


def cross_validate(
    labels: DataFrame, vocabulary: Vocabulary, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold``, out-of-fold ``confidence`` and ``suspect``. All folds are fitted from one pass over the data."""
    pairs = reuse(with_pair_profiles(with_fold(labels, num_folds), vocabulary))
    patterns = count_patterns(pairs, FLAG_FEATURES, "fold").collect()
    out_of_fold_log_odds = []
    for fold in range(1, num_folds + 1):
        classifier = (
            fit_flag_classifier(
                [pattern for pattern in patterns if pattern.fold != fold]
            )
            or DEFAULT_CLASSIFIER
        )
        out_of_fold_log_odds.append(
            F.when(F.col("fold") == fold, classifier.log_odds("messy", "canonical"))
        )
    confidence = F.col("confidence")
    return (
        pairs.withColumn("confidence", logistic(F.coalesce(*out_of_fold_log_odds)))
        .withColumn(
            "suspect",
            F.when(F.col("is_match"), confidence < SUSPECT_BELOW).otherwise(
                confidence > SUSPECT_ABOVE
            ),
        )
        .drop("messy", "canonical")
    )
