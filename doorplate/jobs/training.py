"""Train a store's model and run the iterative relinking and active learning loops."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doorplate.functions.text import normalize_address
from doorplate.jobs.labels import LABELS, merge_labels
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import GAZETTEER, build_all_blocks
from doorplate.model import (
    DEFAULT_RULES,
    Model,
    BlockingRule,
    Vocabulary,
    load_model,
    save_model,
)
from doorplate.operators.classifier import label_count, pattern_log_odds
from doorplate.operators.labels import PAIR_COLUMNS, get_latest_labels
from doorplate.operators.linking import filter_unlinked
from doorplate.operators.ordering import top_n_rows
from doorplate.operators.parsing import with_profile
from doorplate.operators.rule_learning import (
    CANDIDATE_RULES,
    MAX_PAIR_SHARE,
    RuleCost,
    measure_rule_costs,
    recall,
)
from doorplate.operators.sampling import (
    PAIR_SAMPLE_SIZE,
    QUEUE_LENGTH,
    label_queue,
    sample_pairs,
)
from doorplate.operators.training import count_label_patterns, learn_model, score_labels
from doorplate.session import collect_bounded, run_concurrently, create_small_dataframe
from doorplate.storage.scratch import repartition_small_input
from doorplate.storage.store import Store

log = logging.getLogger(__name__)

PAIR_SAMPLE = "pair_sample"
LABEL_QUEUE = "label_queue"
MAX_LABELLING_ROUNDS = 10_000

_PROGRESS_COLUMNS = """
    round_no int, model_id string, label_count bigint, match_count bigint, rules string,
    held_out_accuracy double, held_out_coverage double"""


def train(
    store: Store,
    vocabulary: Vocabulary,
    messy: DataFrame,
    gazetteer: DataFrame,
    pairs: DataFrame | None = None,
    files: DataFrame | None = None,
) -> Model:
    """Merge new labels into the store, train and save a model on all labels, and return the reloaded model.

    ``messy`` and ``gazetteer`` are used to measure blocking rule costs and need only a complete_address column. The
    default model is used until the labels include both classes. Rule costs are saved under ``rule_report_name``.
    """
    patterns, costs = run_concurrently(
        store.spark,
        lambda: count_label_patterns(
            repartition_small_input(merge_labels(store, pairs, files)), vocabulary
        ),
        lambda: _compute_rule_costs(messy, gazetteer, vocabulary),
    )
    _save_with_rule_report(
        store, learn_model(patterns, costs, vocabulary) or Model(vocabulary), costs
    )
    return load_model(store)


def rule_report_name(model: Model) -> str:
    """Return the name of a trained model's rule report, which holds pair_shares, over_limit and stock_rules_kept."""
    return f"models/{model.model_id}/rules"


def write_pair_sample(
    store: Store,
    vocabulary: Vocabulary,
    messy: DataFrame,
    gazetteer: DataFrame,
    size: int = PAIR_SAMPLE_SIZE,
) -> DataFrame:
    """Overwrite the sample of candidate pairs for manual labelling. Requires no model and no key on ``messy``."""
    addresses = messy.select("complete_address").distinct()
    sample = sample_pairs(addresses, gazetteer, vocabulary, "complete_address", size)
    return store.replace(PAIR_SAMPLE, sample.drop("messy_id"))


def write_label_queue(
    store: Store, records: DataFrame, gazetteer: DataFrame, labels: DataFrame
) -> DataFrame:
    """Overwrite the label queue with the current model's most uncertain pairs."""
    return store.replace(
        LABEL_QUEUE, label_queue(records, gazetteer, labels, load_model(store))
    )


def retrain_and_link(
    store: Store,
    table: str,
    pairs: DataFrame | None = None,
    files: DataFrame | None = None,
    link_round: int | None = None,
) -> DataFrame:
    """Retrain with a table's unlinked rows as the messy addresses, rebuild both block tables and link those rows.

    Records unlinked_before alongside still_unlinked in the table properties. Rows that remain unlinked are used to
    build the next label queue.
    """
    unlinked = filter_unlinked(repartition_small_input(store.read(table)))
    gazetteer = repartition_small_input(store.read(GAZETTEER))
    vocabulary = load_model(store).vocabulary
    unlinked_count, _ = run_concurrently(
        store.spark,
        unlinked.count,
        lambda: train(store, vocabulary, unlinked, gazetteer, pairs, files),
    )
    build_all_blocks(store, table)
    linked = link_stored_table(
        store, table, link_round=link_round, unlinked_before=unlinked_count
    )
    write_label_queue(store, filter_unlinked(linked), gazetteer, store.read(LABELS))
    return linked


def relink_until_stable(
    store: Store, table: str, vocabulary: Vocabulary, pairs: DataFrame
) -> DataFrame:
    """Train on cumulative labels, block and link for each round_no in ``pairs``, until a round adds no links.

    Each round number is committed together with its links, so an interrupted job resumes at the first incomplete
    round. Progress is tracked in the unlinked_by_round table property.
    """
    round_numbers = collect_bounded(
        pairs.select("round_no").distinct(), MAX_LABELLING_ROUNDS, "labelling rounds"
    )
    costs = _compute_rule_costs(
        repartition_small_input(store.read(table)),
        repartition_small_input(store.read(GAZETTEER)),
        vocabulary,
    )
    for (round_no,) in sorted(round_numbers):
        metadata = store.properties(table)
        completed_rounds = metadata.get("unlinked_by_round", {})
        if completed_rounds and (
            round_no <= max(map(int, completed_rounds)) or not metadata["newly_linked"]
        ):
            continue
        cumulative_labels = get_latest_labels(
            pairs.where(F.col("round_no") <= round_no)
        )
        model = learn_model(
            count_label_patterns(cumulative_labels, vocabulary), costs, vocabulary
        )
        if model is None:
            log.info("skipping labelling round %s: its labels lack a verdict", round_no)
            continue
        _save_with_rule_report(store, model, costs)
        build_all_blocks(store, table)
        link_stored_table(
            store, table, link_round=round_no, ignore_points_without_id=True
        )
    return store.read(table)


def run_active_learning(
    store: Store,
    vocabulary: Vocabulary,
    messy: DataFrame,
    gazetteer: DataFrame,
    pool: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    held_out: DataFrame,
    rounds: int = 4,
    batch_size: int = QUEUE_LENGTH,
) -> DataFrame:
    """Run uncertainty sampling (Sarawagi and Bhamidipaty, 2002), starting from the default model.

    Each round passes the latest model's most uncertain pairs in ``pool`` to ``ask``, which returns those it can
    label, with an is_match column. The new labels are saved, along with a model trained on all labels. Returns one
    row per round, with accuracy and blocking coverage on the ``held_out`` labels. Completed rounds are not rerun.
    """
    costs, test_patterns = run_concurrently(
        store.spark,
        lambda: _compute_rule_costs(messy, gazetteer, vocabulary),
        lambda: count_label_patterns(held_out, vocabulary),
    )
    model, progress = Model(vocabulary), []
    for round_no in range(1, rounds + 1):
        report_name = f"reports/active_learning/{round_no}"
        batch_table = f"offers/{round_no}"
        if not store.exists(report_name):
            # Break score ties with a deterministic hash so that a single street does not fill the batch.
            uncertain_pairs = top_n_rows(
                score_labels(pool, model),
                [F.abs("z"), F.xxhash64(*PAIR_COLUMNS), *PAIR_COLUMNS],
                batch_size,
                "pair_id",
            )
            batch = store.replace(
                batch_table,
                uncertain_pairs.select(
                    "pair_id", F.lit(round_no).alias("round_no"), *PAIR_COLUMNS
                ),
            )
            patterns = count_label_patterns(merge_labels(store, ask(batch)), vocabulary)
            model = learn_model(patterns, costs, vocabulary) or model
            _save_with_rule_report(store, model, costs)
            store.note(
                report_name,
                round_no=round_no,
                model_id=model.model_id,
                **_summarise_round(model, patterns, test_patterns),
            )
        progress.append(store.properties(report_name))
        model = load_model(store, progress[-1]["model_id"])
        pool = pool.join(store.read(batch_table), PAIR_COLUMNS, "left_anti")
    return create_small_dataframe(
        store.spark, [list(summary.values()) for summary in progress], _PROGRESS_COLUMNS
    )


def _compute_rule_costs(
    messy: DataFrame, gazetteer: DataFrame, vocabulary: Vocabulary
) -> dict[BlockingRule, RuleCost]:
    """Measure blocking rule costs on deduplicated addresses.

    Deduplicating mirrors the matcher and prevents one frequent address from disqualifying every rule.
    """
    normalized_address = normalize_address("complete_address").alias("complete_address")
    profiles = (
        with_profile(df.select(normalized_address).distinct(), vocabulary)
        for df in (messy, gazetteer)
    )
    return measure_rule_costs(*profiles, CANDIDATE_RULES + DEFAULT_RULES)


def _save_with_rule_report(
    store: Store, model: Model, costs: dict[BlockingRule, RuleCost]
) -> None:
    shares = {rule.name: costs[rule].pair_share for rule in model.rules}
    over_limit = [name for name, share in shares.items() if share > MAX_PAIR_SHARE]
    uses_default_rules = model.rules == DEFAULT_RULES
    store.note(
        rule_report_name(model),
        pair_shares=shares,
        over_limit=over_limit,
        stock_rules_kept=uses_default_rules,
    )
    save_model(store, model)
    if uses_default_rules:
        log.warning(
            "model %s keeps the stock rules, as the labels gave none that are good enough",
            model.model_id,
        )
    for name in over_limit:
        log.warning(
            "rule %s admits %.0f%% of all pairs, which is over the limit",
            name,
            100 * shares[name],
        )


def _summarise_round(
    model: Model, train_patterns: list[Row], test_patterns: list[Row]
) -> dict:
    matches = [pattern for pattern in test_patterns if pattern.is_match]
    correct_count = label_count(
        p
        for p in test_patterns
        if (pattern_log_odds(model.classifier, p) > 0) == p.is_match
    )
    return {
        "label_count": label_count(train_patterns),
        "match_count": label_count(
            pattern for pattern in train_patterns if pattern.is_match
        ),
        "rules": ", ".join(rule.name for rule in model.rules),
        "held_out_accuracy": (
            correct_count / label_count(test_patterns) if test_patterns else None
        ),
        "held_out_coverage": recall(model.rules, matches) if matches else None,
    }
