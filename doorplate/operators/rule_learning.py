"""Learn blocking rules that cover the labelled matches while generating few candidate pairs.

Implements the greedy set cover of Bilenko, Kamath and Mooney, "Adaptive Blocking" (2006). Spark aggregates the labels
into counts per agreement pattern, and the two tables into a few statistics per rule; row pairs are never generated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from doorplate.functions.comparison import ADDRESS_PARTS, part_columns
from doorplate.model import BlockingRule
from doorplate.operators.classifier import label_count

MAX_PAIR_SHARE = 0.1
TARGET_RECALL = 0.99

CANDIDATE_RULES = tuple(
    BlockingRule("+".join(parts), parts)
    for size in (1, 2)
    for parts in combinations(sorted(ADDRESS_PARTS), size)
)
# High-cardinality parts: rules that use one have nearly as many blocks as there are addresses.
_SELECTIVE_PARTS = ("number", "street")


class RuleCost(NamedTuple):
    """Cost metrics for applying a blocking rule to a messy table and a gazetteer."""

    pairs: int = 0
    pair_share: float = 0.0
    comparisons: int = 0
    keys: int = 0
    largest_block_share: float = 0.0


class CoverStep(NamedTuple):
    rule: BlockingRule
    new_matches: int
    recall: float


def agreement() -> Column:
    """Build the ``agreement`` bitmask: one bit per part, set if it is present and equal in messy and canonical."""
    bit_exprs = (
        f"IF({BlockingRule(part, (part,)).admits_sql('messy', 'canonical')}, {_parts_bitmask([part])}, 0)"
        for part in ADDRESS_PARTS
    )
    return F.expr(f"{' + '.join(bit_exprs)} AS agreement")


def covers_pattern(rule: BlockingRule, pattern: Row) -> bool:
    return not _parts_bitmask(rule.parts) & ~pattern.agreement


def covered(rule: BlockingRule, patterns: Iterable[Row]) -> int:
    """Count the labels covered by the rule, given label counts per ``agreement`` pattern."""
    return label_count(pattern for pattern in patterns if covers_pattern(rule, pattern))


def recall(rules: Sequence[BlockingRule], matches: Sequence[Row]) -> float:
    """Return the fraction of matches covered by at least one rule."""
    return label_count(
        p for p in matches if any(covers_pattern(rule, p) for rule in rules)
    ) / label_count(matches)


def measure_rule_costs(
    messy_profiles_df: DataFrame,
    gazetteer_profiles_df: DataFrame,
    rules: Sequence[BlockingRule] = CANDIDATE_RULES,
) -> dict[BlockingRule, RuleCost]:
    """Compute the cost of each rule from its block sizes.

    ``pairs`` counts row pairs. ``comparisons`` counts pairs of distinct profiles, which is the matcher's actual
    workload. ``keys`` counts the distinct profiles that have a block key.
    """
    combined_df = messy_profiles_df.selectExpr(
        "profile", "true AS is_messy"
    ).unionByName(gazetteer_profiles_df.selectExpr("profile", "false AS is_messy"))
    profile_counts_df = combined_df.groupBy("profile").agg(
        F.expr("count_if(is_messy) AS m"), F.expr("count_if(NOT is_messy) AS g")
    )
    parts_df = profile_counts_df.select("m", "g", *part_columns("profile"))
    # The last key is a constant, so its single block gives the total size of each table.
    keys_by_partition_col: dict[str | None, dict[int, str]] = {None: {len(rules): "''"}}
    for rule_no, rule in enumerate(rules):
        partition_col = next(
            (part for part in _SELECTIVE_PARTS if part in rule.parts), None
        )
        keys_by_partition_col.setdefault(partition_col, {})[
            rule_no
        ] = f"concat({", ' ', ".join(f'STRING({part})' for part in rule.parts)})"
    blocks_df = reduce(
        DataFrame.union,
        (
            _block_counts(parts_df, key_exprs, partition_col)
            for partition_col, key_exprs in keys_by_partition_col.items()
        ),
    )
    agg_exprs = [
        "sum(CAST(m AS DECIMAL(18)) * g)",
        "sum(CAST(dm AS DECIMAL(18)) * dg)",
        "sum(dm + dg)",
        "max(g)",
    ]
    rule_stats = {
        rule_no: [int(n) for n in stats]
        for rule_no, *stats in blocks_df.groupBy("rule_no")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }
    total_pairs, _, _, total_points = rule_stats.pop(len(rules), (0, 0, 0, 0))
    costs = {
        rules[rule_no]: RuleCost(
            pairs,
            pairs / (total_pairs or 1),
            comparisons,
            keys,
            max_block_size / (total_points or 1),
        )
        for rule_no, (pairs, comparisons, keys, max_block_size) in rule_stats.items()
    }
    return {rule: costs.get(rule, RuleCost()) for rule in rules}


def greedy_set_cover(
    matches: Sequence[Row],
    costs: Mapping[BlockingRule, int],
    target_recall: float = TARGET_RECALL,
    chosen: Sequence[BlockingRule] = (),
) -> list[CoverStep]:
    """Select rules to add to ``chosen`` by new matches per unit cost, until recall hits the target or stops improving."""
    total = label_count(matches)
    uncovered = [
        pattern
        for pattern in matches
        if not any(covers_pattern(rule, pattern) for rule in chosen)
    ]
    covered_count = total - label_count(uncovered)
    steps = []
    while uncovered and costs and covered_count / total < target_recall:
        gains = {rule: covered(rule, uncovered) for rule in costs}
        best_rule = min(
            costs, key=lambda rule: (-Fraction(gains[rule], costs[rule] + 1), rule.name)
        )
        if not gains[best_rule]:
            break
        covered_count += gains[best_rule]
        steps.append(CoverStep(best_rule, gains[best_rule], covered_count / total))
        uncovered = [
            pattern for pattern in uncovered if not covers_pattern(best_rule, pattern)
        ]
    return steps


def drop_redundant_rules(rules: Sequence[BlockingRule]) -> tuple[BlockingRule, ...]:
    """Drop rules that are subsumed by another rule; for example, head+number subsumes number+street."""

    def get_implied_parts(rule: BlockingRule) -> set[str]:
        return {*rule.parts, *(("head", "tail") if "street" in rule.parts else ())}

    remaining_rules = list(rules)
    for rule in rules:
        if any(
            other != rule and set(other.parts) <= get_implied_parts(rule)
            for other in remaining_rules
        ):
            remaining_rules.remove(rule)
    return tuple(remaining_rules)


def _block_counts(
    parts_df: DataFrame, key_exprs: Mapping[int, str], partition_col: str | None
) -> DataFrame:
    """Count messy and gazetteer rows (m, g) and distinct profiles (dm, dg) per block for each rule in ``key_exprs``.

    If the rules share a part, given as ``partition_col``, one shuffle of the distinct profiles on it co-locates the
    rows of every block.
    """
    partition_cols = [partition_col] if partition_col else []
    stack_args = ", ".join(
        f"{rule_no}, {key_expr}" for rule_no, key_expr in key_exprs.items()
    )
    keyed_df = (
        parts_df.repartition(partition_col) if partition_col else parts_df
    ).selectExpr(
        *partition_cols,
        "m",
        "g",
        f"stack({len(key_exprs)}, {stack_args}) AS (rule_no, key)",
    )
    agg_exprs = map(
        F.expr,
        [
            "sum(m) AS m",
            "sum(g) AS g",
            "count_if(m > 0) AS dm",
            "count_if(g > 0) AS dg",
        ],
    )
    return (
        keyed_df.where("key IS NOT NULL")
        .groupBy(*partition_cols, "rule_no", "key")
        .agg(*agg_exprs)
        .drop(*partition_cols)
    )


def _parts_bitmask(parts: Iterable[str]) -> int:
    return sum(
        1 << position for position, part in enumerate(ADDRESS_PARTS) if part in parts
    )
