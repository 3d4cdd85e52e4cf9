"""Find the best gazetteer matches for addresses.

Matching avoids row-by-row comparison. The messy side is deduplicated by profile, and the gazetteer is pruned to the
rows that could be a top match (``shortlist``). An address that makes up a third of either table therefore needs no
more comparisons than any other, and the result is the same as scoring every candidate pair.

The ``reach`` column is a zip prefix that determines which addresses a gazetteer row is a candidate for: '' for all
addresses, '606' for those in that area, '60601' for those in that zip.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.text import EDIT_LIMITS, fuzzy_join_keys
from doorplate.model import Model, BlockingRule
from doorplate.operators.blocking import (
    get_distinct_records,
    score_blocked_pairs,
    explode_block_keys,
)
from doorplate.operators.joins import lookup_join, prefilter_by_keys
from doorplate.operators.keys import top_n_per_key
from doorplate.storage.scratch import is_small, materialize, reuse

# Confidence thresholds (exclusive) for linking and geocoding, and the number of matches returned per address.
LINK_THRESHOLD = 0.8
GEOCODE_THRESHOLD = 0.75
MATCHES_PER_ADDRESS = 5

# Above this many rows per allowed edit, joining a block on fuzzy keys is cheaper than comparing all of its pairs.
CROWDED_BLOCK = 100
# Placeholder join key for all rows in blocks within that limit. Street names never contain a space.
_SPELLING_WILDCARD = " "
# Caps the broadcast list of blocks with zip-specific candidates. A hash collision only costs an extra lookup.
_ZIP_PREFIX_BUCKETS = 2**20


def get_zip_prefixes(model: Model, profile_col: str = "profile") -> list[Column]:
    """Return the prefixes of a profile's zip that the model distinguishes, from empty to longest."""
    return [
        F.lit(""),
        *(
            F.substring(f"{profile_col}.zip", 1, digits)
            for digits in model.classifier.zip_digits or ()
        ),
    ]


def with_namesake_key(profiles: DataFrame, model: Model) -> DataFrame:
    """Add ``namesakes``, a key shared by profiles that differ only by zip, e.g. '100 main st' in many cities.

    These profiles all score the same against an address, except that those sharing a zip prefix with it score higher.
    """
    if model.classifier.zip_digits is None:
        return profiles.withColumn("namesakes", F.col("profile"))
    return profiles.withColumn(
        "namesakes", F.col("profile").withField("zip", F.isnull("profile.zip"))
    )


def explode_zip_prefixes(profiles: DataFrame, model: Model) -> DataFrame:
    return profiles.withColumn(
        "reach", F.explode(F.array(*get_zip_prefixes(model)))
    ).where("reach IS NOT NULL")


def explode_matching_zip_prefixes(
    blocks: DataFrame,
    candidates: DataFrame,
    model: Model,
    base_prefix_col: str | None = None,
) -> DataFrame:
    """Explode block rows to their base zip prefix and at least those longer prefixes that have ``candidates``.

    The base prefix is read from ``base_prefix_col`` and defaults to ''. Most blocks have no zip-specific candidates.
    """
    base_prefix = F.col(base_prefix_col) if base_prefix_col else F.lit("")
    probes = explode_zip_prefixes(blocks, model).where(
        F.startswith("reach", base_prefix)
    )
    if len(get_zip_prefixes(model)) == 1 or is_small(blocks):
        return probes
    bucket = F.pmod(F.hash("block_key", "reach"), F.lit(_ZIP_PREFIX_BUCKETS))
    candidate_buckets = materialize(
        candidates.where("reach != ''").select(bucket.alias("_bucket")).distinct()
    )
    joined = probes.join(
        F.broadcast(candidate_buckets), bucket == F.col("_bucket"), "left"
    )
    return joined.where((F.col("reach") == base_prefix) | F.isnotnull("_bucket")).drop(
        "_bucket"
    )


def shortlist(
    gazetteer_blocks: DataFrame, model: Model, count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the gazetteer block rows that can rank in the top ``count`` for some address, with their ``reach``.

    Rows with the same profile always tie and the lowest id wins, so ``count`` rows per profile are enough. Among rows
    that differ only by zip, the first ``count`` are candidates for all addresses and the rest only within a zip prefix.
    ``within`` adds partition columns to the ranking. Each record is ranked once for all of its block keys, so the
    block table must contain every key of each record in it.
    """
    records = get_distinct_records(gazetteer_blocks, model)
    top_records = with_namesake_key(
        top_n_per_key(records, [*within, "profile"], ["id"], count), model
    )
    *shorter_prefixes, longest_prefix = get_zip_prefixes(model)
    # These window partitions contain at most ``count`` rows per five-digit zip.
    ranks = (
        F.row_number().over(
            Window.partitionBy(*within, "namesakes", prefix).orderBy("id")
        )
        for prefix in shorter_prefixes
    )
    eligible_prefixes = (
        F.when(rank <= count, prefix) for rank, prefix in zip(ranks, shorter_prefixes)
    )
    candidates = explode_block_keys(
        top_records.withColumn("reach", F.coalesce(*eligible_prefixes, longest_prefix)),
        model,
    )
    # A rule that blocks on zip already puts profiles that differ only by zip in separate blocks.
    is_zip_rule = F.col("rule_no").isin(
        [rule_no for rule_no, rule in enumerate(model.rules) if "zip" in rule.parts]
    )
    return candidates.select(
        *gazetteer_blocks.columns,
        F.when(is_zip_rule, "").otherwise(F.col("reach")).alias("reach"),
    )


class Pairing:
    """Generates candidate pairs from two block tables, optionally limited by the edit distance between streets.

    ``largest_block`` is an optional upper bound on the rows per key in ``others``.
    """

    def __init__(
        self,
        others: DataFrame,
        model: Model,
        also_equal: Sequence[str],
        largest_block: int | None = None,
    ):
        self.others = others
        self.model = model
        self.also_equal = list(also_equal)
        self.largest_block = largest_block
        if largest_block is None or largest_block > CROWDED_BLOCK:
            block_sizes = others.groupBy("block_key", *also_equal).agg(
                F.count("*").alias("block_rows")
            )
            self._sizes = reuse(block_sizes.where(F.col("block_rows") > CROWDED_BLOCK))
            self.largest_block = self._sizes.agg(F.max("block_rows")).first()[0] or 0

    @property
    def useful_limits(self) -> list[int]:
        """The edit distance limits that would reduce comparisons, in ascending order."""
        return [
            max_edits
            for max_edits in EDIT_LIMITS
            if self.largest_block > max_edits * CROWDED_BLOCK
        ]

    def pairs(self, probes: DataFrame, max_edits: int | None) -> DataFrame:
        """Score at least the pairs whose streets are within ``max_edits`` edits, or all pairs if it is None.

        Large blocks are joined on ``fuzzy_join_keys`` to avoid comparing every street with every other.
        """
        if max_edits is None:
            max_block_rows = max(self.largest_block, CROWDED_BLOCK)
            return score_blocked_pairs(
                probes, self.others, self.model, self.also_equal, max_block_rows
            )
        large_blocks = self._sizes.where(
            F.col("block_rows") > max_edits * CROWDED_BLOCK
        )
        wildcard_keys = F.when(F.isnull("block_rows"), F.lit([_SPELLING_WILDCARD]))
        fuzzy_key = F.explode(
            wildcard_keys.otherwise(fuzzy_join_keys("profile.street", max_edits))
        )

        def explode_fuzzy_keys(df: DataFrame) -> DataFrame:
            with_sizes = reuse(
                lookup_join(df, large_blocks, ["block_key", *self.also_equal])
            )
            return with_sizes.withColumn("spelling", fuzzy_key).drop("block_rows")

        scored = score_blocked_pairs(
            explode_fuzzy_keys(probes),
            explode_fuzzy_keys(self.others),
            self.model,
            [*self.also_equal, "spelling"],
        )
        return scored.drop("spelling").distinct()

    def pairs_above(self, probes: DataFrame, threshold: float) -> DataFrame:
        """Return pairs scoring strictly above ``threshold``, using the lowest edit limit that misses none of them."""
        max_confidence_beyond = self.model.classifier.best_confidence_beyond
        lossless_limits = (
            max_edits
            for max_edits in self.useful_limits
            if max_confidence_beyond(max_edits) <= threshold
        )
        return self.pairs(probes, next(lossless_limits, None)).where(
            F.col("confidence") > threshold
        )


def contenders(
    profiles: DataFrame,
    shortlisted: DataFrame,
    model: Model,
    threshold: float | None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Pair each distinct profile with its shortlisted candidates, keeping scores strictly above ``threshold`` if set."""
    distinct_profiles = reuse(profiles.select("profile", *within).distinct())
    pairing = Pairing(shortlisted, model, ["reach", *within])
    probes = _build_probe_rows(distinct_profiles, shortlisted, model)
    return (
        pairing.pairs(probes, None)
        if threshold is None
        else pairing.pairs_above(probes, threshold)
    )


def _build_probe_rows(
    distinct_profiles: DataFrame, candidates: DataFrame, model: Model
) -> DataFrame:
    return explode_matching_zip_prefixes(
        explode_block_keys(distinct_profiles, model), candidates, model
    )


@dataclass(frozen=True)
class StoredShortlist:
    """A precomputed ``shortlist``, searchable by block_key, and the row count of its largest block."""

    rows: DataFrame
    largest_block: int


class Matcher:
    """Matches addresses against a gazetteer block table or stored shortlist, passing extra columns through."""

    def __init__(
        self,
        gazetteer: DataFrame | StoredShortlist,
        model: Model,
        count: int = 1,
        threshold: float | None = None,
    ):
        self.model = model
        self.count = count
        self.threshold = threshold
        self._stored = gazetteer if isinstance(gazetteer, StoredShortlist) else None
        self._shortlisted = (
            gazetteer.rows
            if self._stored
            else materialize(shortlist(gazetteer, model, count))
        )

    def rank(
        self, profiles: DataFrame, distinct_profiles: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``count`` matches strictly above the threshold for each distinct profile.

        The columns are profile, canonical_id, confidence and match_rank, which orders by descending confidence and
        then ascending id. Pass ``distinct_profiles`` if it is already computed.
        """
        if distinct_profiles is None:
            distinct_profiles = reuse(profiles.select("profile").distinct())
        candidates = self._shortlisted
        largest_block = None
        if self._stored:
            candidates = prefilter_by_keys(
                candidates,
                "block_key",
                explode_block_keys(profiles.select("profile"), self.model),
            )
            largest_block = self._stored.largest_block
        pairing = Pairing(candidates, self.model, ["reach"], largest_block)
        probes = _build_probe_rows(distinct_profiles, candidates, self.model)
        if self.threshold is None:
            return self._rank_ever_wider(pairing, probes)
        return self._best(pairing.pairs_above(probes, self.threshold))

    def match(self, profiled: DataFrame, how: str = "inner") -> DataFrame:
        """Join profiled rows to their matches. One aggregation finds both the distinct profiles and the hot keys."""
        profile_counts = reuse(profiled.groupBy("profile").count())
        return lookup_join(
            profiled,
            self.rank(profiled, profile_counts.select("profile")),
            ["profile"],
            how,
            profile_counts,
        )

    def _best(self, pairs: DataFrame) -> DataFrame:
        scored = pairs.drop("canonical", "z", "reach")
        return top_n_per_key(
            scored,
            ["profile"],
            [F.desc("confidence"), "canonical_id"],
            self.count,
            "match_rank",
        )

    def _rank_ever_wider(self, pairing: Pairing, probes: DataFrame) -> DataFrame:
        """Rank with increasing edit distance limits, retrying only profiles whose top matches could still change."""
        results = []
        for max_edits in pairing.useful_limits:
            ranked = materialize(self._best(pairing.pairs(probes, max_edits)))
            exceeds_bound = F.col(
                "confidence"
            ) > self.model.classifier.best_confidence_beyond(max_edits)
            resolved_profiles = ranked.where(
                (F.col("match_rank") == self.count) & exceeds_bound
            ).select("profile")
            results.append(ranked.join(resolved_profiles, "profile", "left_semi"))
            probes = materialize(probes.join(resolved_profiles, "profile", "left_anti"))
        return reduce(
            DataFrame.unionByName, results, self._best(pairing.pairs(probes, None))
        )


def candidate_counts(
    profiles: DataFrame, gazetteer_blocks: DataFrame, model: Model
) -> DataFrame:
    """Return (profile, candidate_count): the number of gazetteer rows sharing a block key, omitting zero counts.

    Uses inclusion-exclusion to avoid generating pairs: sum the sizes of a profile's blocks, subtract the rows that
    match it under two rules at once, and so on.
    """
    coefficients: Counter[frozenset[str]] = Counter()
    for rule in model.rules:
        for parts, coefficient in [(frozenset(), -1), *coefficients.items()]:
            coefficients[parts.union(rule.parts)] -= coefficient
    terms = [
        (BlockingRule("+".join(sorted(parts)), tuple(sorted(parts))), coefficient)
        for parts, coefficient in coefficients.items()
        if coefficient
    ]
    stack_args = ", ".join(
        f"{rule.key_sql('profile')}, {coefficient}" for rule, coefficient in terms
    )

    def explode_term_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "profile", f"stack({len(terms)}, {stack_args}) AS (key, sign)"
        ).where("key IS NOT NULL")

    block_sizes = (
        explode_term_keys(get_distinct_records(gazetteer_blocks, model))
        .groupBy("key")
        .count()
    )
    if not is_small(block_sizes):
        # Profiles alone compress so well that Spark would broadcast a million of them, replicated for every term.
        block_sizes = block_sizes.hint("merge")
    term_counts = lookup_join(
        explode_term_keys(reuse(profiles.select("profile").distinct())),
        block_sizes,
        ["key"],
        "inner",
    )
    return term_counts.groupBy("profile").agg(
        F.expr("sum(sign * count) AS candidate_count")
    )
