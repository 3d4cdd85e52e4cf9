"""Similarity join of street lines, using the Jaccard similarity of their trigram sets.

Prefix filtering (Bayardo et al. 2007; Xiao et al. 2008) finds every pair that meets the threshold. With trigrams
sorted by ascending frequency, two sufficiently similar sets have their first two common trigrams in a short prefix,
so pairs of prefix trigrams can serve as join keys. Unlike MinHash there are no false negatives, which matters when
a single line accounts for a large share of the rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.operators.joins import many_to_many_join
from doorplate.storage.scratch import materialize, reuse, repartition_small_input

TRIGRAM_SPACE_SIZE = 36**3
# The number of pair keys is quadratic in the prefix length, so longer lines join on single trigrams.
MAX_SIZE_FOR_PAIR_KEYS = 48
_COMPARISON_COLUMNS = ("line", "size", "at_most", "mask")


def normalize_line(*fields: str) -> Column:
    """Concatenate and lowercase the fields, keeping only a-z and 0-9."""
    return F.regexp_replace(F.lower(F.concat_ws("", *fields)), "[^a-z0-9]+", "").alias(
        "line"
    )


def find_similar_lines(
    messy: DataFrame, canonical: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return (messy_id, canonical_id, similarity) for pairs with a similarity of at least ``threshold``.

    Both inputs need an ``id`` column and a ``line`` column produced by ``normalize_line``.
    """
    min_similarity = Fraction(threshold).limit_denominator(1000)
    records = materialize(
        messy.selectExpr("id AS messy_id", "line", "true AS is_messy")
        .unionByName(
            canonical.selectExpr("id AS canonical_id", "line", "false AS is_messy"),
            allowMissingColumns=True,
        )
        .where("length(line) >= 3")
    )
    lines = repartition_small_input(
        reuse(records.select("is_messy", "line").distinct())
    )
    keys = _prefix_keys(
        repartition_small_input(materialize(_sorted_trigrams(lines))), min_similarity
    )
    # The line with fewer trigrams must have the key in its shorter (``tight``) prefix, so two non-tight keys never
    # need to be joined. They hold the most frequent trigrams and would cross join all addresses on a street.
    left = keys.where("is_messy").selectExpr(
        "key",
        "explode(IF(tight, array(true, false), array(true))) AS lane",
        *_COMPARISON_COLUMNS,
    )
    right = keys.where("NOT is_messy").selectExpr(
        "key",
        "tight AS lane",
        *(f"{name} AS other_{name}" for name in _COMPARISON_COLUMNS),
    )
    # Each bit that differs between the masks implies at least one trigram present in only one of the lines.
    max_overlap_sql = (
        "least(at_most, other_at_most, (sizes - bit_count(mask ^ other_mask)) DIV 2)"
    )
    candidates = many_to_many_join(left, right, ["key", "lane"]).withColumn(
        "sizes", F.expr("size + other_size")
    )
    candidates = candidates.where(
        _meets_threshold_sql(min_similarity, max_overlap_sql, "sizes")
    )
    # Candidates grow faster than the inputs, so verify them in the task that generates them to avoid a shuffle.
    overlap = F.size(F.array_intersect(_trigrams("line"), _trigrams("other_line")))
    matches = candidates.withColumn("shared", evaluate_once(overlap)).where(
        _meets_threshold_sql(min_similarity, "shared", "sizes")
    )
    matches = reuse(
        matches.selectExpr(
            "line", "other_line AS other", "shared / (sizes - shared) AS similarity"
        ).distinct()
    )
    with_canonical_ids = many_to_many_join(
        records.where("NOT is_messy").selectExpr("canonical_id", "line AS other"),
        matches,
        ["other"],
    )
    pairs = many_to_many_join(
        records.where("is_messy").select("messy_id", "line"),
        reuse(with_canonical_ids),
        ["line"],
    )
    return pairs.select("messy_id", "canonical_id", "similarity")


def _trigrams(column: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?=(...))"), 1))


def _meets_threshold_sql(
    threshold: Fraction, overlap_sql: str, total_size_sql: str
) -> str:
    """Build a SQL predicate for similarity >= ``threshold``, using integer arithmetic to avoid rounding errors."""
    return f"{overlap_sql} * {threshold.numerator + threshold.denominator} >= ({total_size_sql}) * {threshold.numerator}"


def _sorted_trigrams(lines: DataFrame) -> DataFrame:
    """Add ``grams``, each line's trigram frequency ranks (rarest first), and ``mask``, a bitmask of those ranks."""
    codes = F.transform(
        _trigrams("line"), lambda trigram: F.conv(trigram, 36, 10).cast("int")
    )
    # Collects at most TRIGRAM_SPACE_SIZE rows, regardless of input size.
    counts = (
        lines.select(F.explode(codes).alias("code"))
        .groupBy("code")
        .count()
        .select("count", "code")
        .collect()
    )
    ranks = {code: rank for rank, (_, code) in enumerate(sorted(counts))}
    rank_lookup = F.split(
        F.lit(",".join(str(ranks.get(code, 0)) for code in range(TRIGRAM_SPACE_SIZE))),
        ",",
    ).cast("array<int>")
    ranked = lines.withColumn(
        "grams",
        evaluate_once(F.sort_array(F.transform(codes, lambda code: rank_lookup[code]))),
    )
    return ranked.withColumn(
        "mask",
        F.expr("aggregate(grams, 0L, (mask, gram) -> mask | shiftleft(1L, gram % 64))"),
    )


def _prefix_keys(trigram_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per line and join ``key``.

    ``at_most`` is an upper bound on the overlap, assuming the key holds the first common trigrams.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    with_sizes = trigram_sets.selectExpr(
        "*",
        "size(grams) AS size",
        f"INT(size(grams) * {denominator - numerator} DIV {denominator}) AS slack",
    )
    pair_keys_sql = f"""flatten(transform(sequence(1, least(slack + 1, size - 1)), j -> transform(sequence(0, j - 1), i ->
        named_struct('key', grams[i] * {TRIGRAM_SPACE_SIZE}L + grams[j], 'at_most', size - j + 1))))"""
    single_keys_sql = "transform(sequence(0, slack), i -> named_struct('key', -1L - grams[i], 'at_most', size - i))"
    needs_single_keys_sql = f"size * {numerator} <= {denominator} OR size * {denominator} > {MAX_SIZE_FOR_PAIR_KEYS * numerator}"
    keyed = with_sizes.selectExpr(
        "is_messy",
        "line",
        "size",
        "mask",
        f"""inline(concat(IF(size BETWEEN 2 AND {MAX_SIZE_FOR_PAIR_KEYS}, {pair_keys_sql}, array()),
                          IF({needs_single_keys_sql}, {single_keys_sql}, array())))""",
    )
    return keyed.withColumn(
        "tight", F.expr(_meets_threshold_sql(threshold, "at_most", "2 * size"))
    )
