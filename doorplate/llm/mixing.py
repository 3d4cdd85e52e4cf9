"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document spans an interval in its source's cumulative sum of expected copies. The sum is shifted by one random
offset per source, and a document is emitted once for each integer in its interval. Each copy count is therefore its
expected value rounded up or down. Documents are sorted by size so that rounding errors cancel rather than accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import join_document_results
from doorplate.operators.joins import join_with_key_counts
from doorplate.operators.ordering import with_row_number, compute_running_totals
from doorplate.storage.scratch import materialize, materialize_stage

# Fixed-point scale for expected copies. Summing integers keeps the totals independent of the partitioning.
_COPY_SCALE = 1 << 24
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, row_key, source, size, source_size, target, copies) per row. Sizes and targets are in words.

    A total of ``budget`` times the corpus word count is allocated to the sources by ``weights`` (source, weight). Each
    target is capped at ``max_copies`` times its source size, and the excess is redistributed by weight. The sampled
    word count of a source differs from its target by at most the size of its longest document.

    Null is treated as a regular source. A source with a missing, null or negative weight is not sampled, and multiple
    weights for one source are summed. A null text has no words. Rows with the same id, source and text are counted
    individually but sampled together.
    """
    if budget < 0 or max_copies < 0:
        raise ValueError("budget and max_copies must not be negative")
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    sizes = docs.select(
        "doc_id",
        _row_key().alias("row_key"),
        F.struct("source").alias("origin"),
        size.alias("size"),
    )

    def build_plan() -> DataFrame:
        units = materialize(
            sizes.groupBy(sizes.columns).agg(F.count("*").alias("repeats"))
        )
        source_targets = _compute_source_targets(units, weights, budget, max_copies)
        sampled = _sample_copy_counts(
            join_with_key_counts(units, source_targets, ["origin"], "units"), seed
        )
        return sampled.withColumn(
            "repeat", F.explode(F.expr("sequence(1, repeats)"))
        ).select(
            "doc_id",
            "row_key",
            "origin.source",
            "size",
            "source_size",
            "target",
            "copies",
        )

    return materialize_stage(docs.sparkSession, build_plan)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or overwriting a one-based ``copy_no`` column."""
    plan = (
        plan_mix(docs, weights, **options)
        .where("copies > 0")
        .select("doc_id", "row_key", "copies")
        .distinct()
    )
    copies = join_document_results(docs, plan, "inner", _row_key()).selectExpr(
        "doc", "explode(sequence(1L, copies)) AS number"
    )
    return copies.select(
        F.col("doc").withField("copy_no", F.col("number")).alias("doc")
    ).select("doc.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Return (origin, units, source_size, target), allocating the word budget by weighted water-filling."""
    weight_sums = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = units.groupBy("origin").agg(
        F.count("*").alias("units"), F.expr("sum(size * repeats) AS source_size")
    )
    sources = materialize(
        sizes.join(weight_sums, "origin", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    )
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (rate := (budget * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = rate


def _sample_copy_counts(units: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``. Prefix sums are range-partitioned over the whole table, so no source has to fit in one task."""
    expected = F.expr(
        f"nvl(BIGINT(round(try_divide(target, source_size) * {_COPY_SCALE})), 0) AS expected"
    )
    sort_keys = [
        "origin",
        F.expr("size * repeats"),
        F.xxhash64("row_key", F.lit(seed)),
        "doc_id",
    ]
    totals, _ = compute_running_totals(
        materialize(units.select("*", expected)),
        sort_keys,
        {"through": F.col("expected")},
    )
    totals = materialize(totals.drop("units"))
    offset = F.pmod(F.xxhash64("origin", F.lit(seed)), F.lit(_COPY_SCALE))
    shifts = totals.groupBy("origin").agg(
        F.count("*").alias("units"),
        (offset - F.expr("min(through - expected)")).alias("shift"),
    )
    copy_count = F.expr(
        f"(through + shift) DIV {_COPY_SCALE} - (through + shift - expected) DIV {_COPY_SCALE}"
    )
    return join_with_key_counts(
        totals, materialize(shifts), ["origin"], "units"
    ).withColumn("copies", copy_count)
