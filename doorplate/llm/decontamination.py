"""Benchmark decontamination using spaced seeds: find test items in training texts, allowing word substitutions.

A mask such as ``111010111`` hashes the words at its set bits and ignores the rest (Ma, Tromp and Li, 2002). Documents
and items are joined on their seeds, and the context of each hit is compared. The masks are *lossless* (Kucherov,
Noé and Roytberg, 2005): wherever the allowed substitutions fall in a window, at least one mask avoids them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorplate.llm.arrays import (
    RaggedArray,
    matrix_to_arrow_lists,
    generate_hash_multipliers,
)
from doorplate.llm.corpus import split_into_chunks, join_document_results, row_key
from doorplate.llm.words import NOT_PUNCTUATION, split_words
from doorplate.operators.joins import many_to_many_join
from doorplate.storage.scratch import materialize, materialize_stage

FILTER_BITS_PER_SEED = 256
# The Bloom filter is sent to every task and capped at 32 MB. A fuller filter passes more false positives to the join.
MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 18, 36)

_SEED_FIELDS = "seed bigint, at int, n_words int, around array<bigint>"


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: ``window`` consecutive words of an item, with at most ``substitutions`` changed.

    Items shorter than the window must match exactly and in full. Items with fewer than ``min_item_words`` words are
    ignored because they could match by chance. Matching ignores ASCII case and ASCII punctuation.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self):
        if self.window + self.slack > 63:
            raise ValueError("the window is too long for these masks")
        if not any(
            "0" not in mask and len(mask) <= self.min_item_words for mask in self.masks
        ):
            raise ValueError("one mask without gaps must fit into the shortest item")
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {substituted}"
                )

    @property
    def slack(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (doc_id, row_key, item_id, first_word, item_first_word, n_words) for each match of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Windows with the same alignment merge into one span from first to last,
    with 0-based word offsets. Null and empty texts on either side never match; duplicate rows count once.
    """

    def build_overlaps() -> DataFrame:
        benchmark_seeds = materialize(
            _extract_seeds(
                benchmark.select("item_id", "text").distinct(), overlap, None
            )
        )
        doc_seeds = materialize(
            _extract_seeds(
                docs.select("doc_id", row_key(), "text"),
                overlap,
                _build_bloom_filter(benchmark_seeds),
            )
        )
        item_seeds = benchmark_seeds.toDF(
            "item_id", "seed", "item_at", "item_words", "item_around"
        )
        hits = many_to_many_join(doc_seeds, item_seeds, ["seed"]).select(
            "*", _mismatch_bitmask(overlap).alias("mismatches")
        )
        windows = hits.select("*", F.explode(_matching_windows(overlap)).alias("back"))
        return (
            windows.groupBy(
                "doc_id", "row_key", "item_id", F.expr("at - item_at AS alignment")
            )
            .agg(
                F.expr("min(at - back) AS first_word"),
                F.expr("min(item_at - back) AS item_first_word"),
                F.expr(
                    f"max(at - back + least(item_words, {overlap.window})) - min(at - back) AS n_words"
                ),
            )
            .drop("alignment")
        )

    return materialize_stage(docs.sparkSession, build_overlaps)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, first_item_id, overlap_words) for each row.

    ``overlap_words`` is the longest overlap. Each row is checked on its own text, even with a null or duplicate id.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, overlap).groupBy(
        "doc_id", "row_key"
    )
    summary = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min("item_id").alias("first_item_id"),
        F.max("n_words").alias("overlap_words"),
    )
    return join_document_results(docs, summary, "left").selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "first_item_id",
        "nvl(overlap_words, 0L) AS overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, preserving all columns."""
    contaminated_keys = find_overlaps(docs, benchmark, overlap).select(
        "doc_id", "row_key"
    )
    return join_document_results(docs, contaminated_keys, "left_anti").select("doc.*")


def _extract_seeds(
    df: DataFrame, overlap: OverlapConfig, seed_filter: np.ndarray | None
) -> DataFrame:
    """Explode ``text`` into one row per seed that passes the filter, with its position and context words."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_SEED_FIELDS)])
    texts = df.withColumn("text", F.col("text").cast("string"))
    return texts.mapInArrow(
        partial(_extract_seed_batches, overlap, seed_filter), schema
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, used to prune nearly all corpus seeds before the shuffle."""
    n_bits = min(
        1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    slots_sql = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({slots_sql})) AS slot")
        .groupBy(F.expr("slot DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, INT(slot % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _mismatch_bitmask(overlap: OverlapConfig) -> Column:
    """Return a bitmask of the context words around a hit that differ between the document and the item."""
    positions = range(overlap.slack + overlap.window)
    return F.expr(
        " + ".join(
            f"IF(around[{pos}] = item_around[{pos}], 0L, {1 << pos}L)"
            for pos in positions
        )
    )


def _matching_windows(overlap: OverlapConfig) -> Column:
    """Return the start of each matching window that fits in both texts, as a word offset back from the hit."""
    window_length = f"least(item_words, {overlap.window})"
    n_mismatches = f"bit_count(shiftright(mismatches, {overlap.slack} - back) & (shiftleft(1L, {window_length}) - 1))"
    return F.expr(
        f"""filter(sequence(0, {overlap.slack}), back ->
            item_words >= {overlap.min_item_words}
            AND back <= least(at, item_at) AND {window_length} - back <= least(n_words - at, item_words - item_at)
            AND {n_mismatches} <= IF(item_words < {overlap.window}, 0, {overlap.substitutions}))"""
    )


def _extract_seed_batches(
    overlap: OverlapConfig,
    seed_filter: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in split_into_chunks(batch["text"])
    ):
        words = split_words(chunk["text"], NOT_PUNCTUATION).hashes()
        seeds_by_mask = [
            _extract_masked_seeds(words, mask, mask_index, seed_filter)
            for mask_index, mask in enumerate(overlap.masks)
        ]
        seeds, starts, row_indices = map(np.concatenate, zip(*seeds_by_mask))
        context = words.values.take(
            starts[:, None] + np.arange(-overlap.slack, overlap.window), mode="clip"
        )
        passthrough = chunk.drop_columns("text").take(row_indices)
        yield pa.record_batch(
            {
                **dict(zip(passthrough.column_names, passthrough.columns)),
                "seed": seeds.view(np.int64),
                "at": (starts - words.offsets[row_indices]).astype(np.int32),
                "n_words": words.lengths[row_indices].astype(np.int32),
                "around": matrix_to_arrow_lists(context),
            }
        )


def _extract_masked_seeds(
    words: RaggedArray, mask: str, mask_index: int, seed_filter: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the seeds of one mask that pass the filter, along with their start offsets and row indices."""
    n_positions = max(len(words.values) - len(mask) + 1, 0)
    multipliers = generate_hash_multipliers(len(mask), mask_index)
    seeds = sum(
        words.values[pos : pos + n_positions] * multipliers[pos]
        for pos in _set_bit_positions(mask)
    )
    starts = np.arange(n_positions)
    for shift in () if seed_filter is None else _FILTER_SHIFTS:
        slots = (seeds[starts] >> shift).view(np.int64) & (8 * len(seed_filter) - 1)
        starts = starts[seed_filter[slots >> 3] >> (slots & 7) & 1 == 1]
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + len(mask) <= words.offsets[row_indices + 1]
    return seeds[starts[in_bounds]], starts[in_bounds], row_indices[in_bounds]
