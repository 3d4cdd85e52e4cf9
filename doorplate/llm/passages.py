"""Substring deduplication: remove paragraphs and long passages that already occur earlier in the corpus.

Each line is treated as a paragraph. Exact duplicates are collapsed, and the rest are bucketed with MinHash LSH.
Candidates that share a band are verified by exact Jaccard similarity, and each connected component keeps its first
paragraph.

Paragraph similarity misses passages that are quoted inside a paragraph or spread over short lines. To detect these,
texts are also fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects overlapping word
windows by content so that two documents with a long enough passage in common always share a fingerprint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import (
    RaggedArray,
    to_arrow_lists,
    matrix_to_arrow_lists,
    mix64,
    hash_spans,
)
from doorplate.llm.corpus import (
    bound,
    rows_to_columns,
    join_document_results,
    map_documents,
    row_key,
    make_text_udf,
)
from doorplate.llm.set_links import verify_candidate_links, with_shingle_sets
from doorplate.llm.words import (
    TokenizedTexts,
    as_bytes,
    compute_minhashes,
    shingles,
    split_words,
)
from doorplate.operators.components import connected_components
from doorplate.operators.joins import join_with_key_counts
from doorplate.storage.scratch import materialize, materialize_stage

MAX_MINHASHES = 64

_SPAN_FIELDS = "start: int, end: int, item: bigint"
_UNITS_SCHEMA = f"paragraphs array<struct<{_SPAN_FIELDS}, size: int, bands: array<bigint>>>, windows array<struct<{_SPAN_FIELDS}>>"
_REMOVAL_SCHEMA = """n_repeated bigint, text string, removed_chars bigint,
    removed array<struct<start: bigint, end: bigint, first_in: bigint>>"""


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate paragraphs and passages.

    Paragraphs of at least ``min_paragraph_words`` are duplicates if the Jaccard similarity of their shingle sets is at
    least ``threshold``; a pair exactly at the threshold is found with probability ``recall``. A verbatim passage of at
    least ``passage_words`` is always detected, and one shorter than ``window_words`` never is.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.995
    min_paragraph_words: int = 20
    passage_words: int = 50
    window_words: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.window_words <= self.passage_words
            or self.min_paragraph_words < 1
        ):
            raise ValueError(
                "paragraphs and windows need at least one word, and a window must fit into a passage"
            )


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows per band) that achieves ``recall`` within ``MAX_MINHASHES``."""
    for rows in range(MAX_MINHASHES, 0, -1):
        for bands in range(1, MAX_MINHASHES // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{MAX_MINHASHES} hashes cannot give a recall of {recall} at a similarity of {threshold}"
    )


def deduplicate_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate spans and return (doc_id, text, n_repeated, n_removed, removed_chars, removed) for each row.

    ``n_repeated`` counts the spans that also occur elsewhere, whether removed or kept. ``removed`` lists the removed
    spans as end-exclusive code point offsets into the original text, each with ``first_in``, the lowest doc_id that
    contains the same words. Only the first occurrence of a paragraph by id and position is kept, so duplicates within
    one document are removed too. A passage is kept in the document with the lowest id; in the others, at most
    ``passage_words - window_words`` of its words remain at either end. Matching ignores ASCII case and whitespace.

    Null or empty texts and rows with a null id are returned unchanged. Rows with the same id and text get the same
    result and are not deduplicated against each other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    spans = materialize_stage(
        docs.sparkSession,
        lambda: _find_duplicate_spans(docs.where("doc_id IS NOT NULL"), repeats),
    )
    deduped = make_text_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(
        F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans"
    )
    return (
        join_document_results(docs, spans, "left")
        .select("doc", F.inline(F.array(deduped)))
        .selectExpr(
            "doc.doc_id",
            "IF(removed_chars > 0, text, doc.text) AS text",
            "n_repeated",
            "BIGINT(size(removed)) AS n_removed",
            "removed_chars",
            "removed",
        )
    )


def _find_duplicate_spans(docs: DataFrame, repeats: PassageDedupConfig) -> DataFrame:
    """Return (doc_id, row_key, spans) for documents with duplicate spans. Spans use byte offsets and may overlap."""
    units = materialize(
        map_documents(
            docs, partial(_extract_units, repeats), _UNITS_SCHEMA, ["doc_id", row_key()]
        )
    )
    paragraphs = _find_duplicate_paragraphs(
        docs, units.select("doc_id", "row_key", F.inline("paragraphs")), repeats
    )
    windows = _find_duplicate_windows(
        units.select("doc_id", "row_key", F.inline("windows"))
    )
    columns = [
        "doc_id",
        "row_key",
        F.struct("start", "end", "first_in", "stays").alias("span"),
    ]
    spans = paragraphs.select(*columns).union(windows.select(*columns))
    return spans.groupBy("doc_id", "row_key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )


def _find_duplicate_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return the paragraphs that have duplicates, with ``stays`` marking the first occurrence in each component."""
    location = F.struct("doc_id", "start", "end", "row_key")
    items = materialize(
        paragraphs.groupBy("item").agg(
            F.min(location).alias("first"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        )
    )
    components = materialize_stage(
        docs.sparkSession, lambda: _find_paragraph_components(docs, items, repeats)
    )
    clustered = materialize(
        items.join(components, "item", "left").selectExpr(
            "item", "first", "copies", "nvl(lowest, item) AS component"
        )
    )
    canonical = clustered.groupBy("component").agg(
        F.min("first").alias("keeper"),
        F.count("*").alias("items"),
        F.sum("copies").alias("places"),
    )
    mapping = join_with_key_counts(
        clustered.drop("first"),
        materialize(canonical.where("places > 1")),
        ["component"],
        "items",
    )
    duplicates = join_with_key_counts(
        paragraphs.drop("size", "bands"), materialize(mapping), ["item"], "copies"
    )
    return duplicates.withColumns(
        {"first_in": F.col("keeper.doc_id"), "stays": location == F.col("keeper")}
    )


def _find_paragraph_components(
    docs: DataFrame, items: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return (item, lowest) for each distinct paragraph that is connected to one with a lower ``item``."""
    banded = items.select("item", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("members"), F.min("item").alias("leader")
    )
    candidates = join_with_key_counts(
        banded, materialize(buckets.where("members > 1")), ["band"], "members"
    )
    attach_shingles = partial(_with_paragraph_sets, docs, repeats.shingle_words)
    links = verify_candidate_links(
        candidates,
        items.select("item", "size", "first.*"),
        attach_shingles,
        repeats.threshold,
    )
    return connected_components(links, "item", "other").toDF("item", "lowest")


def _with_paragraph_sets(
    docs: DataFrame, shingle_words: int, places: DataFrame
) -> DataFrame:
    """Add paragraph shingle sets, joining each document once to avoid copying its text for every paragraph."""

    def slice_text(text: Column) -> Column:
        return F.transform(
            "places",
            lambda p: p.withField("text", F.substr(text, p.start + 1, p.end - p.start)),
        )

    spans_by_doc = places.groupBy("doc_id", "row_key").agg(
        F.collect_list(F.struct("*")).alias("places")
    )
    with_text = spans_by_doc.join(
        docs.select("doc_id", row_key(), "text"), ["doc_id", "row_key"]
    )
    return with_shingle_sets(
        with_text.select(F.inline(bound(F.col("text").cast("binary"), slice_text))),
        shingle_words,
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the windows shared by multiple documents, with ``stays`` marking those in the lowest doc_id."""
    window_stats = windows.groupBy("item").agg(
        F.min("doc_id").alias("first_in"),
        F.max("doc_id").alias("last_in"),
        F.count("*").alias("copies"),
    )
    shared = materialize(window_stats.where("first_in < last_in").drop("last_in"))
    return join_with_key_counts(windows, shared, ["item"], "copies").withColumn(
        "stays", F.expr("doc_id = first_in")
    )


def _extract_units(repeats: PassageDedupConfig, texts: pa.Array) -> dict[str, pa.Array]:
    words = split_words(texts)
    hashes = words.hashes()
    return {
        "paragraphs": _extract_paragraphs(words, hashes, repeats),
        "windows": _winnow_windows(words, hashes, repeats),
    }


def _extract_paragraphs(
    words: TokenizedTexts, hashes: RaggedArray, repeats: PassageDedupConfig
) -> pa.Array:
    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(words.texts.values == ord("\n"))
    )
    lines = RaggedArray(hashes.values, np.concatenate([[0], line_ends]))
    long_enough = lines.lengths >= repeats.min_paragraph_words
    starts = lines.offsets[:-1][long_enough]
    ends = lines.offsets[1:][long_enough]
    sets = shingles(lines.where(long_enough), repeats.shingle_words)
    bands, rows = tune_bands(repeats.threshold, repeats.recall)
    band_keys = (
        mix64(compute_minhashes(sets, bands * rows, repeats.seed))
        .reshape(len(sets), bands, rows)
        .sum(axis=2)
    )
    span_hashes = hash_spans(hashes.values, starts, ends)
    return _places(
        words,
        starts,
        ends,
        span_hashes,
        size=sets.lengths.astype(np.int32),
        bands=matrix_to_arrow_lists(band_keys),
    )


def _winnow_windows(
    words: TokenizedTexts, hashes: RaggedArray, repeats: PassageDedupConfig
) -> pa.Array:
    """Select the window with the minimum hash in each run of ``passage_words`` words."""
    n_words = len(hashes.values)
    if n_words < repeats.passage_words:
        return _places(words, np.arange(0), np.arange(0), np.arange(0))
    n_candidates = repeats.passage_words - repeats.window_words + 1
    starts = np.arange(n_words - repeats.window_words + 1)
    window_hashes = hash_spans(hashes.values, starts, starts + repeats.window_words)
    text_indices = hashes.owners
    within_one_text = (
        text_indices[: n_words - repeats.passage_words + 1]
        == text_indices[repeats.passage_words - 1 :]
    )
    min_hashes = (
        _sliding_reduce(np.minimum, window_hashes, n_candidates) * within_one_text
    )
    selected = np.flatnonzero(
        window_hashes
        == _sliding_reduce(
            np.maximum, np.pad(min_hashes, n_candidates - 1), n_candidates
        )
    )
    return _places(
        words, selected, selected + repeats.window_words, window_hashes[selected]
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    return reduce(
        ufunc,
        (values[shift : len(values) - width + 1 + shift] for shift in range(width)),
    )


def _places(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
    **extra_fields,
) -> pa.Array:
    """Convert the end-exclusive word ranges ``starts`` to ``ends`` into byte spans with hashes, grouped by text."""
    offsets = np.searchsorted(starts, words.offsets)
    text_offsets = np.repeat(words.texts.offsets[:-1], np.diff(offsets))
    spans = {
        "start": (words.starts[starts] - text_offsets).astype(np.int32),
        "end": (words.ends[ends - 1] - text_offsets).astype(np.int32),
        "item": hashes.view(np.int64),
    }
    return to_arrow_lists(
        offsets, pa.record_batch(spans | extra_fields).to_struct_array()
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> dict[str, tuple]:
    results = [
        (
            len(_merge_spans(doc_spans)),
            *_remove_spans(
                text, _merge_spans([span for span in doc_spans if not span["stays"]])
            ),
        )
        for text, doc_spans in zip(
            as_bytes(texts), (doc_spans or [] for doc_spans in spans.to_pylist())
        )
    ]
    return rows_to_columns(results, ["n_repeated", "text", "removed_chars", "removed"])


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= (last := merged[-1])["end"] + 1:
            last.update(
                end=max(last["end"], span["end"]),
                first_in=min(last["first_in"], span["first_in"]),
            )
        else:
            merged.append(dict(span))
    return merged


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[str, int, list[tuple]]:
    """Remove each span and its trailing whitespace character, so that a removed line does not leave a blank line."""
    kept_parts = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for span in spans:
        kept_parts.append(text[byte_offset : span["start"]].decode(errors="replace"))
        byte_offset = span["end"] + 1
        start = char_offset + len(kept_parts[-1])
        char_offset = start + len(
            text[span["start"] : byte_offset].decode(errors="replace")
        )
        removed.append((start, char_offset, span["first_in"]))
    kept_parts.append(text[byte_offset:].decode(errors="replace"))
    return "".join(kept_parts), sum(end - start for start, end, _ in removed), removed
