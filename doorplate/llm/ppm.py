"""Byte-level language model scoring using prediction by partial matching (PPM).

Each byte is predicted from the longest context seen in training. If it never followed that context, the model escapes
to the next shorter one, excluding the bytes already ruled out. Escape probabilities use method C: the escape count is
the number of distinct successors of the context. See Cleary and Witten (1984) and Moffat (1990).

The context trie is stored as two Spark tables. Each node is keyed by its depth and its bytes packed into an integer,
so its parent is found with a bit shift and its shorter context with a bit mask.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import RaggedArray, lengths_to_offsets
from doorplate.llm.corpus import CHUNK_BYTES
from doorplate.llm.key_counts import count_keys, sum_by_key
from doorplate.llm.words import as_bytes
from doorplate.operators.joins import lookup_join
from doorplate.storage.scratch import materialize, materialize_stage

MAX_ORDER = 6
ALPHABET_SIZE = 256
# Sentinel bytes that never occur in UTF-8. START pads the context before a text, and END terminates the text.
START, END = b"\xfe", b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM context trie.

    ``successors`` (depth, gram, n) counts each byte after each context of ``depth`` bytes. ``contexts`` (depth,
    context, total, kinds, excluded) holds each context's total count, its number of distinct successors, and the total
    count of those successors in the next shorter context. ``symbols`` is the number of training bytes and end markers.
    """

    order: int
    successors: DataFrame
    contexts: DataFrame
    symbols: int


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by counting each byte after its contexts of up to ``order`` bytes, with A-Z lower-cased.

    Duplicate rows are counted individually, and a null text is treated as empty. An empty corpus gives a uniform model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_successors() -> DataFrame:
        ngrams = _explode_depths(
            count_keys(docs, partial(_extract_ngrams, order)), order
        )
        return ngrams.groupBy("depth", "gram").agg(F.sum("n").alias("n"))

    def aggregate_contexts() -> DataFrame:
        lower_order = successors.selectExpr(
            "depth + 1 AS depth", "gram AS suffix", "n AS shorter_n"
        )
        higher_order = successors.withColumn("suffix", _last_bytes("gram", "depth"))
        joined = higher_order.join(lower_order, ["depth", "suffix"], "left")
        return joined.groupBy("depth", _context()).agg(
            F.sum("n").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("shorter_n").alias("excluded"),
        )

    successors = materialize_stage(docs.sparkSession, count_successors)
    contexts = materialize_stage(docs.sparkSession, aggregate_contexts)
    return PpmModel(
        order,
        successors,
        contexts,
        contexts.where("depth = 0").agg(F.sum("total")).first()[0] or 0,
    )


def score_ppm(
    docs: DataFrame, model: PpmModel, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, n_symbols, log10_probability and bits_per_byte for each row.

    The symbols of a text are its bytes plus an end marker, so a null or empty text has one symbol. The model is not
    updated during scoring. Ids may be null or duplicated.
    """

    def compute_scores() -> DataFrame:
        seen_scores = materialize(_score_seen_ngrams(model))
        totals = materialize(
            sum_by_key(
                docs,
                partial(_extract_ngrams, model.order),
                seen_scores,
                model.symbols,
                keep,
            )
        )
        unseen = totals.select("row", F.explode("unknown").alias("key"))
        unseen_scores = materialize(
            _score_with_backoff(materialize(unseen.select("key").distinct()), model)
        )
        unseen_totals = (
            lookup_join(unseen, unseen_scores, ["key"])
            .groupBy("row")
            .agg(F.sum("value").alias("escaped"))
        )
        log10_probability = F.expr("total + nvl(escaped, 0)")
        return totals.join(unseen_totals, "row", "left").select(
            "kept.*",
            F.col("n_keys").alias("n_symbols"),
            log10_probability.alias("log10_probability"),
            (-log10_probability * math.log2(10) / F.col("n_keys")).alias(
                "bits_per_byte"
            ),
        )

    return materialize_stage(docs.sparkSession, compute_scores)


def _last_bytes(ngram_col: str, n_bytes: str) -> Column:
    return F.expr(f"{ngram_col} & (shiftleft(1L, 8 * ({n_bytes})) - 1)")


def _context() -> Column:
    return F.shiftright("gram", 8).alias("context")


def _explode_depths(keys: DataFrame, order: int) -> DataFrame:
    exploded = keys.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    return exploded.withColumn("gram", _last_bytes("key", "depth + 1"))


def _score_seen_ngrams(model: PpmModel) -> DataFrame:
    """Return (key, n, value) with the log10 probability of each highest-order n-gram seen in training."""
    highest_order = model.successors.where(F.col("depth") == model.order).select(
        "*", _context()
    )
    return highest_order.join(model.contexts, ["depth", "context"]).selectExpr(
        "gram AS key", "n", "log10(n / (total + kinds)) AS value"
    )


def _score_with_backoff(keys: DataFrame, model: PpmModel) -> DataFrame:
    """Return (key, value) with the log10 probability of each n-gram, backing off from the longest context."""
    steps = _explode_depths(keys, model.order).select("*", _context())
    steps = materialize(lookup_join(steps, model.contexts, ["depth", "context"]))
    steps = lookup_join(steps, model.successors, ["depth", "gram"])
    node = F.when(
        F.col("total").isNotNull(), F.struct("depth", "total", "kinds", "excluded", "n")
    )
    paths = steps.groupBy("key").agg(
        F.sort_array(F.collect_list(node), asc=False).alias("path")
    )
    # A context whose successors are all excluded is skipped with no escape penalty.
    backoff_sql = f"""aggregate(
        path,
        named_struct('value', 0D, 'excluded', 0L, 'kinds', 0L, 'found', false),
        (at, node) -> IF(at.found, at, named_struct(
            'value', at.value + IF(node.kinds = at.kinds, 0,
                log10(nvl(node.n, node.kinds - at.kinds) / (node.total - at.excluded + node.kinds - at.kinds))),
            'excluded', node.excluded, 'kinds', node.kinds, 'found', node.n IS NOT NULL)),
        at -> at.value - IF(at.found, 0, log10({ALPHABET_SIZE} - at.kinds)))"""
    return paths.selectExpr("key", f"{backoff_sql} AS value")


def _extract_ngrams(order: int, texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield each symbol packed with its ``order`` preceding bytes, in bounded chunks regardless of text length."""
    encoded = [text.lower().translate(None, START + END) for text in as_bytes(texts)]
    stream = np.frombuffer(
        b"".join(START * order + text + END for text in encoded), np.uint8
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    n_emitted = 0
    for chunk_start in range(order, len(stream), CHUNK_BYTES):
        chunk = stream[chunk_start - order : chunk_start + CHUNK_BYTES]
        ngrams = np.zeros(len(chunk) - order, np.int64)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= chunk[i : i + len(ngrams)]
        ngrams = ngrams[chunk[order:] != START[0]]
        yield RaggedArray(ngrams, np.clip(offsets - n_emitted, 0, len(ngrams)))
        n_emitted += len(ngrams)
