"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import RaggedArray
from doorplate.llm.key_counts import count_keys, sum_by_key
from doorplate.llm.words import split_words
from doorplate.storage.scratch import materialize_stage

_END_OF_TEXT = 0


@dataclass(frozen=True)
class UnigramModel:
    """Training ``counts`` (key, n) per token hash, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    vocabulary: int


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens in all rows: words split on ASCII whitespace with A-Z lower-cased, plus one end token per text."""
    counts = materialize_stage(
        docs.sparkSession, lambda: count_keys(docs, _extract_token_hashes)
    )
    n_tokens, vocabulary_size = counts.agg(F.sum("n"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, vocabulary_size)


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, n_tokens, n_known and log10_probability for each row.

    All out-of-vocabulary words share one vocabulary entry. Null or empty text has only the end-of-text token. IDs may
    be null or duplicated.
    """
    log_counts = model.counts.withColumn("value", F.log10(F.col("n") + 1))
    log_denominator = math.log10(model.tokens + model.vocabulary + 1)
    return materialize_stage(
        docs.sparkSession,
        lambda: sum_by_key(
            docs, _extract_token_hashes, log_counts, model.tokens, keep_cols
        ).select(
            "kept.*",
            F.col("n_keys").alias("n_tokens"),
            (F.col("n_keys") - F.size("unknown")).alias("n_known"),
            (F.col("total") - F.col("n_keys") * log_denominator).alias(
                "log10_probability"
            ),
        ),
    )


def _extract_token_hashes(texts: pa.Array) -> Iterator[RaggedArray]:
    words = split_words(texts).hashes()
    yield RaggedArray(
        np.insert(words.values, words.offsets[1:], _END_OF_TEXT),
        words.offsets + np.arange(len(words) + 1),
    )
