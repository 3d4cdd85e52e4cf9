"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary, which is simply sample text in that language. See Benedetto,
Caglioti and Loreto, "Language Trees and Zipping" (2002).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.corpus import make_text_udf, uniform_hash
from doorplate.llm.words import as_bytes
from doorplate.session import collect_bounded, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXCERPT_CHARS = 400
# Compress in segments; otherwise later parts of a text would back-reference its own start instead of the dictionary.
SEGMENT_BYTES = 4096
MIN_MARGIN = 0.01

_LETTERS_ONLY = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)
# Zstandard stores a segment uncompressed unless it saves several bytes, which would tie all languages on short texts.
_COMPRESSIBLE_PADDING = bytes(64)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def train_dictionaries(
    docs: DataFrame, excerpts_per_language: int = 300
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from excerpts of up to ``excerpts_per_language`` hash-sampled documents.

    Rows with a null or ``und`` language, or with no letters in their text, are ignored.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    ).where((F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}"))
    counts = collect_bounded(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    # Downsample to a few times the sample size first, so one task does not rank every row of a dominant language.
    fractions = [(lang, 4 * excerpts_per_language / count) for lang, count in counts]
    with_fractions = labelled.join(
        F.broadcast(
            create_small_dataframe(
                docs.sparkSession, fractions, "lang string, chance double"
            )
        ),
        "lang",
    )
    middle_excerpt = F.expr(
        f"substring(text, greatest((length(text) - {EXCERPT_CHARS}) DIV 2, 0) + 1, {EXCERPT_CHARS})"
    )
    excerpts = (
        with_fractions.where(uniform_hash("doc_id", "text") < F.col("chance"))
        .select("lang", middle_excerpt.alias("text"))
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample = excerpts.withColumn("place", rank).where(
        F.col("place") <= excerpts_per_language
    )
    text_by_lang = sample.groupBy("lang").agg(
        F.expr("array_join(sort_array(collect_list(struct(place, text))).text, ' ')")
    )
    return {
        lang: _normalize_texts(pa.array([text]))[0]
        for lang, text in sorted(text_by_lang.collect())
    }


def predict_language(
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict the language of a whole text, returning a struct (lang_pred, score, rejected).

    ``score`` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the second best, or
    over no dictionary if there is only one. A text is ``rejected`` if its score is below ``min_margin``; ties are
    broken by language name. Null texts and texts without letters are labelled ``und``, score 0 and are rejected, as
    is every text if there are no dictionaries.
    """
    predict_udf = make_text_udf(
        partial(_predict_batch, dict(sorted(dictionaries.items())), min_margin),
        _PREDICTION_SCHEMA,
    )
    return predict_udf((F.col(text) if isinstance(text, str) else text).cast("string"))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) per row using ``predict_language``. Ids may be null or duplicated."""
    return docs.select(
        "doc_id", F.inline(F.array(predict_language("text", dictionaries, min_margin)))
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows rejected by ``predict_language``, leaving the rest unchanged."""
    return docs.where(~predict_language("text", dictionaries, min_margin)["rejected"])


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, space-delimited words; digits and ASCII punctuation carry no language signal."""
    lowercased = (
        text.decode(errors="ignore").lower().encode() for text in as_bytes(texts)
    )
    return [
        b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
        for text in lowercased
    ]


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(texts: list[bytes], sample: bytes) -> list[int]:
    compress = _build_compressor(sample).compress
    return [
        sum(
            len(compress(text[start : start + SEGMENT_BYTES] + _COMPRESSIBLE_PADDING))
            for start in range(0, len(text), SEGMENT_BYTES)
        )
        for text in texts
    ]


def _predict_batch(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> dict[str, np.ndarray]:
    normalized = _normalize_texts(texts)
    languages = list(dictionaries) or [UNDETERMINED]
    samples = [*dictionaries.values(), b" ", b" "][: max(len(dictionaries), 2)]
    sizes = np.array([_compressed_sizes(normalized, sample) for sample in samples])
    sizes_by_lang = sizes[: len(languages)]
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_scorable = has_letter & bool(dictionaries)
    margins = np.where(
        is_scorable, 1 - sizes_by_lang.min(axis=0) / np.sort(sizes, axis=0)[1], 0.0
    )
    return {
        "lang_pred": np.where(
            is_scorable,
            np.array(languages, object)[sizes_by_lang.argmin(axis=0)],
            UNDETERMINED,
        ),
        "score": margins,
        "rejected": ~is_scorable | (margins < min_margin),
    }
