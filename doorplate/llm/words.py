"""Compute words, shingles and MinHash signatures for a batch of texts, as arrays of 64-bit hashes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from doorplate.llm.arrays import (
    RaggedArray,
    distinct,
    generate_hash_multipliers,
    lengths_to_offsets,
    hash_spans,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of the bytes allowed in a word, applied after lower-casing A-Z. NOT_SPACE excludes ASCII
# whitespace; NOT_PUNCTUATION also excludes ASCII punctuation and control characters.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = _byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as byte spans in ``texts.values``. ``offsets`` delimits the words of each text."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Hash each word, truncated to ``max_bytes`` if given."""
        ends = (
            self.ends
            if max_bytes is None
            else np.minimum(self.ends, self.starts + max_bytes)
        )
        return RaggedArray(
            hash_spans(self.texts.values, self.starts, ends), self.offsets
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TokenizedTexts:
    """Split texts into runs of ``word_bytes``, after lower-casing A-Z and appending a newline to each text."""
    encoded = as_bytes(texts)
    joined = b"\n".join([*encoded, b""]).lower()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    is_word_byte = np.frombuffer(b"\0" + joined.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    lowercased = RaggedArray(np.frombuffer(joined, np.uint8), text_offsets)
    return TokenizedTexts(
        lowercased, starts, ends, np.searchsorted(starts, text_offsets)
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every window of ``width`` consecutive words in each list. A shorter, non-empty list gives one shingle."""
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    offsets = lengths_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    ends = starts + np.repeat(np.minimum(words.lengths, width), counts)
    return RaggedArray(hash_spans(words.values, starts, ends), offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    all_shingles = shingles(split_words(texts).hashes(), width)
    return RaggedArray.of([distinct(all_shingles[i]) for i in range(len(all_shingles))])


def compute_minhashes(sets: RaggedArray, n_permutations: int, seed: int) -> np.ndarray:
    """Return one MinHash signature of length ``n_permutations`` per set. Empty sets get all zeros."""
    signatures = np.zeros((len(sets), n_permutations), np.uint64)
    non_empty_idx = np.flatnonzero(sets.lengths)
    if len(non_empty_idx):
        starts = sets.offsets[non_empty_idx]
        columns = [
            np.minimum.reduceat(sets.values * multiplier, starts)
            for multiplier in generate_hash_multipliers(n_permutations, seed)
        ]
        signatures[non_empty_idx] = np.stack(columns, axis=1)
    return signatures
