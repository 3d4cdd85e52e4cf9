"""NumPy utilities for use inside Spark tasks: ragged arrays, hashing, key lookup and union-find."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_STRIDE = 1 << 14
_POWERS = np.cumprod(np.full(_STRIDE + 1, _HASH_BASE, np.uint64))
_INVERSE_POWERS = np.cumprod(np.full(_STRIDE + 1, _HASH_BASE_INVERSE, np.uint64))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[np.ndarray]) -> RaggedArray:
        return cls(
            np.concatenate(lists), lengths_to_offsets([len(row) for row in lists])
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow, reinterpreting 64-bit hashes as signed because Spark has no unsigned integers."""
        return to_arrow_lists(self.offsets, pa.array(self.values.view(np.int64)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def between(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[np.repeat(mask, self.lengths)],
            lengths_to_offsets(self.lengths[mask]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_arrow_lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def matrix_to_arrow_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix of 64-bit hashes to an Arrow array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate odd 64-bit multipliers deterministically from ``seed``. Each one permutes the hash space."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed % 2**32 << 32))
            * np.uint64(_HASH_BASE)
        )
        | 1
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``values[start:end]``.

    ``starts`` and ``ends`` must both be sorted in ascending order. Each polynomial hash is the difference of two
    prefix sums, so the cost per span is independent of its length. The sums are computed in chunks that fit in the
    CPU cache.
    """
    start_sums, end_sums, scale = (np.empty(len(starts), np.uint64) for _ in range(3))
    chunk_offsets = np.arange(0, len(values) + _STRIDE, _STRIDE)
    start_bounds = np.searchsorted(starts, chunk_offsets)
    end_bounds = np.searchsorted(ends, chunk_offsets, "right")
    prefix_sums = np.zeros(1, np.uint64)
    for i, offset in enumerate(chunk_offsets[:-1].tolist()):
        chunk = values[offset : offset + _STRIDE]
        terms = (
            chunk * _POWERS[: len(chunk)] * np.uint64(pow(_HASH_BASE, offset, 2**64))
        )
        prefix_sums = np.cumsum(np.concatenate([prefix_sums[-1:], terms]))
        start_slice = slice(*start_bounds[i : i + 2])
        end_slice = slice(*end_bounds[i : i + 2])
        start_sums[start_slice] = prefix_sums[starts[start_slice] - offset]
        scale[start_slice] = _INVERSE_POWERS[starts[start_slice] - offset] * np.uint64(
            pow(_HASH_BASE_INVERSE, offset, 2**64)
        )
        end_sums[end_slice] = prefix_sums[ends[end_slice] - offset]
    return mix64(
        (end_sums - start_sums) * scale * np.uint64(_HASH_BASE)
        + (ends - starts).astype(np.uint64)
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def split_by_size(sizes: np.ndarray, size_limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding each slice's first row, is below ``size_limit``."""
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // size_limit).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


class KeyIndex:
    """Static hash index for vectorised lookup of 64-bit keys, with about two memory reads per key."""

    def __init__(self, keys: np.ndarray):
        hashes = keys.view(np.uint64) * np.uint64(_HASH_BASE)
        order = np.argsort(hashes)
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        self._keys = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._buckets = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if not found."""
        query_hashes = keys.view(np.uint64) * np.uint64(_HASH_BASE)
        slots = self._buckets[(query_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        probed_hashes = self._keys[slots]
        pending = np.flatnonzero(probed_hashes < query_hashes)
        while len(pending):
            slots[pending] += 1
            probed_hashes[pending] = self._keys[slots[pending]]
            pending = pending[probed_hashes[pending] < query_hashes[pending]]
        return np.where(probed_hashes == query_hashes, self._places[slots], -1)


def label_connected_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given edges ``(left[i], right[i])``."""
    parents = np.arange(node_count)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
