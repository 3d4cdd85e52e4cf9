"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing subtrees locate the edits.

The leaves are paragraphs, defined as lines with their trailing newlines. A section ends at a blank line, and also
after about every eighth paragraph, based on its digest (content-defined chunking). This splits long texts that have
no blank lines, and ensures that an insertion affects only the nearest boundary.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from doorplate.llm.corpus import rows_to_columns, map_documents
from doorplate.llm.words import as_bytes

PARAGRAPHS_PER_SECTION = 8
ROW_BATCH_SIZE = 64

_PARAGRAPH = re.compile(rb"[^\n]+[\r\n]*|\n+")
_BLANK_LINE = (b"\n\n", b"\n\r\n")
# Domain separation: each level has its own hash prefix, so a leaf cannot be mistaken for an internal node.
_LEAF, _SECTION, _ROOT = b"\0", b"\1", b"\2"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_TREE_SCHEMA = """fingerprint string, n_chars bigint,
    sections array<struct<digest: binary, paragraphs: array<struct<digest: binary, start: bigint, end: bigint>>>>"""
_COMPARISON_SCHEMA = f"old_fingerprint string, new_fingerprint string, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"


class _MerkleTree(NamedTuple):
    fingerprint: str
    n_chars: int
    sections: list[dict]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, fingerprint, n_chars, sections) per row: the hex root hash, code point count, and subtrees.

    Null text is treated as empty. Rows are processed independently, so ids may be null or duplicated.
    """
    return map_documents(
        docs,
        lambda texts: rows_to_columns(_to_trees(texts), _MerkleTree._fields),
        _TREE_SCHEMA,
    )


def merkle_tree_struct() -> Column:
    """Pack the ``fingerprint_documents`` columns into a struct that ``compare_versions`` accepts in place of text."""
    return F.struct(*_MerkleTree._fields)


def compare_versions(old: Column | str, new: Column | str) -> Column:
    """Diff two text or stored tree columns, returning (old_fingerprint, new_fingerprint, likeness, removed, added).

    Only sections with differing digests are traversed. ``removed`` and ``added`` are the paragraph spans unique to
    one side, as 0-based, end-exclusive code point offsets. ``likeness`` is the fraction of both texts outside them:
    1 for identical texts (including two empty ones) and when paragraphs were only reordered. Null is treated as empty.
    """
    return_type = StructType.fromDDL(_COMPARISON_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def compare(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + ROW_BATCH_SIZE)
            for start in range(0, len(old_batch), ROW_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(
                    list(
                        map(
                            _compare_trees,
                            _to_trees(old_batch[rows]),
                            _to_trees(new_batch[rows]),
                        )
                    ),
                    arrow_type,
                )
                for rows in chunks
            ]
        )

    return F.arrow_udf(compare, return_type)(old, new)


def _to_trees(column: pa.Array) -> list[_MerkleTree]:
    if pa.types.is_struct(column.type):
        return [
            (
                _MerkleTree(**record)
                if record and record["fingerprint"]
                else _build_tree(b"")
            )
            for record in column.to_pylist()
        ]
    return [_build_tree(text) for text in as_bytes(column)]


def _build_tree(text: bytes) -> _MerkleTree:
    sections, paragraphs, start = [], [], 0
    for paragraph in _PARAGRAPH.findall(text):
        digest = hashlib.sha256(_LEAF + paragraph).digest()
        end = start + len(paragraph.decode(errors="replace"))
        paragraphs.append({"digest": digest, "start": start, "end": end})
        start = end
        if digest[0] % PARAGRAPHS_PER_SECTION == 0 or paragraph.endswith(_BLANK_LINE):
            sections.append(
                {
                    "digest": _hash_children(_SECTION, paragraphs),
                    "paragraphs": paragraphs,
                }
            )
            paragraphs = []
    if paragraphs:
        sections.append(
            {"digest": _hash_children(_SECTION, paragraphs), "paragraphs": paragraphs}
        )
    return _MerkleTree(_hash_children(_ROOT, sections).hex(), start, sections)


def _hash_children(tag: bytes, children: list[dict]) -> bytes:
    return hashlib.sha256(
        tag + b"".join(child["digest"] for child in children)
    ).digest()


def _compare_trees(old: _MerkleTree, new: _MerkleTree) -> tuple:
    old_leaves = [
        leaf
        for section in _find_unmatched_nodes(old.sections, new.sections)
        for leaf in section["paragraphs"]
    ]
    new_leaves = [
        leaf
        for section in _find_unmatched_nodes(new.sections, old.sections)
        for leaf in section["paragraphs"]
    ]
    removed = _merge_leaf_spans(_find_unmatched_nodes(old_leaves, new_leaves))
    added = _merge_leaf_spans(_find_unmatched_nodes(new_leaves, old_leaves))
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        old.fingerprint,
        new.fingerprint,
        1 - changed_chars / max(old.n_chars + new.n_chars, 1),
        removed,
        added,
    )


def _find_unmatched_nodes(nodes: list[dict], other_nodes: list[dict]) -> list[dict]:
    """Return the multiset difference of ``nodes`` and ``other_nodes`` by digest, removing earliest matches first."""
    remaining_counts = Counter(other["digest"] for other in other_nodes)
    unmatched = []
    for node in nodes:
        remaining_counts[node["digest"]] -= 1
        if remaining_counts[node["digest"]] < 0:
            unmatched.append(node)
    return unmatched


def _merge_leaf_spans(leaves: list[dict]) -> list[tuple[int, int]]:
    spans = []
    for leaf in leaves:
        start = (
            spans.pop()[0] if spans and spans[-1][1] == leaf["start"] else leaf["start"]
        )
        spans.append((start, leaf["end"]))
    return spans
