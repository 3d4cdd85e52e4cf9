"""Synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

from doorplate.session import create_small_dataframe

SYLLABLES = {
    "aa": "th er on an re ed nd ha at en es of nt ea ti to".split(),
    "bb": "sch ein ung keit ber ö ü tz ge ver lich ach zu pf".split(),
    "cc": "ción ñ que os as ado ll mente ue ó ga ja bo rr".split(),
}

# Covers null and duplicate ids, null, empty and blank texts, a duplicate row, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, "Twice the same row"),
    (4, "Twice the same row"),
    (5, "one id"),
    (5, "with two texts"),
    (None, "no id"),
    (None, None),
    (-(2**63), "\x00 É ß 語 😀 x\r\n"),
    (2**63 - 1, "12345 !!!"),
]


def generate_words(seed, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count: int, language: str = "aa") -> str:
    return " ".join(generate_words(seed, count, language))


def replace_random_words(words: list[str], seed, count: int) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), count))
    return [
        f"new{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def create_corpus(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples or auto-numbered texts.

    Extra columns deliberately collide with the column names the operators use.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    collisions = (
        "'x' AS doc",
        "1 AS row_key",
        "2 AS item",
        "3 AS size",
        "4 AS score",
        "5 AS spans",
        "6 AS copies",
    )
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").selectExpr(
        "*", *collisions
    )


def tokenize(text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def get_shingles(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_similarity(texts: dict) -> dict:
    """Map each key to the smallest key in its connected component, linking texts with Jaccard similarity >= 0.75."""
    shingles = {key: get_shingles(text) for key, text in texts.items()}
    neighbours = defaultdict(list)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            neighbours[left].append(right)
            neighbours[right].append(left)
    components = {}
    for key in sorted(shingles):
        stack = [key]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = key
                stack += neighbours[node]
    return components
