"""Licence scanning: detect licence texts in documents and report their positions and template coverage.

All templates are tokenised into one generalised suffix automaton. Streaming a document through it gives the longest
match ending at each word. Matches that appear in the same order in the document and the template are chained into
spans, allowing gaps for names, years and rewordings.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorplate.llm.arrays import KeyIndex, RaggedArray, distinct
from doorplate.llm.corpus import map_documents
from doorplate.llm.licence_templates import TEMPLATES
from doorplate.llm.suffix_automaton import SuffixAutomaton
from doorplate.llm.words import NOT_PUNCTUATION, split_words

# Limits the size of the automaton, which is sent to every task.
MAX_TEMPLATE_WORDS = 200_000
MIN_MATCH_WORDS = 3
# Shorter matches are unreliable unless they cover a whole template: one word distinguishes version 2 from version 3.
MIN_COVERED_WORDS = 12

_SCAN_RESULT_SCHEMA = """n_words bigint,
    mentions array<struct<first_word: bigint, template: int, label: string>>,
    spans array<struct<first_word: bigint, end_word: bigint, template: int, label: string, coverage: double>>"""


class _Match(NamedTuple):
    """An exact match of ``length`` words, ending before ``end`` in the text and ``template_end`` in the template."""

    end: int
    template: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    covered: int
    first_word: int
    last: _Match


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.6,
    max_gap: int = 20,
) -> DataFrame:
    """Return (doc_id, n_words, mentions, spans) for each row, with zero-based word offsets and template indices.

    ``templates`` are (label, text) pairs of at least three words. ``mentions`` lists every exact occurrence of a
    template, including overlapping ones. ``spans`` lists the ranges that cover at least ``min_coverage`` of a template
    with gaps of up to ``max_gap`` words. Overlapping spans are resolved by highest score, then lowest template index.
    Matching ignores ASCII case and punctuation. A null text has no words. Rows are processed independently, so ids may
    be null or duplicated.
    """
    return map_documents(
        docs, _Scanner(templates, min_coverage, max_gap), _SCAN_RESULT_SCHEMA
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, max_gap: int
    ):
        words = split_words(
            pa.array([text for _, text in templates], pa.string()), NOT_PUNCTUATION
        ).hashes()
        if (
            len(words.values) > MAX_TEMPLATE_WORDS
            or (words.lengths < MIN_MATCH_WORDS).any()
        ):
            raise ValueError(
                f"templates need {MIN_MATCH_WORDS} words each and may have {MAX_TEMPLATE_WORDS} in all"
            )
        self.labels = [label for label, _ in templates]
        self.sizes = words.lengths.tolist()
        self.min_coverage = min_coverage
        self.max_gap = max_gap
        self.vocabulary = KeyIndex(distinct(words.values))
        sequences = [self.vocabulary.find(words[i]).tolist() for i in range(len(words))]
        self.automaton = SuffixAutomaton(sequences, MIN_MATCH_WORDS)

    def __call__(self, texts: pa.Array) -> dict:
        words = split_words(texts, NOT_PUNCTUATION).hashes()
        matches: list[list[_Match]] = [[] for _ in range(len(words))]
        for text_idx, first_word, symbols in _find_template_word_runs(
            RaggedArray(self.vocabulary.find(words.values), words.offsets)
        ):
            matches[text_idx].extend(self._matches(first_word, symbols))
        return {
            "n_words": words.lengths,
            "mentions": [self._mentions(text_matches) for text_matches in matches],
            "spans": [self._spans(text_matches) for text_matches in matches],
        }

    def _matches(self, first_word: int, symbols: list[int]) -> Iterator[_Match]:
        """Yield the right-maximal matches of at least ``MIN_MATCH_WORDS`` in a run of words, ordered by end offset."""
        occurrences = (
            self.automaton.places(*longest)
            for longest in self.automaton.matching_statistics(symbols)
        )
        for end, (current, following) in enumerate(
            pairwise(chain(occurrences, [{}])), first_word + 1
        ):
            for (template, template_end), length in current.items():
                if (template, template_end + 1) not in following:
                    yield _Match(end, template, template_end, length)

    def _mentions(self, matches: list[_Match]) -> list[tuple]:
        full_matches = (
            match for match in matches if match.length == self.sizes[match.template]
        )
        return sorted(
            (match.end - match.length, match.template, self.labels[match.template])
            for match in full_matches
        )

    def _chains(self, matches: list[_Match]) -> Iterator[_Chain]:
        """Yield the chain with the highest template coverage ending at each match."""
        open_chains: dict[int, deque[_Chain]] = defaultdict(deque)
        for match in matches:
            start = match.end - match.length
            candidates = open_chains[match.template]
            while (
                candidates
                and candidates[0].last.end
                < match.end - self.sizes[match.template] - self.max_gap
            ):
                candidates.popleft()
            best = _Chain(match.length, start, match)
            for previous in candidates:
                deltas = (
                    match.end - previous.last.end,
                    match.template_end - previous.last.template_end,
                )
                if min(deltas) > 0 and max(deltas) - match.length <= self.max_gap:
                    best = max(
                        best,
                        _Chain(
                            previous.covered + min(match.length, *deltas),
                            previous.first_word,
                            match,
                        ),
                    )
            candidates.append(best)
            yield best

    def _spans(self, matches: list[_Match]) -> list[tuple]:
        """Greedily select non-overlapping chains, scored by covered words and penalised for missing or extra ones."""
        candidates = []
        for covered, first_word, (end, template, *_) in self._chains(matches):
            size = self.sizes[template]
            if covered >= max(self.min_coverage * size, min(size, MIN_COVERED_WORDS)):
                score = covered * (covered / size) * (covered / (end - first_word))
                candidates.append((-score, template, first_word, end, covered / size))
        spans, used_positions = [], set()
        for _, template, first_word, end, coverage in sorted(candidates):
            if used_positions.isdisjoint(range(first_word, end)):
                used_positions.update(range(first_word, end))
                spans.append(
                    (first_word, end, template, self.labels[template], coverage)
                )
        return sorted(spans)


def _find_template_word_runs(
    symbols: RaggedArray,
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (text index, word offset, symbols) for each run of template words long enough to contain a match.

    An out-of-vocabulary word resets the automaton to its initial state, so the words between runs can be skipped.
    """
    in_vocab = symbols.values >= 0
    continues_run = np.concatenate([[False], in_vocab[1:] & in_vocab[:-1], [False]])[
        : len(in_vocab) + 1
    ]
    continues_run[symbols.offsets] = False
    starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
    ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
    long_enough = ends - starts >= MIN_MATCH_WORDS
    starts = starts[long_enough]
    ends = ends[long_enough]
    text_indices = np.searchsorted(symbols.offsets, starts, "right") - 1
    for idx, base, start, end in np.stack(
        [text_indices, symbols.offsets[text_indices], starts, ends], axis=1
    ).tolist():
        yield idx, start - base, symbols.values[start:end].tolist()
