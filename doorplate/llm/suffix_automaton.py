"""A generalised suffix automaton: the minimal automaton that accepts every substring of several sequences.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Index over sequences of non-negative integers. Only matches of at least ``min_length`` symbols can be located."""

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int):
        self.min_length = min_length
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        end_positions, last_state = [], 0
        for sequence_idx, sequence in enumerate(sequences):
            for end, symbol in enumerate(sequence, 1):
                last_state = self._extend(last_state, symbol)
                end_positions.append((last_state, sequence_idx, end))
            # A unique separator prevents matches from crossing sequence boundaries.
            last_state = self._extend(last_state, -1 - sequence_idx)
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._links]
        for state, sequence_idx, end in end_positions:
            while self._lengths[state] >= min_length:
                self._ends[state].append((sequence_idx, end))
                state = self._links[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol. Runs in linear time."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if symbol in self._moves[state]:
                state = self._moves[state][symbol]
                length = length + 1
            yield state, length

    def places(self, state: int, length: int) -> dict[tuple[int, int], int]:
        """Return the occurrences of a match and its suffixes, mapping (sequence index, end) to the match length."""
        occurrences: dict[tuple[int, int], int] = {}
        while length >= self.min_length:
            for position in self._ends[state]:
                occurrences.setdefault(position, length)
            state = self._links[state]
            length = self._lengths[state]
        return occurrences

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._links) - 1

    def _extend(self, last_state: int, symbol: int) -> int:
        new_state = self._new_state(self._lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state < 0:
            return new_state
        target = self._moves[state][symbol]
        if self._lengths[target] == self._lengths[state] + 1:
            self._links[new_state] = target
            return new_state
        clone = self._new_state(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[new_state] = self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return new_state
