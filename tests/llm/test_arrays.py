from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorplate.llm.arrays import KeyIndex, RaggedArray, label_connected_components
from doorplate.llm.corpus import CHUNK_BYTES, split_into_chunks
from doorplate.llm.set_links import find_similar_pairs
from doorplate.llm.suffix_automaton import SuffixAutomaton
from doorplate.llm.words import build_shingle_sets, split_words
from tests.llm.corpora import get_shingles, generate_text, tokenize

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(st.lists(st.none() | st.text("abA \n\t\x00é😀", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(pa.array(texts, pa.string())).hashes()
    words = [word for text in texts for word in tokenize(text)]
    assert hashes.lengths.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )
    assert build_shingle_sets(pa.array(texts, pa.string()), 5).lengths.tolist() == [
        len(get_shingles(text)) for text in texts
    ]


def test_word_hash_is_independent_of_batch_position():
    text = f"{generate_text(0, 20_000)} {'x' * 70_000}"
    hashes = split_words(pa.array([text, "shifted", text])).hashes()
    assert hashes[0].tolist() == hashes[2].tolist()
    assert len(set(hashes[0])) == len(set(text.split()))


def test_chunks_cover_every_row_exactly_once():
    texts = pa.array(["x" * (3 * CHUNK_BYTES), None, *["y" * 1000] * 2000])
    chunks = list(split_into_chunks(texts))
    assert len(chunks) > 3 and [
        row for chunk in chunks for row in range(len(texts))[chunk]
    ] == list(range(len(texts)))


@deterministic_settings
@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-50, 50)))
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    keys = list(keys)
    positions = KeyIndex(np.array(keys, np.int64)).find(
        np.array(keys + probe_keys, np.int64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_shuffled_chain_forms_one_connected_component():
    nodes = np.random.default_rng(0).permutation(1000)
    assert label_connected_components(1001, nodes[:-1], nodes[1:]).tolist() == [
        0
    ] * 1000 + [1000]


@deterministic_settings
@given(*[st.lists(st.sets(st.integers(0, 6), min_size=1), min_size=1, max_size=6)] * 2)
def test_similar_pairs_match_brute_force(left, right):
    sides = (
        RaggedArray.of([np.array(sorted(values)) for values in side])
        for side in (left, right)
    )
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert list(zip(*find_similar_pairs(*sides, Fraction(3, 4)))) == expected


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
)
def test_suffix_automaton_finds_all_common_suffixes(sequences, text):
    def common_suffix_length(left, right):
        return len(commonprefix([left[::-1], right[::-1]]))

    automaton = SuffixAutomaton(sequences, 2)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        lengths = {
            (index, stop): common_suffix_length(text[:end], sequence[:stop])
            for index, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        }
        assert length == max(lengths.values(), default=0)
        assert automaton.places(state, length) == {
            pos: count for pos, count in lengths.items() if count >= 2
        }
