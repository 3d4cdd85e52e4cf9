import math
from collections import Counter, defaultdict

import pytest

from doorplate.llm.ppm import score_ppm, train_ppm
from doorplate.llm.unigrams import score_unigrams, train_unigrams
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, tokenize

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((seed, generate_text(seed, 80)) for seed in range(30)),
]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (100, generate_text(100, 300)),
    (101, generate_text(101, 100, "cc")),
    (102, "Zebra " * 5),
]


class ReferencePpm:
    """Byte-level reference implementation of PPM, using escape method C with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for backoff in range(order + 1):
                    self.after[context[backoff:]][symbol] += 1

    def steps(self, text):
        padded = b"\xfe" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def chance(self, context, symbol):
        escape_probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.after[context[backoff:]].items()
                if byte not in excluded
            }
            if symbol in counts:
                return (
                    escape_probability
                    * counts[symbol]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.chance(*ngram))
            for ngram, n in Counter(self.steps(text)).items()
        )


@pytest.fixture
def few_common_keys(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr("doorplate.llm.key_counts.MAX_COMMON_KEYS", 500)
    monkeypatch.setattr("doorplate.llm.key_counts.KEYS_IN_MEMORY", 100)


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], 2)
    for context in (b"th", b"zh", b"zz", b"\xfe\xfe"):
        assert sum(
            reference.chance(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_ppm_scores_match_reference(spark, few_common_keys, order):
    reference = ReferencePpm([text for _, text in TRAINING_ROWS], order)
    scores_df = score_ppm(
        create_corpus(spark, SCORING_ROWS),
        train_ppm(create_corpus(spark, TRAINING_ROWS), order),
    )
    expected = [
        (doc_id, len(reference.steps(text)), reference.score(text))
        for doc_id, text in SCORING_ROWS
    ]
    assert_same_rows(collect_sorted_tuples(scores_df.drop("bits_per_byte")), expected)


def test_ppm_trains_and_scores_across_chunk_boundaries(spark):
    texts = ["before", generate_text(0, 200_000), "after", generate_text(1, 200, "bb")]
    reference = ReferencePpm(texts[:3], 2)
    scores_df = score_ppm(
        create_corpus(spark, texts).coalesce(1),
        train_ppm(create_corpus(spark, texts[:3]).coalesce(1), 2),
    )
    assert_same_rows(
        collect_sorted_tuples(scores_df, "doc_id", "log10_probability"),
        enumerate(map(reference.score, texts)),
    )
    bits_per_byte = dict(collect_sorted_tuples(scores_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[1] < 3 < 8 < bits_per_byte[3]


def test_unigram_scores_match_brute_force(spark, few_common_keys):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize(text), None]
    )
    expected = []
    for doc_id, text in SCORING_ROWS:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), score)
        )
    assert_same_rows(
        collect_sorted_tuples(
            score_unigrams(
                create_corpus(spark, SCORING_ROWS),
                train_unigrams(create_corpus(spark, TRAINING_ROWS)),
            )
        ),
        expected,
    )


def test_empty_tables(odd_docs, no_docs):
    ppm_model = train_ppm(no_docs)
    unigram_model = train_unigrams(no_docs)
    assert set(
        collect_sorted_tuples(score_ppm(odd_docs, ppm_model), "round(bits_per_byte, 9)")
    ) == {(8,)}
    assert set(
        collect_sorted_tuples(
            score_unigrams(odd_docs, unigram_model), "n_known", "log10_probability"
        )
    ) == {(0, 0)}
    assert (
        score_ppm(no_docs, ppm_model).count()
        == score_unigrams(no_docs, unigram_model).count()
        == 0
    )
