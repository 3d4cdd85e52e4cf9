import random
from operator import itemgetter

import pytest

from doorplate.llm.licence_templates import NOTICES, TEMPLATES
from doorplate.llm.licences import scan_licences
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, tokenize

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIT = [word.decode() for word in tokenize(dict(NOTICES)["mit"], WORD_PATTERN)]


def spans(spark, *texts):
    rows = records(scan_licences(create_corpus(spark, texts)))
    return [
        list(
            map(itemgetter("label", "first_word", "end_word", "coverage"), row["spans"])
        )
        for row in rows
    ]


def test_distinguishes_similar_templates_inside_code_comments(spark):
    comments = [text.upper().replace(" ", "\n * ") for _, text in TEMPLATES]
    texts = [
        f"{generate_text(0, 10)} /* {comment} */ {generate_text(1, 10)}"
        for comment in comments
    ]
    assert spans(spark, *texts) == [
        [(label, 10, 10 + len(tokenize(text, WORD_PATTERN)), 1)]
        for label, text in TEMPLATES
    ]


def test_chains_matches_across_substitutions_insertions_and_deletions(spark):
    edited_words = [
        *MIT[:14],
        "gadget",
        *MIT[15:40],
        "made",
        "up",
        "holder",
        *MIT[40:60],
        *MIT[64:],
    ]
    assert spans(spark, " ".join(edited_words)) == [
        [("mit", 0, len(edited_words), (len(MIT) - 5) / len(MIT))]
    ]


def test_ignores_partial_distant_and_out_of_order_fragments(spark):
    first = " ".join(MIT[:44])
    second = " ".join(MIT[44:])
    texts = (
        first,
        f"{first} {generate_text(0, 100)} {second}",
        f"{second} {first}",
        "GNU General Public License, version 9",
    )
    assert spans(spark, *texts) == [[], [], [], []]


def test_finds_every_notice_in_long_text(spark):
    (matches,) = spans(spark, f"{generate_text(0, 400)} {' '.join(MIT)} " * 300)
    assert [span[1] for span in matches] == [
        400 + index * (400 + len(MIT)) for index in range(300)
    ]


def test_mentions_match_brute_force(spark):
    rng = random.Random(0)
    templates = [("x", "a a a"), ("y", "a b a b"), ("x", "b a b"), ("z", "b a b")]
    texts = [rng.choices("aabbc", k=rng.randint(0, 40)) for _ in range(200)]
    for words, row in zip(
        texts,
        records(scan_licences(create_corpus(spark, map("-".join, texts)), templates)),
        strict=True,
    ):
        assert [tuple(mention.values()) for mention in row["mentions"]] == [
            (pos, index, label)
            for pos in range(len(words))
            for index, (label, text) in enumerate(templates)
            if words[pos : pos + len(text.split())] == text.split()
        ]


def test_edge_case_rows_and_empty_table(spark, odd_docs, no_docs):
    actual = [tuple(row.values()) for row in records(scan_licences(odd_docs))]
    assert actual == [
        (doc_id, len(tokenize(text, WORD_PATTERN)), [], [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert spans(spark, None) == [[]] and scan_licences(no_docs).count() == 0


def test_rejects_template_too_short_to_match(no_docs):
    with pytest.raises(ValueError):
        scan_licences(no_docs, [("mit", "MIT License")])
