"""Tests for secret detection and redaction. All keys and passwords are synthetic and grant no access."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from doorplate.llm.secret_scan import (
    find_secrets,
    build_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from doorplate.session import create_small_dataframe
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import create_corpus, generate_text

SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        build_labelled_samples(
            create_corpus(spark, [generate_text(seed, 300) for seed in range(50)])
        )
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_randomness_model(
        create_small_dataframe(
            spark, [(None, True), ("abc", None)], "token string, is_random boolean"
        )
    )


@pytest.fixture(scope="module")
def jumbled_texts():
    fragments = [
        "password",
        "Token",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "\ufeff",
        "ab.c",
    ]
    fragments += ["AKIA", "X7" * 8, "0f" * 6]
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=count)) for count in [*range(200), 300_000]
    ]


def known_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def test_known_format_detection_matches_brute_force(spark, untrained, jumbled_texts):
    results = records(find_secrets(create_corpus(spark, jumbled_texts), untrained))
    assert [row["secrets"] for row in results] == list(map(known_spans, jumbled_texts))
    assert len(results[-1]["secrets"]) > 1000


def test_whole_matches_start_at_the_keyword(spark, untrained, jumbled_texts):
    texts = [f'😀 Token = "{"0f" * 12}" passwd: short', *jumbled_texts[:-1]]
    spans_by_doc = [
        row["secrets"]
        for row in records(
            find_secrets(create_corpus(spark, texts), untrained, whole_matches=True)
        )
    ]
    assert spans_by_doc[0] == [
        {"kind": "assign", "start": 2, "end": 35},
        {"kind": "hex", "start": 11, "end": 35},
    ]
    assert spans_by_doc == [known_spans(text, whole_matches=True) for text in texts]


def test_redaction_matches_brute_force(spark, untrained, jumbled_texts):
    def redact_brute_force(text):
        secret_offsets = {
            i for span in known_spans(text) for i in range(span["start"], span["end"])
        }
        return re.sub(
            "#+",
            "#",
            "".join(
                "#" if i in secret_offsets else char for i, char in enumerate(text)
            ),
        )

    redacted = records(
        redact_secrets(create_corpus(spark, jumbled_texts), untrained, mask="#")
    )
    assert [row["text"] for row in redacted] == list(
        map(redact_brute_force, jumbled_texts)
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 48))
        )
        for _ in range(200)
    ]
    non_secrets = [
        *(
            "getUserAccountSettings",
            "MAX_CONNECTION_TIMEOUT",
            "src/main/resources/config",
            "release-notes-2021-03",
        ),
        *(
            "AbstractSingletonProxyFactoryBean",
            "internationalization",
            "4111222233334444",
            "test_parse_header_v2",
        ),
        *(generate_text(1000 + seed, 5).replace(" ", "") for seed in range(200)),
    ]
    results = records(
        find_secrets(
            create_corpus(spark, [f"é {token} x" for token in keys + non_secrets]),
            model,
        )
    )
    detected = [
        row["secrets"] == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for row, key in zip(results, keys)
    ]
    assert sum(detected) >= 198
    assert [
        token for row, token in zip(results[200:], non_secrets) if row["secrets"]
    ] == []


def test_bits_equal_log_likelihood_ratio_of_markov_models(spark):
    samples_df = create_small_dataframe(
        spark,
        [("ab", True), ("aa", False), ("aa", False)],
        "token string, is_random boolean",
    )
    model = train_randomness_model(samples_df, smoothing=1)
    bits = (
        spark.range(1)
        .select(*(model.bits(F.lit(token)) for token in ("ab", "aaa", "zz", "")))
        .first()
    )
    assert tuple(bits) == (1, -2, 0, 0)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    model = train_randomness_model(build_labelled_samples(odd_docs))
    redacted_df = redact_secrets(odd_docs, model)
    assert redacted_df.dtypes == odd_docs.dtypes and collect_sorted_tuples(
        redacted_df
    ) == collect_sorted_tuples(odd_docs)
    assert (
        find_secrets(
            no_docs, train_randomness_model(build_labelled_samples(no_docs))
        ).count()
        == 0
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, data_dir, model, capsys):
    redact_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), model).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
