"""Tests for the built-in corpus queries, run against the sample tables."""

import hashlib
import zlib
from collections import defaultdict
from statistics import mean

import pytest

from doorplate.llm import queries, queries_sql
from tests.helpers import assert_same_table, read_table, records, run_sql
from tests.llm.test_secret_scan import known_spans

QUERIES = [
    queries.near_duplicates,
    queries.secrets,
    queries.contamination,
    queries.languages,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.source_mix,
    queries.licences,
    queries.language_model_scores,
]


@pytest.fixture
def beside_documents(result_of, data_dir):
    """Return a function that pairs each document with its row in a query's result."""

    def pair_with_documents(query):
        rows = sorted(
            records(result_of(query, data_dir)), key=lambda row: row["doc_id"]
        )
        return list(
            zip(
                sorted(
                    read_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]
                ),
                rows,
                strict=True,
            )
        )

    return pair_with_documents


def test_near_duplicates(result_of, data_dir):
    assert_same_table(
        result_of(queries.near_duplicates, data_dir),
        run_sql(data_dir, queries_sql.NEAR_DUPLICATES),
    )


def test_secrets(beside_documents):
    for doc, row in beside_documents(queries.secrets):
        spans = known_spans(doc["text"], whole_matches=True)
        assert row["spans"] == ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == row["spans"].count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_contamination(beside_documents, data_dir):
    benchmark_texts = [item["text"] for item in read_table(data_dir, "benchmark")]
    pairs = beside_documents(queries.contamination)
    expected_flags = [
        any(text in doc["text"] for text in benchmark_texts) for doc, _ in pairs
    ]
    assert (
        any(expected_flags)
        and [row["contaminated"] for _, row in pairs] == expected_flags
    )


def test_languages(beside_documents):
    pairs = beside_documents(queries.languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0)
        for doc, row in pairs
    )
    assert (
        mean(row["lang_pred"] == doc["lang"] for doc, row in pairs if row["held_out"])
        >= 0.98
    )


def test_toxicity(beside_documents, data_dir):
    is_toxic = {
        label["doc_id"]: label["toxic"] for label in read_table(data_dir, "labels")
    }
    holdout_rows = [
        row
        for _, row in beside_documents(queries.toxicity_scores)
        if row["held_out"] and row["doc_id"] in is_toxic
    ]
    assert (
        mean(row["predicted"] for row in holdout_rows if is_toxic[row["doc_id"]]) >= 0.6
    )
    assert (
        mean(row["predicted"] for row in holdout_rows if not is_toxic[row["doc_id"]])
        <= 0.03
    )


def test_repeated_passages(beside_documents):
    seen = set()
    for doc, row in beside_documents(queries.repeated_passages):
        long_lines = {
            line for line in doc["text"].split("\n") if len(line.split()) >= 20
        }
        assert seen.isdisjoint(long_lines & set(row["text"].split("\n")))
        assert len(row["text"]) == len(doc["text"]) - row["removed_chars"]
        seen |= long_lines


def test_source_mix(beside_documents):
    rows_by_source = defaultdict(list)
    for doc, row in beside_documents(queries.source_mix):
        assert (
            row["size"] == len(doc["text"].split()) and row["taken"] <= 2 * row["size"]
        )
        rows_by_source[doc["source"]].append(row)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row["target"] for row in first_rows) == pytest.approx(
        1.5 * sum(row["source_size"] for row in first_rows)
    )
    for rows in rows_by_source.values():
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )


def test_licences(result_of, beside_documents, data_dir):
    expected = run_sql(data_dir, queries_sql.LICENCE_PHRASES)
    assert_same_table(
        result_of(queries.licences, data_dir).select(expected.column_names), expected
    )
    for doc, row in beside_documents(queries.licences):
        assert ("gpl-3" in row["labels"]) == (
            "GNU General Public License, version 3" in doc["text"]
        )
        assert row["score"] == bool(row["labels"])


def test_language_model_scores(result_of, data_dir):
    scores_df = result_of(queries.language_model_scores, data_dir)
    expected = run_sql(
        data_dir,
        queries_sql.UNIGRAM_SCORES,
        folds=scores_df.select("doc_id", "held_out"),
    )
    assert_same_table(scores_df.select(expected.column_names), expected)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in records(scores_df)
    )
    assert (
        mean(row["bits_per_byte"] for row in records(scores_df.where("held_out"))) < 3
    )
