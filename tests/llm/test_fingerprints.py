import pytest

from doorplate.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    merkle_tree_struct,
)
from doorplate.session import create_small_dataframe
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

LINES = [f"{generate_text(seed, 12, 'cc')} 😀\n" for seed in range(60)]


def compare_version_pairs(spark, *pairs):
    versions_df = create_small_dataframe(spark, pairs, "old string, new string")
    return [
        row["change"]
        for row in records(
            versions_df.select(compare_versions("old", "new").alias("change"))
        )
    ]


def cut(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_merkle_roots_are_equal_iff_texts_are_equal(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "a\n\n",
        "\na",
        "a\nb",
        "a\n\nb",
        "a\r\nb",
        "b\na",
        "A",
        "a",
        "a\nb",
    ]
    roots = [
        row["fingerprint"]
        for row in records(fingerprint_documents(create_corpus(spark, texts)))
    ]
    assert len(set(zip(texts, roots))) == len(set(texts)) == len(set(roots))


def test_leaves_cover_long_text_across_many_sections(spark):
    text = "".join(LINES) * 300
    (tree,) = records(fingerprint_documents(create_corpus(spark, [text])))
    assert (
        "".join(
            leaf
            for section in tree["sections"]
            for leaf in cut(text, section["paragraphs"])
        )
        == text
    )
    assert tree["n_chars"] == len(text) and len(tree["sections"]) > 300


def test_tree_diff_locates_each_edit(spark):
    old = "".join(LINES)
    new = "".join(["inserted\n", *LINES[:20], "changed\n", *LINES[21:40], *LINES[42:]])
    (change,) = compare_version_pairs(spark, (old, new))
    assert cut(old, change["removed"]) == [LINES[20], LINES[40] + LINES[41]]
    assert cut(new, change["added"]) == ["inserted\n", "changed\n"]
    changed_chars = len(LINES[20] + LINES[40] + LINES[41] + "inserted\nchanged\n")
    assert change["likeness"] == pytest.approx(1 - changed_chars / len(old + new))


def test_similarity_of_null_repeated_reordered_and_unrelated_texts(spark):
    changes = compare_version_pairs(
        spark,
        (None, ""),
        ("a\n", None),
        ("a\na\na\n", "a\n"),
        ("a\nb\n", "b\na\n"),
        ("a", "b"),
    )
    assert [change["likeness"] for change in changes] == [1, 0, 0.5, 1, 0]
    assert [
        change["old_fingerprint"] == change["new_fingerprint"] for change in changes
    ] == [True] + [False] * 4


def test_compare_versions_accepts_stored_tree_instead_of_text(spark):
    old, new = "".join(LINES), "".join(LINES[1:])
    stored_df = fingerprint_documents(create_corpus(spark, [old])).select(
        "doc_id", merkle_tree_struct().alias("tree")
    )
    joined_df = (
        create_corpus(spark, [new, new])
        .join(stored_df, "doc_id", "left")
        .orderBy("doc_id")
    )
    changes = [
        row["change"]
        for row in records(
            joined_df.select(compare_versions("tree", "text").alias("change"))
        )
    ]
    assert changes == compare_version_pairs(spark, (old, new), (None, new))


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    trees = records(fingerprint_documents(odd_docs))
    assert [(tree["doc_id"], tree["n_chars"]) for tree in trees] == [
        (doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert trees[0]["fingerprint"] == trees[1]["fingerprint"]
    assert fingerprint_documents(no_docs).count() == 0
