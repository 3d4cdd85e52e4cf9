import pytest

from doorplate.llm.passages import PassageDedupConfig, deduplicate_passages, tune_bands
from tests.helpers import assert_same_rows, records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    cluster_by_similarity,
    create_corpus,
    replace_random_words,
    generate_words,
    generate_text,
)

PARAGRAPHS_ONLY = PassageDedupConfig(passage_words=10**6, window_words=10**6)


def run_remove_repeats(spark, texts, config=PassageDedupConfig()):
    return records(
        deduplicate_passages(create_corpus(spark, texts), config).orderBy("doc_id")
    )


def test_keeps_first_paragraph_in_each_near_duplicate_cluster(spark, tiny_blocks):
    base_words = generate_words(0, 120, "cc")
    footer = generate_text(1, 25)
    lines = {}
    for doc_id in range(70):
        body = generate_text(100 + doc_id, 30)
        variant = " ".join(replace_random_words(base_words, doc_id, doc_id % 7))
        paragraphs = [
            body,
            variant,
            "Too short",
            footer,
            body.upper() if doc_id % 2 else "",
            body if doc_id % 3 else "",
        ]
        lines.update(
            {(doc_id, line_no): line for line_no, line in enumerate(paragraphs)}
        )
    representatives = cluster_by_similarity(
        {key: line for key, line in lines.items() if len(line.split()) >= 20}
    )

    def build_texts(predicate):
        return [
            "".join(f"{lines[doc_id, i]}\n" for i in range(6) if predicate((doc_id, i)))
            for doc_id in range(70)
        ]

    results = run_remove_repeats(spark, build_texts(lambda _: True), PARAGRAPHS_ONLY)
    assert [row["text"] for row in results] == build_texts(
        lambda key: representatives.get(key, key) == key
    )


def test_removes_long_duplicate_passages_at_any_offset_and_preserves_other_text(spark):
    passages = [generate_words(seed, 50, "cc") for seed in range(40)]

    def pad_passage(seed, passage, words_before):
        return f"😀 {generate_text(seed, words_before)} {passage} {generate_text(seed + 100, 70)}"

    sources = [
        pad_passage(100 + seed, " ".join(words), 80)
        for seed, words in enumerate(passages)
    ]
    duplicates = [
        ("\n" if seed % 2 else " ").join(words) for seed, words in enumerate(passages)
    ]
    duplicate_texts = [
        pad_passage(300 + seed, passage, 70 if seed else 150_000)
        for seed, passage in enumerate(duplicates)
    ]
    short_overlap_texts = [f"{generate_text(500, 70)} {' '.join(passages[0][:31])}"]
    results = run_remove_repeats(spark, sources + duplicate_texts + short_overlap_texts)
    assert [
        row["text"] for row in results[:40] + results[80:]
    ] == sources + short_overlap_texts
    assert [row["n_repeated"] for row in results] == [1] * 80 + [0]
    for source_id, (text, row) in enumerate(zip(duplicate_texts, results[40:80])):
        ((start, end, first_doc_id),) = (span.values() for span in row["removed"])
        removed_words = text[start:end].split()
        assert (
            first_doc_id == source_id
            and len(removed_words) >= 32
            and " ".join(removed_words) in sources[source_id]
        )
        assert (
            row["text"] == text[:start] + text[end:]
            and row["removed_chars"] == end - start
        )


def test_tune_bands_meets_target_recall():
    assert tune_bands(0.75, 0.995) == (14, 4)
    assert tune_bands(0.75, 0.999) == (13, 3)
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.999)


def test_preserves_edge_case_rows(spark):
    paragraph = generate_text(0, 60)
    other_paragraph = generate_text(1, 60)
    rows = [
        *EDGE_CASE_ROWS,
        (10, paragraph),
        (10, paragraph),
        (None, paragraph),
        (11, other_paragraph),
    ]
    result_df = deduplicate_passages(create_corpus(spark, [*rows, (11, paragraph)]))
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "text", "n_removed"),
        [*((*row, 0) for row in rows), (11, "", 1)],
    )


def test_handles_empty_input(no_docs):
    assert deduplicate_passages(no_docs).count() == 0
