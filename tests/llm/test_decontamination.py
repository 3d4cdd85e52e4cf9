import random
from itertools import combinations

import pytest

from doorplate.llm.decontamination import (
    OverlapConfig,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from doorplate.session import create_small_dataframe
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_words,
    generate_text,
)


def benchmark(spark, *texts):
    return create_small_dataframe(
        spark, enumerate(texts), "item_id bigint, text string"
    )


def test_matching_tolerates_at_most_two_substitutions(spark):
    item = generate_words(0, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("zzz" if i in positions else word for i, word in enumerate(item))
        for positions in edits
    ]
    report_df = build_contamination_report(
        create_corpus(spark, texts), benchmark(spark, " ".join(item))
    )
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated") == [
        (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(edits)
    ]


def test_overlaps_match_brute_force_with_saturated_filter(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("doorplate.llm.decontamination.MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    items, docs = (
        [rng.choices("ab", k=rng.randint(0, 30)) for _ in range(count)]
        for count in (15, 60)
    )
    match_starts = {}
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            length, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            for doc_pos in range(len(doc) - length + 1 if length >= 7 else 0):
                for item_pos in range(len(item) - length + 1):
                    if (
                        sum(
                            doc[doc_pos + i] != item[item_pos + i]
                            for i in range(length)
                        )
                        <= max_mismatches
                    ):
                        match_starts.setdefault(
                            (doc_id, item_id, doc_pos - item_pos, length), []
                        ).append(doc_pos)
    expected = [
        (*ids, starts[0], starts[0] - shift, starts[-1] + length - starts[0])
        for (*ids, shift, length), starts in match_starts.items()
    ]
    overlaps_df = find_overlaps(
        create_corpus(spark, map(" ".join, docs)),
        benchmark(spark, *map(" ".join, items)),
    )
    assert len(expected) > 100
    assert collect_sorted_tuples(overlaps_df.drop("row_key")) == sorted(expected)


def test_finds_item_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = generate_words(0, 30)
    docs = create_corpus(
        spark,
        [
            f"{generate_text(1, 200_000)}: {', '.join(item).upper()}!",
            generate_text(2, 500),
        ],
    )
    overlaps_df = find_overlaps(docs, benchmark(spark, " ".join(item)))
    assert collect_sorted_tuples(overlaps_df, "doc_id", "first_word", "n_words") == [
        (0, 200_000, 30)
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = generate_text(0, 20)
    docs = create_corpus(
        spark, [*EDGE_CASE_ROWS, (None, item), (5, item), (6, item), (6, item)]
    )
    edge_case_items = [(None, item), (None, item), (1, None), (2, ""), (3, "no id")]
    items_df = create_small_dataframe(
        spark, edge_case_items, "item_id bigint, text string"
    )
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(collect_sorted_tuples(clean_df, "doc_id", "text"), EDGE_CASE_ROWS)
    contaminated_df = build_contamination_report(docs, items_df).where("contaminated")
    assert collect_sorted_tuples(contaminated_df, "doc_id", "n_items") == [
        (None, 1),
        (5, 1),
        (6, 1),
        (6, 1),
    ]


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, benchmark(spark)).count() == len(EDGE_CASE_ROWS)
    assert (
        build_contamination_report(
            no_docs, benchmark(spark, generate_text(0, 20))
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111", "1110100111"))
