import pytest

from doorplate.llm import set_links
from doorplate.llm.chosen_path import required_tree_count
from doorplate.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    cluster_by_similarity,
    create_corpus,
    replace_random_words,
    generate_words,
    get_shingles,
    generate_text,
)


def assert_equals_brute_force(spark, texts):
    components = cluster_by_similarity(dict(enumerate(texts)))
    expected = [
        (
            doc_id,
            len(get_shingles(text)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(cluster_near_duplicates(create_corpus(spark, texts)))
        == expected
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        words = generate_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    assert len(set(cluster_by_similarity(dict(enumerate(texts))).values())) == 225
    assert_equals_brute_force(spark, texts)


def test_clusters_transitive_chains_and_short_and_long_texts(spark):
    words = generate_words(0, 400)
    long_words = generate_words(1, 120_000)
    chained_texts = [
        " ".join(words[start : start + 100]) for start in range(290, 0, -10)
    ]
    short_texts = ["a b", "A\tb ", "b a", "a b c d e", "a b c d", "É", "é"]
    long_texts = [
        " ".join(long_words),
        " ".join(replace_random_words(long_words, 1, 1500)),
        " ".join(long_words[:60_000]),
    ]
    assert_equals_brute_force(spark, chained_texts + short_texts + long_texts)


def test_oversized_nodes_and_large_clusters_match_brute_force(spark, tiny_blocks):
    base = generate_words(0, 150)
    prefix = generate_words(1, 40)
    variants = [replace_random_words(base, seed, seed % 8) for seed in range(90)]
    derived_variants = [
        replace_random_words(variant, 1000 + seed, 2)
        for seed, variant in enumerate(variants[7::8])
    ]
    prefixed = [prefix + generate_words(100 + seed, 60) for seed in range(120)]
    prefixed_variants = [
        replace_random_words(words, 2000 + seed, 2)
        for seed, words in enumerate(prefixed[:30])
    ]
    assert_equals_brute_force(
        spark,
        [
            " ".join(words)
            for words in derived_variants
            + prefixed
            + variants
            + prefixed_variants
            + [base] * 50
        ],
    )


def test_clusters_many_near_duplicates_without_comparing_blocks(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *_: pytest.fail("blocks were compared with each other"),
    )
    base = generate_words(0, 200)
    clusters_df = cluster_near_duplicates(
        create_corpus(
            spark,
            [" ".join(replace_random_words(base, seed, 1)) for seed in range(600)],
        )
    )
    assert set(collect_sorted_tuples(clusters_df, "component_id")) == {(0,)}


def test_separates_texts_sharing_only_boilerplate_without_comparing_blocks(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *_: pytest.fail("blocks were compared with each other"),
    )
    boilerplate = generate_text(0, 100)
    texts = [
        f"{boilerplate} own{seed} {generate_text(seed, 20 + seed % 10)} end{seed}"
        for seed in range(1, 601)
    ]
    assert set(
        collect_sorted_tuples(
            cluster_near_duplicates(create_corpus(spark, texts)), "kept"
        )
    ) == {(True,)}


def test_higher_recall_requires_more_trees():
    assert (
        required_tree_count(1.0, 0.999)
        == 1
        < required_tree_count(0.75, 0.9)
        < required_tree_count(0.75, 0.999)
        == 18
    )
    with pytest.raises(ValueError):
        required_tree_count(0.75, 1.0)


def test_edge_case_rows(odd_docs):
    assert collect_sorted_tuples(cluster_near_duplicates(odd_docs)) == [
        (None, 0, None, True),
        (None, 1, None, True),
        (-(2**63), 1, -(2**63), True),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        *[(doc_id, 1, doc_id, True) for doc_id in (4, 4, 5, 5, 2**63 - 1)],
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (3, "A B"),
        (3, "A B"),
        (5, "x"),
        (5, "longer"),
        (None, "a b"),
        (8, None),
        (9, None),
    ]
    docs = create_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (3, "A B"),
        (5, "longer"),
        (8, None),
        (9, None),
    ]


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
