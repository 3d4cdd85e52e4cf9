import pytest

from doorplate.llm.language import (
    EXCERPT_CHARS,
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from doorplate.session import create_small_dataframe
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, create_corpus, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for seed in range(60)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (None, "text", None),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "x", "und"),
    ]
    return create_small_dataframe(spark, rows + invalid_rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training)


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_text(1000 + seed, 5 + seed, lang)
        for seed, lang in enumerate(languages)
    ]
    predictions = records(
        identify_languages(
            create_corpus(spark, [*texts, texts[-1].upper()]), dictionaries
        )
    )
    assert [row["lang_pred"] for row in predictions] == [*languages, languages[-1]]
    assert all(0 < row["score"] < 1 and not row["rejected"] for row in predictions)


def test_prediction_reflects_entire_long_text(spark, dictionaries):
    docs = create_corpus(
        spark, [f"{generate_text(0, 20_000, 'aa')} {generate_text(1, 100_000, 'bb')}"]
    )
    assert collect_sorted_tuples(
        identify_languages(docs, dictionaries), "lang_pred"
    ) == [("bb",)]


def test_rejects_low_margin_predictions_and_breaks_ties_alphabetically(
    spark, dictionaries
):
    docs = create_corpus(
        spark, [generate_text(99, 50), "это совсем другой язык, которого никто не учил"]
    )
    assert collect_sorted_tuples(
        drop_unidentified(docs, dictionaries)
    ) == collect_sorted_tuples(docs.where("doc_id = 0"))
    identical_dictionaries = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    assert collect_sorted_tuples(identify_languages(docs, identical_dictionaries))[
        0
    ] == (0, "aa", 0, True)


def test_dictionaries_are_bounded_and_independent_of_partitioning(training):
    capped = train_dictionaries(training, excerpts_per_language=5)
    assert list(capped) == list(SYLLABLES) and capped == train_dictionaries(
        training.repartition(5), excerpts_per_language=5
    )
    assert all(
        len(sample.decode()) <= 5 * (EXCERPT_CHARS + 2) for sample in capped.values()
    )


def test_texts_without_letters_are_undetermined(odd_docs, dictionaries):
    has_letter = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    for candidates in (dictionaries, {"aa": dictionaries["aa"]}):
        predictions = records(identify_languages(odd_docs, candidates))
        assert [row["lang_pred"] in candidates for row in predictions] == has_letter
        assert all(0 <= row["score"] <= 1 for row in predictions)


def test_empty_tables(spark, odd_docs, no_docs, dictionaries):
    empty_dictionaries = train_dictionaries(
        create_small_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert set(
        collect_sorted_tuples(
            identify_languages(odd_docs, empty_dictionaries).drop("doc_id")
        )
    ) == {("und", 0, True)}
    assert identify_languages(no_docs, dictionaries).count() == 0
