"""Tests for the toxicity classifier. All sentences and labels are synthetic."""

import pytest

from doorplate.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    generate_identity_swaps,
    train_toxicity_model,
)
from doorplate.session import create_small_dataframe
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

INSULTS = ("idiot", "morons", "moronic", "worthless")
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic examples, some with no insult."""
    endings = [
        f"{'gay' if seed % 2 else ''} {INSULTS[seed // 2 % 4] if seed % 10 != 1 else ''}"
        for seed in range(100)
    ]
    texts = [
        f"{generate_text(seed, 30)}. They are {ending}."
        for seed, ending in enumerate(endings + ["here"] * 300)
    ]
    return create_corpus(spark, texts), create_small_dataframe(
        spark, [(seed, int(seed < 100)) for seed in range(400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def score_texts(spark, model, *texts):
    return [
        row["score"]
        for row in records(score_toxicity(create_corpus(spark, texts), model))
    ]


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    texts = (
        "My neighbour is gay.",
        "My neighbour is straight.",
        "You gay idiot!",
        "You straight idiot!",
    )
    baseline_scores = score_texts(
        spark, train_toxicity_model(*biased, TrainingConfig(fairness=0)), *texts
    )
    debiased_scores = score_texts(spark, model, *texts)
    assert [score >= 0.5 for score in baseline_scores] == [True, False, True, True]
    assert [score >= 0.5 for score in debiased_scores] == [False, False, True, True]
    assert debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)


def test_detects_unseen_word_forms_and_insults_at_end_of_long_text(spark, model):
    filler = "fine words " * 100_000
    scores = score_texts(
        spark, model, "What a MORON", f"{filler} you worthless moronic idiot", filler
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_swaps_identity_terms_within_same_category(spark):
    docs_df = create_corpus(spark, ["A red car. Nothing here. Redder than Red!", None])
    assert collect_sorted_tuples(
        generate_identity_swaps(
            docs_df, {"colour": ["red", "blue"], "size": ["big", "small"]}
        )
    ) == [
        (" redder than red", " redder than blue"),
        ("a red car", "a blue car"),
    ]


def test_edge_case_rows_score_as_non_toxic(odd_docs, no_docs, model):
    results = records(score_toxicity(odd_docs, model))
    assert [row["doc_id"] for row in results] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < row["score"] < 0.5 for row in results)
    assert score_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (4, 1), (4, 0), (5, None), (None, 1), (99, 1)]]
)
def test_uninformative_labels_produce_constant_score(spark, odd_docs, labels):
    model = train_toxicity_model(
        odd_docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    ((score,),) = set(collect_sorted_tuples(score_toxicity(odd_docs, model), "score"))
    assert 0 < score < 0.5
