"""A toxicity classifier regularised to reduce bias against texts that mention identity groups.

The model is a logistic regression over words and their stems, trained with counterfactual logit pairing (Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", 2019): identity terms in the labelled sentences
are swapped for others, and any change in the score is penalised. Weights are non-negative, so harmless words
cannot offset an insult.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.arrays import (
    KeyIndex,
    RaggedArray,
    to_arrow_lists,
    distinct,
    lengths_to_offsets,
    find_run_starts,
)
from doorplate.llm.corpus import hash_sample, map_documents, make_text_udf
from doorplate.llm.words import NOT_PUNCTUATION, split_words
from doorplate.storage.scratch import materialize, scratch_scope

# Identity terms by category. Terms are only swapped within their category.
IDENTITY_TERMS = {
    "gender": ("woman", "man", "female", "male", "transgender", "trans", "nonbinary"),
    "genders": ("women", "men", "girls", "boys"),
    "orientation": (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "heterosexual",
    ),
    "religion": (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    "believers": (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    "origin": (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    "residence": ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    "age and ability": ("elderly", "young", "blind", "deaf", "disabled", "autistic"),
}
STEM_BYTES = (4, 5, 6, 7)
_NUM_EPOCHS = 40

_FEATURES_SCHEMA = "features array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation settings for training.

    Training uses at most ``max_examples`` labelled documents and ``max_swaps`` swapped sentences, sampled by hash, and
    the ``max_terms`` most predictive terms with a G statistic of at least ``min_evidence``. ``fairness`` weights the
    mean squared logit change under swaps relative to the mean loss; ``sparsity`` is the L1 penalty coefficient.
    """

    max_examples: int = 20_000
    max_swaps: int = 20_000
    max_terms: int = 512
    min_evidence: float = 10.83
    fairness: float = 1.0
    sparsity: float = 0.1
    identity_terms: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: IDENTITY_TERMS
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes with two weights per term: one for presence and one for density."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Null labels and labels with no matching document are ignored; conflicting labels resolve to toxic. Examples are
    deduplicated by text and label. Unless both classes are present, the model gives all texts the same score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    with scratch_scope(docs.sparkSession):
        sampled_labels = F.broadcast(
            hash_sample(doc_labels, config.max_examples, "doc_id")
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        terms = _select_predictive_terms(examples, config)
        features_udf = make_text_udf(
            partial(_extract_feature_lists, KeyIndex(terms), len(terms)),
            _FEATURES_SCHEMA,
        )
        training_data = examples.select(
            "toxic", features_udf("text")["features"].alias("features")
        ).toArrow()
        swaps = hash_sample(
            generate_identity_swaps(examples, config.identity_terms),
            config.max_swaps,
            "text",
            "swapped",
        )
        pairs = swaps.select(
            *(features_udf(name)["features"].alias(name) for name in swaps.columns)
        ).toArrow()
    penalty = (
        config.fairness
        * len(training_data)
        * _build_swap_penalty_matrix(pairs, 2 * len(terms))
    )
    return ToxicityModel(terms, *_fit(training_data, penalty, config.sparsity))


def generate_identity_swaps(
    docs: DataFrame, identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (text, swapped), pairing each lower-cased sentence that has an identity term with its counterfactuals."""
    categories = F.array(*map(_identity_category_struct, identity_terms.values())).cast(
        "array<struct<pattern: string, terms: array<string>>>"
    )
    sentences = docs.select(
        F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("text")
    )
    identity_pattern = _whole_word_pattern(
        [term for terms in identity_terms.values() for term in terms]
    )
    identity_sentences = (
        sentences.where(F.col("text").rlike(identity_pattern))
        .distinct()
        .select("text", F.inline(categories))
    )
    swaps = identity_sentences.where("text RLIKE pattern").select(
        "text", "pattern", F.explode("terms").alias("term")
    )
    return swaps.selectExpr(
        "text", "regexp_replace(text, pattern, term) AS swapped"
    ).where("text != swapped")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row, with scores between 0 and 1.

    Null or empty text scores the same as text with no model terms. Rows are scored independently, so IDs may be null
    or duplicated.
    """
    return map_documents(
        docs, partial(_score_batch, KeyIndex(model.terms), model), "score double"
    )


def _whole_word_pattern(terms: Sequence[str]) -> str:
    return rf"\b(?:{'|'.join(re.escape(term.lower()) for term in terms)})\b"


def _identity_category_struct(terms: Sequence[str]) -> Column:
    return F.struct(
        F.lit(_whole_word_pattern(terms)),
        F.array(*(F.lit(term.lower()) for term in terms)),
    )


def _select_predictive_terms(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the terms overrepresented in toxic documents, ordered by descending G statistic."""
    n_docs, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_docs):
        return np.empty(0, np.int64)
    doc_terms = map_documents(
        examples, _extract_distinct_terms, "terms array<bigint>", ["toxic"]
    )
    grouped_by_term = doc_terms.select(
        "toxic", F.explode("terms").alias("term")
    ).groupBy("term")
    doc_frequencies = grouped_by_term.agg(
        F.count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all")
    )
    toxic_rate = n_toxic / n_docs
    in_toxic = F.col("in_toxic")
    in_all = F.col("in_all")
    contingency_cells = [
        (in_toxic, in_all * toxic_rate),
        (in_all - in_toxic, in_all * (1 - toxic_rate)),
        (n_toxic - in_toxic, (n_docs - in_all) * toxic_rate),
        (n_docs - n_toxic - in_all + in_toxic, (n_docs - in_all) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    predictive_terms = doc_frequencies.where(
        (in_toxic > in_all * toxic_rate) & (g_statistic >= config.min_evidence)
    )
    return np.array(
        [
            row.term
            for row in predictive_terms.orderBy(g_statistic.desc(), "term").take(
                config.max_terms
            )
        ],
        np.int64,
    )


def _extract_terms(texts: pa.Array) -> RaggedArray:
    """Return one row per word with the hashes of its stems and of the full word. A short word is its own stem."""
    words = split_words(texts, NOT_PUNCTUATION)
    return RaggedArray(
        np.stack(
            [words.hashes(length).values for length in (*STEM_BYTES, None)], axis=1
        ),
        words.offsets,
    )


def _extract_distinct_terms(texts: pa.Array) -> dict[str, pa.Array]:
    terms = _extract_terms(texts)
    return {
        "terms": RaggedArray.of(
            [distinct(terms[i].ravel()) for i in range(len(terms))]
        ).to_arrow()
    }


def _extract_features(
    index: KeyIndex, n_terms: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features as (text index, feature index, value) arrays.

    Each term has a binary presence feature and a density feature that approaches 1 at two occurrences per 100 words.
    """
    terms = _extract_terms(texts)
    term_ids = index.find(terms.values.ravel()).reshape(terms.values.shape)
    word_idx, stem_idx = np.nonzero(
        (term_ids >= 0) & (np.diff(term_ids, axis=1, prepend=-1) != 0)
    )
    occurrences = np.sort(
        terms.owners[word_idx] * n_terms + term_ids[word_idx, stem_idx]
    )
    run_starts = find_run_starts(occurrences)
    text_idx, term_idx = np.divmod(occurrences[run_starts], max(n_terms, 1))
    density = np.tanh(
        100
        * np.diff(run_starts, append=len(occurrences))
        / np.maximum(terms.lengths[text_idx], 100)
    )
    values = np.stack([np.ones(len(density)), density], axis=1)
    return (
        np.repeat(text_idx, 2),
        (2 * term_idx[:, None] + [0, 1]).ravel(),
        values.ravel(),
    )


def _extract_feature_lists(
    index: KeyIndex, n_terms: int, texts: pa.Array
) -> dict[str, pa.Array]:
    text_idx, features, values = _extract_features(index, n_terms, texts)
    entries = pa.record_batch(
        {"feature": features.astype(np.int32), "value": values.astype(np.float32)}
    )
    return {
        "features": to_arrow_lists(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            entries.to_struct_array(),
        )
    }


def _score_batch(
    index: KeyIndex, model: ToxicityModel, texts: pa.Array
) -> dict[str, np.ndarray]:
    text_idx, features, values = _extract_features(index, len(model.terms), texts)
    return {
        "score": _logistic(
            model.bias
            + np.bincount(text_idx, model.weights[features] * values, len(texts))
        )
    }


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _to_sparse_entries(
    feature_lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    combined = feature_lists.combine_chunks()
    features, values = (column.to_numpy() for column in combined.flatten().flatten())
    return combined.value_parent_indices().to_numpy(), features, values


def _build_swap_penalty_matrix(pairs: pa.Table, n_features: int) -> np.ndarray:
    """Build the matrix ``M`` such that ``weights @ M @ weights`` is the mean squared logit change under the swaps."""
    gram_matrix = np.zeros((n_features, n_features))
    for start in range(0, len(pairs), 1000):
        batch = pairs.slice(start, 1000)
        deltas = np.zeros((len(batch), n_features), np.float32)
        for sign, column in zip((1, -1), batch.columns):
            rows, features, values = _to_sparse_entries(column)
            deltas[rows, features] += sign * values
        gram_matrix += deltas.T @ deltas
    return gram_matrix / max(len(pairs), 1)


def _fit(
    examples: pa.Table, penalty: np.ndarray, sparsity: float
) -> tuple[np.ndarray, float]:
    """Minimise loss + ``weights @ penalty @ weights`` + ``sparsity * sum(weights)`` by Newton coordinate descent.

    The bias update includes one pseudo-example with label 0.25, which keeps the bias finite and favours non-toxic.
    """
    labels = examples["toxic"].to_numpy().astype(float)
    rows, features, values = _to_sparse_entries(examples["features"])
    by_feature = RaggedArray(
        np.argsort(features, kind="stable"),
        lengths_to_offsets(np.bincount(features, minlength=len(penalty))),
    )
    weights = np.zeros(len(penalty))
    weighted_sums = np.zeros(len(labels))
    bias = 0.0
    for _ in range(_NUM_EPOCHS):
        scores = _logistic(np.append(weighted_sums, 0) + bias)
        bias -= _newton_step(
            (scores - np.append(labels, 0.25)).sum(), (scores * (1 - scores)).sum()
        )
        for feature in range(len(weights)):
            feature_rows = rows[by_feature[feature]]
            feature_values = values[by_feature[feature]]
            scores = _logistic(weighted_sums[feature_rows] + bias)
            gradient = (
                (scores - labels[feature_rows]) @ feature_values
                + 2 * penalty[feature] @ weights
                + sparsity
            )
            curvature = (scores * (1 - scores)) @ feature_values**2 + 2 * penalty[
                feature, feature
            ]
            step = min(_newton_step(gradient, curvature), weights[feature])
            weights[feature] -= step
            weighted_sums[feature_rows] -= step * feature_values
    return weights, bias


def _newton_step(gradient: float, curvature: float) -> float:
    return min(max(gradient / (curvature + 1e-9), -1.0), 1.0)
