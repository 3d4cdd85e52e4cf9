"""Training for the pair classifier, a logistic regression with an L2 penalty on all weights but the intercept.

The features are flags and small integers, so any number of labelled pairs reduces to a few distinct feature
vectors (*patterns*). Spark counts them in one pass, and the counts are sufficient to fit the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from doorplate.functions.comparison import FLAG_FEATURES, feature_columns
from doorplate.model import Classifier
from doorplate.session import collect_bounded

L2_PENALTY = 0.0005
FLAG_L2_PENALTY = 0.0001
# The penalty shrinks a weight towards its prior (0 by default). Labels from long street names carry no signal for
# short ones, and without a prior the model would treat a different short name as a typo.
PRIOR_WEIGHTS = {"short_street_replaced": -6.0}
# Far more than the features can produce unless street names are thousands of characters long.
MAX_PATTERNS = 1_000_000
_MAX_NEWTON_ITERATIONS = 100


def count_patterns(
    pairs: DataFrame, features: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    """Count labelled pairs of messy and canonical profiles by feature values, label and ``group_cols``."""
    return pairs.groupBy(
        *feature_columns("messy", "canonical", features), "is_match", *group_cols
    ).count()


def label_count(patterns: Iterable[Row]) -> int:
    return sum(pattern["count"] for pattern in patterns)


def fit_classifier(
    patterns: DataFrame, features: Sequence[str], penalty: float = L2_PENALTY
) -> Classifier | None:
    """Minimise the mean log loss plus ``penalty`` times the squared weights. Return None if either class is absent."""
    return _fit_by_newton(
        collect_bounded(patterns, MAX_PATTERNS, "feature patterns"), features, penalty
    )


def fit_flag_classifier(patterns: Sequence[Row]) -> Classifier | None:
    """Fit on ``FLAG_FEATURES``. Each flags a mismatch, so any with a positive weight is dropped as spurious."""
    features = list(FLAG_FEATURES)
    while (fitted := _fit_by_newton(patterns, features, FLAG_L2_PENALTY)) and max(
        fitted.weights.values(), default=0
    ) > 0:
        features.remove(max(features, key=fitted.weights.get))
    return fitted


def pattern_log_odds(classifier: Classifier, pattern: Row) -> float:
    return classifier.intercept + sum(
        weight * pattern[name] for name, weight in classifier.weights.items()
    )


def _fit_by_newton(
    patterns: Sequence[Row], features: Sequence[str], penalty: float
) -> Classifier | None:
    if len({pattern.is_match for pattern in patterns}) < 2:
        return None
    # Sort for a deterministic summation order, so the same labels always produce the same model id.
    data = np.array(
        sorted(
            (1, *(p[name] for name in features), p.is_match, p["count"])
            for p in patterns
        ),
        float,
    )
    inputs = data[:, :-2]
    target = data[:, -2]
    sample_weight = data[:, -1] / data[:, -1].sum()
    ridge = np.array([0, *[2 * penalty] * len(features)])
    prior = np.array([0, *(PRIOR_WEIGHTS.get(name, 0) for name in features)], float)

    def objective(weights: np.ndarray) -> float:
        z = inputs @ weights
        return (
            sample_weight @ (np.logaddexp(0, z) - target * z)
            + ridge @ (weights - prior) ** 2 / 2
        )

    weights = prior.copy()
    for _ in range(_MAX_NEWTON_ITERATIONS):
        confidence = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (sample_weight * (confidence - target)) + ridge * (
            weights - prior
        )
        hessian = (
            inputs.T * (sample_weight * confidence * (1 - confidence))
        ) @ inputs + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    intercept, *coefficients = weights.round(8).tolist()
    return Classifier(intercept, dict(zip(features, coefficients)))
