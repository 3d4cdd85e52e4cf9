"""Address matching model: vocabulary, blocking rules and classifier weights."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.comparison import (
    PART_SOURCE_FIELDS,
    ADDRESS_PARTS,
    ZIP_FEATURES,
    log_odds,
    logistic,
)
from doorplate.functions.quoting import text_literal
from doorplate.session import collect_bounded
from doorplate.storage.store import Store

MAX_TERMS = 200_000
CURRENT_MODEL = "current_model"
# Exceeds any floating-point difference between a confidence computed in Python and in Spark.
_ROUNDING_TOLERANCE = 1e-12

# Standard forms by kind and term, such as {"direction": {"north": "n", "n": "n"}}.
Vocabulary = Mapping[str, Mapping[str, str]]


def read_vocabulary(terms: DataFrame) -> Vocabulary:
    """Collect a DataFrame of (term, kind, standard) into a vocabulary."""
    vocabulary: dict[str, dict[str, str]] = {}
    for kind, term, standard in sorted(
        collect_bounded(terms.select("kind", "term", "standard"), MAX_TERMS, "terms")
    ):
        vocabulary.setdefault(kind, {})[term] = standard
    return vocabulary


@dataclass(frozen=True)
class BlockingRule:
    """A rule that makes two addresses a candidate pair if all its parts are non-null and equal."""

    name: str
    parts: tuple[str, ...]

    def key_sql(self, profile: str) -> str:
        values = (
            f"CAST({ADDRESS_PARTS[part].format(profile)} AS STRING)"
            for part in self.parts
        )
        return "concat(" + ", ':', ".join([text_literal(self.name), *values]) + ")"

    def admits_sql(self, left: str, right: str) -> str:
        return " AND ".join(
            f"{ADDRESS_PARTS[part].format(left)} = {ADDRESS_PARTS[part].format(right)}"
            for part in self.parts
        )


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over the features of ``functions.comparison``."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def zip_digits(self) -> list[int] | None:
        """ZIP prefix lengths at which a mismatch is penalised, or None if any ZIP weight is positive."""
        weights = {
            digits: self.weights.get(feature, 0)
            for feature, digits in ZIP_FEATURES.items()
        }
        return (
            None if max(weights.values()) > 0 else sorted(filter(weights.get, weights))
        )

    def best_confidence_beyond(self, edits: int) -> float:
        """Return an upper bound on the confidence of pairs whose street edit distance exceeds ``edits``."""
        if max(self.weights.values(), default=0) > 0:
            return 1.0
        lower_bounds = {
            "street_distance": edits + 1,
            "street_differs": 1,
            "street_over_one_edit": edits >= 1,
            "street_over_three_edits": edits >= 3,
        }
        z = self.intercept + sum(
            self.weights.get(feature, 0) * value
            for feature, value in lower_bounds.items()
        )
        return (1 + math.tanh(z / 2)) / 2 + _ROUNDING_TOLERANCE

    def log_odds(self, left: str, right: str) -> Column:
        return log_odds(left, right, self.intercept, self.weights)

    def confidence(self, left: str, right: str) -> Column:
        return logistic(self.log_odds(left, right))


DEFAULT_RULES = (
    BlockingRule("a", ("number", "head")),
    BlockingRule("b", ("number", "direction", "tail")),
)
DEFAULT_CLASSIFIER = Classifier(
    intercept=4.0,
    weights={
        "number_differs": -6.0,
        "direction_differs": -4.0,
        "street_distance": -1.5,
        "type_differs": -3.0,
        "type_missing": -1.0,
        "zip_differs": -1.25,
    },
)


@dataclass(frozen=True)
class Model:
    """A complete matching model. The default rules and classifier need no labelled data.

    The methods take the names of profile columns.
    """

    vocabulary: Vocabulary
    rules: tuple[BlockingRule, ...] = DEFAULT_RULES
    classifier: Classifier = DEFAULT_CLASSIFIER

    @cached_property
    def model_id(self) -> str:
        """Content hash of the model, so identical models share an id."""
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True).encode()
        ).hexdigest()[:16]

    @property
    def leading_rules(self) -> list[int]:
        """Indices of the rules that can produce a profile's first non-null blocking key.

        A rule that requires all the fields of an earlier rule produces a key only when the earlier rule does too.
        """
        required = [
            {PART_SOURCE_FIELDS.get(part, part) for part in rule.parts}
            for rule in self.rules
        ]
        return [
            i
            for i, fields in enumerate(required)
            if not any(earlier <= fields for earlier in required[:i])
        ]

    def block_keys(self, profile: str) -> Column:
        """Return an array with one blocking key per rule, null where a part is missing."""
        return F.expr(
            f"array({', '.join(rule.key_sql(profile) for rule in self.rules)})"
        )

    def first_shared_rule(self, left: str, right: str) -> Column:
        """Return the index of the first rule that matches the pair, or null if none does."""
        cases = (
            f"WHEN {rule.admits_sql(left, right)} THEN {i}"
            for i, rule in enumerate(self.rules)
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def shared_keys(self, left: str, right: str) -> Column:
        return F.expr(
            " + ".join(
                f"IF({rule.admits_sql(left, right)}, 1, 0)" for rule in self.rules
            )
        )


def save_model(store: Store, model: Model) -> None:
    """Save the model under its id and set it as the store's current model."""
    if not store.exists(f"models/{model.model_id}"):
        store.note(f"models/{model.model_id}", **asdict(model))
    store.note(CURRENT_MODEL, model_id=model.model_id)


def load_model(store: Store, model_id: str | None = None) -> Model:
    """Load a saved model by id, defaulting to the current model."""
    saved = store.properties(
        f"models/{model_id or store.properties(CURRENT_MODEL)['model_id']}"
    )
    rules = tuple(
        BlockingRule(rule["name"], tuple(rule["parts"])) for rule in saved["rules"]
    )
    return Model(saved["vocabulary"], rules, Classifier(**saved["classifier"]))
