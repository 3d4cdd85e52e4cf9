"""Blocking key components and comparison features for pairs of parsed addresses.

Both sides are *profiles*: structs of number, direction, street, street_type and zip. Blocking keys and scores
depend only on the profile, so the matcher can deduplicate rows by profile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.functions.quoting import double_literal

# Components of profile {0} that a blocking rule can require to be equal.
ADDRESS_PARTS = {
    "direction": "{0}.direction",
    "head": "substring({0}.street, 1, 3)",
    "number": "{0}.number",
    "street": "{0}.street",
    "tail": "substring({0}.street, -3)",
    "type": "{0}.street_type",
    "zip": "{0}.zip",
}
# Derived components are non-null if and only if their source field is.
PART_SOURCE_FIELDS = {"head": "street", "tail": "street"}

# Classifier features over profiles {0} and {1}. All are symmetric and never null.
_STANDARD_FEATURE_EXPRS = {
    "number_differs": "IF({0}.number = {1}.number, 0, 1)",
    "direction_differs": "IF({0}.direction != {1}.direction, 1, 0)",
    "direction_missing": "IF({0}.direction IS NULL OR {1}.direction IS NULL, 1, 0)",
    "street_distance": (
        "IF({0}.street <=> {1}.street, 0, levenshtein(coalesce({0}.street, ''), coalesce({1}.street, '')))"
    ),
    "numbered_street_differs": (
        r"IF({0}.street != {1}.street AND concat({0}.street, {1}.street) RLIKE r'\A[0-9]++\z', 1, 0)"
    ),
    "type_differs": "IF({0}.street_type != {1}.street_type, 1, 0)",
    "type_missing": "IF({0}.street_type IS NULL OR {1}.street_type IS NULL, 1, 0)",
    "zip_differs": "IF({0}.zip != {1}.zip, 1, 0)",
}

# How two street names differ is more informative than their edit distance: 'avenuek' is three edits from 'avek',
# the same street, but only one from 'avenuej'.
_STREET_FLAGS = {
    "street_differs": "IF({0}.street = {1}.street, 0, 1)",
    "street_over_one_edit": "IF({0}.street = {1}.street OR levenshtein({0}.street, {1}.street, 1) >= 0, 0, 1)",
    "street_over_three_edits": "IF({0}.street = {1}.street OR levenshtein({0}.street, {1}.street, 3) >= 0, 0, 1)",
    # Two or three edits that replace over a third of a name, excluding abbreviations and transpositions: oak vs. elm.
    "short_street_replaced": (
        "IF({0}.street != {1}.street AND levenshtein({0}.street, {1}.street, 3) > greatest(1,"
        " length({0}.street) / 3, length({1}.street) / 3, abs(length({0}.street) - length({1}.street)))"
        " AND sort_array(split({0}.street, '')) != sort_array(split({1}.street, '')), 1, 0)"
    ),
    "street_has_extra_word": (
        "IF(abs(length({0}.street) - length({1}.street)) > 2"
        " AND (contains({0}.street, {1}.street) OR contains({1}.street, {0}.street)), 1, 0)"
    ),
    "only_last_letter_differs": (
        "IF({0}.street != {1}.street"
        " AND left({0}.street, length({0}.street) - 1) = left({1}.street, length({1}.street) - 1), 1, 0)"
    ),
}

FEATURES = {
    **_STANDARD_FEATURE_EXPRS,
    **_STREET_FLAGS,
    "zip_area_differs": "IF(left({0}.zip, 3) != left({1}.zip, 3), 1, 0)",
}
# Maps every feature that uses the ZIP code to the prefix length it compares. ``matching.shortlist`` relies on this.
ZIP_FEATURES = {"zip_area_differs": 3, "zip_differs": 5}
STANDARD_FEATURES = tuple(_STANDARD_FEATURE_EXPRS)
# Train on binary features only: a few mislabelled pairs of unrelated streets would shrink a raw distance's weight.
FLAG_FEATURES = tuple(name for name in FEATURES if name != "street_distance")


def part_columns(profile: str) -> list[Column]:
    return [
        F.expr(f"{template.format(profile)} AS {name}")
        for name, template in ADDRESS_PARTS.items()
    ]


def feature_columns(
    left: str, right: str, names: Sequence[str] = STANDARD_FEATURES
) -> list[Column]:
    return [F.expr(f"{FEATURES[name].format(left, right)} AS {name}") for name in names]


def log_odds(
    left: str, right: str, intercept: float, weights: Mapping[str, float]
) -> Column:
    """Sum the intercept and weighted features in a fixed order, so identical pairs get identical scores."""
    terms = [
        f"{double_literal(weights[name])} * {FEATURES[name].format(left, right)}"
        for name in sorted(weights)
    ]
    return F.expr(" + ".join([double_literal(intercept), *terms]))


def logistic(z: Column) -> Column:
    return 1 / (1 + F.exp(-z))
