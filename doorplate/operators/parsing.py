"""Parse address strings into standardised components.

The expected format is house number, optional direction, street, optional street type, and then unit, city, state
and zip in any order. The street always consumes at least one token, so 'st louis' and 'avenue n' stay intact, and
extends to the next vocabulary term, zip or '#'. A single regular expression built from the vocabulary splits the
address, inside generated code and without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.quoting import text_literal
from doorplate.functions.text import TOKEN_SEPARATORS, join_address_tokens
from doorplate.model import Vocabulary

COMPONENTS = (
    "number",
    "number_rest",
    "direction",
    "street",
    "street_type",
    "unit",
    "city",
    "state",
    "zip",
)
PROFILE_COMPONENTS = ("number", "direction", "street", "street_type", "zip")

_ZIP = "[0-9]{5}(?:-[0-9]{4})?"
_TRIE_DEPTH = 3
_TOKEN_START = "(?<![^ ])"


def with_components(
    df: DataFrame,
    vocabulary: Vocabulary,
    address_col: Column | str = "complete_address",
    output_col: str = "parts",
) -> DataFrame:
    """Add a struct of all ``COMPONENTS``. Every field is null if the address does not start with a house number."""
    return _with_parts(df, vocabulary, address_col, output_col, COMPONENTS)


def with_profile(
    df: DataFrame,
    vocabulary: Vocabulary,
    address_col: Column | str = "complete_address",
    output_col: str = "profile",
) -> DataFrame:
    """Add a struct of the ``PROFILE_COMPONENTS``, which are used for blocking and scoring."""
    return _with_parts(df, vocabulary, address_col, output_col, PROFILE_COMPONENTS)


def with_pair_profiles(pairs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse messy_address and canonical_address into the profile columns ``messy`` and ``canonical``."""
    pairs_df = with_profile(pairs_df, vocabulary, "messy_address", "messy")
    return with_profile(pairs_df, vocabulary, "canonical_address", "canonical")


def _terms_pattern(terms: Iterable[str]) -> str:
    """Build a regex matching any of the terms, ignoring those that are empty or contain a token separator."""
    words = sorted(
        term for term in terms if term and not set(term) & set(TOKEN_SEPARATORS)
    )
    return _trie_pattern(words, _TRIE_DEPTH) if words else "(?!)"


def _trie_pattern(words: list[str], depth: int) -> str:
    """Build a regex alternation from sorted words. A prefix trie keeps it fast even for a nationwide city list."""
    if not depth or len(words) == 1:
        return f"(?:{'|'.join(map(re.escape, words))})"
    groups = groupby(words, key=lambda word: word[:1])
    return f"(?:{'|'.join(re.escape(prefix) + _trie_pattern([w[1:] for w in group], depth - 1) for prefix, group in groups)})"


def _with_parts(
    df: DataFrame,
    vocabulary: Vocabulary,
    address_col: Column | str,
    output_col: str,
    parts: Iterable[str],
) -> DataFrame:
    # Every token is followed by one space and none contains a comma, so commas can delimit the capture groups.
    normalized_address = F.concat(join_address_tokens(address_col), F.lit(" "))
    capture_groups = F.split(
        F.regexp_replace(
            normalized_address, _address_pattern(vocabulary), "$1,$2,$3,$4,$5,$6"
        ),
        ",",
    )
    part_exprs = _part_expressions(vocabulary)
    fields = ", ".join(f"'{part}', {part_exprs[part]}" for part in parts)
    parsed = evaluate_once(F.expr(f"named_struct({fields})")).alias(output_col)
    return df.withColumn("_pieces", capture_groups).select("*", parsed).drop("_pieces")


def _address_pattern(vocabulary: Vocabulary) -> str:
    """Build a regex capturing number, number suffix, direction, street, street type and trailing tokens.

    Unparseable text still matches, but leaves every group empty.
    """
    direction, street_type = (
        _terms_pattern(vocabulary.get(category, ()))
        for category in ("direction", "street_type")
    )
    known_term = _terms_pattern(
        term
        for category, terms in vocabulary.items()
        if category != "direction"
        for term in terms
    )
    return (
        r"(?s)\A(?:([0-9]{1,9}+)(?![0-9])([^ ]*+) "
        rf"(?:({direction}) (?=.))?"
        rf"([^ ]++ (?:(?!#|{_ZIP} |{known_term} )[^ ]++ )*+)?"
        rf"(?:({street_type}) )?"
        r"(.*)|.*)"
    )


def _part_expressions(vocabulary: Vocabulary) -> dict[str, str]:
    number, number_rest, direction, street, street_type, trailing_tokens = (
        f"_pieces[{i}]" for i in range(6)
    )
    city_pattern, state_pattern = (
        _terms_pattern(vocabulary.get(category, ())) for category in ("city", "state")
    )

    def normalize_token(category: str, token: str) -> str:
        variants = [
            entry
            for entry in vocabulary.get(category, {}).items()
            if entry[0] != entry[1]
        ]
        map_args = ", ".join(text_literal(word) for entry in variants for word in entry)
        return f"nullif(coalesce(CAST(map({map_args}) AS MAP<STRING, STRING>)[{token}], {token}), '')"

    def extract_trailing_token(pattern: str) -> str:
        return f"regexp_extract({trailing_tokens}, {text_literal(f'{_TOKEN_START}({pattern}) ')}, 1)"

    locality_pattern = text_literal(
        f"{_TOKEN_START}(?:{city_pattern}|{state_pattern}|{_ZIP}) "
    )
    return {
        "number": f"CAST(nullif({number}, '') AS BIGINT)",
        "number_rest": f"nullif({number_rest}, '')",
        "direction": normalize_token("direction", direction),
        "street": rf"regexp_replace(replace(nullif({street}, ''), ' '), r'\A([0-9]++)(?:st|nd|rd|th)\z', '$1')",
        "street_type": normalize_token("street_type", street_type),
        "unit": f"nullif(rtrim(regexp_replace({trailing_tokens}, {locality_pattern}, '')), '')",
        "city": normalize_token("city", extract_trailing_token(city_pattern)),
        "state": normalize_token("state", extract_trailing_token(state_pattern)),
        "zip": f"nullif(substring({extract_trailing_token(_ZIP)}, 1, 5), '')",
    }
