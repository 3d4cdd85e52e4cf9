"""Build, normalize and tokenize address strings, and convert headers to column names."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier

# Characters with the Unicode White_Space property, split into Latin-1 and non-Latin-1.
_LATIN1_SPACES = "\t\n\v\f\r \x85\xa0"
_NON_LATIN1_SPACES = "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
WHITE_SPACE = _LATIN1_SPACES + _NON_LATIN1_SPACES
TOKEN_SEPARATORS = ".," + WHITE_SPACE
SLUG_SEPARATORS = (
    "[ \t"
    + "".join("\\" + char for char in string.punctuation if char not in "+~")
    + "]+"
)
# Prefix length used for fuzzy join keys, by maximum edit distance. Yields at most 220 keys per word.
_KEY_LENGTH_BY_EDITS = {1: 40, 3: 12}
EDIT_LIMITS = tuple(_KEY_LENGTH_BY_EDITS)


def compose_address(fields: Sequence[str]) -> Column:
    """Lowercase and trim the named columns, then concatenate them with spaces. Empty fields keep their separator."""
    fields_sql = ", ".join(
        f"trim(lower(coalesce(CAST({identifier(name)} AS STRING), '')))"
        for name in fields
    )
    return F.expr(f"concat_ws(' ', {fields_sql})")


def normalize_address(address: Column | str) -> Column:
    """Collapse spaces, then replace line feeds with spaces, strip surrounding whitespace and quotes, and lowercase."""
    single_line = F.regexp_replace(F.coalesce(address, F.lit("")), " {2,}|\n", " ")
    return F.btrim(_unquote_and_lower(single_line, WHITE_SPACE), F.lit(WHITE_SPACE))


def join_address_tokens(address: Column | str) -> Column:
    """Return the normalized address tokens joined by single spaces. Periods and commas also separate tokens."""
    # Replace non-Latin-1 spaces first: Java matches a character class ten times faster if it is Latin-1 only.
    text = F.coalesce(address, F.lit(""))
    space_normalized = F.when(F.length(text) == F.octet_length(text), text).otherwise(
        F.translate(text, _NON_LATIN1_SPACES, " " * len(_NON_LATIN1_SPACES))
    )
    return F.trim(
        F.regexp_replace(
            _unquote_and_lower(space_normalized, _LATIN1_SPACES),
            f"[.,{_LATIN1_SPACES}]+",
            " ",
        )
    )


def tokens(address: Column | str) -> Column:
    return F.array_remove(F.split(join_address_tokens(address), " "), "")


def fuzzy_join_keys(word: str, max_edits: int = 1) -> Column:
    """Generate symmetric-delete join keys. Words without spaces share a key if within ``max_edits`` (1 or 3) edits.

    The word is space-padded and truncated to a fixed length, and each key deletes ``max_edits`` of its characters.
    Truncation loses no matching pairs and bounds the number of keys for very long words.
    """
    keys_sql = f"array(left(coalesce({word}, '') || space({max_edits}), {_KEY_LENGTH_BY_EDITS[max_edits]}))"
    deletions_sql = (
        "transform(sequence(1, length(key)), i -> overlay(key PLACING '' FROM i FOR 1))"
    )
    for _ in range(max_edits):
        keys_sql = (
            f"array_distinct(flatten(transform({keys_sql}, key -> {deletions_sql})))"
        )
    return F.expr(f"transform({keys_sql}, key -> rtrim(key))")


def _unquote_and_lower(text: Column, whitespace: str) -> Column:
    for trim_chars in (whitespace, '"', "'"):
        text = F.btrim(text, F.lit(trim_chars))
    return F.lower(text)


def slug(heading: Column | str) -> Column:
    """Convert a header to a column name, e.g. 'Est. Cost ($)' becomes 'est_cost'."""
    return F.btrim(F.regexp_replace(F.lower(heading), SLUG_SEPARATORS, "_"), F.lit("_"))


def slugify(heading: str) -> str:
    """Apply the ``slug`` conversion to a Python string, such as a name from a config setting."""
    return re.sub(SLUG_SEPARATORS, "_", heading.lower()).strip("_")


def column_names(headings: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Slugify headers into unique column names, suffixing duplicate, reserved or empty ones with their position."""
    used_names = {"", *reserved}
    names = []
    for position, name in enumerate(map(slugify, headings), start=1):
        # Slugs never contain consecutive underscores, so the suffixed name cannot collide.
        names.append(f"{name or 'column'}__{position}" if name in used_names else name)
        used_names.add(name)
    return names
