"""An address parser trained on the gazetteer: a hidden Markov model that tags each token with its address part.

The gazetteer stores every address both as text and as separate fields, so it doubles as labeled training data.
Training is a single aggregation. The model is a table of counts that is joined to the tokens, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.functions.text import join_address_tokens, tokens
from doorplate.operators.joins import lookup_join
from doorplate.session import run_concurrently, register_pickle_by_value
from doorplate.storage.scratch import reuse

register_pickle_by_value(__name__)

TAGS = (
    "number",
    "direction",
    "street",
    "street_type",
    "unit",
    "city",
    "state",
    "zip",
    "other",
)

# The gazetteer fields that make up each address line, in order.
STREET_LINE_FIELDS = {
    "number": ["address_number_common"],
    "direction": ["stnameprd"],
    "street": ["stnameprm", "stnameprt", "street_name"],
    "street_type": ["stnamepot"],
    "unit": ["subaddcom"],
}
LAST_LINE_FIELDS = {
    "city": ["usps_place_name"],
    "state": ["usps_state"],
    "zip": ["zipcode"],
}

# Percentage of training lines from which each part is dropped, to simulate incomplete user input.
DROPOUT_PCT = {
    "number": 4,
    "direction": 15,
    "street_type": 30,
    "city": 45,
    "state": 45,
    "zip": 45,
}

_TERM_WEIGHT = 5
_UNSEEN_WEIGHT = 0.1
_UNSEEN_TRANSITION_WEIGHT = 1e-4
# Out-of-vocabulary tokens are scored by shape: 0 = all digits, 1 = contains a digit or '#', 2 = any other word.
_TOKEN_SHAPE_SQL = (
    "CASE WHEN word RLIKE '^9+$' THEN 0 WHEN word RLIKE '[9#]' THEN 1 ELSE 2 END"
)
_NUM_TOKEN_SHAPES = 3


def train_tagger(gazetteer: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the trained tagger: a ``count`` per word, tag, previous tag and next tag ('' at line boundaries)."""
    fields_by_tag = {**STREET_LINE_FIELDS, **LAST_LINE_FIELDS}
    with_token_counts = gazetteer.withColumns(
        {
            f"_{tag}": F.size(tokens(F.concat_ws(" ", *fields_by_tag[tag])))
            for tag in fields_by_tag
        }
    )
    first_lines = [
        *(
            _tagged_line(column, STREET_LINE_FIELDS)
            for column in ("complete_street_address", "delivery_address")
        ),
        *(
            F.transform(
                tokens(column),
                lambda token: F.struct(
                    token.alias("token"), F.lit("other").alias("tag")
                ),
            )
            for column in ("landmark_name", "usps_box")
        ),
    ]
    lines = with_token_counts.withColumn(
        "last",
        F.coalesce(_tagged_line("city_state_zipcode", LAST_LINE_FIELDS), F.array()),
    ).select(
        "id", "last", F.posexplode(F.array(*first_lines)).alias("variant", "first")
    )
    dropout_cases_sql = " ".join(
        f"WHEN '{tag}' THEN {pct}" for tag, pct in DROPOUT_PCT.items()
    )
    keep_token_sql = f"pmod(xxhash64(id, variant, w.tag), 100) >= CASE w.tag {dropout_cases_sql} ELSE 0 END"
    training_lines = lines.where("size(first) > 0").selectExpr(
        f"filter(concat(first, last), w -> {keep_token_sql}) AS line"
    )
    words = training_lines.selectExpr(
        "line.tag AS tags", "posexplode_outer(line) AS (position, w)"
    ).select(
        _mask_digits("w.token").alias("word"),
        "w.tag",
        F.expr("coalesce(get(tags, position - 1), '') AS before"),
        F.expr("coalesce(get(tags, position + 1), '') AS after"),
    )
    term_counts = terms.where(F.col("kind").isin(*TAGS)).select(
        _mask_digits("term").alias("word"),
        F.col("kind").alias("tag"),
        F.lit(_TERM_WEIGHT).alias("count"),
    )
    word_counts = words.where("tag IS NOT NULL").groupBy(*words.columns).count()
    return word_counts.unionByName(term_counts, allowMissingColumns=True)


def tag_addresses(
    df: DataFrame, tagger: DataFrame, key_column: str, address_column: str
) -> DataFrame:
    """Return (``key_column``, token_no, token, tag) for every address token. Each distinct line is decoded once."""
    lines = df.select(
        key_column, evaluate_once(join_address_tokens(address_column)).alias("line")
    ).withColumn("words", _mask_digits("line"))
    # Key by a hash of the line; otherwise the full text of an n-token line would be shuffled n times.
    lines = reuse(
        lines.where("line != ''").withColumn("digest", F.unhex(F.sha2("words", 256)))
    )
    distinct_lines = lines.select("digest", "words").distinct()
    words = reuse(
        distinct_lines.selectExpr(
            "digest", "posexplode(split(words, ' ')) AS (position, word)"
        )
    )
    tag_counts_sql = ", ".join(f"sum(IF(tag = '{tag}', count, 0))" for tag in TAGS)
    with_counts = lookup_join(
        words,
        tagger.groupBy("word").agg(F.expr(f"array({tag_counts_sql}) AS counts")),
        ["word"],
    )
    observation_sql = f"struct(position, {_TOKEN_SHAPE_SQL} AS shape, coalesce(counts, array_repeat(0L, {len(TAGS)})) AS counts)"
    sequences = with_counts.groupBy("digest").agg(
        F.expr(f"sort_array(collect_list({observation_sql})) AS evidence")
    )
    decoded = sequences.select(
        "digest", _build_decoder(tagger)("evidence").alias("tags")
    )
    tagged = lookup_join(lines.drop("words"), decoded, ["digest"], "inner")
    return tagged.selectExpr(
        key_column, "tags", "posexplode(split(line, ' ')) AS (position, token)"
    ).selectExpr(
        key_column, "position + 1 AS token_no", "token", "tags[position] AS tag"
    )


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run batched Viterbi decoding and return the most likely state path, one state per row of ``emissions``.

    ``emissions`` holds each token's log-likelihood per state, with all sequences concatenated.
    ``transitions`` holds the transition log-probabilities; its last row and column are the start and end states.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    best_scores = emissions.copy()
    best_scores[starts] += transitions[-1, :-1]
    backpointers = np.zeros(emissions.shape, dtype=int)
    indices_by_step = [
        starts[lengths > offset] + offset for offset in range(1, lengths.max(initial=0))
    ]
    for indices in indices_by_step:
        candidate_scores = best_scores[indices - 1, :, None] + transitions[:-1, :-1]
        backpointers[indices] = candidate_scores.argmax(axis=1)
        best_scores[indices] += candidate_scores.max(axis=1)
    path = np.zeros(len(emissions), dtype=int)
    path[ends - 1] = (best_scores[ends - 1] + transitions[:-1, -1]).argmax(axis=1)
    for indices in reversed(indices_by_step):
        path[indices - 1] = backpointers[indices, path[indices]]
    return path


def _build_decoder(tagger: DataFrame):
    """Build a UDF that maps a line's word counts to its tags. Arrays in its closure have one row per tag or shape."""
    by_transition = (
        tagger.where("before IS NOT NULL")
        .groupBy("before", "tag", "after")
        .sum("count")
    )
    by_shape = tagger.groupBy(F.expr(_TOKEN_SHAPE_SQL), "tag").agg(
        F.count_distinct("word"), F.sum("count")
    )
    transition_counts, shape_counts = run_concurrently(
        tagger.sparkSession, by_transition.collect, by_shape.collect
    )
    tag_index = {tag: index for index, tag in enumerate([*TAGS, ""])}

    transitions = np.zeros((len(tag_index), len(tag_index)))
    for prev_tag, tag, next_tag, count in transition_counts:
        transitions[tag_index[prev_tag], tag_index[tag]] += count
        transitions[tag_index[tag], -1] += 0 if next_tag else count
    transitions = np.log(
        transitions / transitions.sum(axis=1, keepdims=True).clip(min=1)
        + _UNSEEN_TRANSITION_WEIGHT
    )

    # An unseen word is more likely to belong to a tag that has many distinct words of the same shape.
    vocab_sizes = np.full((_NUM_TOKEN_SHAPES, len(TAGS)), 0.01)
    tag_totals = np.ones(len(TAGS))
    for shape, tag, distinct_words, count in shape_counts:
        vocab_sizes[shape, tag_index[tag]] += distinct_words
        tag_totals[tag_index[tag]] += count
    pseudocounts = _UNSEEN_WEIGHT * vocab_sizes / vocab_sizes.sum(axis=1, keepdims=True)

    def decode(observations: pa.Array) -> pa.Array:
        words = observations.flatten()
        lengths = observations.value_lengths().to_numpy()
        counts = words.field("counts").flatten().to_numpy().reshape(-1, len(TAGS))
        path = viterbi_decode(
            np.log(
                (counts + pseudocounts[words.field("shape").to_numpy()]) / tag_totals
            ),
            lengths,
            transitions,
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), pa.array(TAGS).take(path)
        )

    return F.arrow_udf(decode, "array<string>")


def _mask_digits(column: str) -> Column:
    """Replace every digit with 9, since only the number of digits is relevant to a token's tag."""
    return F.translate(column, "012345678", "9" * 9)


def _tagged_line(column: str, tags: Iterable[str]) -> Column:
    """Return the line's (token, tag) pairs, or null if its token count differs from the sum of the _<tag> counts."""
    tag_arrays_sql = ", ".join(f"array_repeat('{tag}', _{tag})" for tag in tags)
    pairs = F.arrays_zip(
        tokens(column).alias("token"), F.expr(f"concat({tag_arrays_sql})").alias("tag")
    )
    aligned = F.filter(
        F.array(pairs),
        lambda line: F.forall(
            line, lambda pair: pair.token.isNotNull() & pair.tag.isNotNull()
        ),
    )
    return F.get(aligned, 0)
