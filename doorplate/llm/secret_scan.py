"""Detect secrets in text, using regexes for known formats and a randomness score for unknown ones.

Two character-level Markov models are trained on labelled samples: one on random strings, one on ordinary identifiers.
A long token is flagged as a secret if its log-likelihood ratio favours the random model. Training and scanning use
only built-in functions, and scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.llm.corpus import bound, hash_sample, uniform_hash

# Known formats as (regex, capture group of the secret, minimum secret length). The group must end the match.
SECRET_FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
REDACTED = "[REDACTED]"

# Words that are common in identifiers but underrepresented in a prose corpus.
PROGRAMMING_WORDS = """
    abstract access account add address array async base buffer build builder cache callback check class client
    column command config connection content context controller count create current data database default delete
    document download element error event exception factory field file filter find format function get handler header
    http image index input instance interface item json key length list load local logger main manager map max message
    method model module name next node number object option output package page parse path process property provider
    query queue read request resource response result return schema search server service session set size source
    src start state static status stream string system table test thread time type update url user util value version
    view window worker write
""".split()

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# State 0 is the start of a token; the remaining states are the characters of the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_SUMS_PER_BLOCK = 256


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (in bits) for each character transition, and the thresholds for flagging a token."""

    step_bits: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 20.0

    def bits(self, token: Column) -> Column:
        """Return the base-2 log-likelihood ratio of a token. Characters outside the alphabet are skipped."""
        log_ratios = F.split(
            F.lit(",".join(f"{bits:.3f}" for bits in self.step_bits)), ","
        ).cast("array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )

    def flags(self, token: Column) -> Column:
        """Return whether a token looks random. A letter is required, so plain numbers are never flagged."""
        return token.rlike("[A-Za-z]") & (self.bits(token) >= self.min_bits)


def build_labelled_samples(
    docs: DataFrame, sample_documents: int = 500, generated_keys: int = 4000
) -> DataFrame:
    """Build (token, is_random) training samples from about ``sample_documents`` texts of an unlabelled corpus.

    Positive samples are secrets in known formats and synthetic keys in common encodings. Negative samples are corpus
    words and programming terms, joined using common identifier naming conventions.
    """
    spark = docs.sparkSession
    sampled_docs = docs.where(
        uniform_hash("doc_id", "text") * docs.count() < sample_documents
    )
    texts = sampled_docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    secrets = F.concat(
        *(
            F.regexp_extract_all("text", F.lit(SECRET_FORMATS[kind][0]), 0)
            for kind in ("access", "hex")
        )
    )
    positives = texts.select(F.explode(secrets).alias("token")).union(
        _generate_keys(spark, generated_keys)
    )
    word_pattern = "([A-Za-z][a-z]+|[A-Z]{2,})"
    word_pair_pattern = F.lit(
        f"(?<!{_TOKEN_CHARACTER}){word_pattern} {word_pattern}(?!{_TOKEN_CHARACTER})"
    )
    word_pairs = texts.select(
        F.explode(F.regexp_extract_all("text", word_pair_pattern, 0)).alias("words")
    )
    negatives = _generate_identifiers(word_pairs.union(_generate_word_pairs(spark)))
    return positives.withColumn("is_random", F.lit(True)).union(
        negatives.withColumn("is_random", F.lit(False))
    )


def train_randomness_model(
    samples: DataFrame, max_samples: int = 200_000, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov models on at most ``max_samples`` distinct (token, is_random) rows, sampled by hash.

    Rows containing a null are ignored. A model with no samples gets uniform transition probabilities.
    """
    labelled = (
        samples.select("token", F.col("is_random").cast("boolean")).dropna().distinct()
    )
    transitions = hash_sample(labelled, max_samples, "token", "is_random").select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    random_log_probs, identifier_log_probs = (
        _log_probabilities(counts[label], smoothing) for label in (True, False)
    )
    return RandomnessModel(
        tuple(
            log_p - log_q
            for log_p, log_q in zip(random_log_probs, identifier_log_probs)
        )
    )


def secret_spans(
    text: Column, model: RandomnessModel, whole_matches: bool = False
) -> Column:
    """Return the secrets in a text as an array of (kind, start, end), sorted by start and then by format order.

    Offsets are zero-based code points, end exclusive. Matches of the same format never overlap; matches of different
    formats may. The model adds spans of kind ``random``, unless the preceding format match already covers the token.
    Null text has no spans. An assignment span covers only the value, or with ``whole_matches`` everything from the
    keyword to the end of the value.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    spans_by_kind = [
        _locate_matches(
            text, pattern, group, _min_length_predicate(min_length), whole_matches
        )
        for pattern, group, min_length in SECRET_FORMATS.values()
    ]
    spans_by_kind.append(
        _locate_matches(
            text, f"{_TOKEN_CHARACTER}{{{model.min_length},}}={{0,2}}", 0, model.flags
        )
    )
    ranked_spans = F.sort_array(
        F.concat(*(_with_rank(spans, rank) for rank, spans in enumerate(spans_by_kind)))
    )
    kinds = F.array(*map(F.lit, [*SECRET_FORMATS, RANDOM_KIND]))
    return F.transform(
        bound(ranked_spans, _drop_covered_spans),
        lambda span: F.struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Return (doc_id, secrets) for each row, using ``secret_spans``. IDs may be null or duplicated."""
    return docs.select(
        "doc_id",
        evaluate_once(secret_spans(F.col("text"), model, whole_matches)).alias(
            "secrets"
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = REDACTED
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent spans share one mask. Texts without secrets, including null and empty ones, are unchanged.
    """
    scanned = docs.select(
        F.struct("*").alias("doc"),
        evaluate_once(secret_spans(F.col("text"), model)).alias("spans"),
    )
    text, spans = F.col("doc.text"), F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), mask)
    ).otherwise(text)
    return scanned.select(F.inline(F.array(F.col("doc").withField("text", redacted))))


def _generate_keys(spark: SparkSession, count: int) -> DataFrame:
    digests = spark.range(count).selectExpr("id", "sha2(STRING(id), 384) AS hex")
    return digests.withColumn("mixed", F.base64(F.unhex("hex"))).selectExpr(
        """left(elt(INT(id % 6) + 1, hex, upper(hex), mixed, translate(mixed, '+/', '-_'),
            upper(translate(mixed, '+/', '')), lower(translate(mixed, '+/', ''))), 40) AS token"""
    )


def _generate_word_pairs(spark: SparkSession) -> DataFrame:
    words = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    n_words = len(PROGRAMMING_WORDS)
    sampled_words = (
        words[F.pmod(F.hash("id", F.lit(position)), F.lit(n_words))]
        for position in range(2)
    )
    return spark.range(n_words**2).select(
        F.concat_ws(" ", *sampled_words).alias("words")
    )


def _generate_identifiers(word_pairs: DataFrame) -> DataFrame:
    """Join each word pair using a common naming convention, occasionally adding a numeric suffix."""
    return word_pairs.selectExpr(
        "lower(words) AS words", "pmod(hash(words), 1000000) AS draw"
    ).selectExpr(
        """concat(
            elt(draw % 7 + 1, replace(words, ' '), replace(words, ' ', '_'), replace(words, ' ', '-'),
                replace(words, ' ', '/'), replace(initcap(words), ' '),
                upper(replace(words, ' ', '_')), upper(replace(words, ' '))),
            CASE draw % 29 WHEN 0 THEN STRING(draw % 300) WHEN 1 THEN concat('_v', draw % 10)
                WHEN 2 THEN concat('-', 1990 + draw % 40, '-', lpad(1 + draw % 12, 2, '0')) ELSE '' END
        ) AS token"""
    )


def _log_probabilities(counts: list[int], smoothing: float) -> list[float]:
    rows = (
        counts[start : start + _NUM_STATES]
        for start in range(0, len(counts), _NUM_STATES)
    )
    return [
        math.log2((count + smoothing) / (sum(row) + smoothing * len(_ALPHABET)))
        for row in rows
        for count in row
    ]


def _encode_transitions(token: Column) -> Column:
    """Encode each (previous character, character) transition of a token as an integer."""
    characters = F.regexp_extract_all(token, F.lit(_TOKEN_CHARACTER), 0)
    states = F.transform(
        characters, lambda character: F.instr(F.lit(_ALPHABET), character)
    )
    return bound(
        states,
        lambda seq: F.transform(
            seq,
            lambda state, i: F.nvl(F.get(seq, i - 1), F.lit(0)) * _NUM_STATES + state,
        ),
    )


def _min_length_predicate(min_length: int) -> Callable[[Column], Column]:
    return lambda secret: F.length(secret) >= min_length


def _locate_matches(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return an array of (start, end, secret) for the matches whose secret satisfies ``predicate``.

    End offsets are prefix sums of the match and gap lengths.
    """

    def build_spans(secrets: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            matches,
            gaps,
            lambda match, gap: F.length(gap) + F.nvl(F.length(match), F.lit(0)),
        )
        ends = F.slice(bound(lengths, _prefix_sums), 1, F.size(secrets))
        spans = F.zip_with(matches if whole_matches else secrets, ends, _span)
        candidates = F.zip_with(
            spans, secrets, lambda span, secret: span.withField("secret", secret)
        )
        return F.when(
            F.exists(secrets, predicate),
            F.filter(candidates, lambda span: predicate(span.secret)),
        ).otherwise(F.array())

    return bound(F.regexp_extract_all(text, F.lit(pattern), group), build_spans)


def _span(covered: Column, end: Column) -> Column:
    return F.struct((end - F.length(covered)).alias("start"), end.alias("end"))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in blocks, because each append copies the array and a text may have a million matches."""

    def scan(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SUMS_PER_BLOCK),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUMS_PER_BLOCK))
    return F.flatten(
        bound(
            F.transform(starts, lambda start: F.slice(values, start, _SUMS_PER_BLOCK)),
            scan_blocks,
        )
    )


def _with_rank(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"), F.lit(rank).alias("rank"), span.end.alias("end")
        ),
    )


def _drop_covered_spans(spans: Column) -> Column:
    return F.filter(
        spans,
        lambda span, i: (span.rank < len(SECRET_FORMATS))
        | (F.nvl(F.get(spans, i - 1).end, F.lit(0)) < span.end),
    )


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the spans.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start. Segments are
    sliced from UTF-32 for constant-time code point indexing. A byte order mark is prepended to each segment so that
    decoding does not strip one that belongs to the text.
    """
    gap_starts = F.array_prepend(F.sort_array(spans.end), 0)
    gap_ends = F.array_append(F.sort_array(spans.start), F.length(text))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(
                start.alias("first"), (end - start).alias("chars")
            ),
        ),
        lambda gap, i: (gap.chars > 0) | (i == 0) | (i == F.size(spans)),
    )

    def extract_segment(utf32: Column, gap: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substring(utf32, 4 * gap.first + 1, 4 * gap.chars),
            ),
            "UTF-32",
        )

    return bound(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda gap: extract_segment(utf32, gap)),
    )
