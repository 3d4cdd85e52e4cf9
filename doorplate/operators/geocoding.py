"""Geocoding of free-text addresses to their best-matching gazetteer rows.

Each result, including its gazetteer columns and JSON, is built once per distinct profile and then joined back
to the requests with that profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier
from doorplate.functions.values import finite_or_null
from doorplate.model import Model
from doorplate.operators.joins import lookup_join, prefilter_by_keys
from doorplate.operators.matching import GEOCODE_THRESHOLD, MATCHES_PER_ADDRESS, Matcher
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import reuse

MISSING_ADDRESS = "address is required"


def build_geocoding_matcher(
    gazetteer_blocks: DataFrame, model: Model, top_n: int = MATCHES_PER_ADDRESS
) -> Matcher:
    return Matcher(gazetteer_blocks, model, top_n, GEOCODE_THRESHOLD)


def is_address_missing() -> Column:
    """Check for a null or empty address, which is an error. A whitespace-only address is valid but has no matches."""
    return F.expr("coalesce(address, '') = ''")


def geocode(requests: DataFrame, matcher: Matcher, gazetteer: DataFrame) -> DataFrame:
    """Return one row per request and ``address`` match, with match_rank, confidence and the gazetteer columns."""
    profiled = reuse(with_profile(requests, matcher.model.vocabulary, "address"))
    return lookup_join(
        profiled,
        _get_matched_points(profiled, matcher, gazetteer),
        ["profile"],
        "inner",
    ).drop("profile")


def geocode_requests(
    requests: DataFrame, matcher: Matcher, gazetteer: DataFrame
) -> DataFrame:
    """Add status, message and ``matches`` (gazetteer rows with confidences, or null on error) to each request."""
    return _build_responses(requests, matcher, gazetteer, _match_struct(gazetteer))


def build_json_replies(
    requests: DataFrame, matcher: Matcher, gazetteer: DataFrame
) -> DataFrame:
    """Add status, message, match_count and ``reply`` (the full response as a JSON string) to each request."""
    # JSON cannot represent NaN or infinity.
    gazetteer = gazetteer.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in gazetteer.dtypes
            if dtype == "double"
        }
    )
    match_json = F.to_json(_match_struct(gazetteer), {"ignoreNullFields": "false"})
    return _build_responses(requests, matcher, gazetteer, match_json).selectExpr(
        "* EXCEPT (matches)",
        "array_size(matches) AS match_count",
        """concat('{"status":"', status, '","message":"', message, '"',
            coalesce(concat(',"matches":[', array_join(matches, ','), ']'), ''), '}') AS reply""",
    )


def with_candidates(
    requests: DataFrame, gazetteer_blocks: DataFrame, model: Model
) -> DataFrame:
    """Add the sorted block_keys of each ``address``, the corresponding block_sizes, and all their candidate_ids.

    Candidates are not scored or truncated. An unmatched key has size 0, and an address without keys gets empty arrays.
    """
    keys = F.sort_array(F.array_compact(model.block_keys("profile")))
    keyed = reuse(
        with_profile(requests, model.vocabulary, "address")
        .withColumn("block_keys", keys)
        .drop("profile")
    )
    request_keys = reuse(
        keyed.select("block_keys")
        .distinct()
        .withColumn("block_key", F.explode("block_keys"))
    )
    matched_blocks = lookup_join(
        prefilter_by_keys(gazetteer_blocks, "block_key", request_keys),
        request_keys.select("block_key").distinct(),
        ["block_key"],
        "left_semi",
    )
    ids_by_block = matched_blocks.groupBy("block_key").agg(
        F.collect_list("id").alias("ids")
    )
    blocks = lookup_join(request_keys, ids_by_block, ["block_key"]).groupBy(
        "block_keys"
    )
    id_lists = blocks.agg(
        F.expr(
            "sort_array(collect_list(struct(block_key, nvl(ids, array()) AS ids))).ids AS _ids"
        )
    )
    candidates = id_lists.selectExpr(
        "block_keys",
        "transform(_ids, ids -> BIGINT(size(ids))) AS block_sizes",
        "sort_array(array_distinct(flatten(_ids))) AS candidate_ids",
    )
    joined = lookup_join(keyed, candidates, ["block_keys"])
    return joined.withColumns(
        {
            name: F.expr(f"nvl({name}, array())")
            for name in ("block_sizes", "candidate_ids")
        }
    )


def _match_struct(gazetteer: DataFrame) -> Column:
    return F.expr(
        f"struct({', '.join(map(identifier, gazetteer.columns))}, confidence)"
    )


def _get_matched_points(
    profiled: DataFrame, matcher: Matcher, gazetteer: DataFrame
) -> DataFrame:
    ranked = reuse(
        matcher.rank(profiled).selectExpr(
            "profile", "canonical_id AS id", "confidence", "match_rank"
        )
    )
    return lookup_join(
        ranked, prefilter_by_keys(gazetteer, "id", ranked), ["id"], "inner"
    )


def _build_responses(
    requests: DataFrame, matcher: Matcher, gazetteer: DataFrame, match_expr: Column
) -> DataFrame:
    profiled = reuse(with_profile(requests, matcher.model.vocabulary, "address"))
    ranked_match = F.struct("match_rank", match_expr.alias("entry"))
    matches_by_profile = _get_matched_points(profiled, matcher, gazetteer).groupBy(
        "profile"
    )
    matches_by_profile = matches_by_profile.agg(
        F.sort_array(F.collect_list(ranked_match))["entry"].alias("matches")
    )
    return (
        lookup_join(profiled, matches_by_profile, ["profile"])
        .withColumns(
            {
                "status": F.when(is_address_missing(), "error").otherwise("ok"),
                "message": F.when(is_address_missing(), MISSING_ADDRESS).otherwise(""),
                "matches": F.when(
                    ~is_address_missing(), F.expr("coalesce(matches, array())")
                ),
            }
        )
        .drop("profile")
    )
