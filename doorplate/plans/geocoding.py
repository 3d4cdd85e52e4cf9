"""Queries that geocode the table of free-text requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.jobs.geocoding import look_up_candidates
from doorplate.jobs.tables import GAZETTEER, build_blocks, load_matcher
from doorplate.operators.blocking import build_block_table
from doorplate.operators.geocoding import (
    geocode,
    build_geocoding_matcher,
    build_json_replies,
)
from doorplate.operators.matching import GEOCODE_THRESHOLD
from doorplate.operators.sketches import distinct_addresses_by_day
from doorplate.operators.tagger import tag_addresses, train_tagger
from doorplate.plans.inputs import Inputs
from doorplate.session import run_concurrently


def geocode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five matching points per request, using the stored gazetteer and the default model."""
    inputs = Inputs(spark, data_dir)
    inputs.stock_store(GAZETTEER)
    return _get_geocode_matches(
        inputs, ["id", "address_id", "complete_address", "pin", "longitude", "latitude"]
    )


def geocode_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five matching points per request, using a model trained on the labels."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store
    run_concurrently(spark, inputs.train, lambda: inputs.save(GAZETTEER))
    build_blocks(store, GAZETTEER)
    return _get_geocode_matches(inputs, ["id", "address_id", "longitude", "latitude"])


def geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's JSON response: an error, or full gazetteer rows with confidence scores."""
    inputs = Inputs(spark, data_dir)
    matcher = build_geocoding_matcher(
        build_block_table(inputs.gazetteer, inputs.stock_model), inputs.stock_model
    )
    return build_json_replies(inputs.requests(), matcher, inputs.gazetteer).drop(
        "address"
    )


def lookup_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's block keys, with block sizes and candidate point IDs from the stored block table."""
    inputs = Inputs(spark, data_dir)
    candidates = look_up_candidates(inputs.stock_store(GAZETTEER), inputs.requests())
    return candidates.select("request_id", "block_keys", "block_sizes", "candidate_ids")


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative counts of distinct requested addresses."""
    return distinct_addresses_by_day(Inputs(spark, data_dir).table("geocode_requests"))


def learn_address_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on the gazetteer's address components, save it, and use it to tag each request's tokens."""
    inputs = Inputs(spark, data_dir)
    tagger = inputs.store.replace(
        "tagger", train_tagger(inputs.gazetteer, inputs.table("address_terms"))
    )
    return tag_addresses(inputs.requests(), tagger, "request_id", "address")


def _get_geocode_matches(inputs: Inputs, columns: list[str]) -> DataFrame:
    points = inputs.store.read(GAZETTEER).select(*columns)
    matches = geocode(
        inputs.requests(), load_matcher(inputs.store, GEOCODE_THRESHOLD), points
    )
    return matches.select("request_id", "match_rank", *columns, "confidence")
