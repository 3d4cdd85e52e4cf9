"""Geocode against the stored gazetteer. Each job takes a single address or a DataFrame with an ``address`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.jobs.tables import GAZETTEER, read_blocks, load_matcher
from doorplate.model import load_model
from doorplate.operators.geocoding import build_json_replies, with_candidates
from doorplate.operators.matching import GEOCODE_THRESHOLD
from doorplate.session import create_small_dataframe
from doorplate.storage.store import Store


def geocode_to_json(store: Store, requests: DataFrame | str) -> DataFrame:
    """Run ``build_json_replies`` against the stored shortlist. Small batches read only the files with their keys."""
    return build_json_replies(
        _as_dataframe(store, requests),
        load_matcher(store, GEOCODE_THRESHOLD),
        store.read(GAZETTEER),
    )


def look_up_candidates(store: Store, requests: DataFrame | str) -> DataFrame:
    """Run ``with_candidates`` against the stored block table, which must have been built with the saved model."""
    model = load_model(store)
    return with_candidates(
        _as_dataframe(store, requests), read_blocks(store, GAZETTEER, model), model
    )


def _as_dataframe(store: Store, requests: DataFrame | str) -> DataFrame:
    return (
        create_small_dataframe(store.spark, [(requests,)], "address string")
        if isinstance(requests, str)
        else requests
    )
