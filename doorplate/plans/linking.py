"""Queries that link the filings to the gazetteer with the stock model and expose intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.jobs.gazetteer import GAZETTEER_CHANGES
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import GAZETTEER, block_table_name, update_blocks
from doorplate.model import load_model
from doorplate.operators import blocking, linking
from doorplate.operators.joins import lookup_join
from doorplate.operators.linking import link_state, filter_unlinked
from doorplate.operators.matching import LINK_THRESHOLD, MATCHES_PER_ADDRESS, Matcher
from doorplate.operators.parsing import with_profile
from doorplate.operators.sketches import find_heavy_hitters
from doorplate.plans.gazetteer import load_and_merge_delivery
from doorplate.plans.inputs import ALL_COLUMNS, FILINGS, Inputs
from doorplate.sources.exports import export_matches
from doorplate.storage.scratch import reuse


def block_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings' stored block keys, generated with the stock model."""
    store = Inputs(spark, data_dir).stock_store(
        FILINGS, columns=["filing_id", "complete_address"]
    )
    return store.read(block_table_name(FILINGS)).selectExpr(
        "block_key", "id AS filing_id"
    )


def block_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to a linking run: the address and block keys of each unlinked filing with at least one key."""
    store = Inputs(spark, data_dir).stock_store(
        FILINGS, columns=["filing_id", "complete_address", "address_id"]
    )
    unlinked = filter_unlinked(store.read(FILINGS)).select(
        "filing_id", "complete_address"
    )
    return blocking.with_block_key_sets(
        unlinked, store.read(block_table_name(FILINGS)), "filing_id"
    ).where("size(block_keys) > 0")


def block_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank block keys by the number of candidate pairs they generate between unlinked filings and address points."""
    inputs = Inputs(spark, data_dir)
    return blocking.block_sizes(
        blocking.build_block_table(
            filter_unlinked(inputs.filings), inputs.stock_model, "filing_id"
        ),
        blocking.build_block_table(inputs.gazetteer, inputs.stock_model),
    )


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find heavy hitters: address components that occur in roughly 1% or more of the filings."""
    inputs = Inputs(spark, data_dir)
    return find_heavy_hitters(with_profile(inputs.filings, inputs.vocabulary))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each unlinked filing with every address point that shares a block key, and return both addresses."""
    inputs = Inputs(spark, data_dir)
    pairs = blocking.generate_candidate_pairs(
        filter_unlinked(inputs.filings),
        inputs.gazetteer,
        inputs.stock_model,
        "filing_id",
    )
    return pairs.drop("z", "confidence")


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-odds and confidence of every candidate pair after saving and reloading the stock model."""
    inputs = Inputs(spark, data_dir)
    model = load_model(inputs.stock_store())
    pairs = blocking.generate_candidate_pairs(
        filter_unlinked(inputs.filings), inputs.gazetteer, model, "filing_id"
    )
    return pairs.select("messy_id", "canonical_id", "z", "confidence")


def matches_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each unlinked filing's top five matches above the link threshold to CSV, and read them back."""
    inputs = Inputs(spark, data_dir)
    model = inputs.stock_model
    matcher = Matcher(
        blocking.build_block_table(inputs.gazetteer, model),
        model,
        MATCHES_PER_ADDRESS,
        LINK_THRESHOLD,
    )
    profiled = with_profile(
        filter_unlinked(inputs.filings), model.vocabulary
    ).selectExpr("filing_id AS messy_id", "profile")
    return export_matches(
        inputs.store, f"matches/{FILINGS}", matcher.match(reuse(profiled))
    )


def link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and block the gazetteer and filings, run linking, and return each filing's link and link state."""
    linked = link_stored_table(
        Inputs(spark, data_dir).stock_store(GAZETTEER, FILINGS), FILINGS
    )
    return linked.select("filing_id", "address_id", "match_confidence", link_state())


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously linked, newly linked and unlinked filings, per filer and in total."""
    return linking.count_link_outcomes(
        Inputs(spark, data_dir).linked_filings("filer_id"), "filer_id"
    )


def relink_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the filings, merge the delivered archives into the gazetteer, then relink and return the new links."""
    inputs = Inputs(spark, data_dir)

    def run_initial_linking() -> None:
        link_stored_table(
            inputs.stock_store(GAZETTEER, FILINGS, columns=ALL_COLUMNS),
            FILINGS,
            link_round=1,
        )

    load_and_merge_delivery(inputs, run_initial_linking)
    update_blocks(inputs.store, GAZETTEER)
    new_links = link_stored_table(inputs.store, FILINGS, link_round=2).where(
        "link_round = 2"
    )
    columns = ["filing_id", "canonical_id", "address_id", "match_confidence"]
    changes = inputs.store.read(GAZETTEER_CHANGES).selectExpr(
        "id AS canonical_id", "change_kind"
    )
    return lookup_join(
        new_links.select(*columns), changes, ["canonical_id"]
    ).selectExpr(*columns, "coalesce(change_kind, 'kept') AS change_kind")
