"""Queries that enrich, diagnose and audit the links between filings and the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.model import DEFAULT_CLASSIFIER, Model
from doorplate.operators import ranges, review
from doorplate.operators.classifier import fit_flag_classifier
from doorplate.operators.interpolation import interpolate_numbers
from doorplate.operators.irregular import resolve_irregular
from doorplate.operators.joins import lookup_join
from doorplate.operators.labels import get_latest_labels
from doorplate.operators.linking import filter_unlinked
from doorplate.operators.similarity import normalize_line, find_similar_lines
from doorplate.operators.training import count_label_patterns
from doorplate.plans.inputs import Inputs
from doorplate.storage.scratch import reuse


def top_n_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates for each unlinked filing, regardless of the link threshold."""
    inputs = Inputs(spark, data_dir)
    return review.get_top_candidates(
        inputs.filings, inputs.gazetteer, inputs.stock_model, "filing_id"
    )


def unlinked_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why filings remain unlinked: unusable address, no candidates, low confidence or a point with no ID."""
    inputs = Inputs(spark, data_dir)
    return review.diagnose_unlinked(
        inputs.filings, inputs.gazetteer, inputs.stock_model, "filing_id"
    )


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings whose link was decided by a tie-break, with the spatial spread of the tied address points."""
    inputs = Inputs(spark, data_dir)
    return review.find_ambiguous_matches(
        inputs.filings, inputs.gazetteer, inputs.stock_model, "filing_id"
    )


def audit_earlier_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filings' pre-existing links and suggest the current best match for each."""
    inputs = Inputs(spark, data_dir)
    return review.audit_links(
        inputs.filings, inputs.gazetteer, inputs.stock_model, "filing_id"
    )


def enrich_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each filing with the canonical address, parcel number and coordinates of its linked address point."""
    inputs = Inputs(spark, data_dir)
    columns = ["complete_address", "pin", "longitude", "latitude"]
    enriched = review.enrich_links(
        inputs.linked_filings().select("filing_id", "address_id"),
        inputs.gazetteer,
        columns,
    )
    return enriched.select("filing_id", "address_id", "point_count", "id", *columns)


def parcel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each filing's parcel number is consistent with its address link."""
    inputs = Inputs(spark, data_dir)
    linked = inputs.linked_filings("parcel_no").selectExpr(
        "filing_id", "parcel_no AS pin", "address_id"
    )
    return review.check_parcels(linked, inputs.gazetteer).selectExpr(
        "filing_id",
        "pin AS parcel_no",
        "point_count",
        "first_point_id",
        "address_id",
        "verdict",
    )


def cluster_unlinked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the filings that remain unlinked by address to find locations the gazetteer may be missing."""
    inputs = Inputs(spark, data_dir)
    return review.cluster_addresses(
        filter_unlinked(inputs.linked_filings()), inputs.stock_model, "filing_id"
    )


def approx_similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the filings that remain unlinked to address points by street line, ignoring block keys."""
    inputs = Inputs(spark, data_dir)
    unlinked = filter_unlinked(inputs.linked_filings("house_no", "street"))
    return find_similar_lines(
        unlinked.select(
            F.col("filing_id").alias("id"), normalize_line("house_no", "street")
        ),
        inputs.gazetteer.select("id", normalize_line("complete_street_address")),
    )


def expand_number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the filings' house number ranges into the address points they cover."""
    inputs = Inputs(spark, data_dir)
    return ranges.expand_number_ranges(
        inputs.filings, inputs.gazetteer, inputs.vocabulary, "filing_id"
    )


def interpolate_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for filings left unlinked whose house number is between two points on their street."""
    inputs = Inputs(spark, data_dir)
    return interpolate_numbers(
        filter_unlinked(inputs.linked_filings()),
        inputs.gazetteer,
        inputs.vocabulary,
        "filing_id",
    )


def match_irregular_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best match for each filing with an intersection, PO box, fractional number or street-only address.

    Streets are compared using a classifier trained on the labelled pairs.
    """
    inputs = Inputs(spark, data_dir)
    patterns = count_label_patterns(
        get_latest_labels(inputs.labelled_pairs), inputs.vocabulary
    )
    model = Model(
        inputs.vocabulary,
        classifier=fit_flag_classifier(patterns) or DEFAULT_CLASSIFIER,
    )
    resolved = reuse(
        resolve_irregular(inputs.filings, inputs.gazetteer, model, "filing_id")
    )
    points = inputs.gazetteer.selectExpr(
        "id AS point_id", "address_id", "complete_address", "longitude", "latitude"
    )
    return lookup_join(resolved, points, ["point_id"]).select(
        *resolved.columns, *points.columns[1:]
    )
