"""Queries that read, merge and validate labels, and select the next pairs to label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.jobs import labels as jobs
from doorplate.jobs.reports import write_report
from doorplate.jobs.training import write_label_queue
from doorplate.operators import sampling
from doorplate.operators.gazetteer import curate_points
from doorplate.operators.labels import (
    PAIR_COLUMNS,
    get_latest_labels,
    build_label_groups,
)
from doorplate.operators.linking import filter_unlinked
from doorplate.plans.inputs import Inputs
from doorplate.sources.label_files import (
    get_valid_labels,
    parse_label_entries,
    get_label_errors,
    read_label_folder,
)
from doorplate.storage.scratch import materialize

ADDRESS_SAMPLE_SIZE = 2_500


def labels_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries in the JSON label files and report parse errors."""
    inputs = Inputs(spark, data_dir)
    entries = materialize(
        parse_label_entries(
            read_label_folder(spark, inputs.inbox("label_files", "file_id", ".json"))
        )
    )
    write_report(inputs.store, jobs.LABEL_PROBLEMS, get_label_errors(entries))
    return get_valid_labels(entries).select(
        "file_id", "is_match", "entry_no", *PAIR_COLUMNS
    )


def labels_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the labelled pairs as one JSON file per round_no, and read the entries back."""
    inputs = Inputs(spark, data_dir)
    return jobs.export_labels(inputs.store, inputs.table("labelled_pairs"))


def merge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled pairs and label files into the stored labels, keeping the latest label per pair."""
    inputs = Inputs(spark, data_dir)
    latest_labels = jobs.merge_labels(
        inputs.store, inputs.table("labelled_pairs"), inputs.table("label_files")
    )
    return latest_labels.select(
        *PAIR_COLUMNS, "is_match", "label_count", "disputed", "from_file"
    )


def label_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into connected components by match labels and count the contradicting non-match labels."""
    inputs = Inputs(spark, data_dir)
    file_labels = get_valid_labels(parse_label_entries(inputs.table("label_files")))
    return build_label_groups(
        get_latest_labels(
            inputs.table("labelled_pairs").unionByName(
                file_labels, allowMissingColumns=True
            )
        )
    )


def shuffle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of gazetteer addresses, in random order."""
    points = curate_points(Inputs(spark, data_dir).table("address_points")).select(
        "id", "complete_address"
    )
    return sampling.shuffle_sample(
        points.where("trim(complete_address) != ''"), "id", ADDRESS_SAMPLE_SIZE
    )


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30,000 (unlinked filing, point) pairs that share a house number or street, for initial labelling."""
    inputs = Inputs(spark, data_dir)
    return sampling.sample_pairs(
        filter_unlinked(inputs.filings),
        inputs.gazetteer,
        inputs.vocabulary,
        "filing_id",
    )


def label_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 100 unlabelled address pairs with the highest uncertainty under the default model."""
    inputs = Inputs(spark, data_dir)
    return write_label_queue(
        inputs.stock_store(),
        filter_unlinked(inputs.filings),
        inputs.gazetteer,
        inputs.table("labelled_pairs"),
    )
