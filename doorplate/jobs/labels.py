"""Persist the full label history and the latest label for each address pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from doorplate.jobs.reports import write_report
from doorplate.operators.labels import PAIR_COLUMNS, RECENCY_COLUMNS, get_latest_labels
from doorplate.session import run_concurrently
from doorplate.sources.label_files import (
    get_valid_labels,
    parse_label_entries,
    get_label_errors,
    read_written_labels,
    write_label_files,
)
from doorplate.storage.store import Store

LABELS = "labels"
LABEL_HISTORY = "label_history"
LABEL_FILES = "label_files"
LABEL_PROBLEMS = "reports/labels/problems"

_HISTORY_COLUMNS = {
    **dict.fromkeys(PAIR_COLUMNS, "string"),
    **RECENCY_COLUMNS,
    "entry_no": "int",
    "problem": "string",
}


def as_history(labels: DataFrame) -> DataFrame:
    """Cast labelled pairs or ``parse_label_entries`` output to the history schema, with null for missing columns."""
    input_columns = labels.columns
    return labels.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _HISTORY_COLUMNS.items()
        )
    )


def merge_labels(
    store: Store, pairs: DataFrame | None = None, files: DataFrame | None = None
) -> DataFrame:
    """Merge labelled pairs and label files into the stored labels and return the latest label for each pair.

    Labels are identified by their source, so the merge is idempotent, including its counts.
    Unreadable files and incomplete entries are reported in reports/labels/problems.
    """
    existing_history = (
        store.read(LABEL_HISTORY)
        if store.exists(LABEL_HISTORY)
        else store.spark.range(0)
    )
    sources = [
        existing_history,
        pairs,
        None if files is None else parse_label_entries(files),
    ]
    all_labels = reduce(
        DataFrame.union,
        (as_history(labels) for labels in sources if labels is not None),
    )
    history = store.replace(LABEL_HISTORY, all_labels.distinct())
    latest_labels, _ = run_concurrently(
        store.spark,
        lambda: store.replace(LABELS, get_latest_labels(get_valid_labels(history))),
        lambda: write_report(store, LABEL_PROBLEMS, get_label_errors(history)),
    )
    return latest_labels


def export_labels(store: Store, pairs: DataFrame) -> DataFrame:
    """Overwrite the store's JSON label files with one file per round_no in ``pairs``, then read the entries back."""
    folder = store.replace_files(
        LABEL_FILES, lambda new_folder: write_label_files(pairs, new_folder)
    )
    return read_written_labels(store.spark, folder)
