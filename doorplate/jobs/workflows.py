"""Entry points for preparing the gazetteer and linking uploaded datasets.

Stages exchange results only through the store, so each can run independently, at a later time or after an interruption.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from doorplate.functions.text import slug, slugify
from doorplate.jobs import training
from doorplate.jobs.gazetteer import load_delivery, merge_delivery, store_gazetteer
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import (
    GAZETTEER,
    build_blocks,
    is_ready_to_match,
    load_matcher,
)
from doorplate.jobs.uploads import (
    load_uploads,
    read_upload_folder,
    get_upload_table_names,
)
from doorplate.model import Vocabulary
from doorplate.operators.linking import filter_unlinked
from doorplate.operators.matching import LINK_THRESHOLD
from doorplate.session import run_concurrently, map_concurrently
from doorplate.storage.scratch import repartition_small_input
from doorplate.storage.store import MissingTableError, Store

log = logging.getLogger(__name__)

MISSING_TABLES = "reports/uploads/missing"


@dataclass(frozen=True)
class TrainingInput:
    """The training vocabulary and optional new labels, as DataFrames of labelled ``pairs`` and label ``files``."""

    vocabulary: Vocabulary
    pairs: DataFrame | None = None
    files: DataFrame | None = None


def prepare_gazetteer(
    store: Store,
    *,
    load: str | None = None,
    train: TrainingInput | None = None,
    messy: DataFrame | None = None,
    block: bool = False,
) -> None:
    """Run the enabled gazetteer preparation stages.

    ``load`` is a folder of zipped DBF files used to create the gazetteer or merge into it. ``train`` trains a model
    and samples pairs for labelling, and requires ``messy`` addresses. ``block`` rebuilds the block table.
    """
    if train and messy is None:
        raise ValueError("training needs some messy addresses")
    if load:
        save = merge_delivery if store.exists(GAZETTEER) else store_gazetteer
        save(store, load_delivery(store, load))
    if train:
        _train(store, train, messy)
    if block:
        build_blocks(store, GAZETTEER)


def link_uploads(
    store: Store,
    jobs: DataFrame,
    job_name: str | None = None,
    *,
    load: str | None = None,
    train: TrainingInput | None = None,
    block: bool = False,
    link: bool = False,
) -> dict[int, str]:
    """Run the enabled stages for ``job_name``, or for all jobs if omitted, and return table names by job_id.

    ``load`` is a folder with one subfolder of CSV files per job_id. ``train`` trains a model with the tables' unlinked
    rows as messy addresses. ``block`` also rebuilds the gazetteer's block table if the model has changed. Jobs
    without a table are reported in reports/uploads/missing and skipped.
    """
    spark = store.spark
    jobs = (
        jobs if job_name is None else jobs.where(slug("job_name") == slugify(job_name))
    )
    requested_tables = get_upload_table_names(jobs)
    if job_name is not None and not requested_tables:
        raise MissingTableError(f"there is no job named {job_name!r}")
    if load:
        load_uploads(
            store, jobs, read_upload_folder(spark, load, list(requested_tables))
        )

    tables = {
        job_id: table
        for job_id, table in requested_tables.items()
        if store.exists(table)
    }
    missing = [
        table for job_id, table in requested_tables.items() if job_id not in tables
    ]
    store.note(MISSING_TABLES, tables=missing)
    if missing:
        log.warning("these tables do not exist and are skipped: %s", missing)

    if train and tables:
        unlinked_addresses = (
            filter_unlinked(store.read(table)).select("complete_address")
            for table in tables.values()
        )
        _train(store, train, reduce(DataFrame.unionByName, unlinked_addresses))
    if block:
        tables_to_block = [
            *tables.values(),
            *([] if is_ready_to_match(store) else [GAZETTEER]),
        ]
        map_concurrently(spark, partial(build_blocks, store), tables_to_block)
    if link and tables:
        matcher = load_matcher(store, LINK_THRESHOLD)
        map_concurrently(
            spark, partial(link_stored_table, store, matcher=matcher), tables.values()
        )
    return tables


def _train(store: Store, inputs: TrainingInput, messy: DataFrame) -> None:
    gazetteer = repartition_small_input(store.read(GAZETTEER))
    run_concurrently(
        store.spark,
        lambda: training.train(
            store, inputs.vocabulary, messy, gazetteer, inputs.pairs, inputs.files
        ),
        lambda: training.write_pair_sample(store, inputs.vocabulary, messy, gazetteer),
    )
