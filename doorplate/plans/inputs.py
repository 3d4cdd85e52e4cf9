"""Input tables in a data directory and the derived DataFrames shared across queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from doorplate.functions.text import compose_address
from doorplate.jobs.gazetteer import store_gazetteer
from doorplate.jobs.linking import store_messy_table
from doorplate.jobs.tables import GAZETTEER, build_blocks
from doorplate.jobs.training import train
from doorplate.model import Model, Vocabulary, read_vocabulary, save_model
from doorplate.operators.footprints import curate_attributes, with_geometry
from doorplate.operators.gazetteer import curate_points
from doorplate.operators.linking import link
from doorplate.session import run_concurrently, map_concurrently
from doorplate.sources.files import write_payload_files
from doorplate.sources.schemas import FILING_ADDRESS_FIELDS, TABLE_SCHEMAS
from doorplate.storage.scratch import (
    reuse,
    make_scratch_folder,
    repartition_small_input,
)
from doorplate.storage.store import Store
from doorplate.streaming.running import stream_files

FILINGS = "filings"
ALL_COLUMNS = ("*",)
# Filings are written back with all columns; linking and geocoding need only these gazetteer columns.
STORED_COLUMNS = {
    FILINGS: ALL_COLUMNS,
    GAZETTEER: ("id", "address_id", "complete_address", "pin", "longitude", "latitude"),
}


class Inputs:
    """Access to the input tables at <folder>/<name>.parquet, plus a temporary store for a query's jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._store = None
        self._creating_store = Lock()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # A streaming file source requires a plain path to be a directory; a glob can also match a single file.
        return stream_files(
            self.spark, f"{self.folder}/{{{name}}}.parquet", TABLE_SCHEMAS[name]
        )

    def inbox(
        self, name: str, key: str, suffix: str, subfolder: str | None = None
    ) -> str:
        """Write a table's payloads to a staging directory for file-based jobs and return its path."""
        return write_payload_files(
            repartition_small_input(self.table(name)),
            make_scratch_folder(self.spark, "inbox"),
            key,
            suffix,
            subfolder,
        )

    @property
    def store(self) -> Store:
        with self._creating_store:
            self._store = self._store or Store.temporary(self.spark)
        return self._store

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return read_vocabulary(self.table("address_terms"))

    @cached_property
    def stock_model(self) -> Model:
        return Model(self.vocabulary)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return curate_points(repartition_small_input(self.table("address_points")))

    @cached_property
    def filings(self) -> DataFrame:
        return with_filing_address(repartition_small_input(self.table(FILINGS)))

    @cached_property
    def labelled_pairs(self) -> DataFrame:
        return repartition_small_input(self.table("labelled_pairs"))

    @cached_property
    def footprints(self) -> DataFrame:
        """Curated buildings with a valid geometry, still in the source coordinate system (feet)."""
        return with_geometry(
            curate_attributes(repartition_small_input(self.table("building_shapes")))
        )

    def requests(self) -> DataFrame:
        """Return each request's request_id and address, deduplicating redelivered requests."""
        return self.table("geocode_requests").select("request_id", "address").distinct()

    def linked_filings(self, *columns: str) -> DataFrame:
        """Link the filings using the default model, including ``columns`` in the result."""
        filings = self.filings.select(
            "filing_id", "complete_address", "address_id", "match_confidence", *columns
        )
        return reuse(link(filings, self.gazetteer, self.stock_model))

    def train(self) -> Model:
        """Train the store's model on all labels."""
        labels = self.table("labelled_pairs"), self.table("label_files")
        return train(self.store, self.vocabulary, self.filings, self.gazetteer, *labels)

    def save(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Write the gazetteer or filings to the store; ``columns`` defaults to the table's ``STORED_COLUMNS``."""
        columns = columns or STORED_COLUMNS[table]
        if table == GAZETTEER:
            return store_gazetteer(
                self.store, curate_points(self.table("address_points")).select(*columns)
            )
        filings = with_filing_address(self.table(FILINGS)).select(*columns)
        return store_messy_table(
            self.store, FILINGS, filings, "filing_id", provenance=True
        )

    def stock_store(self, *tables: str, columns: Sequence[str] | None = None) -> Store:
        """Save the default model and ``tables``, build their block tables with that model, and return the store."""
        save_tasks = (partial(self.save, table, columns) for table in tables)
        run_concurrently(
            self.spark, lambda: save_model(self.store, self.stock_model), *save_tasks
        )
        map_concurrently(self.spark, partial(build_blocks, self.store), tables)
        return self.store


def with_filing_address(filings: DataFrame) -> DataFrame:
    return filings.withColumn(
        "complete_address", compose_address(FILING_ADDRESS_FIELDS)
    )
