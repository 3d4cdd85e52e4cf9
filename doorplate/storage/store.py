"""Versioned tables in a shared folder, with atomic commits.

Each write goes to a new data folder and is then committed by publishing a small version manifest, so a failed
run leaves the table unchanged and a table can be overwritten by a query that reads it. Nothing is deleted;
``Store.unused_folders`` lists what a retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorplate.storage import filesystem
from doorplate.storage.scratch import make_scratch_folder

FOLDERS_PER_MERGE = 8


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream step."""


@dataclass(frozen=True)
class TableLayout:
    """File format, sort order and write options for a table.

    ``search_by`` optimizes point lookups: each column gets a Bloom filter and each file is sorted by the first.
    This needs no shuffle, so hot keys cause no skew. ``order_by`` sorts the table globally for range queries.
    Every table version is retained, so Parquet uses Zstandard compression by default.
    """

    search_by: Sequence[str] = ()
    order_by: Sequence[Column | str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, folder: str) -> None:
        options = dict(self.options)
        if self.format == "parquet":
            options.setdefault("compression", "zstd")
        if self.search_by:
            df = df.sortWithinPartitions(self.search_by[0])
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
            options.update(
                {
                    f"parquet.bloom.filter.enabled#{column}": "true"
                    for column in self.search_by
                }
            )
        if self.order_by:
            df = df.orderBy(*self.order_by)
        df.write.options(**options).save(folder, self.format)


DEFAULT_LAYOUT = TableLayout()


class Store:
    """Versioned storage for tables, models and reports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._versions: dict[str, int] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in shared scratch space."""
        return cls(spark, make_scratch_folder(spark, "store"))

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    def exists(self, name: str) -> bool:
        return self._version(name) > 0

    def read(self, name: str) -> DataFrame:
        return self._load(name, self._current(name))

    def properties(self, name: str) -> dict[str, Any]:
        """Return the properties of the current version of a table or metadata-only entry."""
        return self._current(name)["properties"]

    def note(self, name: str, **properties: Any) -> None:
        """Commit a metadata-only entry, such as a model or a report."""
        self._publish(name, {"folders": [], "properties": properties})

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        inspect: Callable[[DataFrame], Mapping[str, Any] | None] | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored data.

        ``inspect`` validates the written data before the commit. It may raise to abort the commit, or return
        additional properties.
        """
        manifest = self._write(name, df, layout)
        stored_df = self._load(name, manifest)
        extra_properties = inspect(stored_df) if inspect else None
        self._publish(
            name, {**manifest, "properties": {**properties, **(extra_properties or {})}}
        )
        return stored_df

    def append(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **properties: Any,
    ) -> None:
        """Append rows without rewriting the table.

        Once a generation has ``FOLDERS_PER_MERGE`` folders, ``merge_fn`` compacts them into one folder of the next
        generation. Folder count and write amplification therefore grow logarithmically with the number of appends.
        """
        manifest = self._write(name, df, DEFAULT_LAYOUT, generation=0)
        folders = (
            self._current(name)["folders"] if self.exists(name) else []
        ) + manifest["folders"]
        generation = 0
        while [folder["generation"] for folder in folders[-FOLDERS_PER_MERGE:]] == [
            generation
        ] * FOLDERS_PER_MERGE:
            generation += 1
            merged_df = merge_fn(
                self._load(name, {**manifest, "folders": folders[-FOLDERS_PER_MERGE:]})
            )
            folders[-FOLDERS_PER_MERGE:] = self._write(
                name, merged_df, DEFAULT_LAYOUT, generation
            )["folders"]
        self._publish(name, {**manifest, "folders": folders, "properties": properties})

    def replace_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace a set of non-table files by calling ``write_fn`` on a new folder, and return that folder's path."""
        folder = _new_folder_name()
        write_fn(self.path(name, folder))
        self._publish(name, {"folders": [{"name": folder}], "properties": {}})
        return self.path(name, folder)

    def folders(self, name: str) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [
            self.path(name, folder["name"]) for folder in self._current(name)["folders"]
        ]

    def unused_folders(self, name: str) -> list[str]:
        """List data folders left by earlier versions and failed runs. Do not call while the table is being written."""
        entries = filesystem.list_names(self.spark, self.path(name))
        data_folders = {
            self.path(name, entry) for entry in entries if entry.startswith("data-")
        }
        return sorted(data_folders - set(self.folders(name)))

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout,
        generation: int | None = None,
    ) -> dict:
        folder = _new_folder_name()
        layout.write(df, self.path(name, folder))
        return {
            "folders": [{"name": folder, "generation": generation}],
            "schema": df.schema.jsonValue(),
            "format": layout.format,
            "options": dict(layout.options),
        }

    def _load(self, name: str, manifest: dict) -> DataFrame:
        folders = [self.path(name, folder["name"]) for folder in manifest["folders"]]
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.load(
            folders, manifest["format"], schema, **manifest["options"]
        )

    def _version_file(self, name: str, version: int) -> str:
        return self.path(name, "versions", f"{version:010d}.json")

    def _version(self, name: str) -> int:
        """Return the latest version number, or 0 if none. After the first listing, only newer versions are probed."""
        if name not in self._versions:
            entries = filesystem.list_names(self.spark, self.path(name, "versions"))
            versions = [
                int(entry.removesuffix(".json"))
                for entry in entries
                if entry.endswith(".json")
            ]
            return self._versions.setdefault(name, max(versions, default=0))
        version = self._versions[name]
        while filesystem.exists(self.spark, self._version_file(name, version + 1)):
            version += 1
        self._versions[name] = version
        return version

    def _current(self, name: str) -> dict:
        version = self._version(name)
        if not version:
            raise MissingTableError(f"{name} does not exist in {self.root}")
        return json.loads(
            filesystem.read_text(self.spark, self._version_file(name, version))
        )

    def _publish(self, name: str, manifest: dict) -> None:
        filesystem.write_text_atomically(
            self.spark,
            self._version_file(name, self._version(name) + 1),
            json.dumps(manifest),
        )


def _new_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"
