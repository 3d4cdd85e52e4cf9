"""Manage stored address tables and their block tables.

A block table is valid only for the model and the addresses it was built from. Both are recorded in its properties and
validated on every read, since matching against a stale block table would silently miss links. The gazetteer's block
table is stored with a precomputed shortlist of rows that can be a top match, so link runs and requests do not have to
re-rank the whole gazetteer.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.model import Model, load_model
from doorplate.operators.blocking import (
    apply_block_changes,
    compute_block_changes,
    build_block_table,
)
from doorplate.operators.joins import join_with_broadcast_guard
from doorplate.operators.keys import require_primary_key
from doorplate.operators.linking import with_link_columns
from doorplate.operators.matching import (
    LINK_THRESHOLD,
    MATCHES_PER_ADDRESS,
    Matcher,
    StoredShortlist,
    shortlist,
)
from doorplate.session import map_concurrently
from doorplate.storage.scratch import repartition_small_input
from doorplate.storage.store import (
    DEFAULT_LAYOUT,
    TableLayout,
    MissingTableError,
    Store,
)

GAZETTEER = "gazetteer"
SHORTLIST = "shortlist"
BLOCKS_LAYOUT = TableLayout(search_by=["block_key"])


class StaleBlocksError(RuntimeError):
    """Raised when a block table was built with a different model or predates its source table's latest load."""


class TableWriterConflictError(RuntimeError):
    """Raised when a streaming job and a batch job would write the same table, as they store rows differently."""


def block_table_name(table: str) -> str:
    return f"blocks/{table}"


def store_table(
    store: Store,
    name: str,
    df: DataFrame,
    key: str,
    layout: TableLayout = DEFAULT_LAYOUT,
    **properties,
) -> DataFrame:
    """Overwrite an address table. If ``key`` has nulls or duplicates, raise and keep the existing table."""
    return store.replace(
        name,
        df,
        layout,
        inspect=lambda written: require_primary_key(written, key),
        key=key,
        load_id=uuid.uuid4().hex,
        **properties,
    )


def build_blocks(store: Store, table: str, address: Column | None = None) -> DataFrame:
    """Rebuild a table's block table with the current model. If given, ``address`` overrides complete_address."""
    model = load_model(store)
    metadata = store.properties(table)
    if "load_id" not in metadata:
        raise TableWriterConflictError(
            f"{table} was not loaded as a table of addresses; a stream's table cannot be blocked"
        )
    records = repartition_small_input(store.read(table))
    records = (
        records if address is None else records.withColumn("complete_address", address)
    )
    return _store_blocks(
        store,
        table,
        build_block_table(records, model, metadata["key"]),
        model,
        metadata["load_id"],
    )


def build_all_blocks(store: Store, *tables: str) -> None:
    """Rebuild the block tables for the gazetteer and ``tables``. Required after training."""
    map_concurrently(store.spark, partial(build_blocks, store), [GAZETTEER, *tables])


def read_blocks(store: Store, table: str, model: Model) -> DataFrame:
    _require_model(store, table, model)
    if (
        store.properties(block_table_name(table))["load_id"]
        != store.properties(table)["load_id"]
    ):
        raise StaleBlocksError(f"{table} was loaded again after it was blocked")
    return store.read(block_table_name(table))


def load_matcher(
    store: Store, threshold: float, count: int = MATCHES_PER_ADDRESS
) -> Matcher:
    """Build a matcher from the saved model and stored shortlist. Its matches include address_id."""
    if count > MATCHES_PER_ADDRESS:
        raise ValueError(
            f"the stored shortlist serves at most {MATCHES_PER_ADDRESS} matches per address"
        )
    model = load_model(store)
    read_blocks(store, GAZETTEER, model)
    metadata = store.properties(SHORTLIST)
    if not store.properties(block_table_name(GAZETTEER)).items() <= metadata.items():
        raise StaleBlocksError(f"blocking the {GAZETTEER} stopped half way")
    return Matcher(
        StoredShortlist(store.read(SHORTLIST), metadata["largest_block"]),
        model,
        count,
        threshold,
    )


def find_block(store: Store, table: str, block_key: str) -> DataFrame:
    """Return the rows in one block, e.g. to investigate a skewed key. Files without the key are skipped."""
    return read_blocks(store, table, load_model(store)).where(
        F.col("block_key") == block_key
    )


def is_ready_to_match(store: Store) -> bool:
    """Return whether the latest gazetteer load has been blocked with the current model."""
    try:
        load_matcher(store, LINK_THRESHOLD)
    except (MissingTableError, StaleBlocksError):
        return False
    return True


def update_blocks(store: Store, table: str) -> DataFrame:
    """Sync a block table with its source table and return the applied changes (see ``compute_block_changes``).

    If the table has had exactly one merge since it was blocked, only the rows from that merge are processed.
    """
    model = load_model(store)
    metadata = store.properties(table)
    _require_model(store, table, model)
    blocks = store.read(block_table_name(table))
    records = (
        store.read(table)
        .withColumnRenamed(metadata["key"], "id")
        .select("id", "complete_address")
    )
    if (
        metadata.get("previous_load_id")
        == store.properties(block_table_name(table))["load_id"]
    ):
        merged_ids = store.read(metadata["merged_rows"]).select("id")
        changes = compute_block_changes(
            blocks, records.join(merged_ids, "id", "left_semi"), model, merged_ids
        )
    else:
        changes = compute_block_changes(
            blocks, records.join(blocks.select("id").distinct(), "id", "full"), model
        )
    _store_blocks(
        store, table, apply_block_changes(blocks, changes), model, metadata["load_id"]
    )
    return changes


def _store_blocks(
    store: Store, table: str, blocks: DataFrame, model: Model, load_id: str
) -> DataFrame:
    lineage = {"model_id": model.model_id, "load_id": load_id}
    stored_blocks = store.replace(
        block_table_name(table), blocks, BLOCKS_LAYOUT, **lineage
    )
    if table == GAZETTEER:
        points = with_link_columns(store.read(GAZETTEER)).select("id", "address_id")
        candidates = shortlist(
            join_with_broadcast_guard(stored_blocks, points, ["id"]),
            model,
            MATCHES_PER_ADDRESS,
        )
        store.replace(
            SHORTLIST,
            candidates,
            BLOCKS_LAYOUT,
            inspect=_get_block_size_stats,
            **lineage,
        )
    return stored_blocks


def _get_block_size_stats(shortlisted: DataFrame) -> dict[str, int]:
    return {
        "largest_block": shortlisted.groupBy("block_key", "reach")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    }


def _require_model(store: Store, table: str, model: Model) -> None:
    block_model_id = store.properties(block_table_name(table))["model_id"]
    if block_model_id != model.model_id:
        raise StaleBlocksError(
            f"{table} was blocked by model {block_model_id}, not {model.model_id}"
        )
