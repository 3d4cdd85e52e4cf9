"""Link a stored messy table to the stored gazetteer using the saved model."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doorplate.jobs.tables import read_blocks, store_table, load_matcher
from doorplate.operators.linking import (
    find_accepted_matches,
    apply_matches,
    with_link_columns,
)
from doorplate.operators.matching import LINK_THRESHOLD, Matcher
from doorplate.sources.exports import export_matches
from doorplate.storage.scratch import materialize, scratch_scope
from doorplate.storage.store import DEFAULT_LAYOUT, TableLayout, Store

log = logging.getLogger(__name__)


def store_messy_table(
    store: Store, name: str, records: DataFrame, key: str, provenance: bool = False
) -> DataFrame:
    """Overwrite a table with ``records``, ready for blocking and linking. Records need a complete_address column.

    If ``provenance`` is set, add the kept, canonical_id and link_round columns to track the origin of each link.
    """
    records = with_link_columns(records)
    if provenance:
        records = records.selectExpr(
            "*",
            "address_id IS NOT NULL AS kept",
            "BIGINT(NULL) AS canonical_id",
            "INT(NULL) AS link_round",
        )
    return store_table(store, name, records, key, provenance=provenance)


def link_stored_table(
    store: Store,
    table: str,
    matcher: Matcher | None = None,
    link_round: int | None = None,
    ignore_points_without_id: bool = False,
    layout: TableLayout = DEFAULT_LAYOUT,
    **properties: Any,
) -> DataFrame:
    """Link the table's unlinked rows using its block table and a matcher from ``load_matcher``; return the table.

    Up to five accepted matches per row are exported as CSV to matches/<table>. The best match is merged into the
    table in a single overwrite, so an interrupted run is safe to retry. The saved, newly_linked and still_unlinked
    counts are recorded as table properties. If the table tracks provenance, rows matched in this run also get the
    address point's canonical_id, and rows linked in this run get ``link_round``.
    """
    matcher = matcher or load_matcher(store, LINK_THRESHOLD)
    metadata = store.properties(table)
    blocks = read_blocks(store, table, matcher.model)
    records = with_link_columns(store.read(table))
    key = metadata["key"]
    with scratch_scope(store.spark):
        accepted = materialize(find_accepted_matches(records, blocks, matcher, key))
        export_matches(store, f"matches/{table}", accepted)
        best_matches = accepted.where("match_rank = 1")
        linked = apply_matches(
            records,
            (
                best_matches.dropna(subset=["address_id"])
                if ignore_points_without_id
                else best_matches
            ),
            key,
        )
        if metadata.get("provenance"):
            linked = _with_provenance(linked, link_round)
        return _write_linked_table(
            store, table, linked, layout, link_round, {**metadata, **properties}
        )


def _with_provenance(linked: DataFrame, link_round: int | None) -> DataFrame:
    new_link_round = F.when(
        F.isnotnull("_match.address_id"), F.lit(link_round).cast("int")
    )
    return linked.withColumns(
        {
            "canonical_id": F.coalesce("_match.canonical_id", "canonical_id"),
            "link_round": F.coalesce(new_link_round, "link_round"),
        }
    )


def _write_linked_table(
    store: Store,
    table: str,
    linked: DataFrame,
    layout: TableLayout,
    link_round: int | None,
    properties: dict[str, Any],
) -> DataFrame:
    """Overwrite the table, collecting link metrics during the write so they are committed with the data."""
    # Sorting evaluates the upstream plan twice, so sort before observe() to avoid double counting.
    if layout.order_by:
        linked = linked.orderBy(*layout.order_by)
        layout = replace(layout, order_by=())
    metrics = Observation()
    observed = linked.observe(
        metrics,
        F.expr("count(_match) AS saved"),
        F.expr("count(_match.address_id) AS newly_linked"),
        F.expr("count_if(address_id IS NULL) AS still_unlinked"),
    )

    def report_metrics(_: DataFrame) -> dict[str, Any]:
        log.info("linked %s: %s", table, metrics.get)
        round_counts = (
            {}
            if link_round is None
            else {str(link_round): metrics.get["still_unlinked"]}
        )
        return {
            **metrics.get,
            "unlinked_by_round": {
                **properties.get("unlinked_by_round", {}),
                **round_counts,
            },
        }

    return store.replace(
        table, observed.drop("_match"), layout, inspect=report_metrics, **properties
    )
