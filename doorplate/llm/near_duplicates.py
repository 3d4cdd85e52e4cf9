"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. A chosen-path join over MinHash tokens generates candidates among the rest,
each candidate pair is verified on the full sets, and the verified pairs are clustered into connected components.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.chosen_path import (
    SIGNATURE_FIELDS,
    find_candidate_clusters,
    compute_signatures,
)
from doorplate.llm.corpus import map_documents
from doorplate.llm.set_links import verify_candidate_links, with_shingle_sets
from doorplate.llm.words import build_shingle_sets
from doorplate.operators.components import connected_components
from doorplate.operators.joins import join_with_key_counts
from doorplate.storage.scratch import (
    materialize,
    materialize_stage,
    materialize_stage_outputs,
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row. Each cluster is identified by and keeps its lowest id.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``. There are no false positives. ``recall`` is the target probability of
    finding a pair exactly at the threshold in the densest part of a corpus; it is much higher for other pairs.

    A text shorter than a shingle forms one shingle. A null or wordless text has none and forms a singleton cluster.
    Rows that share an id are treated as one document and assigned to the same cluster. A row with a null id is never
    compared, gets a null ``component_id`` and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def find_candidates() -> tuple[DataFrame, DataFrame, DataFrame]:
        schema = f"size bigint, digest binary, {SIGNATURE_FIELDS}"
        signatures = materialize(
            map_documents(
                docs, partial(_compute_text_signatures, shingle_words, seed), schema
            )
        )
        items = materialize(_deduplicate_sets(signatures))
        clusters = find_candidate_clusters(
            items.select("item", "tokens", "sketch"), threshold, recall
        )
        return (
            signatures.drop("tokens", "sketch"),
            items.drop("tokens", "sketch"),
            clusters,
        )

    def attach_shingles(candidates: DataFrame) -> DataFrame:
        return with_shingle_sets(
            candidates.join(docs.toDF("item", "text"), "item"), shingle_words
        )

    def build_clusters() -> DataFrame:
        # Release the MinHash tokens before any text is shuffled.
        signatures, items, clusters = materialize_stage_outputs(
            docs.sparkSession, find_candidates
        )
        links = verify_candidate_links(
            clusters, items.select("item", "size"), attach_shingles, threshold
        )
        edges = links.unionByName(_link_exact_duplicates(signatures, items))
        components = connected_components(edges, "item", "other").toDF(
            "doc_id", "lowest"
        )
        sizes = signatures.selectExpr("doc_id", "size AS n_shingles")
        clustered = sizes.where("doc_id IS NOT NULL").join(components, "doc_id", "left")
        return clustered.unionByName(
            sizes.where("doc_id IS NULL"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(lowest, doc_id) AS component_id",
            "lowest IS NULL AS kept",
        )

    return materialize_stage(docs.sparkSession, build_clusters)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one with the longest text. All rows with a null id are kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, **options).where("NOT kept").select("doc_id")
    )
    docs_with_id = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("doc")
    )
    window = Window.partitionBy("doc_id").orderBy(
        F.octet_length("doc.text").desc(), "doc.text"
    )
    ranked = docs_with_id.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.where("place = 1").select("doc.*").union(docs.where("doc_id IS NULL"))


def _compute_text_signatures(shingle_words: int, seed: int, texts: pa.Array) -> dict:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    digests = [
        hashlib.sha256(shingle_sets[i]).digest()[:16] for i in range(len(shingle_sets))
    ]
    return {
        "size": shingle_sets.lengths,
        "digest": digests,
        **compute_signatures(shingle_sets, seed),
    }


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its lowest doc_id as ``item`` and its row count as ``copies``."""
    comparable = signatures.where("doc_id IS NOT NULL AND size > 0")
    return comparable.groupBy("digest").agg(
        F.min("doc_id").alias("item"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "tokens", "sketch")),
    )


def _link_exact_duplicates(signatures: DataFrame, items: DataFrame) -> DataFrame:
    doc_digests = signatures.where("doc_id IS NOT NULL").selectExpr(
        "digest", "doc_id AS other"
    )
    return join_with_key_counts(
        doc_digests, items.where("copies > 1"), ["digest"], "copies"
    ).select("item", "other")
