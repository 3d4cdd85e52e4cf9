import math
import random
from collections import Counter

import pytest

from doorplate.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from doorplate.session import create_small_dataframe
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 900 + ["mid"] * 300 + [None] * 100 + ["tiny"] * 5 + ["unwanted"] * 20
    )
    rows = [
        (doc_id, "word " * rng.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_small_dataframe(
        spark, [*rows, (-1, None, "blank")], "doc_id bigint, text string, source string"
    )


@pytest.fixture(scope="module")
def weights(spark):
    return create_small_dataframe(
        spark,
        [("hot", 1), ("mid", 0.5), ("mid", 0.5), (None, 1), ("tiny", 5), ("blank", 1)],
        WEIGHTS_SCHEMA,
    )


def test_targets_are_redistributed_and_met_within_one_document(
    docs, weights, as_on_a_cluster
):
    plan = records(plan_mix(docs, weights, budget=0.9, max_copies=2))
    sizes = {row["source"]: row["source_size"] for row in plan}
    share = (0.9 * sum(sizes.values()) - 2 * sizes["tiny"] - 2 * sizes[None]) / 2
    targets = {
        "hot": share,
        "mid": share,
        None: 2 * sizes[None],
        "tiny": 2 * sizes["tiny"],
        "unwanted": 0,
        "blank": 0,
    }
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows, rate = [
            row for row in plan if row["source"] == source
        ], target / max(sizes[source], 1)
        assert sum(row["size"] for row in source_rows) == sizes[source]
        assert (
            abs(sum(row["size"] * row["copies"] for row in source_rows) - target) <= 60
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert {row["copies"] for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }


def test_sampling_depends_on_seed_but_not_partitioning(docs, weights):
    copies = dict(collect_sorted_tuples(plan_mix(docs, weights), "doc_id", "copies"))
    mixed_rows = collect_sorted_tuples(
        mix_sources(docs.repartition(5), weights), "doc_id", "copy_no"
    )
    assert mixed_rows == [
        (doc_id, index + 1)
        for doc_id, count in copies.items()
        for index in range(count)
    ]
    assert (
        dict(collect_sorted_tuples(plan_mix(docs, weights, seed=1), "doc_id", "copies"))
        != copies
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = create_small_dataframe(
        spark, [("b",), (None,), ("😀",), ("\uffff",), ("B",), ("b",)], "source string"
    )
    assert dict(
        collect_sorted_tuples(assign_round_robin_weights(sources_df, [3, 1, 2]))
    ) == {"B": 3, "b": 1, "\uffff": 2, "😀": 3, None: 1}


def test_upsamples_edge_case_rows_and_long_text_to_max_copies(spark, odd_docs):
    long_doc_df = odd_docs.where("doc_id = 2").replace("", "word " * 300_000, "text")
    docs = odd_docs.union(long_doc_df).selectExpr(
        "*", "STRING(NULL) AS source", "'old' AS copy_no"
    )
    mixed_df = mix_sources(
        docs, assign_round_robin_weights(docs, [1]), budget=5, max_copies=2
    )
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "text")) == Counter(
        [*EDGE_CASE_ROWS, (2, "word " * 300_000)] * 2
    )


def test_empty_table(docs, weights):
    assert mix_sources(docs.limit(0), weights).count() == 0
