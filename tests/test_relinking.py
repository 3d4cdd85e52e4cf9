"""Tests for table scans and edge-case results when relinking after a refresh. All addresses are synthetic."""

import re

import pytest

from doorplate.jobs.gazetteer import merge_delivery, store_gazetteer
from doorplate.jobs.tables import (
    GAZETTEER,
    block_table_name,
    build_blocks,
    update_blocks,
)
from doorplate.model import DEFAULT_RULES, Model, BlockingRule, save_model
from doorplate.operators import blocking, joins, linking
from doorplate.operators.matching import Matcher
from doorplate.operators.parsing import with_profile
from doorplate.session import create_small_dataframe
from doorplate.storage.scratch import materialize
from tests.helpers import collect_sorted_tuples
from tests.odd_tables import VOCABULARY


def addresses(spark, *rows):
    df = create_small_dataframe(spark, rows, "id bigint, complete_address string")
    return df.selectExpr(
        "*", "STRING(NULL) AS address_id", "0D AS longitude", "0D AS latitude"
    )


@pytest.fixture
def plans_passed_to(monkeypatch, capsys, configure):
    """Return a helper that spies on a module's function, recording each input DataFrame's physical plan in a list."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def spy_on(module, name):
        plans, original = [], getattr(module, name)

        def capture_plan(df):
            capsys.readouterr()
            df.explain()
            plans.append(capsys.readouterr().out)
            return original(df)

        monkeypatch.setattr(module, name, capture_plan)
        return plans

    return spy_on


@pytest.mark.parametrize(
    "rules, pushed, matched",
    [
        (DEFAULT_RULES, "EqualTo(rule_no,0)", [1, 2, 2, 3]),
        (DEFAULT_RULES[::-1], "In(rule_no, [0,1])", [1, 2, 2, 3]),
        (
            (*DEFAULT_RULES, BlockingRule("n", ("number",))),
            "In(rule_no, [0,2])",
            [1, 2, 2, 3, 4],
        ),
    ],
)
def test_linking_scans_only_rules_that_can_produce_first_block_key(
    spark, store, plans_passed_to, rules, pushed, matched
):
    model = Model(VOCABULARY, rules)
    plans = plans_passed_to(linking, "reuse")
    edge_case_rows = (
        (2, "1 n main"),
        (2, "1 n main"),
        (3, "1 main"),
        (4, "1"),
        (5, ""),
        (6, None),
        (None, "1 n main"),
    )
    messy = addresses(spark, (1, "1 n main st"), *edge_case_rows)
    blocks = store.replace("blocks", blocking.build_block_table(messy, model))
    matcher = Matcher(
        blocking.build_block_table(addresses(spark, (9, "1 n main st")), model), model
    )
    matches = linking.find_accepted_matches(messy, blocks, matcher, "id")
    assert collect_sorted_tuples(matches, "messy_id", "canonical_id") == [
        (messy_id, 9) for messy_id in matched
    ]
    assert pushed in plans[0]


def test_update_blocks_after_merge_scans_gazetteer_once(spark, store, plans_passed_to):
    model = Model(VOCABULARY)
    plans = plans_passed_to(blocking, "materialize")
    save_model(store, model)
    store_gazetteer(
        store,
        addresses(
            spark, (1, "1 n main"), (2, "2 oak"), (3, "3 elm"), (4, None), (5, "5 ash")
        ),
    )
    build_blocks(store, GAZETTEER)
    merged = merge_delivery(
        store,
        addresses(
            spark, (2, "2 oak st"), (3, None), (4, "4 fir"), (5, "5 ash"), (6, "")
        ),
    )
    changes = update_blocks(store, GAZETTEER)
    assert collect_sorted_tuples(changes, "id", "change_kind") == [
        (2, "update"),
        (3, "delete"),
        (4, "insert"),
    ]
    stored_blocks = store.read(block_table_name(GAZETTEER))
    assert collect_sorted_tuples(stored_blocks) == collect_sorted_tuples(
        blocking.build_block_table(merged, model)
    )
    assert len(re.findall(r"FileScan parquet .*/store/gazetteer/data-", plans[0])) == 1


def test_hot_address_uses_tiled_join_without_rescanning_input(
    spark, as_on_a_cluster, monkeypatch, capsys
):
    size_input_files = []
    original_tiled_join = joins._tiled_join

    def tiled_join_spy(left, right, keys, how, sizes, **kwargs):
        size_input_files.extend(sizes.inputFiles())
        return original_tiled_join(left, right, keys, how, sizes, **kwargs)

    monkeypatch.setattr(joins, "_tiled_join", tiled_join_spy)
    model = Model(VOCABULARY)
    texts = [*["1 n main st"] * 50, *[None] * 30, "", "2 oak"]
    profiled = materialize(
        with_profile(addresses(spark, *enumerate(texts)), VOCABULARY)
    )
    matched = Matcher(
        blocking.build_block_table(addresses(spark, (9, "1 n main st")), model), model
    ).match(profiled, "left")
    matched.explain()
    assert re.search(
        r"hashpartitioning\(profile#\d+, _left_part", capsys.readouterr().out
    )
    assert collect_sorted_tuples(matched, "id", "canonical_id") == [
        (row_id, 9 if row_id < 50 else None) for row_id in range(len(texts))
    ]
    assert size_input_files and set(size_input_files).isdisjoint(profiled.inputFiles())
