"""Tests for table storage and jobs, covering failures, restarts, stale state and the CLI."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from doorplate import cli
from doorplate.functions.geometry import BBOX_COLUMNS
from doorplate.jobs import labels, training
from doorplate.jobs.footprints import (
    FOOTPRINTS,
    find_footprints,
    link_footprints,
    store_footprints,
)
from doorplate.jobs.gazetteer import CORNERS, find_points, store_gazetteer
from doorplate.jobs.geocoding import look_up_candidates, geocode_to_json
from doorplate.jobs.linking import link_stored_table
from doorplate.jobs.tables import (
    GAZETTEER,
    StaleBlocksError,
    block_table_name,
    find_block,
    store_table,
    update_blocks,
)
from doorplate.jobs.workflows import MISSING_TABLES
from doorplate.model import Model, BlockingRule, load_model, save_model
from doorplate.operators.blocking import build_block_table
from doorplate.operators.keys import PrimaryKeyError
from doorplate.plans import gazetteer, labels_sql
from doorplate.plans.inputs import FILINGS, Inputs
from doorplate.session import run_concurrently
from doorplate.sources.label_files import parse_label_entries, read_label_folder
from doorplate.storage import filesystem
from doorplate.storage.scratch import (
    iterate_until,
    materialize,
    get_scratch_root,
    scratch_scope,
    materialize_stage,
)
from doorplate.storage.store import MissingTableError, Store
from tests.helpers import assert_same_table, records, run_sql, collect_sorted_tuples
from tests.odd_tables import VOCABULARY


def test_failed_or_rejected_replace_preserves_existing_table(spark, store):
    with pytest.raises(MissingTableError):
        store.read("t")
    store_table(store, "t", spark.range(3), "id")
    with pytest.raises(Exception, match="lost"):
        store.replace(
            "t",
            spark.range(99).select(
                F.when(F.col("id") < 90, 1)
                .otherwise(F.raise_error(F.lit("lost")))
                .alias("id")
            ),
        )
    with pytest.raises(PrimaryKeyError, match="repeated"):
        store_table(store, "t", store.read("t").unionByName(store.read("t")), "id")
    assert collect_sorted_tuples(Store(spark, store.root).read("t")) == [
        (0,),
        (1,),
        (2,),
    ]

    original_folders = store.folders("t")
    Store(spark, store.root).replace("t", store.read("t").where("id > 1"))
    assert collect_sorted_tuples(store.read("t")) == [(2,)]
    assert set(original_folders) < set(store.unused_folders("t"))


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: materialize(spark.range(5)).inputFiles()
        )
    assert scoped_files and not any(
        filesystem.exists(spark, file) for file in scoped_files
    )
    assert unscoped_df.count() == 5


def test_iterate_until_and_materialize_stage_delete_intermediate_files(spark):
    intermediate_files = []

    def increment_id(df):
        intermediate_files.extend(df.inputFiles() + materialize(df).inputFiles())
        return df.selectExpr("id + 1 AS id")

    iterated_df = iterate_until(
        spark.range(1), increment_id, until=lambda df: df.first().id == 3
    )
    staged_df = materialize_stage(spark, lambda: increment_id(materialize(iterated_df)))
    assert intermediate_files and not any(
        filesystem.exists(spark, file) for file in intermediate_files
    )
    assert collect_sorted_tuples(iterated_df) + collect_sorted_tuples(staged_df) == [
        (3,),
        (4,),
    ]


def test_model_save_and_load_round_trip(store):
    stock_model = Model(VOCABULARY)
    custom_model = Model(VOCABULARY, (BlockingRule("r", ("zip", "number")),))
    save_model(store, stock_model)
    save_model(store, custom_model)
    assert (load_model(store), load_model(store, stock_model.model_id)) == (
        custom_model,
        stock_model,
    )
    assert load_model(store).model_id == custom_model.model_id != stock_model.model_id


def test_link_stored_table_is_idempotent_and_rejects_stale_blocks(spark, odd_data_dir):
    inputs = Inputs(spark, odd_data_dir)
    store = inputs.stock_store(GAZETTEER, FILINGS)
    passthrough_columns = "* EXCEPT (address_id, match_confidence, canonical_id)"
    original_rows = collect_sorted_tuples(store.read(FILINGS), passthrough_columns)
    linked_df = link_stored_table(store, FILINGS)
    assert collect_sorted_tuples(linked_df, passthrough_columns) == original_rows
    report = store.properties(FILINGS)
    assert [(report["saved"], report["still_unlinked"])] == collect_sorted_tuples(
        linked_df, "count(canonical_id)", "count_if(address_id IS NULL)"
    )
    assert collect_sorted_tuples(
        store.read(f"matches/{FILINGS}").groupBy("messy_id").count(), "max(count)"
    ) == [(5,)]
    assert collect_sorted_tuples(
        link_stored_table(store, FILINGS)
    ) == collect_sorted_tuples(linked_df)

    gazetteer_subset_df = store_gazetteer(store, inputs.gazetteer.where("id % 2 = 0"))
    with pytest.raises(StaleBlocksError, match="loaded again"):
        link_stored_table(store, FILINGS)
    update_blocks(store, GAZETTEER)
    assert collect_sorted_tuples(
        store.read(block_table_name(GAZETTEER))
    ) == collect_sorted_tuples(
        build_block_table(gazetteer_subset_df, inputs.stock_model)
    )
    assert update_blocks(store, GAZETTEER).isEmpty()

    save_model(store, Model(VOCABULARY, (BlockingRule("r", ("number",)),)))
    for job, table in ((link_stored_table, FILINGS), (update_blocks, GAZETTEER)):
        with pytest.raises(StaleBlocksError, match="blocked by model"):
            job(store, table)


def test_link_counts_are_correct_for_sorted_table(spark, small_data_dir):
    inputs = Inputs(spark, small_data_dir)
    store = inputs.stock_store(GAZETTEER)
    store_footprints(store, inputs.table("building_shapes"))
    link_counts = collect_sorted_tuples(
        link_footprints(store), "count(address_id)", "count_if(address_id IS NULL)"
    )
    report = store.properties(FOOTPRINTS)
    assert link_counts == [(report["newly_linked"], report["still_unlinked"])]


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by its Parquet scan."""
    assert df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookups_on_stored_tables_use_data_skipping(spark, data_dir, configure):
    configure("spark.sql.files.maxRecordsPerFile", "200")
    inputs = Inputs(spark, data_dir)
    store = inputs.stock_store(GAZETTEER)
    point = store.read(GAZETTEER).dropna().orderBy(F.desc("id")).first()
    [block_key] = (
        store.read(block_table_name(GAZETTEER)).agg(F.max("block_key")).first()
    )
    bbox = (
        store_footprints(store, inputs.table("building_shapes"))
        .select(*(f"geom.{column}" for column in BBOX_COLUMNS))
        .first()
    )
    assert count_scanned_rows(find_points(store, pin=point.pin)) <= 400
    assert count_scanned_rows(find_points(store, address_id=point.address_id)) <= 400
    assert count_scanned_rows(find_block(store, GAZETTEER, block_key)) <= 800
    assert count_scanned_rows(find_footprints(store, *bbox)) <= 400


def count_input_rows(spark, action):
    """Run ``action`` and return the total number of rows output by all Parquet and CSV scans."""

    def get_synced_status_store():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore()

    def iter_scala_seq(sequence):
        return map(sequence.apply, range(sequence.size()))

    previous_execution_id = (
        get_synced_status_store().executionsList().last().executionId()
    )
    action()
    status_store = get_synced_status_store()
    total_rows = 0
    for execution_id in range(
        previous_execution_id + 1,
        status_store.executionsList().last().executionId() + 1,
    ):
        metric_values = {
            entry._1(): entry._2()
            for entry in iter_scala_seq(
                status_store.executionMetrics(execution_id).toSeq()
            )
        }
        scans = (
            node
            for node in iter_scala_seq(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan")
        )
        row_metrics = (
            metric
            for scan in scans
            for metric in iter_scala_seq(scan.metrics())
            if "output rows" in metric.name()
        )
        total_rows += sum(
            int(metric_values.get(row_metric.accumulatorId(), "0").replace(",", ""))
            for row_metric in row_metrics
        )
    return total_rows


def test_single_address_query_scans_small_fraction_of_stored_tables(
    spark, large_data_dir, configure
):
    configure("spark.sql.files.maxRecordsPerFile", "500")
    store = Inputs(spark, large_data_dir).stock_store(GAZETTEER)
    point = store.read(GAZETTEER).dropna().first()
    block_row_count = store.read(block_table_name(GAZETTEER)).count()
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")

    def geocode():
        assert (
            point.address_id
            in geocode_to_json(store, point.complete_address).first().reply
        )

    def look_up():
        assert (
            point.id
            in look_up_candidates(store, point.complete_address).first().candidate_ids
        )

    assert 0 < count_input_rows(spark, geocode) < block_row_count / 10
    assert 0 < count_input_rows(spark, look_up) < block_row_count / 10


def test_relinking_resumes_from_interrupted_labelling_round(
    spark, small_data_dir, monkeypatch
):
    inputs = Inputs(spark, small_data_dir)
    inputs.save(GAZETTEER)
    inputs.save(FILINGS)
    started_rounds = []

    def link_with_injected_failure(store, table, link_round, **options):
        started_rounds.append(link_round)
        if started_rounds == [1, 2]:
            raise OSError("stopped by the test")
        return link_stored_table(store, table, link_round=link_round, **options)

    def run_relink():
        return training.relink_until_stable(
            inputs.store,
            FILINGS,
            inputs.vocabulary,
            inputs.labelled_pairs.where("round_no <= 2"),
        )

    monkeypatch.setattr(training, "link_stored_table", link_with_injected_failure)
    with pytest.raises(OSError):
        run_relink()
    first_round_links = collect_sorted_tuples(
        inputs.store.read(FILINGS).where("link_round = 1")
    )
    assert (
        first_round_links
        and collect_sorted_tuples(run_relink().where("link_round = 1"))
        == first_round_links
    )
    unlinked_count = run_relink().where("address_id IS NULL").count()
    assert started_rounds == [1, 2, 2]
    assert inputs.store.properties(FILINGS)["unlinked_by_round"]["2"] == unlinked_count


def test_merge_labels_is_idempotent(spark, store, odd_data_dir):
    inputs = Inputs(spark, odd_data_dir)
    expected = run_sql(odd_data_dir, labels_sql.MERGE_LABELS)
    labels.merge_labels(store, files=inputs.table("label_files"))
    labels.merge_labels(store, pairs=inputs.table("labelled_pairs"))
    assert_same_table(
        labels.merge_labels(store, files=inputs.table("label_files")).select(
            *expected.column_names
        ),
        expected,
    )
    assert {*collect_sorted_tuples(store.read(labels.LABEL_PROBLEMS), "problem")} == {
        ("unreadable file",),
        ("incomplete entry",),
    }


def test_exported_labels_round_trip_as_plain_json(
    spark, store, odd_data_dir, configure
):
    pairs_df = Inputs(spark, odd_data_dir).table("labelled_pairs")
    labels.export_labels(store, pairs_df.withColumn("round_no", F.lit(77)))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "3000")
    assert_same_table(
        labels.export_labels(store, pairs_df),
        run_sql(odd_data_dir, labels_sql.LABELS_WRITE),
    )

    [folder] = store.folders(labels.LABEL_FILES)
    documents = {
        path.name: json.loads(path.read_bytes()) for path in Path(folder).iterdir()
    }
    assert set(documents) == {f"round_{n}.json" for n in (-1, 2, 10, 11)}
    assert all(
        list(document) == ["match", "distinct"] for document in documents.values()
    )
    columns = ["messy_address", "canonical_address", "is_match"]
    assert collect_sorted_tuples(
        parse_label_entries(read_label_folder(spark, folder)), *columns
    ) == collect_sorted_tuples(pairs_df, *columns)
    assert read_label_folder(spark, f"{folder}/missing").isEmpty()


def test_prepared_gazetteer_has_selective_block_keys(spark, data_dir):
    points = records(gazetteer.prepare_gazetteer(spark, data_dir))
    assert sorted((point["id"],) for point in points) == collect_sorted_tuples(
        gazetteer.refresh_gazetteer(spark, data_dir), "id"
    )
    assert len({point["model_id"] for point in points}) == 1
    assert sum(bool(point["block_keys"]) for point in points) > 0.95 * len(points)
    assert not any(
        point["block_keys"] for point in points if not point["complete_address"].strip()
    )
    assert max(
        Counter(key for point in points for key in point["block_keys"]).values()
    ) < 0.1 * len(points)


def test_cli_end_to_end_from_raw_files_to_links(
    spark, store, small_data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    inputs = Inputs(spark, small_data_dir)
    messy_path = tmp_path / "messy.json"
    messy_path.write_text(
        json.dumps(records(inputs.filings.select("complete_address")))
    )

    def run_cli(*args):
        cli.main(["--store", store.root, *args])

    run_cli("init", "--terms", f"{small_data_dir}/address_terms.parquet")
    run_cli(
        "gazetteer",
        "--load",
        inputs.inbox("point_archives", "archive_id", ".zip"),
        "--corners",
    )
    assert store.exists(CORNERS)
    with pytest.raises(SystemExit):
        run_cli("geocode", "--address", "1 maple st")
    assert "blocks/gazetteer does not exist" in capsys.readouterr().err

    run_cli(
        "gazetteer",
        "--train",
        "--block",
        "--pairs",
        f"{small_data_dir}/labelled_pairs.parquet",
        "--messy",
        str(messy_path),
    )
    assert load_model(store) != inputs.stock_model and store.exists(
        training.PAIR_SAMPLE
    )
    point = (
        store.read(GAZETTEER)
        .where("address_id IS NOT NULL AND complete_street_address IS NOT NULL")
        .orderBy("id")
        .first()
    )
    run_cli("geocode", "--address", point.complete_address.upper())
    assert json.loads(capsys.readouterr().out)["matches"][0]["id"] == point.id
    run_cli("geocode", "--candidates", point.complete_address)
    assert point.id in json.loads(capsys.readouterr().out)["candidate_ids"]

    upload_args = ["uploads", "--jobs", f"{small_data_dir}/upload_jobs.parquet"]
    (tmp_path / "2").mkdir()
    (tmp_path / "2" / "new.csv").write_text(
        f"Address,City,Zip\n{point.delivery_address},,\nnowhere,,\n"
    )
    run_cli(*upload_args, "--name", "kitchen inspections", "--load", str(tmp_path))
    run_cli(*upload_args, "--block", "--link")
    assert collect_sorted_tuples(
        store.read("uploads/2_kitchen_inspections"), "id", "address_id"
    ) == [(1, point.address_id), (2, None)]
    assert len(store.properties(MISSING_TABLES)["tables"]) == 3

    run_cli(
        "csv",
        str(tmp_path / "2" / "new.csv"),
        "--name",
        "One-off",
        "--address-fields",
        "address",
        "city",
        "--link",
    )
    table_name = capsys.readouterr().out.strip()
    copy_path = str(tmp_path / "copy")
    run_cli("link", table_name)
    run_cli("show", table_name, "--copy-to", copy_path)
    assert '"still_unlinked": 1' in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.parquet(copy_path), "address_id") == [
        (None,),
        (point.address_id,),
    ]
