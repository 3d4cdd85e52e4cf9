"""Tests for ingesting zipped DBF files and shapefiles and loading the gazetteer and footprints from them."""

import hashlib
import os

import pytest

from doorplate.jobs.deliveries import EmptyDeliveryError
from doorplate.jobs.footprints import find_footprints, load_footprints
from doorplate.jobs.gazetteer import (
    build_gazetteer,
    find_points,
    ingest_points,
    load_delivery,
    merge_delivery,
)
from doorplate.plans import (
    footprints,
    footprints_sql,
    gazetteer,
    gazetteer_sql,
    linking,
)
from doorplate.plans.inputs import Inputs
from doorplate.plans.inputs_sql import LINKS
from doorplate.sources.files import MixedFileNamingError
from doorplate.sources.label_files import (
    parse_label_entries,
    get_label_errors,
    read_label_folder,
)
from doorplate.sources.schemas import FOOTPRINT_TYPES, POINT_TYPES
from tests import brute_force
from tests.binary_formats import build_dbf_bytes, build_zip_bytes
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_tables import write_tables

QUERIES = [
    gazetteer.zip_members,
    gazetteer.dbf_schemas,
    gazetteer.dbf_ingest,
    gazetteer.build_gazetteer,
    gazetteer.refresh_gazetteer,
    gazetteer.update_block_table,
    linking.relink_after_refresh,
    footprints.shapefile_ingest,
    footprints.load_footprints,
]


def read_expected_points(input_dir):
    return brute_force.get_latest_by_id(
        brute_force.read_archive_records(
            read_table(input_dir, "point_archives"), POINT_TYPES
        )
    )


@pytest.fixture
def refreshed_dir(any_data_dir, tmp_path):
    """Return a directory of input tables with the delivery upserted into address_points by brute force."""
    points = brute_force.get_latest_by_id(
        read_table(any_data_dir, "address_points") + read_expected_points(any_data_dir)
    )
    other_tables = {
        name: read_table(any_data_dir, name) for name in ("filings", "address_terms")
    }
    return write_tables(tmp_path, address_points=points, **other_tables)


def test_zip_members(result_of, any_data_dir):
    expected = [
        (
            kind,
            archive["archive_id"],
            member_no,
            name,
            name[-4:],
            len(content),
            hashlib.sha256(content).hexdigest(),
            is_selected,
        )
        for kind, table in (("points", "point_archives"), ("shapes", "shape_archives"))
        for archive in read_table(any_data_dir, table)
        for entries in [brute_force.read_zip_entries(archive["payload"]) or []]
        for member_no, (name, content) in enumerate(entries, start=1)
        for is_selected in [
            not any(
                later_name.endswith(name[-4:]) for later_name, _ in entries[member_no:]
            )
        ]
        if name[-4:] in (".dbf", ".shp", ".shx")
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(gazetteer.zip_members, any_data_dir)), expected
    )


def test_dbf_schemas(result_of, any_data_dir):
    def to_spark_type(dbf_type, width, decimals):
        is_double = dbf_type == "F" or dbf_type == "N" and (width > 10 or decimals)
        return (
            "double"
            if is_double
            else {"D": "date", "L": "boolean", "N": "bigint"}.get(dbf_type, "string")
        )

    members_by_archive = {
        a["archive_id"]: brute_force.get_last_members_by_suffix(a["payload"])
        for a in read_table(any_data_dir, "point_archives")
    }
    headers = {
        archive_id: brute_force.parse_dbf_fields(members[".dbf"])
        for archive_id, members in members_by_archive.items()
        if ".dbf" in members
    }
    common_fields = set.intersection(
        *(
            {(brute_force.slug(f[0]), to_spark_type(*f[1:])) for f in h}
            for h in headers.values()
        )
    )
    expected = [
        (
            archive_id,
            field_no,
            name,
            slug,
            *type_spec,
            to_spark_type(*type_spec),
            (slug, to_spark_type(*type_spec)) in common_fields,
        )
        for archive_id, header in headers.items()
        for field_no, (name, *type_spec) in enumerate(header, start=1)
        for slug in [brute_force.slug(name)]
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(gazetteer.dbf_schemas, any_data_dir)), expected
    )


def test_dbf_ingest(result_of, any_data_dir):
    raw_df = result_of(gazetteer.dbf_ingest, any_data_dir)
    column_types = {
        **POINT_TYPES,
        "field_chk": "boolean",
        "elev_ft": "double",
        "batch_no": "double",
    }
    expected = brute_force.read_archive_records(
        read_table(any_data_dir, "point_archives"), column_types
    )
    assert_same_rows(
        collect_sorted_tuples(raw_df),
        ([row[name] for name in raw_df.columns] for row in expected),
    )


def test_build_gazetteer(result_of, any_data_dir, tmp_path):
    gazetteer_df = result_of(gazetteer.build_gazetteer, any_data_dir)
    decoded_dir = write_tables(
        tmp_path, address_points=read_expected_points(any_data_dir)
    )
    assert_same_table(
        gazetteer_df,
        run_sql(decoded_dir, gazetteer_sql.GAZETTEER_PROJECTION).select(
            gazetteer_df.columns
        ),
    )


def test_refresh_gazetteer(result_of, any_data_dir, refreshed_dir):
    columns = ["id", "address_id", "complete_address", "longitude", "latitude"]
    old, new = (
        {
            row["id"]: row
            for row in run_sql(input_dir, gazetteer_sql.GAZETTEER_PROJECTION)
            .select(columns)
            .to_pylist()
        }
        for input_dir in (any_data_dir, refreshed_dir)
    )
    change_kinds = {
        key: "added" if key not in old else "same" if old[key] == row else "changed"
        for key, row in new.items()
    }
    delivered_ids = {point["objectid"] for point in read_expected_points(any_data_dir)}
    expected = [
        (
            *row.values(),
            change_kinds[key] if key in delivered_ids else "kept",
            old.get(key, {}).get("complete_address"),
        )
        for key, row in new.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(gazetteer.refresh_gazetteer, any_data_dir)),
        expected,
    )


def test_update_block_table(result_of, any_data_dir, refreshed_dir):
    old, new = (
        {
            tuple(row.values())
            for row in run_sql(input_dir, gazetteer_sql.BLOCK_GAZETTEER).to_pylist()
        }
        for input_dir in (any_data_dir, refreshed_dir)
    )
    expected = [(*row, "insert" if row in new else "delete") for row in old ^ new]
    assert_same_rows(
        collect_sorted_tuples(result_of(gazetteer.update_block_table, any_data_dir)),
        expected,
    )


def test_relink_after_refresh(result_of, any_data_dir, refreshed_dir):
    links_sql = f"""
        WITH {LINKS}
        SELECT filing_id, canonical_id, address_id, match_confidence FROM linked WHERE address_id NOT NULL"""
    already_linked_ids = set(run_sql(any_data_dir, links_sql)["filing_id"].to_pylist())
    expected = [
        row.values()
        for row in run_sql(refreshed_dir, links_sql).to_pylist()
        if row["filing_id"] not in already_linked_ids
    ]
    new_links = collect_sorted_tuples(
        result_of(linking.relink_after_refresh, any_data_dir)
    )
    assert expected
    assert_same_rows((row[:4] for row in new_links), expected)
    old_ids = {
        point["objectid"] for point in read_table(any_data_dir, "address_points")
    }
    assert all(
        (change_kind == "added") == (point_id not in old_ids)
        for _, point_id, _, _, change_kind in new_links
    )


def test_shapefile_ingest(result_of, any_data_dir):
    raw_df = result_of(footprints.shapefile_ingest, any_data_dir)
    archives = read_table(any_data_dir, "shape_archives")
    expected = []
    for row in brute_force.read_archive_records(
        archives, {**FOOTPRINT_TYPES, "objectid": "double"}, with_shapes=True
    ):
        points = [point for ring in row["rings"] for point in ring]
        # Sort NaN above all other values to match SQL ordering.
        xs, ys = (
            sorted((p[axis] for p in points), key=lambda v: (v != v, v)) or [None]
            for axis in (0, 1)
        )
        expected.append(
            [
                *(row[name] for name in raw_df.columns[:9]),
                len(row["rings"]),
                len(points),
                xs[0],
                ys[0],
                xs[-1],
                ys[-1],
            ]
        )
    assert_same_rows(collect_sorted_tuples(raw_df), expected)


def test_stored_footprints_have_every_attribute(
    spark, result_of, store, any_data_dir, tmp_path
):
    def is_valid_shape(rings):
        all_closed = all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
        return (
            rings
            and all_closed
            and all(
                0 <= value <= 3e6 for ring in rings for point in ring for value in point
            )
        )

    raw_rows = list(
        brute_force.read_archive_records(
            read_table(any_data_dir, "shape_archives"),
            FOOTPRINT_TYPES,
            with_shapes=True,
        )
    )
    decoded_dir = write_tables(
        tmp_path,
        building_shapes=brute_force.get_latest_by_id(
            r for r in raw_rows if is_valid_shape(r["rings"])
        ),
    )
    expected = run_sql(decoded_dir, footprints_sql.CURATE_FOOTPRINTS)
    result_df = result_of(footprints.load_footprints, any_data_dir)
    assert_same_table(result_df, expected.select(result_df.columns))

    stored_df = load_footprints(
        store, Inputs(spark, any_data_dir).inbox("shape_archives", "archive_id", ".zip")
    )
    assert len(stored_df.columns) == 44
    assert_same_table(stored_df.drop("geom"), expected.select(stored_df.columns[:-1]))
    assert {*collect_sorted_tuples(stored_df, "geom.srid")} == {(4326,)}
    assert (
        store.read("reports/footprints/set_aside").count()
        == len(raw_rows) - expected.num_rows
    )

    footprint = expected.to_pylist()[0]
    bbox = [
        footprint[bound]
        for bound in ("min_longitude", "min_latitude", "max_longitude", "max_latitude")
    ]
    matched_ids = collect_sorted_tuples(
        find_footprints(
            store, bbox[0] - 1e-7, bbox[1] - 1e-7, bbox[2] + 1e-7, bbox[3] + 1e-7
        ),
        "id",
    )
    assert (footprint["id"],) in matched_ids and len(matched_ids) < expected.num_rows


def test_ingests_handcrafted_dbf_file(store, tmp_path):
    dbf_bytes = (
        bytes.fromhex(
            "037c0101 03000000 6100 0900"
            + "00" * 20
            + "4e414d45 00000000000000 43 00000000 05 00"
            + "00" * 14
            + "4e2e4f2e 00000000000000 4e 00000000 03 00"
            + "00" * 14
        )
        + b"\r Caf\xe9  12*gone   7  a b  -3\x1a"
    )
    (tmp_path / "hand.zip").write_bytes(build_zip_bytes(("hand.dbf", dbf_bytes)))
    raw_df = ingest_points(store, str(tmp_path), declared={})
    assert raw_df.dtypes[2:] == [("n_o", "bigint"), ("name", "string")]
    assert collect_sorted_tuples(raw_df) == [(1, 1, 12, "Café"), (1, 3, -3, "a b")]


def test_load_reports_rejected_input_and_is_idempotent(store, tmp_path, monkeypatch):
    monkeypatch.setattr("doorplate.sources.archives.BYTES_PER_RUN", 64)
    monkeypatch.setattr("doorplate.sources.files.MAX_PAYLOAD_BYTES", 220)
    fields = [("OBJECTID", "N", 5, 0), ("PIN", "C", 8, 0), ("SIZE", "N", 4, 0)]
    older_dbf = build_dbf_bytes(
        fields, [[n, "old", n] for n in range(20)] + [[None, "none", 0]]
    )
    newer_dbf = build_dbf_bytes(
        [*fields[:2], ("size", "N", 4, 1)], [[3, "first", 0.5], [3, "last", 1.5]]
    )
    # Simulate corruption by flipping one bit of the checksum in the ZIP central directory.
    corrupt_zip = bytearray(
        build_zip_bytes(
            ("p.dbf", build_dbf_bytes(fields, [[n, "bad", 0] for n in range(5000)]))
        )
    )
    corrupt_zip[corrupt_zip.rindex(b"PK\x01\x02") + 16] ^= 1
    for mtime_offset, (name, payload) in enumerate(
        {
            "z": build_zip_bytes(("p.dbf", older_dbf)),
            "a": build_zip_bytes(("p.dbf", newer_dbf)),
            "m": corrupt_zip,
        }.items()
    ):
        (tmp_path / f"{name}.zip").write_bytes(payload)
        os.utime(tmp_path / f"{name}.zip", (1e9 + mtime_offset, 1e9 + mtime_offset))

    initial_rows = collect_sorted_tuples(build_gazetteer(store, str(tmp_path)))
    assert len(initial_rows) == 20 and len(initial_rows[0]) == 56
    assert collect_sorted_tuples(find_points(store, pin="last"), "id") == [(3,)]
    assert dict(store.read("raw_points").dtypes)["size"] == "double"
    assert collect_sorted_tuples(
        store.read("reports/raw_points/unreadable_archives"), "archive_id"
    ) == [(3,)]
    assert collect_sorted_tuples(store.read("reports/gazetteer/set_aside")) == [
        (1, 4, 3, "superseded"),
        (1, 21, None, "no id"),
        (2, 1, 3, "superseded"),
    ]

    rerun_df = merge_delivery(store, load_delivery(store, str(tmp_path)))
    assert {row["change_kind"] for row in records(rerun_df)} == {"same"}
    assert collect_sorted_tuples(store.read("gazetteer")) == initial_rows

    (tmp_path / "empty").mkdir()
    with pytest.raises(EmptyDeliveryError):
        build_gazetteer(store, str(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        build_gazetteer(store, str(tmp_path / "mistyped"))
    assert collect_sorted_tuples(store.read("gazetteer")) == initial_rows


def test_truncated_dbf_and_zero_byte_archive_are_skipped_and_reported(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("doorplate.sources.archives.BYTES_PER_RUN", 64)
    dbf_bytes = build_dbf_bytes([("OBJECTID", "N", 5, 0)], [[n] for n in range(100)])
    # Simulate corruption: a valid archive containing a truncated DBF file, and a zero-byte download.
    payloads = [
        build_zip_bytes(("p.dbf", dbf_bytes[:400])),
        b"",
        build_zip_bytes(("p.dbf", dbf_bytes)),
    ]
    for archive_id, payload in enumerate(payloads):
        (tmp_path / f"{archive_id}--points.zip").write_bytes(payload)
    assert (
        collect_sorted_tuples(ingest_points(store, str(tmp_path)), "archive_id")
        == [(2,)] * 100
    )
    assert collect_sorted_tuples(
        store.read("reports/raw_points/unreadable_archives")
    ) == [
        (0, "the table ends after 55 of 100 records"),
        (1, "File is not a zip file"),
    ]

    (tmp_path / "unnumbered.zip").write_bytes(payloads[2])
    with pytest.raises(MixedFileNamingError):
        ingest_points(store, str(tmp_path))


def test_empty_label_file_is_reported(spark, tmp_path):
    (tmp_path / "lost.json").touch()
    (tmp_path / "notes.txt").touch()
    errors_df = get_label_errors(
        parse_label_entries(read_label_folder(spark, str(tmp_path)))
    )
    assert collect_sorted_tuples(errors_df, "file_id", "problem") == [
        (1, "unreadable file")
    ]
