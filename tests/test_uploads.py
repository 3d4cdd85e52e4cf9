"""Tests for parsing, schema inference, loading and address linking of uploaded CSV datasets."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from doorplate.functions.text import column_names
from doorplate.jobs.uploads import (
    QUARANTINE,
    REJECTED_JOBS,
    RejectedUploadError,
    load_csv,
    load_uploads,
    read_upload_folder,
)
from doorplate.operators.uploads import parse_files
from doorplate.plans import gazetteer_sql, linking_sql, uploads
from doorplate.session import create_small_dataframe
from doorplate.sources.csv_files import split_records
from doorplate.sources.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_tables import write_tables

QUERIES = [
    uploads.split_ragged_rows,
    uploads.infer_upload_schemas,
    uploads.infer_free_form_dates,
    uploads.load_messy_csv,
    uploads.load_legacy_csv,
    uploads.link_uploads,
    uploads.join_tables_by_address,
]


@pytest.fixture
def jobs_and_files(any_data_dir):
    return read_table(any_data_dir, "upload_jobs"), read_table(
        any_data_dir, "upload_files"
    )


@pytest.fixture
def linked_records(any_data_dir, jobs_and_files, tmp_path):
    """Return the expected linked upload rows by running their addresses through the filings linking SQL."""
    accepted = list(brute_force.load_accepted_records(*jobs_and_files))
    filings = [dict(filing_id=i, street=record[5]) for i, record in enumerate(accepted)]
    lookup_tables = {
        name: read_table(any_data_dir, name)
        for name in ("address_points", "address_terms")
    }
    links = run_sql(
        write_tables(tmp_path, filings=filings, **lookup_tables), linking_sql.LINK_TABLE
    ).sort_by("filing_id")
    return [
        (*r[:2], *r[4:6], link["address_id"], link["match_confidence"])
        for r, link in zip(accepted, links.to_pylist())
    ]


@pytest.mark.parametrize("quote", ['"', "\\", "😀", None])
def test_split_records_matches_reference_parser_on_random_text(
    spark, monkeypatch, quote
):
    monkeypatch.setattr("doorplate.sources.csv_files.RECORDS_PER_PIECE", 2)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab"",,\n\n\r\\ é😀', k=rng.randrange(30)))
        for _ in range(1500)
    ]
    texts.append('h\n"' + 'x""' * 50_000 + '",' + "y," * 20_000)
    schema = "n int, payload string, field_delimiter string, quote_char string"
    files_df = create_small_dataframe(
        spark, [(n, text, ",", quote) for n, text in enumerate(texts)], schema
    )
    expected = [
        (n, record_no, cells)
        for n, text in enumerate(texts)
        for record_no, cells in enumerate(
            brute_force.parse_csv_records(text, ",", quote)
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(split_records(files_df), "n", "record_no", "cells"),
        expected,
    )


@pytest.mark.parametrize("max_payload_bytes", [3, 100, 10**6])
def test_parsed_records_are_independent_of_payload_size_limit(
    spark, tmp_path, monkeypatch, configure, max_payload_bytes
):
    monkeypatch.setattr("doorplate.sources.files.MAX_PAYLOAD_BYTES", max_payload_bytes)
    monkeypatch.setattr("doorplate.sources.csv_files.LINES_PER_STRETCH", 4)
    configure("spark.sql.files.maxPartitionBytes", "5000")
    configure("spark.sql.files.openCostInBytes", "100")
    rng = random.Random(4)
    alphabets = ['ab"",,\n\n\r é', 'abcdef,,,,\n\n\n\n\n\n"', "a,\n"]
    texts = [
        "\n" * 9 + "".join(rng.choices(alphabet, k=12_000)) for alphabet in alphabets
    ]
    texts += [
        "",
        "\ufeff",
        "\ufeff\n",
        "\ufeff\ufeffa",
        '\ufeff"Id",a\n2,"2 oak',
        "Id,a\n3,3 oak\r",
    ]
    texts += [
        "".join(rng.choices('a",\n\r\ufeff', k=rng.randrange(12))) for _ in range(40)
    ]
    formats = [
        (7, ",", '"', "iso-8859-1"),
        (8, ",", '"', "utf-8"),
        (9, ",", None, "utf-8"),
    ]
    expected = []
    for job_id, _, quote, encoding in formats:
        job_dir = tmp_path / "with space" / str(job_id)
        job_dir.mkdir(parents=True)
        for file_id, text in enumerate(texts):
            (job_dir / f"{file_id}--[é] 100%.csv").write_bytes(text.encode())
            rows = brute_force.parse_csv_records(
                text.encode().decode(encoding).removeprefix("\ufeff"), ",", quote
            )
            expected += [
                (job_id, file_id, i, cells, len(cells) == len(rows[0]))
                for i, cells in enumerate(rows)
            ]
    jobs_df = create_small_dataframe(
        spark,
        formats,
        "job_id bigint, field_delimiter string, quote_char string, text_encoding string",
    )
    parsed_df = parse_files(
        jobs_df, read_upload_folder(spark, str(tmp_path / "with space"), [7, 8, 9])
    )
    assert_same_rows(
        collect_sorted_tuples(
            parsed_df, "job_id", "file_id", "record_no", "cells", "well_formed"
        ),
        expected,
    )


@pytest.mark.parametrize("max_payload_bytes", [0, 10**6])
def test_invalid_byte_or_format_rejects_only_affected_job(
    spark, store, tmp_path, monkeypatch, max_payload_bytes
):
    monkeypatch.setattr("doorplate.sources.files.MAX_PAYLOAD_BYTES", max_payload_bytes)
    formats = [
        ('"', "iso-8859-1"),
        ('"', "utf-8"),
        ('"', "utf-16"),
        (",", "iso-8859-1"),
    ]
    for job_id in range(len(formats)):
        (tmp_path / str(job_id)).mkdir()
        (tmp_path / str(job_id) / "1--latin.csv").write_bytes(
            "Street\n1 Café St\n".encode("latin-1")
        )
        (tmp_path / str(job_id) / "2--plain.csv").write_bytes(b"Street\n2 Oak St\n")
    jobs = [
        (job_id, "x", None, ["street"], ",", *settings)
        for job_id, settings in enumerate(formats)
    ]
    files = read_upload_folder(spark, str(tmp_path), range(len(formats)))
    load_uploads(
        store, create_small_dataframe(spark, jobs, TABLE_SCHEMAS["legacy_jobs"]), files
    )
    assert collect_sorted_tuples(store.read("uploads/0_x"), "street") == [
        ("1 Café St",),
        ("2 Oak St",),
    ]
    assert store.properties(REJECTED_JOBS)["reasons"] == {
        "1": "not valid in the encoding: 1--latin.csv",
        "2": "unknown encoding",
        "3": "unusable quote character",
    }


def test_free_form_dates_are_parsed_only_when_enabled(store, tmp_path):
    path = tmp_path / "visits.csv"
    path.write_text(
        "Street,Seen,At,Mixed,Month,Code\n"
        "1 Oak,'Jan 5, 2020',25.12.21 7:30 PM,1/20/2020,Jul-2020,20200105\n"
        '6" Elm,,3.4.22,13/2/2020,July 6,20200106\n'
    )

    def load_and_collect(**options):
        table = load_csv(store, "visits", str(path), ["street"], quote="'", **options)
        return collect_sorted_tuples(
            store.read(table), "street", "seen", "at", "mixed", "month", "code"
        )

    expected_ts = datetime(2021, 12, 25, 19, 30)
    assert load_and_collect()[0] == (
        "1 Oak",
        "Jan 5, 2020",
        "25.12.21 7:30 PM",
        "1/20/2020",
        "Jul-2020",
        20200105,
    )
    assert load_and_collect(free_form_dates=True) == [
        (
            "1 Oak",
            date(2020, 1, 5),
            expected_ts,
            date(2020, 1, 20),
            date(2020, 7, 1),
            20200105,
        ),
        (
            '6" Elm',
            None,
            datetime(2022, 4, 3),
            date(2020, 2, 13),
            date(2000, 7, 6),
            20200106,
        ),
    ]
    assert load_and_collect(free_form_dates=True, lossless=True)[0][1:5] == (
        date(2020, 1, 5),
        expected_ts,
        "1/20/2020",
        "Jul-2020",
    )


def test_load_legacy_csv(result_of, data_dir):
    jobs = {job["job_id"]: job for job in read_table(data_dir, "legacy_jobs")}
    files = []
    for file in read_table(data_dir, "legacy_files"):
        text = file["payload"].decode(
            jobs[file["job_id"]]["text_encoding"], errors="replace"
        )
        files.append({**file, "payload": text.removeprefix("\ufeff")})
    invalid_job_ids = {file["job_id"] for file in files if "\ufffd" in file["payload"]}
    loaded_df = result_of(uploads.load_legacy_csv, data_dir)
    expected = brute_force.load_accepted_records(
        [job for job_id, job in jobs.items() if job_id not in invalid_job_ids], files
    )
    assert_same_rows(collect_sorted_tuples(loaded_df.drop("date_values")), expected)
    dates = [row["date_values"] for row in records(loaded_df)]
    assert all(
        len(values) >= 3 and all(map(datetime.fromisoformat, filter(None, values)))
        for values in dates
    )


def test_load_csv_preserves_values_and_rejects_duplicate_keys(store, tmp_path):
    path = tmp_path / "filed.txt"
    path.write_text(
        "Doc No.|Zip|At\nb|02134|2020-03-01 08:15:00\na|02134|2020-03-02 00:00:00\n"
    )
    table = load_csv(
        store, "Filed Docs", str(path), ["ZIP"], "doc no", delimiter="|", lossless=True
    )
    expected = [
        ("a", "02134", datetime(2020, 3, 2)),
        ("b", "02134", datetime(2020, 3, 1, 8, 15)),
    ]
    with pytest.raises(RejectedUploadError, match="repeated zip"):
        load_csv(store, "Filed Docs", str(path), ["ZIP"], "zip", delimiter="|")
    assert collect_sorted_tuples(store.read(table), "doc_no", "zip", "at") == expected


def test_split_ragged_rows(result_of, any_data_dir, jobs_and_files):
    jobs, files = jobs_and_files
    expected = [
        (
            file_id,
            record_no,
            job["job_id"],
            cells,
            len(cells),
            len(cells) == len(header),
        )
        for job in jobs
        for file_id, header, rows in brute_force.parse_job_files(job, files)
        for record_no, cells in enumerate(rows, start=1)
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(uploads.split_ragged_rows, any_data_dir)),
        expected,
    )


def test_infer_upload_schemas(result_of, any_data_dir, jobs_and_files):
    jobs, files = jobs_and_files
    expected = [
        (
            job["job_id"],
            i + 1,
            name,
            brute_force.slug(name),
            brute_force.inferred_type([row[2][i] for row in rows]),
            len(rows),
        )
        for job in jobs
        for header, rows in [brute_force.get_job_header_and_records(job, files)]
        for i, name in enumerate(header)
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(uploads.infer_upload_schemas, any_data_dir)),
        expected,
    )

    temporal_flags = collect_sorted_tuples(
        result_of(uploads.infer_free_form_dates, any_data_dir),
        "job_id",
        "column_no",
        "temporal_type IS NOT NULL",
    )
    assert_same_rows(
        temporal_flags,
        [(*column[:2], column[4] in ("date", "timestamp")) for column in expected],
    )


def test_load_messy_csv(result_of, any_data_dir, jobs_and_files):
    assert_same_rows(
        collect_sorted_tuples(result_of(uploads.load_messy_csv, any_data_dir)),
        brute_force.load_accepted_records(*jobs_and_files),
    )


def test_link_uploads(result_of, any_data_dir, linked_records):
    assert_same_rows(
        collect_sorted_tuples(result_of(uploads.link_uploads, any_data_dir)),
        linked_records,
    )


def test_join_tables_by_address(result_of, any_data_dir, linked_records):
    filing_counts = Counter(
        run_sql(any_data_dir, linking_sql.LINK_TABLE)["address_id"].to_pylist()
    )
    upload_counts = Counter(record[4] for record in linked_records)
    job_counts = Counter(
        address_id
        for _, address_id in {(record[0], record[4]) for record in linked_records}
    )
    points = (
        run_sql(any_data_dir, gazetteer_sql.GAZETTEER_PROJECTION)
        .sort_by([("id", "descending")])
        .to_pylist()
    )
    address_by_id = {point["address_id"]: point["complete_address"] for point in points}
    expected = [
        (
            address_id,
            address_by_id.get(address_id),
            filing_counts[address_id],
            upload_counts[address_id],
            job_counts[address_id] + (address_id in filing_counts),
        )
        for address_id in {*filing_counts, *upload_counts} - {None}
    ]
    assert_same_rows(
        collect_sorted_tuples(result_of(uploads.join_tables_by_address, any_data_dir)),
        expected,
    )


def test_load_uploads_stores_typed_table_and_rejection_reasons(spark, store):
    jobs = [
        (1, "Shops", None, ["Street", "Zip"], ";"),
        (2, "Calls", "No.", ["Street"], ";"),
        (3, "x", None, ["?"], ";"),
    ]
    shops_csv = 'Street;Zip;Sales ($);Open;Since;Note\n 1 Oak St ;02134;1,200;Y;01/02/2020;""\nragged\n2 Elm;;7;no;;a\n'
    files = [
        (1, 1, "a", shops_csv),
        (2, 1, "b", "Other\n5\n"),
        (3, 2, "c", "No.;Street\n1;a\n1;b\n;c\n2;d"),
    ]
    load_uploads(
        store,
        create_small_dataframe(spark, jobs, TABLE_SCHEMAS["upload_jobs"]),
        create_small_dataframe(spark, files, TABLE_SCHEMAS["upload_files"]),
    )

    assert records(store.read("uploads/1_shops").where("id = 1")) == [
        dict(
            id=1,
            street=" 1 Oak St ",
            zip=2134.0,
            sales=1200,
            open=True,
            since=date(2020, 1, 2),
            note=None,
            file_id=1,
            record_no=1,
            record_key="1",
            complete_address="1 oak st 02134",
            null_cells=1,
            address_id=None,
            match_confidence=None,
        )
    ]
    assert collect_sorted_tuples(store.read(QUARANTINE)) == [
        (1, 1, 2, ["ragged"], "ragged"),
        (1, 2, 1, ["5"], "other header"),
    ]
    assert store.properties(REJECTED_JOBS)["reasons"] == {
        "2": "3 records have an empty or repeated no",
        "3": "missing columns: ['']",
    }


def test_column_names_never_collide():
    headers = ["Street Name (Full)", "ZIP+4", "street-name full", "", "ID"]
    expected = [
        "street_name_full",
        "zip+4",
        "street_name_full__3",
        "column__4",
        "id__5",
    ]
    assert column_names(headers, reserved=["id"]) == expected
