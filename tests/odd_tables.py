"""Generate a directory of edge-case input tables. All data, including the corrupted files, is synthetic.

Low-cardinality streets and house numbers produce many ties and near matches. The data is skewed so that one address
accounts for a third of each table.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorplate.sources.schemas import TABLE_SCHEMAS
from tests.binary_formats import build_dbf_bytes, build_shapefile_bytes, build_zip_bytes

VOCABULARY = {
    "city": {"elmton": "elmton", "oakby": "oakby", "o'hare": "ohare", "a+b": "ab"},
    "direction": {
        "n": "n",
        "north": "n",
        "s": "s",
        "south": "s",
        "w": "w",
        "west": "w",
    },
    "state": {"il": "il", "ill": "il"},
    "street_type": {
        "ave": "ave",
        "avenue": "ave",
        "pl": "pl",
        "st": "st",
        "street": "st",
    },
    "unit": {"apt": "apt", "floor": "fl", "unit": "unit"},
}
LARGE_ID = 2**60
NAN, INFINITY = float("nan"), float("inf")

_NUMBERS = ["10", "12", "14", "198", "202", "204", "007"]
_STREETS = [
    "maple",
    "mapel",
    "mable",
    "maple park",
    "42nd",
    "43rd",
    "42",
    "st louis",
    "avenue n",
    "ö",
    "éé😀le",
    "south",
]
_ZIPS = [
    "60601",
    "60602",
    "60603",
    "60604",
    "60605",
    "60606",
    "60607",
    "02134-1234",
    None,
    None,
]
_MALFORMED_ADDRESSES = [
    None,
    "",
    " ",
    "\t\n",
    "'",
    '"10 n maple st"',
    "'\"12 maple\"'",
    "10",
    "10 n",
    "1234567890 maple",
    "p.o. box 7",
]
_MALFORMED_ADDRESSES += [
    "10\xa0n maple,st.",
    "10 \n n maple",
    "12 " + "long " * 700,
    "12 # 4",
    "10 60601",
    "１０ maple",
    "10 a:b\\c",
]
_NUMERIC_STRINGS = [
    "1,200",
    "007",
    "000",
    "-007",
    "+5",
    " 12 ",
    ".5",
    "5.",
    "1e2",
    "NaN",
    "-inf",
    "5f",
    "9" * 19,
    "1\n",
    ",",
    "0,1",
]
_DATETIME_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "02/03/2024",
    "2024-03-10T02:30:00",
    "2024-01-02 00:00:00",
    "2024-01-02 junk",
]
_DATETIME_STRINGS += [
    "08:15:00",
    "2015",
    "13/01/2024",
    "2024-01-02 25:00:00",
    "12/31/1999 23:59:59",
    "1582-10-10",
    None,
    "",
]


def write_tables(output_dir, **tables) -> str:
    """Write every input table as Parquet. Tables with no rows provided are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def build_term_rows():
    return [
        dict(term=t, kind=kind, standard=s)
        for kind, terms in VOCABULARY.items()
        for t, s in terms.items()
    ]


def write_edge_case_tables(output_dir, seed=1) -> str:
    rng = random.Random(seed)
    pairs = list(_generate_labelled_pairs(rng))
    return write_tables(
        output_dir,
        address_terms=build_term_rows(),
        address_points=list(_generate_points(rng)),
        filings=list(_generate_filings(rng)),
        geocode_requests=list(_generate_requests(rng)),
        building_shapes=list(_generate_buildings(rng)),
        labelled_pairs=pairs,
        label_files=list(_generate_label_files(rng, pairs)),
        point_archives=_build_archive_rows(_generate_point_archives(rng)),
        shape_archives=_build_archive_rows(_generate_shape_archives(rng)),
        upload_jobs=_UPLOAD_JOBS,
        upload_files=list(_generate_upload_files(rng)),
        grid_points=list(_generate_points(rng)),
    )


def build_rectangle(x, y, width, height, clockwise=True):
    ring = [(x, y), (x, y + height), (x + width, y + height), (x + width, y), (x, y)]
    return ring if clockwise else ring[::-1]


def build_label_entry(messy, canonical):
    return {
        "__class__": "tuple",
        "__value__": [{"complete_address": messy}, {"complete_address": canonical}],
    }


def _address(rng):
    """Return a random address as (number, direction, street, type, unit, city, zip)."""
    if rng.random() < 1 / 3:
        return (
            "10",
            "N",
            "Maple",
            "St",
            rng.choice([None, "apt 1", "apt 2"]),
            "Elmton",
            rng.choice(_ZIPS),
        )
    options = [
        _NUMBERS,
        ["n", "North", "S", None],
        _STREETS,
        ["st", "Street", "AVE", None],
        [None, None, "#4", "2nd floor"],
    ]
    return (
        *map(rng.choice, options),
        rng.choice(["elmton", "O'Hare", "a+b oakby", None]),
        rng.choice(_ZIPS),
    )


def _join_address_parts(parts):
    return " ".join(filter(None, parts))


def _generate_address_text(rng):
    return (
        rng.choice(_MALFORMED_ADDRESSES)
        if rng.random() < 0.2
        else _join_address_parts(_address(rng))
    )


def _coordinate(rng):
    if rng.random() < 0.1:
        return rng.choice([None, NAN, INFINITY, -5.0, 1e150])
    return 1000 + rng.randrange(1200) + 0.25


def _generate_points(rng):
    for n in rng.sample(range(400), 400):
        number, direction, street, street_type, unit, city, zip_code = _address(rng)
        x, y = (
            (1500.25, 1500.25) if n % 3 == 0 else (_coordinate(rng), _coordinate(rng))
        )
        degree_strings = [None, " -87.5 ", "n/a", "NaN", "1e999", "4.1e1", "5d", "0"]
        yield dict(
            objectid=rng.choice([n, n + LARGE_ID, -n - 1]),
            addressid=rng.choice(
                [None, "HOT", "HOT", "", f"A{n}", f"A{n}", f"A{n}", f"a{n % 7} "]
            ),
            addrno=rng.choice([int(number)] * 9 + [None, -2, LARGE_ID]),
            addrnocom=number,
            stnameprd=direction,
            stnameprt=rng.choice([None] * 9 + [" Old "]),
            stname=street,
            stnamepot=street_type,
            subaddcom=unit,
            uspspn=city,
            uspsst="IL",
            zip5=zip_code,
            cmpaddabrv=(
                rng.choice(_MALFORMED_ADDRESSES)
                if n % 11 == 0
                else f" {_join_address_parts([number, direction, street, street_type, unit])}"
            ),
            addrlastli=rng.choice(
                [_join_address_parts([city, "IL", zip_code])] * 9 + [None]
            ),
            xposition=x,
            yposition=y,
            longitude=rng.choice(degree_strings),
            latitude=rng.choice(degree_strings),
            pin=rng.choice([None, "", "01", "01", "1", f"p{n % 40}"]),
            edittime=rng.choice([None, date(2020, 2, 29), date(1, 1, 1)]),
            comment=rng.choice([None, 'say "hi"\\\n']),
        )


def _generate_filings(rng):
    for n in range(600):
        number, direction, street, street_type, unit, city, zip_code = _address(rng)
        number = rng.choice(
            [number] * 6
            + [
                "55",
                "55",
                f"{number}-04",
                f"{number}-8",
                "12-999999999",
                f"{number} 1/2",
            ]
        )
        is_malformed = n % 9 == 0
        yield dict(
            filing_id=rng.choice([n, n + LARGE_ID]),
            filer_id=rng.choice([None, 1, 1, n % 30]),
            house_no=None if is_malformed else number,
            street=(
                rng.choice(_MALFORMED_ADDRESSES)
                if is_malformed
                else _join_address_parts([direction, street, street_type])
            ),
            unit_no=None if is_malformed else unit,
            city=None if is_malformed else city,
            state_code=None if is_malformed else rng.choice([None, "ILL."]),
            zip=None if is_malformed else zip_code,
            parcel_no=rng.choice([None, "", " ", "01", "01", "001", f"p{n % 50}"]),
            doc_kind=rng.choice(["0", "1"]),
            amount=rng.choice(_NUMERIC_STRINGS + [None, ""]),
            fee=rng.choice(_NUMERIC_STRINGS),
            exempt=rng.choice(["Y", "no", " t", "TRUE", "", None, "1"]),
            verified=rng.choice(["Y", "no", "F"]),
            filed_on=rng.choice(_DATETIME_STRINGS),
            recorded_at=rng.choice(_DATETIME_STRINGS),
            closed_at=rng.choice(["2024-01-02 00:00:00", "2024-01-02 10:00:00", None]),
            remarks=rng.choice(["02134", "60601"]),
            address_id=rng.choice([None] * 12 + ["HOT", "gone", "", f"A{n % 400}"]),
            match_confidence=rng.choice([None, None, 0.5]),
        )


def _generate_requests(rng):
    for n in range(300):
        request = dict(
            request_id=rng.choice([n, n + LARGE_ID]),
            received_at=datetime(2024, 3, 9, 22)
            + timedelta(minutes=30 * rng.randrange(120), microseconds=n % 2),
            caller=rng.choice([None, "app", "App", "web"]),
            address=_generate_address_text(rng),
        )
        yield from [request] * (150 if n == 7 else rng.choice([1, 1, 1, 2]))


def _generate_rings(rng):
    x = 1000 + 10 * rng.randrange(120)
    y = 1000 + 10 * rng.randrange(120)
    width, height = (rng.choice([0, 10, 30, 50, 250, 900]) for _ in "xy")
    outer = build_rectangle(x, y, width, height)
    hole = build_rectangle(x + 2, y + 2, width / 2, height / 2, clockwise=False)
    triangle = [(x, y), (x + 7, y + 301), (x + 293, y + 11), (x, y)]
    valid_shapes = [
        [outer],
        [outer],
        [outer[::-1]],
        [outer, hole],
        [outer, hole, hole, triangle],
        [triangle, outer],
    ]
    invalid_shapes = [
        None,
        [],
        [[]],
        [outer[:-1]],
        [outer, outer[:2]],
        [build_rectangle(-1, y, 5, 5)],
        [build_rectangle(x, y, NAN, 5)],
    ]
    return rng.choice(valid_shapes * 4 + invalid_shapes)


def _generate_buildings(rng):
    numbers = [
        10.0,
        10.0,
        12.0,
        14.0,
        198.0,
        204.0,
        2.5,
        11.5,
        0.0,
        -3.0,
        None,
        NAN,
        1e18,
        1e30,
    ]
    ring_overrides = {
        0: [build_rectangle(0, 0, 9000, 9000)],
        1: [None],
        2: [[None] * 4],
        3: [[(None, 1.0)] * 4],
    }
    ring_overrides[4] = [build_rectangle(0.0001, 1 / 3, 1e-5, 7)]
    for n in range(200):
        yield dict(
            objectid=rng.choice([n, n + LARGE_ID]),
            bldg_id=rng.choice(numbers),
            bldg_statu=rng.choice(["ACTIVE", None]),
            f_add1=rng.choice(numbers),
            t_add1=rng.choice(numbers),
            pre_dir1=rng.choice(["N", " s", "", None]),
            st_name1=rng.choice(["MAPLE", "MAPLE", " old maple", "42ND", "", None]),
            st_type1=rng.choice(["ST", None]),
            bldg_name2=rng.choice(
                [None, "", " ", '"', '""', "a\\", "#x", "é, ü", '\0"\0']
            ),
            comments=rng.choice(
                [None, "a\nb", "a\r\nb", "a\rb", ' "q", \t', "\n", "null"]
            ),
            stories=rng.choice(numbers),
            bldg_creat=rng.choice(
                [None, datetime(2024, 3, 10, 2, 30, 0, 123456), datetime(1, 1, 1)]
            ),
            x_coord=1500.0 if n % 3 == 0 else _coordinate(rng),
            y_coord=1500.0 if n % 3 == 0 else _coordinate(rng),
            shape_area=rng.choice([None, 0.1 + 0.2, NAN, -INFINITY]),
            rings=ring_overrides[n] if n in ring_overrides else _generate_rings(rng),
        )


def _generate_labelled_pairs(rng):
    messy, canonical = (
        [_generate_address_text(rng) or "" for _ in range(90)] + [' "q"\\\r\n 😀']
        for _ in range(2)
    )
    for n in rng.sample(range(250), 250):
        yield dict(
            pair_id=rng.choice([n, n + LARGE_ID]),
            round_no=rng.choice([-1, 2, 2, 10]) if n else 11,
            messy_address=rng.choice(messy[: 4 if n % 3 == 0 else None]),
            canonical_address=rng.choice(canonical[: 4 if n % 3 == 0 else None]),
            is_match=rng.random() < 0.5,
        )


def _generate_label_files(rng, pairs):
    invalid_entries = [
        None,
        5,
        "text",
        {},
        build_label_entry("a", None),
        build_label_entry("a", 5),
        {"__value__": [{"complete_address": "a"}]},
    ]
    invalid_entries += [
        {"__value__": [{"complete_address": "a"}] * 3},
        {"__value__": ["a", "b"]},
    ]
    entries = [
        build_label_entry(pair["messy_address"], pair["canonical_address"])
        for pair in pairs[:30]
    ] + invalid_entries
    well_formed = [
        json.dumps(
            {name: rng.choices(entries, k=8) for name in ("distinct", "match")},
            indent=rng.choice([None, 1]),
        )
        for _ in range(10)
    ]
    well_formed += [
        json.dumps({"match": None, "distinct": entries[:2]}, ensure_ascii=False),
        "{}",
    ]
    malformed = [
        "",
        "null",
        well_formed[0][:-9],
        well_formed[0] + "x",
        well_formed[0] + "]",
        f"[{well_formed[0]}]",
        f"{well_formed[0]},{well_formed[1]}",
    ]
    for n, payload in enumerate(well_formed + malformed):
        yield dict(
            file_id=n - 3,
            saved_at=datetime(2024, 5, rng.randint(1, 3)),
            payload=payload,
        )


def _build_archive_rows(payloads):
    return [
        dict(
            archive_id=n + LARGE_ID * (n % 2),
            file_name="../odd name*.zip",
            fetched_at=datetime(2024, 1, 1),
            payload=payload,
        )
        for n, payload in enumerate(payloads)
    ]


def _generate_point_archives(rng):
    for n in range(6):
        fields = [
            ("OBJECTID", "N", 19 if n % 2 else 10, 0),
            ("AddressID", "C", 8, 0),
            ("cmpaddabrv", "C", 40, 0),
        ]
        fields += [
            ("ADDRLASTLI", "C", 20 + n, 0),
            ("EDITTIME", "D", 8, 0),
            ("LONGITUDE", "C", 9, 0),
        ]
        fields += [
            ("Field Chk", "L", 1, 0),
            ("ELEV-FT", "F", 8, 2),
            ("Own.Field", "NC"[n == 3], 6, n % 2),
        ][: n + 1]
        rows = [
            [
                rng.choice(
                    [
                        None,
                        5,
                        5,
                        rng.randrange(450),
                        rng.randrange(450),
                        LARGE_ID + 1 if n % 2 else 1,
                    ]
                ),
                rng.choice([None, f"N{n}", " a  b"]),
                rng.choice(
                    [
                        None,
                        "55 N Maple St",
                        "55 s mäple",
                        _join_address_parts(_address(rng)[:5]),
                    ]
                ),
                "Elmton IL 60601",
                rng.choice([None, "20240229", "20230229", "00000000"]),
                rng.choice([None, "-87.5", "n/a"]),
                rng.choice("TtYyFfNn? "),
                rng.choice([None, "12.50", "****", "1e2"]),
                "7",
            ][: len(fields)]
            for _ in range(0 if n == 4 else 30)
        ]
        field_order = rng.sample(range(len(fields)), len(fields))
        dbf_bytes = build_dbf_bytes(
            [fields[i] for i in field_order],
            [[row[i] for i in field_order] for row in rows],
            deleted={2, 29},
        )
        yield build_zip_bytes(
            ("d/", b""),
            ("d/p.dbf", b"draft"),
            ("d/p.dbf", dbf_bytes),
            ("P.DBF", b"other"),
        )
    yield from (
        b"",
        b"not a zip",
        build_zip_bytes(("p.dbf", dbf_bytes))[:-30],
        build_zip_bytes(("readme.txt", b"")),
        build_zip_bytes(),
    )


def _generate_shape_archives(rng):
    fields = [
        ("OBJECTID", "N", 9, 0),
        ("F_ADD1", "N", 12, 3),
        ("T_ADD1", "F", 8, 1),
        ("ST_NAME1", "C", 12, 0),
    ]
    fields += [
        ("STORIES", "N", 6, 1),
        ("BLDG_CREAT", "D", 8, 0),
        ("ORIG_BLDG_", "N", 5, 0),
    ]
    for _ in range(3):
        options = [
            [None, *range(40)],
            [10, 198, 0, None],
            [10, 204, "x"],
            ["MAPLE", " Dé  Witt"],
            [2.5, 3.5],
            [None, 20200229],
            [9],
        ]
        dbf_bytes = build_dbf_bytes(
            fields, [list(map(rng.choice, options)) for _ in range(30)], deleted={0}
        )
        shp_bytes, shx_bytes = build_shapefile_bytes(
            [(1.0, 2.0), (1.0, 2.0), *(_generate_rings(rng) for _ in range(28))]
        )
        yield build_zip_bytes(
            ("a/b.shx", shx_bytes),
            ("b.dbf", dbf_bytes),
            ("old.shp", b""),
            ("a/b.shp", shp_bytes),
        )
    yield from (build_zip_bytes(("b.shx", shx_bytes), ("b.dbf", dbf_bytes)), b"PK")


_UPLOAD_JOBS = [
    dict(
        zip(
            ("job_id", "job_name", "key_field", "address_fields", "field_delimiter"),
            settings,
        )
    )
    for settings in [
        (1, "Permits (A)", "Permit #", ["site-address", " ZIP+4"], ","),
        (2, "permits a", "", ["Site Address"], "|"),
        (LARGE_ID, "../é tabs", None, ["zip+4", "site address", "zip+4"], "\t"),
        (4, "repeated key", "paid?", ["site address"], "\\"),
        (5, "no such column", None, ["street"], ","),
        (6, "no address", None, [], ","),
        (7, "no files", None, ["site address"], ","),
        (8, "long delimiter", None, ["site address"], "||"),
        (9, "only a header", "permit", ["site address"], "😀"),
    ]
]


def _generate_upload_files(rng):
    delimiters = {job["job_id"]: job["field_delimiter"] for job in _UPLOAD_JOBS} | {
        99: ","
    }
    header = [
        "Permit #",
        '"Site Address"',
        "ZIP+4",
        "Paid?",
        "paid",
        "",
        "Address ID",
        "id",
        "When",
    ]
    for file_id, job_id in enumerate(
        [1, 1, 1, 1, 2, 2, LARGE_ID, LARGE_ID, 4, 5, 6, 8, 9, 99]
    ):
        delimiter = delimiters[job_id]
        quoting_cases = [
            "",
            '""',
            f'"a{delimiter}b"',
            '"a""b"',
            '"x\r\n\ny"',
            '6" pipe',
            '"a"b"',
            "c\rd",
            " e ",
        ]
        lines = [delimiter.join(header[::-1] if file_id == 3 else header)]
        for n in range(0 if job_id == 9 else 25):
            cells = [
                f"{file_id}{n:03}",
                _join_address_parts(_address(rng)[:5]),
                rng.choice(["02134", "", "60601"]),
                rng.choice("YN"),
            ]
            cells += [
                *rng.choices(quoting_cases, k=4),
                rng.choice(["01/02/2024", "2024-01-02 10:00:00", ""]),
            ]
            lines.append(
                delimiter.join(
                    rng.choice([cells] * 9 + [cells[:-1], cells + [""], [], ['""']])
                )
            )
        trailing_text = rng.choice(["", "\n", "\r\n\r\n", f'\n1{delimiter}"open\n'])
        payload = (
            rng.choice(["", "\n"])
            + rng.choice(["\n", "\r\n"]).join(lines)
            + trailing_text
        )
        yield dict(
            file_id=file_id,
            job_id=job_id,
            file_name="same.csv",
            payload=payload if file_id else "\n",
        )
