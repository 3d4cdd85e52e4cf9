"""Pure Python reference implementations of the loading jobs, used to compute expected results."""

import io
import re
import struct
import zipfile
from datetime import datetime


def slug(name):
    return "_".join(re.findall(r"[^\t !-*,-/:-@\[-`{-}]+", name.lower()))


def read_zip_entries(payload):
    """Return (name, content) for each entry, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return None


def get_last_members_by_suffix(payload):
    return {name[-4:]: content for name, content in read_zip_entries(payload) or []}


def parse_dbf_fields(dbf):
    fields, pos = [], 32
    while dbf[pos] != 13:
        fields.append(
            (
                dbf[pos : pos + 11].rstrip(b"\0").decode(),
                chr(dbf[pos + 11]),
                dbf[pos + 16],
                dbf[pos + 17],
            )
        )
        pos += 32
    return fields


def parse_dbf_records(dbf):
    """Yield (record_no, raw values keyed by field slug) for each non-deleted record."""
    record_count, header_length, record_length = struct.unpack_from("<IHH", dbf, 4)
    for n in range(record_count):
        record = io.BytesIO(dbf[header_length + n * record_length :][:record_length])
        if record.read(1) != b"*":
            yield n + 1, {
                slug(f[0]): record.read(f[2]).decode("latin-1").strip(" ")
                for f in parse_dbf_fields(dbf)
            }


def try_cast_value(text, data_type):
    parsers = {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": lambda value: {"t": True, "y": True, "f": False, "n": False}.get(
            value.lower()
        ),
        "date": lambda value: datetime.strptime(value, "%Y%m%d").date(),
        "timestamp_ntz": lambda value: datetime.strptime(value, "%Y%m%d"),
    }
    try:
        return parsers[data_type](text) if text else None
    except ValueError:
        return None


def parse_shape_rings(members, record_no):
    pos = 2 * struct.unpack_from(">i", members[".shx"], 92 + 8 * record_no)[0] + 8
    shp = members[".shp"]
    if struct.unpack_from("<i", shp, pos)[0] != 5:
        return []
    ring_count, point_count = struct.unpack_from("<2i", shp, pos + 36)
    ring_starts = [*struct.unpack_from(f"<{ring_count}i", shp, pos + 44), point_count]
    points = [
        struct.unpack_from("<2d", shp, pos + 44 + 4 * ring_count + 16 * n)
        for n in range(point_count)
    ]
    return [points[ring_starts[n] : ring_starts[n + 1]] for n in range(ring_count)]


def read_archive_records(archives, types, with_shapes=False):
    """Yield the records of all archives as dicts, oldest archive first."""
    for archive in sorted(archives, key=lambda archive: archive["archive_id"]):
        members = get_last_members_by_suffix(archive["payload"])
        if members.keys() >= ({".dbf", ".shp", ".shx"} if with_shapes else {".dbf"}):
            for record_no, raw in parse_dbf_records(members[".dbf"]):
                values = {
                    name: try_cast_value(raw.get(slug(name)), data_type)
                    for name, data_type in types.items()
                }
                shape = (
                    {"rings": parse_shape_rings(members, record_no)}
                    if with_shapes
                    else {}
                )
                yield {
                    "archive_id": archive["archive_id"],
                    "record_no": record_no,
                    **values,
                    **shape,
                }


def get_latest_by_id(rows):
    return list(
        {row["objectid"]: row for row in rows if row["objectid"] is not None}.values()
    )


def parse_csv_records(text, delimiter, quote='"'):
    rows = []
    cells = [""]
    in_quotes = False
    at_cell_start = True
    row_started = False
    pos = 0
    while pos < len(text):
        character, pos = text[pos], pos + 1
        if in_quotes and character == quote and text[pos : pos + 1] == quote:
            cells[-1], pos = cells[-1] + quote, pos + 1
        elif character == quote and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
            at_cell_start = False
            row_started = True
        elif not in_quotes and character == delimiter:
            cells = [*cells, ""]
            at_cell_start = True
            row_started = True
        elif not in_quotes and character == "\n":
            rows += [cells] * row_started
            cells = [""]
            at_cell_start = True
            row_started = False
        elif in_quotes or text[pos - 1 : pos + 1] != "\r\n":
            cells[-1], at_cell_start, row_started = cells[-1] + character, False, True
    return rows + [cells] * row_started


def parse_job_files(job, files):
    """Yield (file_id, header, records) for each of the job's files that has a header."""
    for file in sorted(files, key=lambda file: file["file_id"]):
        if file["job_id"] == job["job_id"] and len(job["field_delimiter"]) == 1:
            if rows := parse_csv_records(
                file["payload"], job["field_delimiter"], job.get("quote_char", '"')
            ):
                yield file["file_id"], rows[0], rows[1:]


def get_job_header_and_records(job, files):
    """Return the job's header and (file_id, record_no, cells) for each record that conforms to it."""
    parsed_files = list(parse_job_files(job, files))
    header = parsed_files[0][1] if parsed_files else []
    return header, [
        (file_id, record_no, cells)
        for file_id, file_header, rows in parsed_files
        for record_no, cells in enumerate(rows, start=1)
        if file_header == header and len(cells) == len(header)
    ]


def load_accepted_records(jobs, files):
    """Yield (job_id, table_name, file_id, record_no, record_key, complete_address, null_cells) for accepted jobs."""
    for job in jobs:
        header, rows = get_job_header_and_records(job, files)
        names = [slug(name) for name in header]
        if not job["address_fields"] or {
            *map(slug, filter(None, [*job["address_fields"], job["key_field"]]))
        } - {*names}:
            continue
        keys = [str(n + 1) for n in range(len(rows))]
        if job["key_field"]:
            keys = [cells[names.index(slug(job["key_field"]))] for _, _, cells in rows]
        if len(set(keys) - {""}) == len(keys):
            for key, (file_id, record_no, cells) in zip(keys, rows):
                address = " ".join(
                    cells[names.index(slug(name))].lower().strip(" ")
                    for name in job["address_fields"]
                )
                yield job["job_id"], slug(
                    job["job_name"]
                ), file_id, record_no, key, address, cells.count("")


def inferred_type(values):
    def parse_datetime(text):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S"):
            try:
                return datetime.strptime(text.replace("T", " "), fmt)
            except ValueError:
                continue

    non_empty = [value for value in values if value]
    numbers = [value.replace(",", "").strip(" ") for value in non_empty]
    type_matches = {
        "boolean": all(
            value.lower() in ("yes", "y", "true", "t", "no", "n", "false", "f")
            for value in values
        ),
        "integer": all(
            re.fullmatch(r"[+-]\d+|[1-9]\d*|0+", number) for number in numbers
        ),
        "float": all(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", number) for number in numbers
        ),
        "timestamp": all(
            parse_datetime(v) and parse_datetime(v).time() != datetime.min.time()
            for v in non_empty
        ),
        "date": all(map(parse_datetime, non_empty)),
    }
    return next(
        (data_type for data_type, matches in type_matches.items() if matches), "string"
    )
