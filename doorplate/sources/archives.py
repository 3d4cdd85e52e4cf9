"""Extract zip archives on the executors, from rows with an archive_id and a payload or uri.

Python handles only what Spark cannot: decompressing members, reading DBF headers and unpacking binary coordinates.
Records are emitted undecoded, in size-limited chunks, so Spark can distribute even one huge archive across many tasks.
A corrupt archive yields a single row with ``problem`` set instead of failing the job.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorplate.functions.geometry import RINGS_TYPE
from doorplate.session import register_pickle_by_value, get_shuffle_partitions
from doorplate.sources.files import resolve_task_filesystem
from doorplate.storage.scratch import materialize

register_pickle_by_value(__name__)

SHAPEFILE_SUFFIXES = (".dbf", ".shp", ".shx")
BYTES_PER_RUN = 1 << 20

_MEMBERS_SCHEMA = """
    archive_id bigint, problem string,
    member_no int, member_name string, suffix string, size_bytes bigint, sha256 string, chosen boolean"""
_RECORD_BATCH_SCHEMA = f"""
    archive_id bigint, problem string,
    fields array<struct<raw_name: string, dbf_type: string, width: int, decimals: int, start: int>>,
    first_record_no bigint, records array<binary>, shapes array<{RINGS_TYPE}>"""

# Exceptions raised by the zip, compression and binary decoders on corrupt, encrypted or unsupported input.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_SHAPE_HEADER_BYTES = 100
_POLYGON_SHAPE_TYPE = 5


def list_members(archives: DataFrame) -> DataFrame:
    """List each shapefile member's position, name, size and digest; ``chosen`` flags the last member per suffix."""

    def describe_members(
        archive: ZipFile, base_row: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        last_by_suffix = {entry.filename[-4:]: entry for entry in archive.infolist()}
        members = [
            {
                **base_row,
                "member_no": position,
                "member_name": entry.filename,
                "suffix": entry.filename[-4:],
                "size_bytes": entry.file_size,
                "sha256": _compute_digest(archive.open(entry)),
                "chosen": entry is last_by_suffix[entry.filename[-4:]],
            }
            for position, entry in enumerate(archive.infolist(), start=1)
            if entry.filename.endswith(SHAPEFILE_SUFFIXES)
        ]
        yield pa.RecordBatch.from_pylist(members, schema)

    return materialize(_flat_map_archives(archives, describe_members, _MEMBERS_SCHEMA))


def unpack_records(archives: DataFrame, with_shapes: bool = False) -> DataFrame:
    """Extract chunks of raw records from each archive's last .dbf member, with header fields and optional shapes.

    An empty table yields one empty chunk. ``sources.dbase`` parses the chunks into typed rows.
    """

    def read_chunks(
        archive: ZipFile, base_row: dict, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        entry = _get_verified_last_member(archive, ".dbf")
        shape_files = [
            archive.open(_get_verified_last_member(archive, suffix))
            for suffix in (".shp", ".shx")
            if with_shapes
        ]
        dbf_file = archive.open(entry)
        fields, record_count, record_bytes = _read_dbf_header(dbf_file)
        if (
            actual_count := (entry.file_size - dbf_file.tell()) // record_bytes
        ) < record_count:
            raise EOFError(
                f"the table ends after {actual_count} of {record_count} records"
            )
        records_per_chunk = BYTES_PER_RUN // record_bytes
        for records_read in range(0, max(record_count, 1), records_per_chunk):
            data = dbf_file.read(
                min(records_per_chunk, record_count - records_read) * record_bytes
            )
            records = [
                data[end - record_bytes : end]
                for end in range(record_bytes, len(data) + 1, record_bytes)
            ]
            chunk = {
                **base_row,
                "fields": fields,
                "first_record_no": records_read + 1,
                "records": records,
                "shapes": [],
            }
            batch = pa.RecordBatch.from_pylist([chunk], schema)
            if with_shapes:
                shapes = _read_next_shapes(*shape_files, len(records)).cast(
                    schema.field("shapes").type
                )
                batch = batch.set_column(
                    schema.get_field_index("shapes"), "shapes", shapes
                )
            yield batch

    chunks = _flat_map_archives(archives, read_chunks, _RECORD_BATCH_SCHEMA)
    return materialize(
        chunks.repartition(
            get_shuffle_partitions(archives.sparkSession),
            "archive_id",
            "first_record_no",
        )
    )


def get_archive_errors(unpacked: DataFrame) -> DataFrame:
    """Return (archive_id, problem) for each archive that could not be read."""
    return unpacked.where("problem IS NOT NULL").select("archive_id", "problem")


def _flat_map_archives(archives: DataFrame, read_archive, schema_ddl: str) -> DataFrame:
    """Apply ``read_archive`` to each archive and return its rows, or an error row if the archive is corrupt."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, payload, uri in zip(*batch.columns):
                base_row = {"archive_id": archive_id.as_py()}
                source = (
                    io.BytesIO(payload.as_py())
                    if payload.is_valid
                    else _open_file(uri.as_py())
                )
                try:
                    with source, ZipFile(source) as archive:
                        yield from read_archive(archive, base_row, arrow_schema)
                except _CORRUPT_ARCHIVE_ERRORS as error:
                    if isinstance(error, OSError) and not payload.is_valid:
                        # This is a filesystem error, not a corrupt archive, so let Spark retry the task.
                        raise
                    yield pa.RecordBatch.from_pylist(
                        [{**base_row, "problem": str(error) or repr(error)}],
                        arrow_schema,
                    )

    uri_expr = "uri" if "uri" in archives.columns else "STRING(NULL)"
    return archives.selectExpr("archive_id", "payload", uri_expr).mapInArrow(
        process_partition, spark_schema
    )


def _open_file(uri: str) -> BinaryIO:
    fs, path = resolve_task_filesystem(uri)
    return fs.open_input_file(path)


def _compute_digest(member: BinaryIO) -> str:
    digest = hashlib.sha256()
    while chunk := member.read(BYTES_PER_RUN):
        digest.update(chunk)
    return digest.hexdigest()


def _get_verified_last_member(archive: ZipFile, suffix: str) -> ZipInfo:
    """Return the last member with ``suffix``, read in full to verify its checksum and size before emitting records."""
    entries = [entry for entry in archive.infolist() if entry.filename.endswith(suffix)]
    if not entries:
        raise ValueError(f"no {suffix} member")
    with archive.open(entries[-1]) as member:
        actual_size = sum(map(len, iter(lambda: member.read(BYTES_PER_RUN), b"")))
    if actual_size < entries[-1].file_size:
        raise EOFError(f"the {suffix} member is shorter than the archive states")
    return entries[-1]


def _read_dbf_header(dbf_file: BinaryIO) -> tuple[list[dict], int, int]:
    """Read a dBASE III file's fields, record count and record width, leaving the stream at the first record."""
    record_count, header_bytes, record_bytes = struct.unpack(
        "<4xIHH20x", dbf_file.read(32)
    )
    descriptors = dbf_file.read(max(header_bytes - 32, 0))
    fields, offset = [], 1
    for name, type_code, width, decimals in struct.iter_unpack(
        "<11sc4xBB14x", descriptors[: len(descriptors) // 32 * 32]
    ):
        if name.startswith(b"\r"):
            break
        raw_name = name.partition(b"\0")[0].decode("latin-1")
        dbf_type = type_code.decode("latin-1")
        fields.append(
            dict(
                raw_name=raw_name,
                dbf_type=dbf_type,
                width=width,
                decimals=decimals,
                start=offset,
            )
        )
        offset += width
    if not fields or offset > record_bytes:
        raise ValueError("not a dBASE table")
    return fields, record_count, record_bytes


def _read_next_shapes(shp_file: BinaryIO, shx_file: BinaryIO, count: int) -> pa.Array:
    """Read the next ``count`` indexed shapes into a single-element Arrow array listing each shape's rings."""
    index_data = _read_at(
        shx_file, max(shx_file.tell(), _SHAPE_HEADER_BYTES), 8 * count
    )
    index_entries = struct.iter_unpack(">II", index_data[: len(index_data) // 8 * 8])
    shapes = [
        _parse_rings(_read_at(shp_file, 2 * offset + 8, 2 * word_count))
        for offset, word_count in index_entries
    ]
    rings = [ring for shape in shapes for ring in shape]
    points = np.concatenate([np.empty((0, 2)), *rings])
    nested = pa.StructArray.from_arrays([points[:, 0], points[:, 1]], ["x", "y"])
    for level in (rings, shapes, [shapes]):
        nested = pa.ListArray.from_arrays(
            list(accumulate(map(len, level), initial=0)), nested
        )
    return nested


def _read_at(member: BinaryIO, offset: int, size: int) -> bytes:
    """Read ``size`` bytes at ``offset``.

    Skips forward by reading because, in some Python versions, ``seek`` is unreliable while another member is open.
    """
    if offset < member.tell():
        member.seek(0)
    while member.tell() < offset and member.read(
        min(offset - member.tell(), BYTES_PER_RUN)
    ):
        pass
    return member.read(size)


def _parse_rings(content: bytes) -> list[np.ndarray]:
    """Parse a polygon record's rings into point arrays. Return an empty list for other or malformed records."""
    if len(content) < 44:
        return []
    shape_type, ring_count, point_count = struct.unpack_from("<i32xII", content)
    points_offset = 44 + 4 * ring_count
    if (
        shape_type != _POLYGON_SHAPE_TYPE
        or not ring_count
        or len(content) < points_offset + 16 * point_count
    ):
        return []
    ring_starts = struct.unpack_from(f"<{ring_count}I", content, 44)
    points = np.frombuffer(content, "<f8", 2 * point_count, points_offset).reshape(
        -1, 2
    )
    return [
        points[start:end]
        for start, end in zip(ring_starts, [*ring_starts[1:], point_count])
    ]
