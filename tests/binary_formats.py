"""Writers for zip, dBASE III and shapefile bytes, used to build test input."""

import io
import struct
import warnings
import zipfile


def build_zip_bytes(*members) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_dbf_bytes(fields, rows, deleted=()) -> bytes:
    """Build a .dbf file. ``fields`` are (name, type, width, decimals); ``deleted`` holds the deleted row indexes."""
    record_length = 1 + sum(field[2] for field in fields)
    content = struct.pack(
        "<4BIHH20x", 3, 124, 1, 1, len(rows), 33 + 32 * len(fields), record_length
    )
    for name, field_type, size, decimals in fields:
        content += struct.pack(
            "<11sc4xBB14x", name.encode("latin-1"), field_type.encode(), size, decimals
        )
    content += b"\r"
    for index, row in enumerate(rows):
        content += b"*" if index in deleted else b" "
        for value, (_, field_type, size, _) in zip(row, fields, strict=True):
            text = "" if value is None else str(value)
            content += (text.ljust(size) if field_type == "C" else text.rjust(size))[
                :size
            ].encode("latin-1", "replace")
    return content + b"\x1a"


def build_shapefile_bytes(shapes) -> tuple[bytes, bytes]:
    """Return the .shp and .shx content. Each shape is a list of rings of (x, y), a single point, or None."""
    body = index = b""
    for record_no, shape in enumerate(shapes, start=1):
        if shape is None:
            content = struct.pack("<i", 0)
        elif isinstance(shape, tuple):
            content = struct.pack("<idd", 1, *shape)
        else:
            points = [point for ring in shape for point in ring]
            ring_starts = [sum(map(len, shape[:n])) for n in range(len(shape))]
            content = struct.pack(
                f"<i32x2i{len(shape)}i", 5, len(shape), len(points), *ring_starts
            )
            content += b"".join(struct.pack("<dd", *point) for point in points)
        index += struct.pack(">2i", (100 + len(body)) // 2, len(content) // 2)
        body += struct.pack(">2i", record_no, len(content) // 2) + content

    def add_header(content):
        return (
            struct.pack(">i20xi", 9994, 50 + len(content) // 2)
            + struct.pack("<2i64x", 1000, 5)
            + content
        )

    return add_header(body), add_header(index)
