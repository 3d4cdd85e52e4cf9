"""Read whole files into rows and write rows out as files.

Downloads may be stored in a folder or in a table's payload column. Format readers expect the table form:
``read_files`` builds it from a folder, and ``write_payload_files`` does the reverse.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.operators.joins import lookup_join
from doorplate.operators.ordering import with_row_number
from doorplate.session import register_pickle_by_value, create_small_dataframe
from doorplate.storage import filesystem
from doorplate.storage.scratch import count_input_files, materialize

register_pickle_by_value(__name__)

MAX_PAYLOAD_BYTES = 64 * 1024**2
ENCODINGS = ("utf-8", "iso-8859-1")
BYTE_ORDER_MARK = "\ufeff"
_ID_SEPARATOR = "--"


class MixedFileNamingError(ValueError):
    """Raised when only some files in a folder have an id prefix, so they cannot be ordered by recency."""


def read_files(
    spark: SparkSession, path: str, suffix: str, always_whole: bool = False
) -> DataFrame:
    """Read a file, or a folder's files ending in ``suffix``, into one row per file.

    Returns (file_id, uri, file_name, modified_at, payload, too_large). If every name has an id prefix, as in
    '17--north.zip', that number is the file_id. If none does, files are numbered from oldest to newest.
    Unless ``always_whole`` is set, files flagged too_large have a null payload and must be read from their uri.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    raw_files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{suffix}"
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_name",
        "unix_millis(modificationTime) AS modified_at",
        "content AS payload",
        "false AS too_large",
        "length",
    )
    too_large = F.col("length") > MAX_PAYLOAD_BYTES
    id_prefix = F.regexp_extract(
        "file_name", rf"\A(-?[0-9]+){_ID_SEPARATOR}", 1
    ).try_cast("bigint")
    count_exprs = F.count("*"), F.count_if(too_large), F.count(id_prefix)
    file_count, oversized_count, prefixed_count = raw_files.agg(*count_exprs).first()
    # Spark's reader skips zero-byte files. Add them back so failed downloads do not go unnoticed.
    if file_count < count_input_files(raw_files):
        empty_files = [
            (*file, b"", False, 0)
            for file in filesystem.list_empty_files(spark, path, suffix)
        ]
        raw_files = raw_files.union(
            create_small_dataframe(spark, empty_files, raw_files.schema.simpleString())
        )
        file_count, oversized_count, prefixed_count = raw_files.agg(
            *count_exprs
        ).first()
    if 0 < prefixed_count < file_count:
        raise MixedFileNamingError(
            f"only {prefixed_count} of the {file_count} files in {path} are named like '17{_ID_SEPARATOR}name'"
        )
    if oversized_count and not always_whole:
        oversized_files = raw_files.where(too_large).withColumns(
            {"payload": F.lit(None), "too_large": F.lit(True)}
        )
        raw_files = raw_files.where(~too_large).unionByName(oversized_files)
    modified_at_utc = F.expr("convert_timezone('UTC', timestamp_millis(modified_at))")
    files = raw_files.withColumn("modified_at", modified_at_utc).drop("length")
    if prefixed_count == file_count:
        return files.select(id_prefix.alias("file_id"), "*")
    sort_keys = ["modified_at", "uri"]
    file_ids = materialize(
        with_row_number(files.select(*sort_keys), sort_keys, "file_id").drop(
            "modified_at"
        )
    )
    return files.join(file_ids, "uri").select("file_id", *files.columns)


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files of any size as (uri, file_size, split, position, line); split and position give line order."""
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Splits and positions depend on the cluster size at read time, so materialize them to keep them stable.
    return materialize(lines)


def read_exact_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as (uri, split, position, is_first, line), with binary lines that concatenate to the original file.

    The line reader strips line feeds and a UTF-8 byte order mark (BOM). Comparing the file size with the total line
    length, counting one line feed per line, reveals whether the file had a BOM and whether it ended in a line feed.
    """
    lines = read_lines(spark, paths).withColumn("place", F.struct("split", "position"))
    bom = BYTE_ORDER_MARK.encode()
    file_stats = lines.groupBy("uri").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.expr("max(file_size) - sum(octet_length(line) + 1) AS lacking"),
    )
    bom_prefix = F.when(F.expr("place = first AND lacking > 0"), bom).otherwise(b"")
    line_ending = F.when(
        F.expr("place = last") & F.col("lacking").isin(-1, len(bom) - 1), b""
    ).otherwise(b"\n")
    line = F.concat(bom_prefix, F.col("line").cast("binary"), line_ending).alias("line")
    lines_with_stats = lookup_join(lines, materialize(file_stats), ["uri"], "inner")
    return lines_with_stats.select(
        "uri", "split", "position", F.expr("place = first AS is_first"), line
    )


def decode_bytes(data: Column, encoding: Column, is_file_start: Column) -> Column:
    """Decode bytes in one of the ``ENCODINGS``, or return null if invalid. Strips one UTF-8 BOM at the file start."""
    bom = BYTE_ORDER_MARK.encode()
    without_bom = F.when(
        is_file_start & F.startswith(data, F.lit(bom)),
        F.substr(data, F.lit(len(bom) + 1)),
    )
    utf8_text = F.try_validate_utf8(without_bom.otherwise(data).cast("string"))
    return F.when(encoding == "utf-8", utf8_text).when(
        encoding == "iso-8859-1", F.decode(data, "ISO-8859-1")
    )


def uri_to_spark_path(uri: str) -> str:
    """Percent-decode a URI and escape glob characters so Spark's readers match exactly this file."""
    return re.sub(r"([*?{}\[\]\\])", r"\\\1", unquote(uri))


def write_payload_files(
    files: DataFrame,
    folder: str,
    id_column: str,
    suffix: str,
    subfolder_column: str | None = None,
) -> str:
    """Write each row's payload to a file on the executors, named so that ``read_files`` assigns it the same id.

    If ``subfolder_column`` is given, files are grouped into subfolders by its values. Returns ``folder``.
    """
    folder_uri = filesystem.make_folder(files.sparkSession, folder)
    sanitized_stem = F.regexp_replace(
        F.substring_index("file_name", suffix, 1), "[^A-Za-z0-9_-]", "_"
    )
    stem = (
        F.left(sanitized_stem, F.lit(100))
        if "file_name" in files.columns
        else F.lit("file")
    )
    file_name = F.concat(
        F.col(id_column).cast("string"), F.lit(_ID_SEPARATOR), stem, F.lit(suffix)
    )
    path = (
        F.concat_ws("/", subfolder_column, file_name) if subfolder_column else file_name
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, payload in zip(*batch.columns):
                with new_file(folder_uri, relative_path.as_py()) as output:
                    output.write(payload.as_buffer())
            yield batch.select(["path"])

    output_files = files.select(path.alias("path"), F.col("payload").cast("binary"))
    output_files.mapInArrow(write_partition, "path string").write.save(
        format="noop", mode="append"
    )
    return folder


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path, for use inside a Python task."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


@contextmanager
def new_file(folder_uri: str, relative: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it on success, so task failures and retries are safe."""
    fs, folder = resolve_task_filesystem(folder_uri)
    path = posixpath.join(folder, relative)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path) as output:
        yield output
    fs.move(temp_path, path)
