"""From the CSV files of uploaded data sets to typed, keyed tables with a match text.

A *job* is one data set with its settings. Parsing, type inference and key checks run once over the files of
all jobs; only the final projection is per job, as each has a schema of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import column_names, compose_address, slug, slugify
from doorplate.operators.dates import recognise_dates, with_moment
from doorplate.operators.joins import lookup_join
from doorplate.operators.keys import top_per_key
from doorplate.operators.linking import LINK_COLUMNS, with_link_columns
from doorplate.operators.ordering import number_rows
from doorplate.operators.profiling import profile_values, typed_value
from doorplate.session import collect_bounded, small_frame
from doorplate.sources.csv_files import split_line_records, split_records
from doorplate.sources.files import ENCODINGS, decoded, path_of, read_exact_lines
from doorplate.storage.scratch import materialize, spread

MAX_JOBS = 10_000
MAX_LARGE_FILES = 2_000_000
FILES_NAMED_IN_REFUSAL = 20
RECORD_KEY = "record_key"
# The settings that a table of jobs may leave out.
DEFAULT_FORMAT = {"quote_char": '"', "text_encoding": "utf-8"}
_ADDED_COLUMNS = (
    "file_id",
    "record_no",
    RECORD_KEY,
    "complete_address",
    "null_cells",
    *LINK_COLUMNS,
)


@dataclass(frozen=True)
class Upload:
    """A job's settings, with names slugged, and what its files turned out to hold.

    ``field_orders`` has an entry for each column, which is None unless the column holds free-form dates.
    """

    job_id: int
    table_name: str
    key_field: str | None
    address_fields: tuple[str | None, ...]
    header: tuple[str, ...]
    types: tuple[str, ...]
    field_orders: tuple[str | None, ...]
    unreadable: str | None = None
    bad_keys: int = 0

    def position(self, name: str | None) -> int | None:
        """Index of the first column with this slug."""
        slugs = [slugify(heading) for heading in self.header]
        return slugs.index(name) if name in slugs else None

    @property
    def refusal(self) -> str | None:
        """Why the job cannot be loaded, if so."""
        named = [
            *self.address_fields,
            *([] if self.key_field is None else [self.key_field]),
        ]
        missing = [name for name in named if self.position(name) is None]
        if self.unreadable:
            return self.unreadable
        if not self.address_fields:
            return "no address fields"
        if missing:
            return f"missing columns: {missing}"
        if self.bad_keys:
            return f"{self.bad_keys} records have an empty or repeated {self.key_field}"
        return None


def job_formats(jobs: DataFrame) -> DataFrame:
    """(job_id, field_delimiter, quote_char, text_encoding, problem). A null quote_char means no quoting."""
    defaults = [
        F.lit(value).alias(name)
        for name, value in DEFAULT_FORMAT.items()
        if name not in jobs.columns
    ]
    problem = rf"""
        CASE WHEN nvl(length(field_delimiter), 0) != 1 THEN 'the delimiter is not one character'
             WHEN length(quote_char) > 1 OR quote_char IN ('\n', '\r', field_delimiter) THEN 'unusable quote character'
             WHEN nvl(text_encoding, '') NOT IN {ENCODINGS} THEN 'unknown encoding' END AS problem"""
    return jobs.select("*", *defaults).selectExpr(
        "job_id",
        "field_delimiter",
        "nullif(quote_char, '') AS quote_char",
        "text_encoding",
        problem,
    )


def parse_files(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """``split_records`` of each job's files, headers included. Files of unknown jobs or formats give nothing.

    ``files`` has file_id, job_id and either text payloads, or the columns of ``files.read_files``. A file that is not
    valid in its job's encoding gives a row with its name in ``undecodable``.
    """
    formats = job_formats(jobs).where("problem IS NULL").drop("problem")
    usable = small_frame(
        jobs.sparkSession,
        collect_bounded(formats, MAX_JOBS, "jobs"),
        formats.schema.simpleString(),
    )
    formatted = files.join(F.broadcast(usable), "job_id")
    file = ["file_id", "job_id", "field_delimiter", "quote_char"]
    if "uri" in files.columns:
        parsed = _parse_bytes(formatted, file)
    else:
        parsed = split_records(
            formatted.selectExpr(*file, "payload", "STRING(NULL) AS undecodable")
        )
    return materialize(parsed, partition_by=["job_id"])


def _parse_bytes(files: DataFrame, file: list[str]) -> DataFrame:
    """Large files are read by many tasks, as lines that add up to the very bytes that a small file gives at once."""

    def split(texts: DataFrame) -> DataFrame:
        marked = [
            "nvl(text, '?') AS payload",
            "IF(text IS NULL, file_name, NULL) AS undecodable",
        ]
        return split_records(texts.selectExpr(*file, *marked))

    encoding = F.col("text_encoding")
    parsed = split(
        files.where("NOT too_large").withColumn(
            "text", decoded(F.col("payload"), encoding, F.lit(True))
        )
    )
    large = files.where("too_large").select(*file, "uri", "file_name", encoding)
    paths = [
        path_of(row.uri)
        for row in collect_bounded(large.select("uri"), MAX_LARGE_FILES, "large files")
    ]
    if not paths:
        return parsed
    lines = lookup_join(
        read_exact_lines(files.sparkSession, paths),
        materialize(large),
        ["uri"],
        "inner",
    )
    lines = lines.withColumn(
        "text", decoded(F.col("line"), encoding, F.col("is_first"))
    )
    invalid = split(
        lines.where("text IS NULL").select(*file, "file_name", "text").distinct()
    )
    records = split_line_records(
        lines.selectExpr(*file, "split", "position", "nvl(text, '') AS line")
    )
    return parsed.unionByName(invalid).unionByName(records, allowMissingColumns=True)


def job_headers(parsed: DataFrame) -> DataFrame:
    """Each job's header: the cells and header_digest of its lowest file that has one."""
    headers = parsed.where("record_no = 0 AND undecodable IS NULL")
    return top_per_key(headers, ["job_id"], ["file_id"], 1).select(
        "job_id", "header_digest", "cells"
    )


def job_records(parsed: DataFrame) -> DataFrame:
    """The well-formed records of the files that have their job's header."""
    keys = ["job_id", "header_digest"]
    return lookup_join(
        parsed.where("record_no > 0 AND well_formed"),
        job_headers(parsed).select(*keys),
        keys,
        "left_semi",
    )


def records_set_aside(parsed: DataFrame) -> DataFrame:
    """The other records, with the reason: 'ragged' or 'other header'."""
    headers = job_headers(parsed).selectExpr("job_id", "header_digest AS job_digest")
    records = lookup_join(parsed.where("record_no > 0"), headers, ["job_id"])
    return records.where("NOT well_formed OR header_digest != job_digest").selectExpr(
        "job_id",
        "file_id",
        "record_no",
        "cells",
        "IF(well_formed, 'other header', 'ragged') AS reason",
    )


def job_columns(parsed: DataFrame) -> DataFrame:
    """(job_id, column_no, raw_name, column_name) for each job's header."""
    headings = job_headers(parsed).selectExpr(
        "job_id", "posexplode(cells) AS (position, raw_name)"
    )
    return headings.select(
        "job_id",
        F.expr("position + 1 AS column_no"),
        "raw_name",
        slug("raw_name").alias("column_name"),
    )


def job_cells(parsed: DataFrame) -> DataFrame:
    """(job_id, column_no, value) for every cell of ``job_records``, and one null value per header column."""
    cells = job_records(parsed).selectExpr(
        "job_id", "posexplode(cells) AS (position, value)"
    )
    declared = job_columns(parsed).selectExpr(
        "job_id", "column_no", "STRING(NULL) AS value"
    )
    return cells.selectExpr("job_id", "position + 1 AS column_no", "value").unionByName(
        declared
    )


def infer_schemas(parsed: DataFrame) -> DataFrame:
    """``job_columns`` with the profile and types of their values over all the job's records."""
    keys = ["job_id", "column_no"]
    return job_columns(parsed).join(profile_values(job_cells(parsed), keys), keys)


def describe_uploads(
    jobs: DataFrame,
    parsed: DataFrame,
    lossless: bool = False,
    free_form_dates: bool = False,
) -> list[Upload]:
    """Settings, schema and key check of every job.

    With ``free_form_dates``, columns that ``dates.recognise_dates`` accepts become dates or timestamps. ``lossless``
    types keep leading zeros and times of day, and leave partial dates and those in mixed order as text.
    """
    schemas = (
        _typed_columns(parsed, lossless, free_form_dates)
        .groupBy("job_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(column_no, raw_name, type, field_order))) AS columns"
            )
        )
    )
    described = jobs.join(schemas, "job_id", "left").join(
        _unreadable_jobs(jobs, parsed), "job_id", "left"
    )
    uploads = [
        Upload(
            job_id=job.job_id,
            table_name=slugify(job.job_name),
            key_field=slugify(job.key_field) if job.key_field else None,
            address_fields=tuple(name and slugify(name) for name in job.address_fields),
            header=tuple(column.raw_name for column in job.columns or ()),
            types=tuple(column.type for column in job.columns or ()),
            field_orders=tuple(column.field_order for column in job.columns or ()),
            unreadable=job.problem,
        )
        for job in sorted(collect_bounded(described, MAX_JOBS, "upload jobs"))
    ]
    bad_keys = _count_bad_keys(
        [up for up in uploads if up.key_field is not None and not up.refusal], parsed
    )
    return [
        replace(upload, bad_keys=bad_keys.get(upload.job_id, 0)) for upload in uploads
    ]


def _typed_columns(
    parsed: DataFrame, lossless: bool, free_form_dates: bool
) -> DataFrame:
    """``job_columns`` with the ``type`` to store, and the field_order of those that are read as free-form dates."""
    columns = infer_schemas(parsed).withColumn(
        "type", F.col("lossless_type" if lossless else "inferred_type")
    )
    if not free_form_dates:
        return columns.withColumn("field_order", F.lit(None).cast("string"))
    keys = ["job_id", "column_no"]
    dates = recognise_dates(spread(job_cells(parsed)), keys).where(
        "temporal_type IS NOT NULL"
    )
    if lossless:
        dates = dates.where(
            "partial_count = 0 AND field_order IS DISTINCT FROM 'mixed'"
        )
    readings = dates.selectExpr(
        *keys, "temporal_type", "nvl(field_order, 'month first') AS field_order"
    )
    return columns.join(readings, keys, "left").withColumn(
        "type", F.coalesce("temporal_type", "type")
    )


def _unreadable_jobs(jobs: DataFrame, parsed: DataFrame) -> DataFrame:
    """(job_id, problem) for the jobs with an unusable format or with files that are not in their encoding."""
    named = top_per_key(
        parsed.where("undecodable IS NOT NULL"),
        ["job_id"],
        ["file_id"],
        FILES_NAMED_IN_REFUSAL,
    )
    listed = "'not valid in the encoding: ' || array_join(sort_array(collect_list(undecodable)), ', ') AS problem"
    problems = (
        job_formats(jobs).where("problem IS NOT NULL").select("job_id", "problem")
    )
    return problems.union(named.groupBy("job_id").agg(F.expr(listed)))


def _count_bad_keys(uploads: list[Upload], parsed: DataFrame) -> dict[int, int]:
    positions = [
        (upload.job_id, upload.position(upload.key_field)) for upload in uploads
    ]
    keyed = job_records(parsed).join(
        F.broadcast(
            small_frame(parsed.sparkSession, positions, "job_id bigint, position int")
        ),
        "job_id",
    )
    keys = keyed.groupBy("job_id", F.expr("get(cells, position) AS key")).count()
    return dict(
        keys.where("key = '' OR count > 1").groupBy("job_id").sum("count").collect()
    )


def typed_table(upload: Upload, parsed: DataFrame) -> DataFrame:
    """A job's records under their slugged names and inferred types, ready to link.

    The table's key is record_key, the raw text of the key field, since texts like '1,000' and '1000' become
    equal once typed. A job without a key field gets an ``id`` by file and position. complete_address is built
    from the raw texts too, so that a zip keeps its leading zero.
    """
    records = job_records(parsed.where(F.col("job_id") == upload.job_id)).select(
        "file_id", "record_no", "cells"
    )
    if upload.key_field is None:
        records = number_rows(records, ["file_id", "record_no"], "id")
        surrogate = ["id"]
        key = F.expr("STRING(id)")
    else:
        surrogate = []
        key = F.get("cells", upload.position(upload.key_field))
    address = {
        f"_field_{i}": F.get("cells", upload.position(name))
        for i, name in enumerate(upload.address_fields)
    }
    values = [
        typed_value(F.get("cells", i), kind) for i, kind in enumerate(upload.types)
    ]
    for i, order in enumerate(upload.field_orders):
        if order:
            records = with_moment(records, F.get("cells", i), order, f"_moment_{i}")
            values[i] = F.col(f"_moment_{i}").cast(
                "date" if upload.types[i] == "date" else "timestamp_ntz"
            )
    names = column_names(upload.header, reserved=[*surrogate, *_ADDED_COLUMNS])
    table = records.withColumns(address).select(
        *surrogate,
        *(value.alias(name) for value, name in zip(values, names)),
        "file_id",
        "record_no",
        key.alias(RECORD_KEY),
        compose_address(list(address)).alias("complete_address"),
        F.expr("size(cells) - size(array_remove(cells, '')) AS null_cells"),
    )
    return with_link_columns(table)
