"""Typed tables from the record runs of ``archives.unpack_records``: zipped DBF files and shapefiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier, text_literal
from doorplate.functions.text import slug, slugify
from doorplate.functions.values import DECIMAL_PATTERN
from doorplate.operators.joins import lookup_join
from doorplate.session import collect_bounded

MAX_COLUMNS = 5_000
POSITION_COLUMNS = ("archive_id", "record_no")

_HEADER_TYPE_SQL = """
    CASE WHEN dbf_type = 'D' THEN 'date'
         WHEN dbf_type = 'L' THEN 'boolean'
         WHEN dbf_type = 'F' OR dbf_type = 'N' AND (width > 10 OR decimals > 0) THEN 'double'
         WHEN dbf_type = 'N' THEN 'bigint'
         ELSE 'string' END"""

_ROUNDED_DECIMAL_SQL = rf"bround(try_cast(regexp_substr(<cell>, r'\A{DECIMAL_PATTERN}\z') AS DECIMAL(38, 18)))"
_ISO_DATE_SQL = r"regexp_replace(regexp_substr(<cell>, r'\A(?!0000)[0-9]{8}\z'), '(....)(..)(..)', '$1-$2-$3')"
# How the trimmed text (<cell>) of a <field> is read as each type; text that does not fit gives null.
_CAST_SQL_BY_TYPE = {
    "string": "nullif(<cell>, '')",
    "bigint": (
        r"CASE WHEN <cell> RLIKE r'\A[+-]?[0-9]++\z' THEN try_cast(<cell> AS BIGINT) "
        "WHEN <field>.dbf_type = 'F' OR <field>.width > 10 OR <field>.decimals > 0 "
        f"THEN try_cast({_ROUNDED_DECIMAL_SQL} AS BIGINT) END"
    ),
    "double": rf"try_cast(regexp_substr(<cell>, r'\A{DECIMAL_PATTERN}\z') AS DOUBLE)",
    "boolean": "CASE WHEN <cell> IN ('T', 't', 'Y', 'y') THEN true WHEN <cell> IN ('F', 'f', 'N', 'n') THEN false END",
    "date": f"try_cast({_ISO_DATE_SQL} AS DATE)",
    "timestamp_ntz": f"try_cast({_ISO_DATE_SQL} AS TIMESTAMP_NTZ)",
}


def get_header_fields(runs: DataFrame) -> DataFrame:
    """One row per field of each file's header, with the column name and type that it stands for."""
    fields = runs.where("first_record_no = 1").selectExpr(
        "archive_id", "posexplode(fields) AS (position, field)"
    )
    return fields.selectExpr(
        "archive_id", "position + 1 AS field_no", "field.*"
    ).withColumns(
        {"column_name": slug("raw_name"), "data_type": F.expr(_HEADER_TYPE_SQL)}
    )


def compare_headers(runs: DataFrame) -> DataFrame:
    """``header_fields`` with ``in_all_files``: whether every file has that column with that type."""
    fields = get_header_fields(runs)
    file_count = runs.where("first_record_no = 1").count()
    columns = fields.groupBy("column_name", "data_type").agg(
        (F.count_distinct("archive_id") == file_count).alias("in_all_files")
    )
    return lookup_join(fields, columns, ["column_name", "data_type"])


def parse_typed_records(
    runs: DataFrame, declared: Mapping[str, str] | None = None
) -> DataFrame:
    """Every record not flagged deleted, with its ``POSITION`` and one column per field of any file.

    Columns in ``declared`` are always present and are read as the type given there, so that one file with a
    wider id field cannot turn everyone's ids into doubles. The others are typed by the headers.
    """
    return _records(runs, declared or {}, retype={}, extra=[])


def parse_shape_records(
    runs: DataFrame, srid: int, declared: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``typed_records``, with each record's ``rings`` and ``srid``. Numbers are doubles, dates timestamps."""
    retype = {"bigint": "double", "date": "timestamp_ntz"}
    return _records(
        runs,
        declared or {},
        retype,
        ["coalesce(entry.shapes, array()) AS rings", f"{int(srid)} AS srid"],
    )


def _records(
    runs: DataFrame,
    declared: Mapping[str, str],
    retype: Mapping[str, str],
    extra: list[str],
) -> DataFrame:
    named = _with_column_names(runs.where("problem IS NULL"))
    slugs = [slugify(name) for name in declared]
    found = {
        name: retype.get(kind, kind)
        for name, kind in _merge_column_types(named).items()
        if name not in slugs
    }
    types = {**declared, **found}
    # Where each output column lies in this file's records is looked up once per run, not once per record.
    wanted = f"array({', '.join(map(text_literal, [*slugs, *found]))})"
    slots = f"transform({wanted}, name -> get(fields, INT(array_position(names, name)) - 1)) AS slots"
    entries = named.selectExpr("*", slots).selectExpr(
        "archive_id",
        "first_record_no",
        "slots",
        "posexplode(arrays_zip(records, shapes)) AS (position, entry)",
    )
    live = entries.where("substring(entry.records, 1, 1) != BINARY('*')").selectExpr(
        "archive_id",
        "first_record_no + position AS record_no",
        "entry",
        "slots",
        "transform(slots, s -> trim(decode(substring(entry.records, s.start + 1, s.width), 'ISO-8859-1'))) AS cells",
    )
    values = [
        _CAST_SQL_BY_TYPE[kind]
        .replace("<cell>", f"cells[{i}]")
        .replace("<field>", f"slots[{i}]")
        for i, kind in enumerate(types.values())
    ]
    columns = (f"{value} AS {identifier(name)}" for name, value in zip(types, values))
    return live.selectExpr(*POSITION_COLUMNS, *columns, *extra)


def _with_column_names(runs: DataFrame) -> DataFrame:
    """Add ``names``: the fields' slugs, with the position appended to any that could not name a column."""
    taken = ", ".join(map(text_literal, ["", *POSITION_COLUMNS, "rings", "srid"]))
    unique = f"""transform(slugs, (name, i) ->
        IF(name IN ({taken}) OR array_position(slugs, name) <= i, concat(name, '__', STRING(i + 1)), name))"""
    return runs.withColumn("slugs", F.transform("fields.raw_name", slug)).withColumn(
        "names", F.expr(unique)
    )


def _merge_column_types(named: DataFrame) -> dict[str, str]:
    """For each column of any file, a type that holds its values from all files."""
    fields = named.where("first_record_no = 1").selectExpr(
        "inline(arrays_zip(names, fields))"
    )
    kinds = (
        fields.select("names", "fields.*")
        .groupBy("names")
        .agg(F.collect_set(F.expr(_HEADER_TYPE_SQL)))
    )
    return {
        name: (
            found[0]
            if len(found) == 1
            else "double" if set(found) == {"bigint", "double"} else "string"
        )
        for name, found in sorted(
            collect_bounded(kinds, MAX_COLUMNS, "different columns in the DBF files")
        )
    }
