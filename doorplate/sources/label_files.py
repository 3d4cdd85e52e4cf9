"""Read and write JSON label files, which hold ``match`` and ``distinct`` arrays of labelled address pairs.

An entry is {"__class__": "tuple", "__value__": [{"complete_address": messy}, {"complete_address": canonical}]}.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.functions.evaluation import evaluate_once
from doorplate.operators.joins import lookup_join
from doorplate.operators.ordering import with_row_number
from doorplate.session import register_pickle_by_value, create_small_dataframe
from doorplate.sources.files import (
    new_file,
    read_files,
    read_lines,
    resolve_task_filesystem,
)
from doorplate.sources.schemas import TABLE_SCHEMAS
from doorplate.storage import filesystem
from doorplate.storage.scratch import make_scratch_folder

register_pickle_by_value(__name__)

# Parse entries individually so that a malformed entry does not invalidate the whole array. Addresses are read
# as variants because a string field would silently coerce numbers and objects to strings.
_DOCUMENT_SCHEMA = (
    "struct<match: array<string>, `distinct`: array<string>, _end_of_file: boolean>"
)
_ENTRY_SCHEMA = "struct<__value__: array<struct<complete_address: variant>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPENING = '{"match": ['
_MIDDLE = '], "distinct": ['
_CLOSING = "]}"


def read_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's JSON files as (file_id, saved_at, payload). A missing folder (no labels yet) yields no rows."""
    if not filesystem.exists(spark, folder):
        return create_small_dataframe(spark, [], TABLE_SCHEMAS["label_files"])
    files_df = read_files(spark, folder, ".json", always_whole=True)
    return files_df.selectExpr("file_id", "modified_at AS saved_at", "STRING(payload)")


def read_address_array(spark: SparkSession, path: str) -> DataFrame:
    """Read the complete_address column from files that each contain a JSON array of records."""
    return spark.read.json(
        path, "complete_address string", multiLine=True, mode="FAILFAST"
    )


def parse_label_entries(files_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into one row per entry: is_match, entry_no, both addresses and the file's other columns.

    ``problem`` is set for incomplete entries and for the single placeholder row emitted per unreadable file.
    """
    passthrough_cols = [name for name in files_df.columns if name != "payload"]
    # Spark's parser stops after the first JSON value, so append a sentinel to detect trailing content.
    wrapped_payload = F.concat(F.lit("["), "payload", F.lit(',{"_end_of_file": true}]'))
    parsed_df = files_df.select(
        *passthrough_cols,
        evaluate_once(
            F.from_json(
                wrapped_payload, f"array<{_DOCUMENT_SCHEMA}>", _STRICT_JSON_OPTIONS
            )
        ),
    )
    documents_df = parsed_df.selectExpr(
        *passthrough_cols,
        "IF(size(col) = 2 AND get(col, 1)._end_of_file, get(col, 0), NULL) AS file",
    )
    entry_arrays_df = documents_df.selectExpr(
        *passthrough_cols,
        "file IS NULL AS unreadable",
        "stack(2, true, file.match, false, file.`distinct`) AS (is_match, entries)",
    )
    entries_df = entry_arrays_df.selectExpr(
        "*", "posexplode_outer(entries) AS (position, entry)"
    )
    address_variants = F.from_json("entry", _ENTRY_SCHEMA)["__value__"][
        "complete_address"
    ]
    address_strings = F.transform(
        address_variants,
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )
    entries_df = entries_df.where("position IS NOT NULL OR unreadable AND is_match")
    pairs_df = entries_df.repartition(*passthrough_cols, "position").withColumn(
        "texts", evaluate_once(address_strings)
    )
    return pairs_df.selectExpr(
        *passthrough_cols,
        "IF(unreadable, NULL, is_match) AS is_match",
        "position + 1 AS entry_no",
        "get(texts, 0) AS messy_address",
        "get(texts, 1) AS canonical_address",
        """CASE WHEN unreadable THEN 'unreadable file'
                WHEN size(texts) = 2 AND size(array_compact(texts)) = 2 THEN NULL
                ELSE 'incomplete entry' END AS problem""",
    )


def get_valid_labels(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("problem IS NULL").drop("problem")


def get_label_errors(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("problem IS NOT NULL").select(
        "file_id", "is_match", "entry_no", "problem"
    )


def write_label_files(labels_df: DataFrame, folder: str) -> None:
    """Write round_<n>.json for each round_no, with one entry per line ordered by pair_id.

    Lines are rendered and sorted across the cluster. Each document's sorted part files are then concatenated
    as streams, so no task holds a whole round in memory.
    """
    spark = labels_df.sparkSession
    parts_folder = f"{make_scratch_folder(spark, 'labels')}/pieces"
    lines_df = _render_document_lines(labels_df).orderBy(
        "round_no", "section", "pair_id"
    )
    lines_df.select("round_no", "line").write.partitionBy("round_no").text(
        parts_folder, compression="none"
    )
    parts_uri = filesystem.make_folder(spark, parts_folder)
    folder_uri = filesystem.make_folder(spark, folder)

    def concatenate_part_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(parts_uri)
        for batch in batches:
            for round_no in batch["round_no"].to_pylist():
                file_infos = fs.get_file_info(
                    FileSelector(f"{root}/round_no={round_no}")
                )
                part_files = [
                    (int(m[1]), f.path)
                    for f in file_infos
                    if (m := re.match(r"part-(\d+)", f.base_name))
                ]
                with new_file(folder_uri, f"round_{round_no}.json") as output:
                    for _, path in sorted(part_files):
                        with fs.open_input_stream(path) as part_stream:
                            shutil.copyfileobj(part_stream, output)
            yield batch

    rounds_df = (
        labels_df.select("round_no")
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    rounds_df.mapInArrow(concatenate_part_files, "round_no int").write.save(
        format="noop", mode="append"
    )


def read_written_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_label_files`` line by line, so that large files can be split across tasks."""
    round_no = F.expr("INT(regexp_extract(uri, '(-?[0-9]+).json$', 1))")
    lines_df = read_lines(spark, [folder]).withColumn("round_no", round_no)
    numbered_df = with_row_number(
        lines_df.drop("uri", "file_size"), ["round_no", "split", "position"], "line_no"
    )
    is_delimiter = F.col("line").isin(_OPENING, _MIDDLE, _CLOSING)
    delimiters_df = (
        numbered_df.where(is_delimiter)
        .groupBy("round_no")
        .agg(
            F.min("line_no").alias("opening"),
            F.min(F.when(F.col("line") == _MIDDLE, F.col("line_no"))).alias("middle"),
        )
    )
    parse_entry_sql = "from_json(trim(LEADING ',' FROM line), '__value__ array<struct<complete_address: string>>')"
    entries_df = lookup_join(
        numbered_df.where(~is_delimiter), delimiters_df, ["round_no"]
    )
    return entries_df.withColumn(
        "texts", F.expr(f"{parse_entry_sql}.__value__.complete_address")
    ).selectExpr(
        "round_no",
        "line_no < middle AS is_match",
        "line_no - IF(line_no < middle, opening, middle) AS entry_no",
        "texts[0] AS messy_address",
        "texts[1] AS canonical_address",
    )


def _render_document_lines(labels_df: DataFrame) -> DataFrame:
    """Render (round_no, section, pair_id, line) rows. Sections 0, 2 and 4 delimit the entries in sections 1 and 3."""
    first_ids_df = labels_df.groupBy("round_no", "is_match").agg(
        F.min("pair_id").alias("first_id")
    )
    entry_json_sql = """to_json(named_struct('__class__', 'tuple', '__value__', array(
        named_struct('complete_address', messy_address), named_struct('complete_address', canonical_address))))"""
    entries_df = lookup_join(
        labels_df, first_ids_df, ["round_no", "is_match"]
    ).selectExpr(
        "round_no",
        "IF(is_match, 1, 3) AS section",
        "pair_id",
        f"concat(IF(pair_id = first_id, '', ','), {entry_json_sql}) AS line",
    )
    delimiters_df = (
        first_ids_df.select("round_no")
        .distinct()
        .selectExpr(
            "round_no",
            f"stack(3, 0, '{_OPENING}', 2, '{_MIDDLE}', 4, '{_CLOSING}') AS (section, line)",
        )
    )
    return entries_df.unionByName(delimiters_df, allowMissingColumns=True)
