"""Split CSV files into records and cells, preserving each record's position and actual field count.

Spark's CSV reader pads or truncates records to a predefined schema, discards their positions, and reads each
multiline file in a single task. Here the schema is not known yet and malformed records must be traceable,
so files are parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.storage.scratch import materialize

RECORDS_PER_PIECE = 2_000
LINES_PER_STRETCH = 10_000

# <d> and <q> are placeholders for the delimiter and quote character. A quote is special only at the start of a field,
# and CR only before LF. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = "(?:[^<q>]++|<q><q>)*+"
_FIELD = rf"(?:<q>{_QUOTED_CONTENT}<q>?)?+(?:[^<d>\r\n]++|\r(?!\n))*+"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:<d>{_FIELD})*+)"
_QUOTED_CELL = rf"(?s)\A<q>({_QUOTED_CONTENT})<q>?(.*)"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD}<d>)*+<q>{_QUOTED_CONTENT}\z"
# A lone surrogate never occurs in valid text, so it serves as the quote character for files without quoting.
_UNMATCHABLE_CODE_POINT = "D800"
_DIALECT_COLUMNS = ("field_delimiter", "quote_char")


def split_records(files: DataFrame) -> DataFrame:
    """Split each ``payload`` into one row per record using its ``field_delimiter`` and ``quote_char``.

    A null ``quote_char`` disables quoting. Empty lines are skipped and other columns are passed through.
    Adds record_no (0 for the header), cells, field_count, well_formed (field count matches the header's)
    and header_digest (equal for files with identical headers).
    """
    passthrough_columns = [
        name for name in files.columns if name not in ("payload", *_DIALECT_COLUMNS)
    ]
    file_records = _extract_records(files)
    # Only record extraction runs in one task per file; chunking spreads a large file's cell parsing across tasks.
    chunks = file_records.selectExpr("*", "get(_records, 0) AS _header").selectExpr(
        "* EXCEPT (_records)",
        f"""inline(transform(sequence(0, size(_records), {RECORDS_PER_PIECE}), first ->
            struct(BIGINT(first), slice(_records, first + 1, {RECORDS_PER_PIECE})))) AS (_first_no, _records)""",
    )
    return _split_cells(
        chunks.repartition(*passthrough_columns, "_first_no"), passthrough_columns
    )


def split_line_records(lines: DataFrame) -> DataFrame:
    """Like ``split_records``, for files too large for a single task.

    Expects split, position and line (including its line feed). The remaining columns, including the delimiter and
    quote character, must identify the file. Each file is chunked at unquoted line breaks and parsed in parallel.
    """
    file_columns = [
        name for name in lines.columns if name not in ("split", "position", "line")
    ]
    block_key = F.expr(
        f"struct(split, position DIV {LINES_PER_STRETCH} AS part) AS stretch"
    )
    lines = lines.select(
        F.struct(*file_columns).alias("file"), "split", "position", "line", block_key
    )
    chunk_key = F.expr("IF(position >= cut, stretch, earlier_piece) AS piece")
    payload = F.expr(
        "array_join(sort_array(collect_list(struct(split, position, line))).line, '') AS payload"
    )
    with_boundaries = lines.join(_find_record_boundaries(lines), ["file", "stretch"])
    chunks = materialize(
        _extract_records(
            with_boundaries.groupBy("file", chunk_key)
            .agg(payload)
            .select("*", "file.*")
        )
    )

    cumulative_window = Window.partitionBy("file").orderBy("piece")
    chunk_offsets = chunks.selectExpr(
        "file", "piece", "size(_records) AS count", "get(_records, 0) AS first"
    ).select(
        "file",
        "piece",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("_first_no"),
        F.first("first", ignorenulls=True).over(cumulative_window).alias("_header"),
    )
    passthrough_columns = [
        name for name in file_columns if name not in _DIALECT_COLUMNS
    ]
    return _split_cells(
        chunks.join(materialize(chunk_offsets), ["file", "piece"]), passthrough_columns
    )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """For each block of lines (``stretch``), find the first line that starts outside quotes (``cut``), if any.

    A line's final quote state may depend on its initial state. Evaluating both initial states shows whether the line
    preserves the state, toggles it or sets it unconditionally. The same holds for a whole block, so one summary row
    per block is enough to derive each block's initial state.
    """
    open_quote_pattern = _build_dialect_pattern(_ENDS_IN_QUOTES)
    quoting_enabled = F.isnotnull("quote_char")
    line_transitions = lines.select("*", "file.*").withColumns(
        {
            "from_outside": quoting_enabled
            & F.contains("line", "quote_char")
            & F.regexp_like("line", open_quote_pattern),
            "from_inside": quoting_enabled
            & F.regexp_like(F.concat("quote_char", "line"), open_quote_pattern),
        }
    )
    block_transitions = line_transitions.groupBy("file", "stretch").agg(
        F.expr(
            "max(struct(position, from_outside AS inside)) FILTER (WHERE from_outside = from_inside) AS settled"
        ),
        F.expr(
            "collect_list(position) FILTER (WHERE from_outside AND NOT from_inside) AS flipped_at"
        ),
        F.expr("min(position) FILTER (WHERE NOT from_inside) AS first_closing"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Quote state is tracked by parity: odd is inside quotes, even is outside. Rebase each unconditionally set state
    # to before all toggles, then forward-fill it.
    base_state = F.last(
        F.expr("INT(settled.inside) + flips_before"), ignorenulls=True
    ).over(preceding_window)
    return materialize(
        block_transitions.withColumn(
            "flips",
            F.expr(
                "size(filter(flipped_at, at -> settled IS NULL OR at > settled.position))"
            ),
        )
        .withColumn(
            "flips_before", F.coalesce(F.sum("flips").over(preceding_window), F.lit(0))
        )
        .withColumn("origin", F.coalesce(base_state, F.lit(0)))
        .withColumn(
            "cut", F.expr("IF((origin + flips_before) % 2 = 0, 0, first_closing + 1)")
        )
        .withColumn(
            "earlier_piece",
            F.last(F.expr("IF(cut IS NULL, NULL, stretch)"), ignorenulls=True).over(
                preceding_window
            ),
        )
        .select("file", "stretch", "cut", "earlier_piece")
    )


def _extract_records(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_records",
        F.regexp_extract_all("payload", _build_dialect_pattern(_NEXT_RECORD), 1),
    ).drop("payload")


def _split_cells(chunks: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Explode ``_records`` into parsed rows, numbered from ``_first_no`` and validated against ``_header``."""
    patterns = {
        "_delimiter": "<d>",
        "_next_cell": f"<d>({_FIELD})",
        "_quoted_cell": _QUOTED_CELL,
    }
    with_header = (
        chunks.withColumns(
            {
                name: _build_dialect_pattern(template)
                for name, template in patterns.items()
            }
        )
        .withColumn("_header", _parse_cells(F.col("_header")))
        .withColumns(
            {
                "_width": F.size("_header"),
                "header_digest": F.sha2(F.to_json("_header"), 256),
            }
        )
    )
    return (
        with_header.select(
            "*", F.posexplode_outer("_records").alias("_position", "_record")
        )
        .where("_record IS NOT NULL")
        .withColumn("cells", _parse_cells(F.col("_record")))
        .selectExpr(
            *passthrough_columns,
            "_first_no + _position AS record_no",
            "cells",
            "size(cells) AS field_count",
            "size(cells) = _width AS well_formed",
            "header_digest",
        )
    )


def _build_dialect_pattern(template: str) -> Column:
    pattern = F.lit(template)
    for placeholder, column in zip(("<d>", "<q>"), _DIALECT_COLUMNS):
        escaped_char = F.expr(
            rf"concat(r'\x{{', nvl(hex(ascii({column})), '{_UNMATCHABLE_CODE_POINT}'), '}}')"
        )
        pattern = F.replace(pattern, F.lit(placeholder), escaped_char)
    return pattern


def _parse_cells(record: Column) -> Column:
    quote = F.col("quote_char")

    def unquote(cell: Column) -> Column:
        quoted_text, trailing_text = (
            F.regexp_extract_all(cell, "_quoted_cell", group)[0] for group in (1, 2)
        )
        unescaped = F.concat(
            F.replace(quoted_text, F.concat(quote, quote), quote), trailing_text
        )
        return F.when(cell.startswith(quote), unescaped).otherwise(cell)

    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat("field_delimiter", record), "_next_cell", 1),
        unquote,
    )
    return F.when(record.contains(quote), unquoted_cells).otherwise(
        F.split(record, F.col("_delimiter"))
    )
