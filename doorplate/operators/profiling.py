"""Type inference and casting for string columns. All columns are profiled in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.quoting import identifier, text_literal
from doorplate.functions.values import READERS, has_time_of_day, read_timestamp_ntz
from doorplate.session import create_small_dataframe


def profile_values(values_df: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Profile the strings in ``value`` for each source column identified by ``column_keys``.

    Returns value_count, empty_count, rejected_<type> per type, inferred_type and lossless_type. Empty cells are
    empty strings; a null value is only a placeholder, so that a column with no data still gets an output row.
    """
    value = F.col("value")
    type_checks = {
        type_name: READERS[type_name](value).isNotNull()
        for type_name in ("boolean", "integer", "float", "date")
    }
    checked_df = values_df.withColumns(
        {f"is_{type_name}": check for type_name, check in type_checks.items()}
    )
    checked_df = checked_df.withColumn(
        "is_timestamp", F.col("is_date") & has_time_of_day(value)
    )
    counts_df = checked_df.groupBy(*column_keys).agg(
        F.expr("count(value) AS value_count"),
        F.expr("count_if(value = '') AS empty_count"),
        F.expr(r"count_if(value RLIKE r'\A0[0-9]') AS zero_padded"),
        *(
            F.expr(f"count_if(is_{type_name}) AS {type_name}_count")
            for type_name in READERS
        ),
    )
    # An empty string is a valid null for every type except boolean.
    rejected_counts = {
        f"rejected_{type_name}": F.expr(
            f"value_count - {type_name}_count"
            + ("" if type_name == "boolean" else " - empty_count")
        )
        for type_name in READERS
    }
    inference_cases = " ".join(
        f"WHEN rejected_{type_name} = 0 THEN '{type_name}'" for type_name in READERS
    )
    lossless_type_expr = """
        CASE WHEN inferred_type = 'float' AND zero_padded > 0 THEN 'string'
             WHEN inferred_type = 'date' AND timestamp_count > 0 THEN 'timestamp'
             ELSE inferred_type END"""
    return (
        counts_df.withColumns(rejected_counts)
        .withColumn(
            "inferred_type", F.expr(f"CASE {inference_cases} ELSE 'string' END")
        )
        .withColumn("lossless_type", F.expr(lossless_type_expr))
        .select(
            *column_keys,
            "value_count",
            "empty_count",
            *rejected_counts,
            "inferred_type",
            "lossless_type",
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``profile_values`` on the given string columns, returning one row per column_name."""
    stack_args = ", ".join(
        f"{text_literal(name)}, coalesce({identifier(name)}, '')" for name in columns
    )
    values_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    placeholders_df = create_small_dataframe(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value string",
    )
    return profile_values(values_df.unionByName(placeholders_df), ["column_name"])


def rejections_by_type(profile_df: DataFrame) -> DataFrame:
    """Unpivot a profile to one row per column and type, with type_name, rejected_count and accepted."""
    stack_args = ", ".join(
        f"'{type_name}', rejected_{type_name}" for type_name in READERS
    )
    rejections_df = profile_df.selectExpr(
        "column_name",
        f"stack({len(READERS)}, {stack_args}) AS (type_name, rejected_count)",
    )
    return rejections_df.withColumn("accepted", F.expr("rejected_count = 0"))


def cast_value(value: Column, type_name: str) -> Column:
    """Cast a string column to its inferred or lossless type, ``type_name``. Empty strings become null."""
    if type_name == "string":
        return F.nullif(value, F.lit(""))
    return (
        read_timestamp_ntz(value)
        if type_name == "timestamp"
        else READERS[type_name](value)
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns in place. rejected_cells counts each row's values that failed to cast and became null."""
    quoted_names = [identifier(name) for name in column_types]
    non_empty_count = " + ".join(f"IF({name} != '', 1, 0)" for name in quoted_names)
    non_null_count = " + ".join(f"IF({name} IS NULL, 0, 1)" for name in quoted_names)
    return (
        df.withColumn("rejected_cells", F.expr(non_empty_count))
        .withColumns(
            {
                name: READERS[type_name](F.col(identifier(name)))
                for name, type_name in column_types.items()
            }
        )
        .withColumn("rejected_cells", F.expr(f"rejected_cells - ({non_null_count})"))
    )
