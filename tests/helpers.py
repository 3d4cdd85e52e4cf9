"""Helpers for collecting and comparing test results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in records(df.selectExpr(*columns or "*"))),
        key=_sort_key,
    )


def read_table(folder, name) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, sql, **dataframes):
    """Run DuckDB SQL against the folder's Parquet tables and the named DataFrames, returning an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(df, expected):
    """Assert that a DataFrame has the same column names, types and rows as an Arrow table."""
    actual = df.toArrow()
    assert [_get_name_and_type(field) for field in actual.schema] == [
        _get_name_and_type(field) for field in expected.schema
    ]
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def _get_name_and_type(field):
    return field.name, getattr(field.type, "value_type", field.type)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    def to_comparable(value):
        if isinstance(value, (int, float)) and value == value:
            return 1, round(value, 6)
        return (0, 0) if value is None else (2, str(value))

    return [to_comparable(value) for value in row]
