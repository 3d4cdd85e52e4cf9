"""Check that every query with a reference SQL statement returns the same result as DuckDB."""

import importlib
import pkgutil

import pytest

from doorplate import plans
from tests.helpers import assert_same_table, run_sql


def _discover_queries_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            queries = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and name.lower() in queries:
                    yield queries[name.lower()], sql


QUERIES = dict(_discover_queries_with_sql())


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_sample_data(result_of, data_dir, query):
    expected = run_sql(data_dir, QUERIES[query])
    assert expected.num_rows > 0
    assert_same_table(result_of(query, data_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql_on_edge_cases_with_skew_handling(
    result_of, odd_data_dir, as_on_a_cluster, query
):
    assert_same_table(
        result_of(query, odd_data_dir), run_sql(odd_data_dir, QUERIES[query])
    )
