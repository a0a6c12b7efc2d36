"""Tests that every built-in query with a reference SQL statement matches the DuckDB result."""

import importlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import assert_rows, run_sql
from tidewell import plans


def discover_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    queries = {}
    for name, query in plans.all_queries().items():
        if statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            queries[name] = query, statement
    return queries


QUERIES = discover_queries_with_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield a future per selected comparison, run concurrently because one small query cannot saturate the cores."""

    def assert_matches_sql(query: Callable, statement: str) -> None:
        for data_dir in (awkward_dir, sample_dir):
            actual_df = query(spark, data_dir)
            expected = run_sql(statement, data_dir)
            assert (
                actual_df.schema.simpleString()
                == from_arrow_schema(expected.schema).simpleString()
            )
            assert_rows(actual_df, expected)

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(assert_matches_sql, *QUERIES[name]) for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
