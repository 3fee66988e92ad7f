"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, run_sql
from tillwatch.cli import get_named_queries

QUERIES = get_named_queries()


def get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(sql_module), name.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


QUERIES_WITH_SQL = sorted(name for name in QUERIES if get_reference_sql(name))


@pytest.fixture(scope="module")
def results(request, spark, hot_spark, small_tables, awkward_tables, empty_tables):
    """Run the selected tests' queries concurrently, since each is too small to saturate the cores."""
    args_by_test = {
        "test_matches_sql_on_given_tables": (spark, small_tables),
        "test_matches_sql_on_awkward_tables_with_hot_keys": (hot_spark, awkward_tables),
        "test_runs_on_empty_tables": (spark, empty_tables),
    }

    def run_query(test):
        return QUERIES[test.callspec.params["name"]](
            *args_by_test[test.originalname]
        ).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(run_query, test)
        for test in request.session.items
        if test.originalname in args_by_test
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results):
    return results[request.node.name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_given_tables(name, result, small_tables):
    expected = run_sql(small_tables, get_reference_sql(name))
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_awkward_tables_with_hot_keys(name, result, awkward_tables):
    assert to_multiset(result) == to_multiset(
        run_sql(awkward_tables, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_runs_on_empty_tables(name, result, empty_tables):
    assert to_multiset(result) == to_multiset(
        run_sql(empty_tables, get_reference_sql(name))
        if name in QUERIES_WITH_SQL
        else []
    )


def test_each_reference_query_returns_rows(small_tables, awkward_tables):
    for name in QUERIES_WITH_SQL:
        assert any(
            run_sql(tables_dir, get_reference_sql(name)).num_rows
            for tables_dir in (awkward_tables, small_tables)
        ), name
