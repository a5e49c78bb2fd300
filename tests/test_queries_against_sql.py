"""Verify that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from mealclock.queries.catalog import all_queries
from tests.compare import assert_same_rows, run_sql, running


def _discover_reference_sql():
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        if find_spec(module_name) and hasattr(import_module(module_name), name.upper()):
            yield query, getattr(import_module(module_name), name.upper())


REFERENCE_SQL = dict(_discover_reference_sql())

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def _get_selected_queries(request, test_function):
    return [
        item.callspec.params["query"]
        for item in request.session.items
        if getattr(item, "function", None) is test_function
    ]


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    with running(
        spark, sample_dir, _get_selected_queries(request, test_sample_tables)
    ) as results:
        yield results


@pytest.fixture(scope="module")
def odd_results(request, cramped, made_up_dir):
    with running(
        cramped, made_up_dir, _get_selected_queries(request, test_odd_rows_as_if_huge)
    ) as results:
        yield results


@parametrize_queries
def test_sample_tables(query, sample_results, sample_dir):
    assert_same_rows(
        sample_results[query].result(), run_sql(sample_dir, REFERENCE_SQL[query])
    )


@parametrize_queries
def test_odd_rows_as_if_huge(query, odd_results, made_up_dir):
    expected = run_sql(made_up_dir, REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(odd_results[query].result(), expected)
