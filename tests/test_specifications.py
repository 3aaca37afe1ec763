"""Tests that every query with a SQL specification returns exactly the specified result."""

import pytest

from rimeway.plans.specifications import specified
from tests.support.compare import assert_tables_equal, specified_table
from tests.support.results import QUERIES

SPECIFIED_QUERIES = sorted(set(QUERIES) & set(specified()))


def get_selected_queries(request) -> list[str]:
    """Return the query names selected in this session for the requesting test function."""
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    return [case.callspec.params["name"] for case in cases]


@pytest.mark.parametrize("name", SPECIFIED_QUERIES)
def test_query_matches_sql_specification(request, results, data_dir, name):
    results.prepare(get_selected_queries(request), data_dir)
    assert_tables_equal(results.table(name, data_dir), specified_table(name, data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(request, results, empty_dir, name):
    results.prepare(get_selected_queries(request), empty_dir)
    if name in SPECIFIED_QUERIES:
        assert_tables_equal(
            results.table(name, empty_dir), specified_table(name, empty_dir)
        )
    else:
        assert results.rows(name, empty_dir) == []


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
