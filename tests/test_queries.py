"""Test named queries against their DuckDB reference SQL on recorded, edge-case and empty feeds."""

from importlib import import_module

import pytest

from marketscreen.plans.registry import named_queries
from tests.comparing import assert_matches_sql

QUERIES = named_queries()


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


@pytest.fixture(scope="module")
def row_counts(spark, started, small_data, awkward_data, empty_data):
    data_dirs = {"recorded": small_data, "awkward": awkward_data, "empty": empty_data}

    def check_query(name, feeds):
        result_df = QUERIES[name](spark, data_dirs[feeds])
        reference_sql = get_reference_sql(name)
        if reference_sql is None:
            return len(result_df.collect())
        return assert_matches_sql(result_df, reference_sql, data_dirs[feeds])

    return started(check_query)


@pytest.mark.parametrize("feeds", ["recorded", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, feeds, row_counts, request):
    row_count = row_counts[request.node.name].result()
    assert row_count > 0 or feeds == "empty"
