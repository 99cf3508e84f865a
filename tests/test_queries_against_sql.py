"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import pytest

from closebell.queries import (
    analytics_sql,
    feeds_sql,
    marts_sql,
    models_sql,
    streams_sql,
    warehouse_sql,
)
from closebell.queries.catalog import all_queries
from tests.support import assert_matches_sql, run_queries, get_selected_params

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        feeds_sql,
        warehouse_sql,
        marts_sql,
        analytics_sql,
        models_sql,
        streams_sql,
    )
    for name in all_queries()
    if hasattr(module, name.upper())
}
DATASET_FIXTURES = ("full_tables", "spoiled_tables", "odd_tables", "empty_tables")


@pytest.fixture(scope="module", params=DATASET_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    return run_queries(spark, data_dir, get_selected_params(request, "name"))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(runs, data_dir, name):
    assert_matches_sql(runs[name].result(), SQL_STATEMENTS[name], data_dir)
