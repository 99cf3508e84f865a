"""Check the corpus queries that produce exact results against their reference SQL."""

import pytest

from closebell.llm import queries, queries_sql
from tests.support import assert_matches_sql, run_concurrently

QUERY_NAMES = ("near_duplicate_components", "repeated_passages", "repeated_byte_spans")


@pytest.fixture(scope="module")
def comparisons(spark, full_tables):
    def compare_with_sql(name: str) -> None:
        result = getattr(queries, name)(spark, full_tables).toArrow()
        assert_matches_sql(
            result, getattr(queries_sql, name.upper()), full_tables, ["documents"]
        )

    return run_concurrently(compare_with_sql, QUERY_NAMES)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
