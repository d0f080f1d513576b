"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from forecourt.cli import discover_queries
from forecourt.expected_sql import list_sql_names, expected_sql
from tests.support import describe_differences, connect_duckdb

QUERIES = discover_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_sql_names()))
def test_query_matches_reference_sql(spark, awkward_dir, name):
    expected = connect_duckdb(awkward_dir).sql(expected_sql(name)).to_arrow_table()
    assert (
        describe_differences(QUERIES[name](spark, awkward_dir).toArrow(), expected)
        == ""
    )
