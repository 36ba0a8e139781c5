"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from linklore.catalog import has_sql, discover_queries
from tests.helpers import assert_same_table, run_sql, runs

QUERIES_WITH_SQL = [name for name in discover_queries() if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in discover_queries() if not has_sql(name)]


@runs(*QUERIES_WITH_SQL, on=["sample", "awkward", "empty"])
def test_result_matches_sql_definition(query):
    assert_same_table(query.result, run_sql(query.name, query.data_dir))


@runs(*QUERIES_WITHOUT_SQL, on=["empty"])
def test_empty_input_returns_no_rows(query):
    assert query.result.num_rows == 0
