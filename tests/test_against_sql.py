"""Compare each query that has a SQL definition with the result of running that SQL in DuckDB."""

import pytest

from freightdock.catalog import sql_definitions
from tests.compare import assert_same_rows, run_sql

SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(result_of, data_dir, name):
    expected_columns, expected_rows = run_sql(SQL_DEFINITIONS[name], data_dir)
    result_df = result_of(name, data_dir)
    assert expected_rows
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
