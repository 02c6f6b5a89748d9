"""Compare file parsing and multi-step load queries with row-by-row reference implementations."""

import re

import pytest

from freightdock.catalog import named_queries
from freightdock.schemas import STORED_TABLES
from tests.by_hand import files, loads
from tests.compare import assert_same_rows, collect_rows
from tests.invented import read_rows

QUERIES = named_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (files, loads)
    for name in QUERIES
    if hasattr(module, name) and name != "strict_load_results"
}

FULL_LOADS = [
    name
    for name in REFERENCE_IMPLEMENTATIONS
    if re.search("import|load_staged|_load$|backfill|reload", name)
]

# Maps each query to the table whose newly generated IDs it returns in its first column.
NEW_ID_TABLE_BY_QUERY = {
    "import_waybills": "waybills",
    "import_statements": "statements",
    "import_charge_cards": "charge_cards",
    "import_requests": "transport_requests",
    "new_waybills": "waybills",
    "new_wagons": "wagons",
    "new_charges": "statement_charges",
}


def assert_matches_reference(result_df, data_dir, query_name):
    expected = list(REFERENCE_IMPLEMENTATIONS[query_name](data_dir))
    if table := NEW_ID_TABLE_BY_QUERY.get(query_name):
        id_col = STORED_TABLES[table][0].name
        max_existing_id = max(
            (row[id_col] for row in read_rows(data_dir, table)), default=0
        )
        ids = {row[id_col] for row in collect_rows(result_df.select(id_col))} - {None}
        assert len(ids) == len(expected)
        existing_id_expr = (
            f"if({id_col} > {max_existing_id}, NULL, {id_col}) AS {id_col}"
        )
        result_df = result_df.selectExpr(existing_id_expr, *result_df.columns[1:])
    assert_same_rows(result_df, expected)
    return expected


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(result_of, data_dir, name):
    assert assert_matches_reference(result_of(name, data_dir), data_dir, name)


@pytest.mark.parametrize("name", FULL_LOADS)
def test_partitioned_load_matches_unpartitioned_reference(
    result_of, partitioned_dir, messy_dir, name
):
    assert assert_matches_reference(result_of(name, partitioned_dir), messy_dir, name)


def test_strict_load_results(spark, data_dir):
    result_df = QUERIES["strict_load_results"](spark, data_dir)
    expected = {
        (row["batch_id"], row["step"]): row
        for row in loads.strict_load_results(data_dir)
    }
    assert_same_rows(result_df.drop("error"), expected.values())
    for row in collect_rows(result_df):
        invalid_cols = expected[row["batch_id"], row["step"]]["bad"]
        assert (
            row["error"].split()[-1] in invalid_cols
            if invalid_cols
            else row["error"] is None
        )
