"""Test invariants shared by all named queries."""

import re
from pathlib import Path

import pytest

from freightdock.catalog import named_queries
from tests.invented import read_rows, write_tables

# Expected row counts for queries that return rows even when the input data is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "import_inbox": 10,
    "repeat_load": 6,
    "resolve_mapping": 105,
    "mapping_by_source": 210,
    "staged_column_profile": 43,
    "approx_backlog_size": 1,
}

DOCS_DIR = Path(__file__).parents[1] / "docs"
LAYOUT_ROW_PATTERN = re.compile(r"^\| `(\w+)` \| (.*) \| (.*) \|$", re.MULTILINE)
DOCUMENTED_LAYOUTS = {
    name: layout
    for name, *layout in LAYOUT_ROW_PATTERN.findall(
        (DOCS_DIR / "results.md").read_text()
    )
}


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    rules = read_rows(sample_dir, "mapping_rules")
    return write_tables(tmp_path_factory.mktemp("empty"), mapping_rules=rules)


@pytest.mark.parametrize("name", named_queries())
def test_query_runs_on_empty_tables_without_cross_joins_or_row_udfs(
    result_of, empty_dir, name, capsys
):
    result_df = result_of(name, empty_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("latest_waybill_rows", "line_id doc_num dep_station issued_at wagon_num"),
        ("approx_transit_quantiles", "dest_station accepted_at arrived_at"),
        (
            "waybill_total_check",
            "waybill_id wagon_count weight_kg wagon_id wagon_num load_kg",
        ),
    ],
)
def test_query_prunes_unused_columns(spark, sample_dir, capsys, name, columns):
    named_queries()[name](spark, sample_dir).explain("formatted")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(columns.split())
