"""Tests for strict backlog loads, reloads of corrected rows, and database loads."""

import pytest
from freightdock.plans.documents import WAYBILL
from freightdock.plans.load import load_staged
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.queries import strict_load_results
from freightdock.plans.reload import reload_quarantine
from freightdock.plans.run import Run
from freightdock.plans.spec import BATCH_BY_BATCH, LoadOptions
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from tests.by_hand import loads
from tests.compare import assert_same_rows, collect_rows, collect_tuples

STRICT_SPEC = staged_waybill_spec(BATCH_BY_BATCH, LoadOptions(on_error="fail"))
OUTCOME_COLUMNS = ("batch_id", "step", "error IS NOT NULL AS failed", "row_count")


def load_strictly(spark, data_dir, *predicates):
    warehouse = Warehouse.trial(spark, data_dir, *WAYBILL.tables)
    for predicate in predicates:
        staged = read_table(spark, data_dir, "staged_waybills").filter(predicate)
        load_staged(Run(warehouse, keep_going=False), staged, STRICT_SPEC)
    return warehouse


@pytest.mark.parametrize(
    "cuts", [["true"], ["batch_id < 9", "batch_id >= 9"]], ids=["one", "two"]
)
def test_strict_backlog_load_matches_sequential_load_for_any_split(
    spark, messy_dir, cuts
):
    warehouse = load_strictly(spark, messy_dir, *cuts)
    loader, steps = loads.load_strict_batches(messy_dir)
    assert_same_rows(warehouse.read("waybills").drop("waybill_id"), loader.parents)
    assert warehouse.read("wagons").count() == loader.child_count

    results = warehouse.read("report_results_waybill")
    assert_same_rows(results.selectExpr(*OUTCOME_COLUMNS), steps)
    invalid_cols = {
        (step["batch_id"], step["step"]): ", ".join(sorted(step["bad"]))
        for step in steps
    }
    operation_text = {
        "I": "добавить записи в таблицу",
        "U": "обновить записи в таблице",
    }
    failed_steps = collect_rows(results.dropna(subset="error"))
    assert {row["step"] for row in failed_steps} == {1, 2, 3}
    for row in failed_steps:
        error_prefix = (
            f"Не удалось {operation_text[row['operation']]} {row['table_name']}"
        )
        assert (
            row["message"]
            == f"{error_prefix}: bad cells in {invalid_cols[row['batch_id'], row['step']]}"
        )


def test_strict_load_of_single_batch_matches_dry_run(spark, messy_dir):
    dry_run_results = strict_load_results(spark, messy_dir)
    outcomes = dry_run_results.groupBy("batch_id").agg(
        {"failed": "max", "row_count": "max"}
    )
    batch_id = next(
        batch_id
        for batch_id, failed, row_count in collect_tuples(outcomes)
        if failed and row_count
    )
    results = load_strictly(spark, messy_dir, f"batch_id = {batch_id}").read(
        "report_results_waybill"
    )
    expected = dry_run_results.filter(f"batch_id = {batch_id}")
    assert collect_tuples(results.selectExpr(*OUTCOME_COLUMNS)) == collect_tuples(
        expected.selectExpr(*OUTCOME_COLUMNS)
    )


def test_reload_keeps_invalid_rows_quarantined_and_is_idempotent(spark, messy_dir):
    warehouse = Warehouse.trial(spark, messy_dir, *WAYBILL.tables)
    spec = staged_waybill_spec()
    load_staged(Run(warehouse), read_table(spark, messy_dir, "staged_waybills"), spec)
    corrections = read_table(spark, messy_dir, "waybill_corrections")
    report, _ = loads.build_corrected_report(messy_dir)
    expected_quarantine = [line.cells for line in report if loads.is_quarantined(line)]

    change_counts, snapshots = [], []
    for _ in range(2):
        run = reload_quarantine(Run(warehouse, keep_going=False), corrections, spec)
        change_counts.append([result.changed_rows for result in run.results])
        snapshots.append(
            [collect_tuples(warehouse.read(table)) for table in WAYBILL.tables]
        )
        quarantine = warehouse.read("quarantine_waybill")
        assert_same_rows(quarantine.drop("problems", "run_name"), expected_quarantine)
    assert (
        all(change_counts[0])
        and change_counts[1] == [0, 0, 0]
        and snapshots[0] == snapshots[1]
    )
