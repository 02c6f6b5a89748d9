"""Test reloading previously quarantined rows and withdrawing reports. All data is synthetic."""

import pytest

from freightdock.plans.documents import CARD, STATEMENT, WAYBILL
from freightdock.plans.imports import import_reports
from freightdock.plans.load import load_staged
from freightdock.plans.mapping import Rule, RuleBook, read_rules
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.quarantine import list_pending_loads
from freightdock.plans.reload import reload_quarantine
from freightdock.plans.run import Run
from freightdock.plans.spec import BATCH_BY_BATCH, LoadOptions, LoadSpec
from freightdock.plans.undo import withdraw_reports
from freightdock.runtime import run_in_parallel
from freightdock.sources.reports import ArchivedReports, ReportError
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.invented import make_dataframe, make_report_file

CELLS = ("line_id", "doc_num", "issued_at", "doc_state", "weight_kg", "wagon_num")


def load(warehouse, run_name, *records):
    rows = (dict(zip(CELLS, record), dep_station="1") for record in records)
    staged_df = make_dataframe(warehouse.spark, "staged_waybills", *rows).coalesce(1)
    load_staged(
        Run(warehouse, run_name, keep_going=False), staged_df, staged_waybill_spec()
    )


def make_weight_corrections(spark, *line_ids):
    rows = (dict(correction_id=n, line_id=n, column_name="weight_kg") for n in line_ids)
    return make_dataframe(
        spark, "waybill_corrections", *(row | {"new_value": "5"} for row in rows)
    )


def reload(warehouse, corrections_df, spec=staged_waybill_spec()):
    run = reload_quarantine(Run(warehouse, keep_going=False), corrections_df, spec)
    return [
        sum(r.changed_rows for r in run.results if r.step == step) for step in (1, 2, 3)
    ]


def test_reload_applies_corrections_without_overwriting_newer_versions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    initial_rows = [
        (n, doc_num, "1.9.2024", "Принята", "", "1") for n, doc_num in enumerate("АБ")
    ]
    invalid_rows = [
        (n, doc_num, "2.9.2024", "В пути", "bad", "2")
        for n, doc_num in enumerate("АБВ", 2)
    ]
    load(warehouse, "early", *initial_rows)
    load(warehouse, "spoilt", *invalid_rows)
    newer_rows = [
        (5, "Б", "3.9.2024", "Выдана", "", "3"),
        (6, "Г", "3.9.2024", "Принята", "bad", "4"),
    ]
    load(warehouse, "later", *newer_rows)

    assert reload(
        warehouse := warehouse.reopen(), make_weight_corrections(spark, 2, 3, 4, 6)
    ) == [2, 1, 3]
    joined_df = warehouse.read("waybills").join(warehouse.read("wagons"), "waybill_id")
    assert collect_tuples(joined_df, "doc_num", "doc_state", "wagon_num") == [
        *[
            ("А", "В пути", 1),
            ("А", "В пути", 2),
            ("Б", "Выдана", 1),
            ("Б", "Выдана", 3),
        ],
        *[("В", "В пути", 2), ("Г", "Принята", 4)],
    ]
    assert not list_pending_loads(warehouse, "waybill")
    for table in ("quarantine", "waiting_rows", "applied_versions"):
        assert not warehouse.folders(f"{table}_waybill")
    assert reload(warehouse, make_weight_corrections(spark, 2, 3, 4, 6)) == [0, 0, 0]


def test_successive_corrections_are_deduplicated_against_report_without_rewriting_it(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    rows = [
        (1, "А", "2.9.2024", "Выдана", "bad", "1"),
        (2, "А", "1.9.2024", "В пути", "bad", "2"),
    ]
    rows += [
        (3, "Б", "2.9.2024", "Выдана", "", "3"),
        (4, "Б", "1.9.2024", "В пути", "bad", "4"),
    ]
    load(warehouse, "spoilt", *rows)
    report_folders = warehouse.folders("waiting_rows_waybill")

    for line_id, expected_counts in ((1, [1, 0, 1]), (4, [0, 0, 0])):
        assert (
            reload(
                warehouse := warehouse.reopen(), make_weight_corrections(spark, line_id)
            )
            == expected_counts
        )
        assert warehouse.folders("waiting_rows_waybill") == report_folders
    assert collect_tuples(warehouse.read("repaired_rows_waybill"), "line_id") == [
        (1,),
        (4,),
    ]

    assert reload(warehouse, make_weight_corrections(spark, 2)) == [0, 0, 0]
    assert collect_tuples(warehouse.read("waybills"), "doc_state") == [
        ("Выдана",),
        ("Выдана",),
    ]
    assert not warehouse.folders("repaired_rows_waybill")


def test_correction_matching_multiple_loads_requires_run_name(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for name in "АБ":
        load(warehouse, name, (1, name, "1.9.2024", "Принята", "bad", "1"))
    with pytest.raises(ReportError, match="both А and Б"):
        reload(warehouse, make_weight_corrections(spark, 1))
    assert reload(
        warehouse, make_weight_corrections(spark, 1).selectExpr("*", "'А' AS run_name")
    ) == [1, 0, 1]
    assert collect_tuples(
        warehouse.read("quarantine_waybill"), "doc_num", "run_name"
    ) == [("Б", "Б")]


def test_imported_rows_are_corrected_by_file_id_and_line_number(spark, tmp_path):
    rules = [Rule(1, "card", "№ док.", "charge_cards", "doc_num", is_key=True)]
    rules.append(Rule(2, "card", "Сумма", "charge_cards", "total", is_update=True))
    warehouse = Warehouse(spark, tmp_path)
    for file_id, lines in enumerate([("7\tbad", "8\tbad"), ("8\t2",)]):
        files_df = make_dataframe(
            spark,
            "report_files",
            make_report_file(file_id, "card", "№ док.\tСумма", *lines),
        )
        import_reports(
            Run(warehouse), ArchivedReports(files_df), RuleBook(rules), ["card"]
        )
    columns = ["correction_id", "file_id", "line_no", "column_name", "new_value"]
    corrections_df = spark.createDataFrame(
        [(n, 0, n, "Сумма", "1,5") for n in (2, 3)], columns
    )
    assert reload(warehouse, corrections_df, LoadSpec.from_rules(CARD, rules)) == [
        1,
        0,
        0,
    ]
    assert collect_tuples(warehouse.read("charge_cards"), "doc_num", "total") == [
        (7, 1.5),
        (8, 2.0),
    ]


@pytest.mark.parametrize("kind, on_error", [(WAYBILL, "fail"), (STATEMENT, "reject")])
def test_successive_withdrawals_match_loading_only_remaining_reports(
    spark, messy_dir, kind, on_error
):
    staged_df = read_table(spark, messy_dir, source_table := f"staged_{kind.table}")
    rules = read_rules(spark, messy_dir).of(source_table)
    spec = LoadSpec.from_rules(kind, rules, BATCH_BY_BATCH, LoadOptions(on_error))

    def make_load_task(df):
        run = Run(Warehouse.trial(spark, messy_dir, *kind.tables), keep_going=False)
        return lambda: load_staged(run, df, spec).warehouse

    def collect_rows_by_id(wh):
        return {
            (name, row[0]): row
            for name in kind.tables
            for row in collect_tuples(wh.read(name))
        }

    def collect_rows_without_ids(wh):
        parent_df, child_df = map(wh.read, kind.tables)
        joined_df = parent_df.join(
            child_df.drop(child_df.columns[0]), parent_df.columns[0], "full"
        )
        return collect_tuples(
            joined_df.toDF(*map(str, range(len(joined_df.columns)))).drop("0")
        )

    remaining_df = staged_df.filter("pmod(batch_id, 3) = 2")
    warehouse, expected = run_in_parallel(
        spark, [make_load_task(staged_df), make_load_task(remaining_df)]
    )
    withdraw_reports(
        warehouse, staged_df, staged_df.filter("pmod(batch_id, 3) = 0"), spec
    )
    before = collect_rows_by_id(warehouse := warehouse.reopen())
    withdraw_reports(
        warehouse, staged_df, staged_df.filter("pmod(batch_id, 3) = 1"), spec
    )
    after = collect_rows_by_id(warehouse)
    assert (
        collect_rows_without_ids(warehouse) == collect_rows_without_ids(expected)
        and after.keys() < before.keys()
    )
    log_df = warehouse.read("change_log").filter("run_id = 3")
    assert collect_tuples(log_df, "table_name", "row_id", "operation") == sorted(
        (*key, "U" if key in after else "D")
        for key in before
        if before[key] != after.get(key)
    )

    commits_before = warehouse.commits
    withdraw_reports(
        warehouse, staged_df, staged_df.filter("pmod(batch_id, 3) < 2"), spec
    )
    assert warehouse.commits == commits_before
