"""Loads of small reports, checked against hand-computed results. All data is synthetic."""

import re
from dataclasses import asdict, replace
from datetime import datetime

import pytest

from freightdock.maintenance import repairs
from freightdock.plans import steps
from freightdock.plans.documents import REQUEST, STATEMENT, WAYBILL
from freightdock.plans.imports import import_reports
from freightdock.plans.load import load_staged
from freightdock.plans.mapping import MappingError, Rule, RuleBook, read_rules
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.refill import backfill_column
from freightdock.plans.run import ClosedRunError, Run
from freightdock.plans.spec import BATCH_BY_BATCH, LoadOptions, LoadSpec
from freightdock.runtime import sql_settings
from freightdock.sources.reports import ArchivedReports
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from tests.by_hand.loader import Loader, group_rows
from tests.compare import assert_same_rows, collect_tuples
from tests.invented import (
    NOON,
    make_dataframe,
    read_rows,
    make_report_file,
    write_tables,
)

WAYBILL_REPORT = [
    ("doc_num", "dep_station", "issued_at", "doc_state", "dest_vat", "wagon_num"),
    ("ЭА001", "100", "31.01.2012 10:00", "В пути", "10,5", "501"),
    ("ЭА001", "100", "01.02.2012 09:00", "Прибыла", "12,5", "502"),
    ("ЭА002", "200", "05.02.2012 08:00", "В пути", "", "601"),
    ("ЭА002", "200", "05.02.2012 08:00", "В пути", "", "602"),
    ("ЭА003", "300", "06.02.2012 12:00", "Прибыла", "7", "701"),
    ("ЭА004", "", "07.02.2012 12:00", "В пути", "1", "801"),
]
LOADED_WAGONS = [
    ("ЭА001", "Прибыла", 12.5, 502),
    ("ЭА002", "В пути", None, 601),
    ("ЭА002", "В пути", None, 602),
    ("ЭА003", "Прибыла", 5.0, 701),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    waybill = dict(
        waybill_id=1, doc_num="ЭА003", dep_station=300, doc_state="В пути", dest_vat=5.0
    )
    folder = write_tables(
        tmp_path,
        waybills=[waybill | {"creator": "clerk"}],
        wagons=[dict(wagon_id=1, waybill_id=1, wagon_num=701)],
        statements=[dict(statement_id=1, doc_num=14, doc_state="Подписана")],
        change_log=[
            dict(
                change_version=9, table_name="wagons", row_id=1, operation="I", run_id=4
            )
        ],
    )
    return Warehouse(spark, folder)


def staged(spark, table, report):
    header, *lines = report
    rows = (
        dict(zip(header, line), line_id=n, staged_at=NOON)
        for n, line in enumerate(lines)
    )
    return make_dataframe(spark, table, *rows)


def load_waybills(run, report=WAYBILL_REPORT, **options):
    staged_df = staged(run.warehouse.spark, "staged_waybills", report)
    return load_staged(
        run, staged_df, staged_waybill_spec(options=LoadOptions(**options))
    )


def collect_wagons(warehouse):
    joined_df = warehouse.read("waybills").join(
        warehouse.read("wagons"), "waybill_id", "full"
    )
    return collect_tuples(joined_df, "doc_num", "doc_state", "dest_vat", "wagon_num")


def collect_waybill_changes(warehouse):
    log_df = warehouse.read("change_log").filter("table_name = 'waybills'")
    joined_df = log_df.join(
        warehouse.read("waybills").withColumnRenamed("waybill_id", "row_id"), "row_id"
    )
    return collect_tuples(joined_df, "doc_num", "operation")


def counts(run):
    return [result.row_count for result in run.results]


def test_waybill_load_is_idempotent(warehouse):
    first_run = load_waybills(Run(warehouse))
    assert counts(first_run) == [2, 3, 3]
    assert collect_wagons(warehouse) == LOADED_WAGONS
    assert collect_waybill_changes(warehouse) == [
        ("ЭА001", "I"),
        ("ЭА002", "I"),
        ("ЭА003", "U"),
    ]
    run_versions = set(collect_tuples(first_run.changes(), "run_id", "change_version"))
    assert run_versions == {(5, 10), (5, 11), (5, 12)}
    assert collect_tuples(warehouse.read("waybills"), "creator") == [
        (None,),
        (None,),
        ("clerk",),
    ]
    assert collect_tuples(
        warehouse.read("quarantine_waybill"), "doc_num", "staged_at", "problems"
    ) == [
        (
            "ЭА004",
            NOON,
            [dict(column_name="dep_station", reason="blank_key", raw_value="")],
        )
    ]

    before = [collect_tuples(warehouse.read(table)) for table in WAYBILL.tables]
    second_run = load_waybills(Run(warehouse))
    assert counts(second_run) == [0, 3, 0]
    assert [result.changed_rows for result in second_run.results] == [0, 0, 0]
    assert [collect_tuples(warehouse.read(table)) for table in WAYBILL.tables] == before


def test_statements_skip_voided_versions_and_missing_fees(spark, warehouse, sample_dir):
    report = [
        ("doc_num", "issued_at", "doc_state", "use_fee", "supply_fee", "extra_use_fee"),
        ("11", "01.03.2012", "Подписана", "100,5", "0", "3"),
        ("12", "01.03.2012", "Подписана", "5", "5", "0"),
        ("12", "02.03.2012", "Испорчена", "5", "5", "0"),
        ("13", "03.03.2012", "", "", "0,00", "8"),
        ("14", "04.03.2012", "Испорчена", "9", "9", "0"),
        ("15", "04.03.2012", None, "9", "9", "0"),
    ]
    spec = LoadSpec.from_rules(
        STATEMENT, read_rules(spark, sample_dir).of("staged_statements")
    )
    run = load_staged(Run(warehouse), staged(spark, "staged_statements", report), spec)
    assert counts(run) == [2, 3, 3]
    joined_df = warehouse.read("statements").join(
        warehouse.read("statement_charges"), "statement_id", "left"
    )
    assert collect_tuples(
        joined_df, "doc_num", "doc_state", "charge_type_id", "amount"
    ) == [
        (11, "Подписана", 1, 100.5),
        (13, None, 1, 8.0),
        (13, None, 3, 0.0),
        (14, "Испорчена", None, None),
    ]


def test_text_version_order_without_deduplication_multiplies_rows(warehouse):
    run = load_waybills(Run(warehouse), version_order="text", duplicates="keep")
    assert counts(run) == [4, 4, 5]
    assert [(row[0], row[3]) for row in collect_wagons(warehouse)] == [
        ("ЭА001", 501),
        *[("ЭА002", 601)] * 2,
        *[("ЭА002", 602)] * 2,
        ("ЭА003", 701),
        ("ЭА004", None),
    ]


def test_strict_mode_fails_only_steps_that_use_invalid_value(warehouse):
    report = [*WAYBILL_REPORT, ("эа003", "300", "07.02.2012", "Выдана", "NaN", "702")]
    run = load_waybills(Run(warehouse), report, on_error="fail", ignore_case=True)
    assert collect_tuples(run.written_results(), "step", "message") == [
        (1, "Не удалось добавить записи в таблицу waybills: bad cells in dest_vat"),
        (2, "Обновлено 1 записей в таблице waybills."),
        (3, "Добавлено 1 записей в таблицу wagons."),
    ]
    assert collect_wagons(warehouse) == [
        ("ЭА003", "Выдана", 5.0, 701),
        ("ЭА003", "Выдана", 5.0, 702),
    ]


def test_failed_step_changes_nothing_and_later_steps_run(warehouse, monkeypatch):
    original_apply_updates = steps.apply_updates
    failing_predicate = "if(waybill_id = 1, raise_error('disk full'), true)"
    monkeypatch.setattr(
        steps,
        "apply_updates",
        lambda *args: original_apply_updates(*args).filter(failing_predicate),
    )
    run = load_waybills(Run(warehouse))
    assert counts(run) == [2, 0, 3]
    assert "disk full" in run.results[1].error
    assert collect_wagons(warehouse) == [
        *LOADED_WAGONS[:3],
        ("ЭА003", "В пути", 5.0, 701),
    ]


@pytest.mark.parametrize(
    "stop_at, restart_as",
    [
        ("step 1", "night"),
        ("step 3", "night"),
        ("step 2", "day"),
        ("close", "day"),
    ],
)
def test_interrupted_run_can_be_restarted_under_any_name(
    warehouse, stop_before, stop_at, restart_as
):
    with stop_before(stop_at), pytest.raises(InterruptedError):
        load_waybills(Run(warehouse, "night"))
    ids_before = set(
        collect_tuples(warehouse.reopen().read("waybills"), "waybill_id", "doc_num")
    )

    warehouse = load_waybills(Run(warehouse.reopen(), restart_as)).warehouse
    assert collect_wagons(warehouse) == LOADED_WAGONS
    assert collect_waybill_changes(warehouse) == [
        ("ЭА001", "I"),
        ("ЭА002", "I"),
        ("ЭА003", "U"),
    ]
    assert ids_before <= set(
        collect_tuples(warehouse.read("waybills"), "waybill_id", "doc_num")
    )


def test_update_rewrites_only_changed_partitions(spark, tmp_path):
    existing_rows = [
        dict(
            waybill_id=n,
            doc_num=f"Б{n}",
            dep_station=1,
            issued_at=datetime(2012, n % 3 + 1, 1),
        )
        for n in range(1, 31)
    ]
    existing_df = make_dataframe(spark, "waybills", *existing_rows).selectExpr(
        "*", "month(issued_at) AS month"
    )
    existing_df.write.partitionBy("month").parquet(f"{tmp_path}/waybills.parquet")
    warehouse = Warehouse(spark, tmp_path)
    header = WAYBILL_REPORT[0]

    def load_and_get_rewritten_partitions(*lines):
        before = set(warehouse.folders("waybills"))
        run = load_waybills(Run(warehouse), [header, *lines])
        assert counts(run) == [0, len(lines), 0]
        assert collect_tuples(run.changes(), "row_id", "operation") == [
            (int(line[0][1:]), "U") for line in lines
        ]
        after = set(warehouse.folders("waybills"))
        assert warehouse.read("waybills", after - before).count() == 10 * len(
            before - after
        )
        return [name.split("/")[-1] for name in before - after]

    unchanged_line = ("Б3", "1", "", "", "", "")
    arrived_line = ("Б4", "1", "", "Прибыла", "", "")
    assert load_and_get_rewritten_partitions(unchanged_line, arrived_line) == [
        "month=2"
    ]
    assert load_and_get_rewritten_partitions(unchanged_line, arrived_line) == []
    assert load_and_get_rewritten_partitions(("Б7", "1", "", "Выдана", "", "")) == [
        "_month=2012-02"
    ]
    waybills_df = warehouse.reopen().read("waybills")
    assert waybills_df.count() == 30
    assert collect_tuples(
        waybills_df.dropna(subset="doc_state"), "doc_num", "doc_state", "month"
    ) == [
        ("Б4", "Прибыла", 2),
        ("Б7", "Выдана", 2),
    ]


@pytest.mark.parametrize(
    "repair, line, options",
    [
        (repairs.purge_voided_waybills, ("А", "1", "", "Испорчена", "", "5"), {}),
        (
            repairs.merge_duplicate_waybills,
            ("А", "1", "", "", "", "5"),
            {"duplicates": "keep"},
        ),
    ],
    ids=["purge", "merge"],
)
def test_deleted_ids_are_not_reused(warehouse, repair, line, options):
    def collect_ids():
        return [
            {row[0] for row in collect_tuples(warehouse.read(table))}
            for table in WAYBILL.tables
        ]

    load_waybills(Run(warehouse), [WAYBILL_REPORT[0], line, line], **options)
    assigned_ids = collect_ids()
    repair(warehouse)
    remaining_ids, warehouse = collect_ids(), warehouse.reopen()
    load_waybills(Run(warehouse), [WAYBILL_REPORT[0], ("Б", *line[1:])])
    for assigned, remaining, current in zip(assigned_ids, remaining_ids, collect_ids()):
        assert max(remaining) < max(assigned) < min(current - remaining)


def test_closed_run_rejects_new_input_and_name_reuse(warehouse):
    closed_run = load_waybills(Run(warehouse, "night"), WAYBILL_REPORT[:2])
    with pytest.raises(ClosedRunError):
        load_waybills(closed_run)
    for _ in range(2):
        with pytest.raises(ClosedRunError, match="'night' is already closed"):
            Run(warehouse.reopen(), "night")
        Run(warehouse).close()


def test_load_steps_avoid_python_udfs_and_prune_target_columns(warehouse, monkeypatch):
    plans, original_write = {}, Warehouse.write

    def write_spy(self, table, df, *args, **kwargs):
        plans.setdefault(table, []).append(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    with sql_settings(warehouse.spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert counts(load_waybills(Run(warehouse))) == [2, 3, 3]
    assert not re.search("Cartesian|NestedLoopJoin|Python|SinglePartition", str(plans))
    (insert_plan, _), (match_plan,) = plans["waybills"], plans["matched_waybills"]
    for plan in (insert_plan, match_plan, *plans["wagons"]):
        read_schemas = re.findall(
            r"(?:waybills|wagons)\.parquet.*ReadSchema: (.*)", plan
        )
        assert read_schemas and not re.search("consignor|load_kg", str(read_schemas))


def test_small_report_does_not_shuffle_large_child_table(spark, tmp_path, monkeypatch):
    ids = range(1, 30_000)
    folder = write_tables(
        tmp_path,
        waybills=[
            dict(waybill_id=n, doc_num=f"ЭА{n:03d}", dep_station=100 * n) for n in ids
        ],
        wagons=[dict(wagon_id=n, waybill_id=n, wagon_num=n) for n in ids],
    )
    plans, original_write = {}, Warehouse.write

    def write_spy(self, table, df, *args, **kwargs):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert counts(load_waybills(Run(Warehouse(spark, folder)))) == [0, 3, 4]
    assert re.findall(r"(\w+Join) \[waybill_id.*LeftSemi", plans["wagons"]) == [
        "BroadcastHashJoin"
    ]


def test_backfills_column_with_or_without_existing_mapping_rule(spark, warehouse):
    key_rules = [Rule(1, "waybill", "Номер", "waybills", "doc_num", is_key=True)]
    rule_sets = [
        RuleBook(key_rules),
        RuleBook(key_rules).with_rule("waybill", "Порт", "waybills", "port_code"),
    ]
    for code, rules in enumerate(rule_sets):
        file = make_report_file(1, "waybill", "Номер\tПорт", f"ЭА003\t{code}")
        reports = ArchivedReports(make_dataframe(spark, "report_files", file))
        backfill_column(Run(warehouse), reports, rules, WAYBILL, "Порт", "port_code")
        assert collect_tuples(warehouse.read("waybills"), "port_code") == [(code,)]


def test_rules_with_unknown_target_column_are_reported_and_skipped(spark, warehouse):
    rules = RuleBook(
        [
            Rule(1, "request", "Номер", "transport_requests", "doc_num", is_key=True),
            Rule(
                2,
                "request",
                "Примечание",
                "transport_requests",
                "remark",
                is_update=True,
            ),
        ]
    )
    file = make_report_file(1, "request", "Номер\tПримечание", "5\tсрочно", "5\t")
    run = import_reports(
        Run(warehouse),
        ArchivedReports(make_dataframe(spark, "report_files", file)),
        rules,
    )
    assert counts(run) == [0, 0, 1, 0, 0, 0, 0, 0, 0, 0]
    ignored_rules_df = warehouse.read("ignored_rules_request")
    assert collect_tuples(ignored_rules_df, "rule_id", "dst_field") == [(2, "remark")]


def test_invalid_mapping_raises_before_any_write(spark, warehouse, sample_dir):
    staged_df = staged(spark, "staged_waybills", WAYBILL_REPORT)
    reports = ArchivedReports(make_dataframe(spark, "report_files"))
    rules = read_rules(spark, sample_dir)
    with pytest.raises(MappingError, match="due_at, resale"):
        load_staged(
            Run(warehouse), staged_df.drop("due_at", "resale"), staged_waybill_spec()
        )
    with pytest.raises(MappingError, match="key"):
        LoadSpec.from_rules(
            REQUEST, [Rule(1, "request", "Сумма", "transport_requests", "total")]
        )
    with pytest.raises(MappingError, match="location"):
        import_reports(Run(warehouse), reports, rules, ["location"])
    with pytest.raises(MappingError, match="cargo_code"):
        backfill_column(Run(warehouse), reports, rules, WAYBILL, "Груз", "cargo_code")
    assert not warehouse.commits


@pytest.mark.parametrize(
    "kind, changes",
    [
        (WAYBILL, {"doc_num": {"version_role": None}, "load_kg": {"parent_table": ""}}),
        (
            WAYBILL,
            {"due_at": {"version_role": 2}, "consignee": {"dst_field": "consignor"}},
        ),
        (WAYBILL, {"own_type": {"dst_table": "waybills", "version_role": 1}}),
        (
            STATEMENT,
            {"issued_at": {"version_role": None}, "use_fee": {"charge_type_id": None}},
        ),
        (STATEMENT, {"station": {"is_key": True}, "total": {"is_update": True}}),
    ],
    ids=[
        "no group",
        "two versions",
        "group outside the key",
        "no version",
        "wider key",
    ],
)
def test_backlog_load_with_custom_mapping_matches_sequential_loads(
    spark, messy_dir, kind, changes
):
    source = f"staged_{kind.table}"
    rules = read_rules(spark, messy_dir).of(source)
    rules = [replace(rule, **changes.get(rule.src_field, {})) for rule in rules]
    warehouse = Warehouse.trial(spark, messy_dir, *kind.tables)
    spec = LoadSpec.from_rules(kind, rules, BATCH_BY_BATCH)
    load_staged(
        Run(warehouse, keep_going=False), read_table(spark, messy_dir, source), spec
    )

    reference_loader = Loader(messy_dir, kind.table, [asdict(rule) for rule in rules])
    rows = sorted(
        read_rows(messy_dir, source), key=lambda row: (row["batch_id"], row["line_id"])
    )
    for report in group_rows(rows, lambda row: row["batch_id"]).values():
        reference_loader.load(report)

    parents_df, children_df = (warehouse.read(table) for table in kind.tables)
    parent_id_col = parents_df.columns[0]
    child_id_col = children_df.columns[0]
    assert_same_rows(parents_df.drop(parent_id_col), reference_loader.parents)
    keyed_children_df = children_df.join(
        parents_df.select(parent_id_col, *spec.key.columns), parent_id_col
    )
    assert_same_rows(
        keyed_children_df.drop(parent_id_col, child_id_col),
        [row | child for row in reference_loader.parents for child in row["children"]],
    )
