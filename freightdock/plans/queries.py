"""Trial loads against a data directory.

Each function runs a real load into a new temporary warehouse without modifying the data directory,
and returns results read back from the written tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.changes.edits import OPERATION
from freightdock.functions.messages import INSERT, UPDATE
from freightdock.operators.matching import (
    join_on_natural_key,
    with_child_totals,
    with_children,
)
from freightdock.operators.skew import skew_join
from freightdock.plans import reload, steps
from freightdock.plans.documents import (
    CARD,
    KINDS,
    REQUEST,
    STATEMENT,
    WAYBILL,
    DocumentKind,
)
from freightdock.plans.imports import import_folder, import_reports
from freightdock.plans.load import Load, load_staged, resolve_load_spec
from freightdock.plans.mapping import (
    RuleBook,
    filter_by_source,
    read_rules,
    resolve_rules,
    rules_by_choice,
)
from freightdock.plans.presets import WAYBILL_UPDATE_COLUMNS, staged_waybill_spec
from freightdock.plans.preview import compare_loads
from freightdock.plans.refill import backfill_column
from freightdock.plans.rehearsal import dry_run_strict_load
from freightdock.plans.run import Run
from freightdock.plans.spec import (
    ALL_FILES,
    ALL_LINES,
    BATCH_BY_BATCH,
    LEGACY_OPTIONS,
    LoadOptions,
    LoadSpec,
)
from freightdock.plans.undo import withdraw_reports
from freightdock.runtime import materialise
from freightdock.schemas import STORED_TABLES, WAGON_CELLS, WAYBILL_CELLS
from freightdock.sources.inbox import Inbox, InboxReports, restored_inbox
from freightdock.sources.reports import ArchivedReports
from freightdock.sources.tables import read_table, read_tables, scan_table, table_path
from freightdock.sources.warehouse import Warehouse

_DOCUMENT_COLUMNS = (
    "doc_num",
    "source_id",
    "doc_state",
    "issued_at",
    "station",
    "payer_code",
    "total",
)
_STAGED_TABLES = {WAYBILL: "staged_waybills", STATEMENT: "staged_statements"}
_WAYBILL_SUMMARY = (
    *("old_id", "doc_num", "dep_station", "issued_at", "source_id", "dep_tariff"),
    *WAYBILL_UPDATE_COLUMNS,
)

# Mapping edit that keys waybills by number only and makes station and weight updatable.
KEY_BY_NUMBER_ONLY = {
    "dep_station": {"is_key": False, "is_update": True},
    "weight_kg": {"is_update": True},
}


def import_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the waybill files and return all waybills with their wagon count and total load."""
    run = _import_source(spark, data_dir, WAYBILL)
    totals = {"wagon_rows": F.count("*"), "wagon_kg": F.sum("load_kg")}
    waybills = with_child_totals(
        _after(run, "waybills"), run.warehouse.read("wagons"), **totals
    )
    return waybills.select("waybill_id", "old_id", *WAYBILL_CELLS, *totals)


def import_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the statement files and return all statements with their charge count and sum."""
    run = _import_source(spark, data_dir, STATEMENT)
    totals = {"charge_rows": F.count("*"), "charge_sum": F.sum("amount")}
    charges = run.warehouse.read("statement_charges")
    statements = with_child_totals(_after(run, "statements"), charges, **totals)
    return statements.select("statement_id", "old_id", *_DOCUMENT_COLUMNS, *totals)


def import_charge_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the card files and return all charge cards with the operation applied."""
    cards = _after(_import_source(spark, data_dir, CARD), "charge_cards")
    return cards.select("card_id", "old_id", *_DOCUMENT_COLUMNS, "operation")


def import_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the request files and return all transport requests with the operation applied."""
    requests = _after(_import_source(spark, data_dir, REQUEST), "transport_requests")
    planned_columns = ("planned_wagons", "planned_kg")
    return requests.select(
        "request_id", "old_id", *_DOCUMENT_COLUMNS, *planned_columns, "operation"
    )


def import_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an inbox containing files from every source and return the result of each step."""
    warehouse = Warehouse.trial(spark, data_dir, *STORED_TABLES)
    with restored_inbox(read_table(spark, data_dir, "report_files")) as inbox:
        run = import_folder(
            spark, inbox, table_path(data_dir, "mapping_rules"), warehouse
        )
    return run.written_results().select(
        "src_table", "step", "table_name", "operation", "row_count", "message"
    )


def load_staged_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged waybills and return the net change log, with natural keys instead of new IDs."""
    run = _run_staged_load(
        _create_trial_run(spark, data_dir, WAYBILL), data_dir, WAYBILL
    )
    waybills = _after(run, "waybills").select(
        "waybill_id",
        "operation",
        "old_id",
        F.rtrim("doc_num").alias("doc_num"),
        "dep_station",
    )
    wagons = run.touched("wagons", INSERT).select("waybill_id", "wagon_num")
    wagon_changes = skew_join(wagons, waybills, ["waybill_id"], "inner").withColumns(
        {"table_name": F.lit("wagons"), "operation": F.lit(INSERT)}
    )
    waybill_changes = waybills.dropna(subset="operation").withColumn(
        "table_name", F.lit("waybills")
    )
    return waybill_changes.unionByName(wagon_changes, allowMissingColumns=True).select(
        "table_name", "operation", "old_id", "doc_num", "dep_station", "wagon_num"
    )


def load_staged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged statements and return all statements joined to their charges."""
    run = _create_trial_run(spark, data_dir, STATEMENT)
    max_existing_id = run.warehouse.highest_id("statement_charges")
    statements = _after(
        _run_staged_load(run, data_dir, STATEMENT), "statements"
    ).select("statement_id", "old_id", "doc_num", "doc_state", "total")
    unbucketed, bucketed = run.warehouse.read_apart("statement_charges")
    return with_children(statements, unbucketed, "charge_rows", bucketed).selectExpr(
        *statements.columns[1:],
        f"if(charge_id <= {max_existing_id}, charge_id, NULL) AS old_charge_id",
        *("charge_type_id", "amount"),
    )


def strict_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each staged waybill batch independently in strict mode and return step results."""
    tables = read_tables(spark, data_dir, "staged_waybills", "waybills", "wagons")
    return dry_run_strict_load(*tables, staged_waybill_spec(BATCH_BY_BATCH))


def strict_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged batches in order and return all waybills. An invalid cell fails its step."""
    spec = staged_waybill_spec(BATCH_BY_BATCH, LoadOptions(on_error="fail"))
    run = _create_trial_run(spark, data_dir, WAYBILL)
    load_staged(run, read_table(spark, data_dir, "staged_waybills"), spec)
    batch_columns = ("insert_batch", "update_batch")
    totals = {"wagon_rows": F.count("*"), "wagon_kg": F.sum("load_kg")}
    waybills = _with_report_lineage(run, WAYBILL, "batch_id", *batch_columns)
    with_totals = with_child_totals(waybills, run.warehouse.read("wagons"), **totals)
    return with_totals.select(*_WAYBILL_SUMMARY, *batch_columns, *totals)


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, reload its corrected rows, and return all waybills with the reload's changes."""
    spec = staged_waybill_spec()
    staged = read_table(spark, data_dir, "staged_waybills")
    initial_run = load_staged(_create_trial_run(spark, data_dir, WAYBILL), staged, spec)
    run = Run(initial_run.warehouse.reopen(), keep_going=False)
    reload.reload_quarantine(
        run, read_table(spark, data_dir, "waybill_corrections"), spec
    )

    initial_inserts = initial_run.touched("waybills", INSERT).select(
        "waybill_id", F.lit(True).alias("is_new")
    )
    waybills = _after(run, "waybills").join(initial_inserts, "waybill_id", "left")
    waybills = waybills.withColumn(
        "old_id", F.when(F.isnull("is_new"), F.col("old_id"))
    )
    with_counts = with_child_totals(
        waybills, run.touched("wagons", INSERT), wagons_added=F.count("*")
    )
    with_totals = with_child_totals(
        with_counts, run.warehouse.read("wagons"), wagon_kg=F.sum("load_kg")
    )
    return with_totals.select(
        *_WAYBILL_SUMMARY, "operation", "wagons_added", "wagon_kg"
    )


def preview_mapping_edit(
    spark: SparkSession, data_dir: str, edited_rules: RuleBook | None = None
) -> DataFrame:
    """Return the waybill numbers whose staged rows would load differently with ``edited_rules``."""
    source = _STAGED_TABLES[WAYBILL]
    current_rules = read_rules(spark, data_dir)
    rule_sets = (
        current_rules,
        edited_rules or current_rules.edited(source, KEY_BY_NUMBER_ONLY),
    )
    specs = (
        LoadSpec.from_rules(WAYBILL, rule_set.of(source)) for rule_set in rule_sets
    )
    staged, *stored = read_tables(spark, data_dir, source, *WAYBILL.tables)
    differences = compare_loads(staged, stored, *specs)
    return differences.toDF(
        *(name.replace("children", "wagons") for name in differences.columns)
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after its insert step, resume it, and return the affected statements."""
    stopped_run = _create_trial_run(spark, data_dir, STATEMENT)
    _create_staged_load(stopped_run, data_dir, STATEMENT).insert()

    resumed_run = Run(
        stopped_run.warehouse.reopen(), stopped_run.name, keep_going=False
    )
    _run_staged_load(resumed_run, data_dir, STATEMENT)
    statements = _after(resumed_run, "statements").filter("operation IS NOT NULL")
    charges = resumed_run.touched("statement_charges", INSERT)
    return with_child_totals(statements, charges, charges_added=F.count("*")).select(
        "old_id", "doc_num", "operation", "doc_state", "charges_added"
    )


def repeat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged waybills twice and return step counts showing that the load is idempotent."""
    staged = read_table(spark, data_dir, "staged_waybills")
    warehouse = Warehouse.trial(spark, data_dir, *WAYBILL.tables)
    results = []
    for load_no in (1, 2):
        run = load_staged(
            Run(warehouse, keep_going=False), staged, staged_waybill_spec()
        )
        waybill_count, wagon_count = (
            warehouse.read(t).select(F.count("*")).scalar() for t in WAYBILL.tables
        )
        table_rows = F.when(F.col("step") == steps.CHILD_STEP, wagon_count).otherwise(
            waybill_count
        )
        results.append(
            run.written_results().select(
                F.lit(load_no).alias("load_no"),
                *("step", "row_count", "changed_rows"),
                table_rows.alias("table_rows"),
            )
        )
    return reduce(DataFrame.union, results)


def backfill_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all waybills as if the staged batches had been imported sequentially."""
    staged = read_table(spark, data_dir, "staged_waybills")
    run = _create_trial_run(spark, data_dir, WAYBILL)
    load_staged(run, staged, staged_waybill_spec(BATCH_BY_BATCH))
    waybills = _with_report_lineage(
        run, WAYBILL, "batch_id", "insert_batch", "update_batch"
    )
    with_counts = with_child_totals(
        waybills, run.warehouse.read("wagons"), wagon_rows=F.count("*")
    )
    return with_counts.select(
        *("old_id", "doc_num", "dep_station", "issued_at", "dep_tariff"),
        *WAYBILL_UPDATE_COLUMNS,
        *("insert_batch", "update_batch", "wagon_rows"),
    )


def backfill_cards_and_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cards and requests as if the archived files had been imported sequentially."""
    kinds = (CARD, REQUEST)
    run = import_reports(
        _create_trial_run(spark, data_dir, *kinds),
        ArchivedReports(read_table(spark, data_dir, "report_files")),
        read_rules(spark, data_dir),
        [kind.source for kind in kinds],
        file_by_file=True,
    )
    file_columns = ("insert_file", "update_file")
    cards, requests = (
        _with_report_lineage(run, kind, "file_id", *file_columns).select(
            F.lit(kind.source).alias("src_table"),
            "old_id",
            *_DOCUMENT_COLUMNS,
            *file_columns,
        )
        for kind in kinds
    )
    return cards.union(requests)


def backfill_new_column(
    spark: SparkSession,
    data_dir: str,
    header: str = "ОКПО порта",
    column: str = "port_code",
) -> DataFrame:
    """Map ``header`` to ``column``, backfill from the archive, and return the updated waybills."""
    run = _create_trial_run(spark, data_dir, WAYBILL)
    before = run.warehouse.read("waybills").select(
        "waybill_id", F.col(column).alias(f"old_{column}")
    )
    reports = ArchivedReports(read_table(spark, data_dir, "report_files"))
    backfill_column(run, reports, read_rules(spark, data_dir), WAYBILL, header, column)
    after = run.touched("waybills", UPDATE, ALL_FILES.origin)
    return before.join(
        after.select("waybill_id", column, *ALL_FILES.origin), "waybill_id"
    )


def legacy_waybill_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waybills inserted when versions compare as strings and ties are not merged."""
    spec = staged_waybill_spec(options=LEGACY_OPTIONS).reading_only(*WAYBILL_CELLS)
    load = _create_waybill_load(spark, data_dir, spec)
    load.insert()
    return load.run.touched("waybills", INSERT, ["line_id"]).select(
        "line_id",
        "doc_num",
        "dep_station",
        "issued_at",
        "source_id",
        "doc_state",
        "dest_vat",
    )


def new_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the insert step and return the new waybills with their staged wagon counts."""
    load = _create_waybill_load(spark, data_dir, staged_waybill_spec())
    load.insert()
    key = load.spec.key
    wagon_counts = (
        steps.select_candidate_children(load.rows, load.latest, load.spec)
        .groupBy(*key.names)
        .count()
    )
    inserted = load.run.touched("waybills", INSERT, ["line_id"])
    return join_on_natural_key(inserted, wagon_counts, key, "left").select(
        "waybill_id",
        "line_id",
        *WAYBILL_CELLS,
        F.zeroifnull("count").alias("listed_wagons"),
    )


def update_stored_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the update step and return each matched waybill's new values and changed columns."""
    load = _create_waybill_load(spark, data_dir, staged_waybill_spec())
    before = load.run.warehouse.read("waybills").select(
        "waybill_id", F.struct(*WAYBILL_UPDATE_COLUMNS).alias(steps.BEFORE_COLUMN)
    )
    load.update()
    return (
        load.run.touched("waybills", UPDATE, ["line_id"])
        .join(before, "waybill_id")
        .select(
            *(
                "waybill_id",
                "line_id",
                F.col(steps.BEFORE_COLUMN)["doc_state"].alias("old_state"),
            ),
            *WAYBILL_UPDATE_COLUMNS,
            F.array_join(steps.changed_columns(load.spec), ",").alias(
                "changed_columns"
            ),
        )
    )


def new_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the child insert step and return the wagons added to existing waybills."""
    load = _create_waybill_load(spark, data_dir, staged_waybill_spec())
    load.insert_children()
    inserted = load.run.touched("wagons", INSERT, ["line_id"])
    return inserted.select("wagon_id", "waybill_id", "line_id", *WAGON_CELLS)


def new_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the child insert step and return the charges added to existing statements."""
    load = _create_staged_load(
        _create_trial_run(spark, data_dir, STATEMENT), data_dir, STATEMENT
    )
    load.insert_children()
    return load.run.touched("statement_charges", INSERT, ["line_id", "rule_id"]).select(
        "charge_id", "statement_id", "charge_type_id", "amount", "line_id", "rule_id"
    )


def undo_imports(
    spark: SparkSession, data_dir: str, month: date = date(2024, 10, 1)
) -> DataFrame:
    """Load a backlog, roll back one month's batches, and return the deleted or changed rows."""
    staged = read_table(spark, data_dir, "staged_waybills")
    spec = staged_waybill_spec(BATCH_BY_BATCH)
    warehouse = load_staged(
        _create_trial_run(spark, data_dir, WAYBILL), staged, spec
    ).warehouse.reopen()
    max_existing_id = warehouse.original().highest_id("waybills")
    waybill_keys = warehouse.read("waybills").selectExpr(
        "waybill_id",
        f"if(waybill_id <= {max_existing_id}, waybill_id, NULL) AS old_id",
        *("rtrim(doc_num) AS doc_num", "dep_station"),
    )
    batches = staged.filter(F.trunc(F.col("staged_at").cast("date"), "month") == month)
    edits = withdraw_reports(warehouse, staged, batches, spec)

    value_columns = ("issued_at", "source_id", *WAYBILL_UPDATE_COLUMNS)
    waybills, wagons = (
        edits[table].select(
            "waybill_id", F.lit(table).alias("table_name"), OPERATION, *columns
        )
        for table, columns in (
            ("waybills", value_columns),
            ("wagons", ("wagon_num", "load_kg")),
        )
    )
    changes = waybills.unionByName(wagons, allowMissingColumns=True)
    return skew_join(changes, waybill_keys, ["waybill_id"], "inner").select(
        *("table_name", "old_id", "doc_num", "dep_station", "wagon_num"),
        *(F.col(OPERATION).alias("operation"), *value_columns, "load_kg"),
    )


def resolve_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping rule with its target's data type and whether that target exists."""
    schemas = Warehouse.trial(spark, data_dir, *STORED_TABLES).schemas(STORED_TABLES)
    rules, charge_types = read_tables(spark, data_dir, "mapping_rules", "charge_types")
    return resolve_rules(rules, schemas, charge_types)


def mapping_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping rules selected for each source and for the all-sources option."""
    return rules_by_choice(read_table(spark, data_dir, "mapping_rules"))


def _create_trial_run(spark: SparkSession, data_dir: str, *kinds: DocumentKind) -> Run:
    tables = [table for kind in kinds for table in kind.tables]
    return Run(Warehouse.trial(spark, data_dir, *tables), keep_going=False)


def _import_source(spark: SparkSession, data_dir: str, kind: DocumentKind) -> Run:
    files = filter_by_source(scan_table(spark, data_dir, "report_files"), kind.source)
    run = _create_trial_run(spark, data_dir, kind)
    rules = read_rules(spark, data_dir)
    with restored_inbox(files) as inbox:
        return import_reports(
            run, InboxReports(Inbox.at(spark, inbox)), rules, [kind.source]
        )


def _create_staged_load(run: Run, data_dir: str, kind: DocumentKind) -> Load:
    spark = run.warehouse.spark
    table = _STAGED_TABLES[kind]
    spec = resolve_load_spec(
        run.warehouse, kind, read_rules(spark, data_dir).of(table), ALL_LINES
    )
    return Load.of(run, read_table(spark, data_dir, table), spec)


def _run_staged_load(run: Run, data_dir: str, kind: DocumentKind) -> Run:
    _create_staged_load(run, data_dir, kind).run_all()
    run.close()
    return run


def _create_waybill_load(spark: SparkSession, data_dir: str, spec: LoadSpec) -> Load:
    staged = read_table(spark, data_dir, "staged_waybills")
    return Load.of(_create_trial_run(spark, data_dir, WAYBILL), staged, spec)


def _after(run: Run, table: str) -> DataFrame:
    """Read a written table, adding the run's net ``operation`` and ``old_id`` (null if new)."""
    stored = run.warehouse.read(table)
    id_column = stored.columns[0]
    changes = run.changes().filter(F.col("table_name") == table)
    with_operation = stored.join(
        changes.selectExpr(f"row_id AS {id_column}", "operation"), id_column, "left"
    )
    return with_operation.selectExpr(
        "*", f"if(operation = '{INSERT}', NULL, {id_column}) AS old_id"
    )


def _with_report_lineage(
    run: Run, kind: DocumentKind, report_column: str, inserted_by: str, updated_by: str
) -> DataFrame:
    """Read a table, adding ``old_id`` and the reports that inserted and last updated each row."""
    stored = run.warehouse.read(kind.table)
    id_column = stored.columns[0]
    for operation, name in ((INSERT, inserted_by), (UPDATE, updated_by)):
        affected = run.touched(kind.table, operation, [report_column])
        stored = stored.join(
            affected.select(id_column, F.col(report_column).alias(name)),
            id_column,
            "left",
        )
    return stored.selectExpr(
        "*", f"if({inserted_by} IS NULL, {id_column}, NULL) AS old_id"
    )
