"""The ``freightdock`` command."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.catalog import named_queries
from freightdock.changes.export import export_table
from freightdock.changes.log import last_changes
from freightdock.changes.partitions import read_latest_changes
from freightdock.functions.literals import create_literal_df
from freightdock.functions.messages import summary_text
from freightdock.intake.verdicts import REFUSED_FILES, refused_files
from freightdock.maintenance import repairs
from freightdock.maintenance.compaction import rewrite_table
from freightdock.plans.documents import KINDS
from freightdock.plans.imports import import_folder
from freightdock.plans.load import load_staged, resolve_load_spec
from freightdock.plans.mapping import MappingError, RuleBook, header_aliases
from freightdock.plans.outcomes import report_results_table
from freightdock.plans.preview import compare_loads
from freightdock.plans.quarantine import quarantine_table
from freightdock.plans.relational import REPORT_RESULTS, import_into_database
from freightdock.plans.reload import reload_quarantine
from freightdock.plans.run import RESULT_SCHEMA, ClosedRunError, Run
from freightdock.plans.spec import (
    ALL_LINES,
    BATCH_BY_BATCH,
    OPTION_CHOICES,
    LoadOptions,
    LoadSpec,
)
from freightdock.plans.undo import withdraw_reports
from freightdock.runtime import build_session
from freightdock.schemas import STORED_TABLES
from freightdock.sources.database import Database
from freightdock.sources.inbox import Inbox, InboxReports
from freightdock.sources.reports import ReportError, ReportFormat
from freightdock.sources.tables import read_mapping
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming.watch import import_new_files

EXIT_STEP_FAILED = 1
EXIT_BAD_INPUT = 2

REPAIRS = {
    "purge-voided": repairs.purge_voided_waybills,
    "merge-duplicates": repairs.merge_duplicate_waybills,
    "compact-charges": repairs.compact_charges,
}

_LINE_ENDS = {"cr": "\r", "lf": "\n"}

Command = Callable[[argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args) or 0
    except (ClosedRunError, FileNotFoundError, MappingError, ReportError) as error:
        print(f"freightdock: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _import(args: argparse.Namespace) -> int | None:
    """Import the files of an inbox into the stored tables."""
    run = import_folder(
        _session(args),
        args.inbox,
        args.mapping,
        args.tables,
        args.source,
        report_format=_report_format(args),
        options=_load_options(args),
        file_by_file=args.file_by_file,
        run_name=args.run_name,
    )
    return _summarise(run)


def _push(args: argparse.Namespace) -> int | None:
    """Import the files of an inbox straight into the existing tables of a database."""
    results = import_into_database(
        *(_session(args), args.inbox, args.mapping, _database(args), args.source),
        report_format=_report_format(args),
        options=_load_options(args),
        file_by_file=not args.as_one_report,
    )
    steps = create_literal_df(_session(args), list(map(asdict, results)), RESULT_SCHEMA)
    for message, failed in steps.select(
        summary_text(F.col("error")), "failed_reports"
    ).collect():
        print(
            message
            + (
                f" It failed for {failed} files; see {REPORT_RESULTS}."
                if failed
                else ""
            )
        )
    return (
        EXIT_STEP_FAILED
        if any(step.error or step.failed_reports for step in results)
        else None
    )


def _load(args: argparse.Namespace) -> int | None:
    """Load rows that are already staged as text into the stored tables."""
    run = Run(Warehouse(_session(args), args.tables), args.run_name)
    spec = _staged_spec(args, run.warehouse, args.mapping)
    return _summarise(
        load_staged(run, run.warehouse.spark.read.parquet(args.staged), spec)
    )


def _reload(args: argparse.Namespace) -> int | None:
    """Load the quarantined rows, of any earlier load or import, that corrections have repaired."""
    run = Run(Warehouse(_session(args), args.tables), args.run_name)
    corrections = run.warehouse.spark.read.parquet(args.corrections)
    spec = _staged_spec(args, run.warehouse, args.mapping)
    return _summarise(reload_quarantine(run, corrections, spec))


def _undo(args: argparse.Namespace) -> None:
    """Take back some of the staged batches that were loaded one by one."""
    warehouse = Warehouse(_session(args), args.tables)
    staged = warehouse.spark.read.parquet(args.staged)
    batches = staged.filter(F.col("batch_id").isin(args.batches))
    spec = replace(_staged_spec(args, warehouse, args.mapping), order=BATCH_BY_BATCH)
    for table, edits in withdraw_reports(warehouse, staged, batches, spec).items():
        print(edits.count(), "rows deleted or changed in", table)


def _preview(args: argparse.Namespace) -> None:
    """Show for which documents an edited mapping would change a load of staged rows."""
    warehouse = Warehouse(_session(args), args.tables)
    specs = (
        _staged_spec(args, warehouse, mapping)
        for mapping in (args.mapping, args.edited)
    )
    stored = [warehouse.read(table) for table in KINDS[args.source].tables]
    _write_or_show(
        compare_loads(warehouse.spark.read.parquet(args.staged), stored, *specs), args
    )


def _watch(args: argparse.Namespace) -> int | None:
    """Import each file that has arrived since the last time, or keep doing so."""
    spark = _session(args)
    while True:
        runs = import_new_files(
            args.inbox,
            Warehouse(spark, args.tables),
            RuleBook.from_table(read_mapping(spark, args.mapping)),
            args.source and [args.source],
            report_format=_report_format(args),
            options=_load_options(args),
        )
        statuses = [_summarise(run) for run in runs]
        if args.interval is None:
            return EXIT_STEP_FAILED if any(statuses) else None
        time.sleep(args.interval)


def _check(args: argparse.Namespace) -> None:
    """List the files of an inbox that an import would refuse."""
    spark = _session(args)
    reports = InboxReports(
        Inbox.at(spark, args.inbox, args.encoding), _report_format(args)
    )
    rules = RuleBook.from_table(read_mapping(spark, args.mapping))
    chosen = reports.of_sources([args.source]) if args.source else reports
    _write_or_show(refused_files(chosen, rules), args)


def _repair(args: argparse.Namespace) -> None:
    """Purge, merge or compact stored rows."""
    _write_or_show(REPAIRS[args.name](Warehouse(_session(args), args.tables)), args)


def _compact(args: argparse.Namespace) -> None:
    """Write a table anew, which merges its small files, sorts it and buckets many children."""
    rewrite_table(Warehouse(_session(args), args.tables), args.name)


def _export(args: argparse.Namespace) -> None:
    """Append a table's changes since the last export to a consumer's outbox."""
    spark = _session(args)
    warehouse = Warehouse(spark, args.tables)
    outbox = Warehouse(spark, args.outbox)
    print(
        export_table(warehouse, args.name, outbox, args.since).count(), "rows exported"
    )


def _changes(args: argparse.Namespace) -> None:
    """Show the rows that the most recent write to each table touched."""
    _write_or_show(
        last_changes(read_latest_changes(Warehouse(_session(args), args.tables))), args
    )


def _table(args: argparse.Namespace) -> None:
    """Show a table of a warehouse, or copy it to plain Parquet."""
    _write_or_show(Warehouse(_session(args), args.tables).read(args.name), args)


def _publish(args: argparse.Namespace) -> None:
    """Drop and recreate the database table of the same name from a warehouse table."""
    rows = Warehouse(_session(args), args.tables).read(args.name)
    _database(args).replace(rows, args.name)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(named_queries()[args.name](_session(args), args.data), args)


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _database(args: argparse.Namespace) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(args.jdbc_url, options, args.text_type)


def _report_format(args: argparse.Namespace) -> ReportFormat:
    aliases = (
        header_aliases(_session(args).read.parquet(args.aliases))
        if args.aliases
        else {}
    )
    return ReportFormat(
        args.separator, args.encoding, _LINE_ENDS[args.line_end], aliases=aliases
    )


def _load_options(args: argparse.Namespace) -> LoadOptions:
    choices = {name: getattr(args, name) for name in OPTION_CHOICES}
    return LoadOptions(
        **choices, ignore_case=args.ignore_case, day_first=not args.month_first
    )


def _staged_spec(
    args: argparse.Namespace, warehouse: Warehouse, mapping: str
) -> LoadSpec:
    book = RuleBook.from_table(read_mapping(warehouse.spark, mapping))
    rules = book.of(args.rules_of or args.source)
    order = BATCH_BY_BATCH if args.batch_by_batch else ALL_LINES
    return resolve_load_spec(
        warehouse, KINDS[args.source], rules, order, _load_options(args)
    )


def _summarise(run: Run) -> int | None:
    for step in run.written_results().orderBy("src_table", "step").collect():
        print(step.message)
    for table in filter(
        run.warehouse.has, [REFUSED_FILES, *map(quarantine_table, KINDS)]
    ):
        if (
            count := run.warehouse.read(table)
            .filter(F.col("run_name") == run.name)
            .count()
        ):
            print(f"{count} set aside in {table}")
    for step in (result for result in run.results if result.failed_reports):
        table = report_results_table(step.src_table)
        print(f"step {step.step} failed for {step.failed_reports} reports; see {table}")
    return (
        EXIT_STEP_FAILED
        if any(step.error or step.failed_reports for step in run.results)
        else None
    )


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    mapping = argparse.ArgumentParser(add_help=False)
    mapping.add_argument(
        "--mapping", required=True, help="mapping rules, as Parquet or .csv"
    )

    resuming = argparse.ArgumentParser(add_help=False)
    resuming.add_argument("--run-name", help="give it again to resume a stopped run")

    files = argparse.ArgumentParser(add_help=False, parents=[mapping])
    files.add_argument(
        "--inbox", required=True, help="folder with one subfolder per source"
    )
    files.add_argument("--source", choices=KINDS, help="take only this source's files")
    files.add_argument("--separator", default=ReportFormat.separator)
    files.add_argument("--encoding", default=ReportFormat.encoding)
    files.add_argument("--line-end", choices=_LINE_ENDS, default="cr")
    files.add_argument(
        "--aliases", help="Parquet of renamed headers, as the query suggests them"
    )

    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--tables", required=True, help="warehouse folder")

    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--jdbc-url", required=True)
    database.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password, ..."
    )
    database.add_argument("--text-type", default=Database.text_type)

    loading = argparse.ArgumentParser(add_help=False)
    for name, choices in OPTION_CHOICES.items():
        flag = "--" + name.replace("_", "-")
        loading.add_argument(flag, choices=choices, default=getattr(LoadOptions, name))
    loading.add_argument(
        "--ignore-case", action="store_true", help="in text keys and states"
    )
    loading.add_argument("--month-first", action="store_true", help="in dotted dates")

    rows = argparse.ArgumentParser(add_help=False, parents=[mapping, tables, loading])
    rows.add_argument("--source", required=True, choices=KINDS)
    rows.add_argument(
        "--rules-of", help="the rules' src_table, if it is not the source"
    )
    rows.add_argument(
        "--batch-by-batch", action="store_true", help="each batch_id is a report"
    )

    staged = argparse.ArgumentParser(add_help=False, parents=[rows])
    staged.add_argument(
        "--staged", required=True, help="Parquet table of text cells with line_id"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --out"
    )

    parser = argparse.ArgumentParser(prog="freightdock")
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(command=command)
        return added

    importing = add(_import, files, tables, loading, resuming)
    importing.add_argument(
        "--file-by-file", action="store_true", help="each file is a report"
    )
    pushing = add(_push, files, database, loading)
    pushing.add_argument(
        "--as-one-report", action="store_true", help="instead of file by file"
    )
    add(_load, staged, resuming)
    add(_undo, staged).add_argument("--batches", required=True, type=int, nargs="+")
    add(_reload, rows, resuming).add_argument(
        "--corrections", required=True, help="Parquet table"
    )
    add(_preview, staged, output).add_argument(
        "--edited", required=True, help="the edited mapping"
    )
    watching = add(_watch, files, tables, loading)
    watching.add_argument(
        "--interval", type=float, help="look again after so many seconds"
    )
    add(_check, files, output)
    add(_repair, tables, output).add_argument("name", choices=REPAIRS)
    add(_compact, tables).add_argument("name")
    exporting = add(_export, tables)
    exporting.add_argument("name", choices=STORED_TABLES)
    exporting.add_argument("--outbox", required=True, help="the consumer's folder")
    exporting.add_argument(
        "--since", type=datetime.fromisoformat, help="start at this time instead"
    )
    add(_table, tables, output).add_argument("name")
    add(_changes, tables, output)
    add(_publish, tables, database).add_argument("name")
    querying = add(_query, output)
    querying.add_argument("name", choices=named_queries(), metavar="name")
    querying.add_argument("--data", required=True, help="folder of <table>.parquet")
    add(_list)
    return parser
