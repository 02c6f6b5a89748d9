"""Expected results for the load queries. Newly inserted rows are not assigned ids here."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from itertools import zip_longest

from freightdock.schemas import STORED_TABLES, WAGON_CELLS, WAYBILL_CELLS
from tests.by_hand.files import File, accepted_files, read_rules_by_source
from tests.by_hand.loader import Line, Loader, group_rows, trim_trailing_spaces
from tests.invented import read_rows

_TABLES_BY_SOURCE = {
    "waybill": "waybills",
    "statement": "statements",
    "card": "charge_cards",
    "request": "transport_requests",
}


def _import_source(
    data_dir: str, source: str, one_by_one: bool = False
) -> tuple[Loader, list[int]]:
    loader = Loader(
        data_dir, _TABLES_BY_SOURCE[source], read_rules_by_source(data_dir)[source]
    )
    files = [
        file for file in accepted_files(data_dir) if file.row["src_table"] == source
    ]
    reports = [file.staged_rows() for file in files]
    counts = [
        loader.load(report)
        for report in (reports if one_by_one else [sum(reports, [])])
    ]
    return loader, counts[-1] if counts else []


def _prepare_staged_load(data_dir: str, table: str) -> tuple[Loader, list[dict]]:
    rows = sorted(
        read_rows(data_dir, f"staged_{table}"), key=lambda row: row["line_id"]
    )
    return (
        Loader(data_dir, table, read_rules_by_source(data_dir)[f"staged_{table}"]),
        rows,
    )


def _group_by_batch(rows: list[dict]) -> list[tuple[int, list[dict]]]:
    return sorted(group_rows(rows, lambda row: row["batch_id"]).items())


def _describe_documents(loader: Loader) -> Iterator[dict]:
    for row in loader.parents:
        children = row["children"]
        yield dict(
            row,
            operation="I" if row["inserted"] else "U" if row["updated"] else None,
            wagon_rows=len(children),
            charge_rows=len(children),
            wagon_kg=sum(child.get("load_kg") or 0 for child in children),
            charge_sum=sum(child.get("amount") or 0.0 for child in children),
            charges_added=sum("inserted" in child for child in children),
            insert_batch=row["inserted"].get("batch_id"),
            update_batch=row["updated"].get("batch_id"),
            insert_file=row["inserted"].get("file_id"),
            update_file=row["updated"].get("file_id"),
        )


def _trim_row(row: dict) -> dict:
    return {name: trim_trailing_spaces(value) for name, value in row.items()}


def import_waybills(data_dir: str) -> Iterator[dict]:
    return _describe_documents(_import_source(data_dir, "waybill")[0])


def import_statements(data_dir: str) -> Iterator[dict]:
    return _describe_documents(_import_source(data_dir, "statement")[0])


def import_charge_cards(data_dir: str) -> Iterator[dict]:
    return _describe_documents(_import_source(data_dir, "card")[0])


def import_requests(data_dir: str) -> Iterator[dict]:
    return _describe_documents(_import_source(data_dir, "request")[0])


def import_inbox(data_dir: str) -> Iterator[dict]:
    message_templates = {
        "I": "Добавлено {} записей в таблицу {}.",
        "U": "Обновлено {} записей в таблице {}.",
    }
    for source in _TABLES_BY_SOURCE:
        loader, counts = _import_source(data_dir, source)
        tables = filter(None, [loader.table, loader.table, loader.child_table])
        for step, (table, operation, row_count) in enumerate(
            zip(tables, "IUI", counts), 1
        ):
            yield {
                "src_table": source,
                "step": step,
                "table_name": table,
                "operation": operation,
                "row_count": row_count,
                "message": message_templates[operation].format(row_count, table),
            }


def load_staged_waybills(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    loader.load(rows)
    for row in _describe_documents(loader):
        if row["operation"]:
            yield dict(_trim_row(row), table_name="waybills", wagon_num=None)
    for row, wagon in loader.added_children():
        yield dict(
            _trim_row(row),
            table_name="wagons",
            operation="I",
            wagon_num=wagon["wagon_num"],
        )


def load_staged_statements(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "statements")
    loader.load(rows)
    null_charge = dict.fromkeys(["charge_id", "charge_type_id", "amount"])
    for row in loader.parents:
        for charge in row["children"] or [null_charge]:
            yield dict(row | charge, old_charge_id=charge["charge_id"])


def resume_stopped_load(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "statements")
    loader.load(rows)
    return (row for row in _describe_documents(loader) if row["operation"])


def strict_load_results(data_dir: str) -> Iterator[dict]:
    for _, report in _group_by_batch(_prepare_staged_load(data_dir, "waybills")[1]):
        loader = Loader(
            data_dir, "waybills", read_rules_by_source(data_dir)["staged_waybills"]
        )
        yield from _run_strict_steps(loader, report)


def repeat_load(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    columns = ("step", "row_count", "changed_rows", "table_rows")
    for load_no in (1, 2):
        inserted, matched, children_added = loader.load(rows)
        changed = sum(row.get("changed", False) for row in loader.parents)
        for step_metrics in (
            (1, inserted, inserted, len(loader.parents)),
            (2, matched, changed, len(loader.parents)),
            (3, children_added, children_added, loader.child_count),
        ):
            yield dict(zip(columns, step_metrics), load_no=load_no)


def backfill_waybills(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    for _, report in _group_by_batch(rows):
        loader.load(report)
    return _describe_documents(loader)


def backfill_cards_and_requests(data_dir: str) -> Iterator[dict]:
    for source in ("card", "request"):
        for row in _describe_documents(
            _import_source(data_dir, source, one_by_one=True)[0]
        ):
            yield dict(row, src_table=source)


def backfill_new_column(data_dir: str) -> Iterator[dict]:
    rules = read_rules_by_source(data_dir)
    new_rule = {
        "src_field": "ОКПО порта",
        "dst_table": "waybills",
        "dst_field": "port_code",
    }
    rules["waybill"] = [
        *(dict(rule, is_update=False) for rule in rules["waybill"]),
        dict(dict.fromkeys(rules["waybill"][0]) | new_rule, is_update=True),
    ]
    loader = Loader(data_dir, "waybills", rules["waybill"])
    old_codes = [row["port_code"] for row in loader.parents]
    files = [
        file
        for file in accepted_files(data_dir, rules)
        if file.row["src_table"] == "waybill"
    ]
    loader.update(
        loader.sound_lines([row for file in files for row in file.staged_rows()])
    )
    for row, old_code in zip(loader.parents, old_codes):
        if row["updated"]:
            yield dict(row["updated"] | row, old_port_code=old_code)


def new_waybills(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    valid_lines = loader.sound_lines(rows)
    loader.insert(valid_lines)
    loader.add_children(valid_lines)
    for row in loader.parents:
        if row["inserted"]:
            yield dict(row["inserted"] | row, listed_wagons=len(row["children"]))


def _new_children(data_dir: str, table: str, parent_id_column: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, table)
    loader.add_children(loader.sound_lines(rows))
    for row, child in loader.added_children():
        yield child["inserted"] | child | {parent_id_column: row[parent_id_column]}


def new_wagons(data_dir: str) -> Iterator[dict]:
    return _new_children(data_dir, "waybills", "waybill_id")


def new_charges(data_dir: str) -> Iterator[dict]:
    return _new_children(data_dir, "statements", "statement_id")


def _get_streamed_children(data_dir: str, source: str) -> Iterator[dict]:
    for row, child in _import_source(data_dir, source, one_by_one=True)[
        0
    ].added_children():
        yield _trim_row(row) | child | {"file_id": child["inserted"]["file_id"]}


def stream_waybill_imports(data_dir: str) -> Iterator[dict]:
    return _get_streamed_children(data_dir, "waybill")


def stream_statement_imports(data_dir: str) -> Iterator[dict]:
    return _get_streamed_children(data_dir, "statement")


def _run_strict_steps(loader: Loader, report: list[dict]) -> Iterator[dict]:
    def select_fields(predicate) -> set[str]:
        return {rule["src_field"] for rule in loader.rules.values() if predicate(rule)}

    parent_fields = select_fields(lambda rule: rule["dst_table"] == loader.table)
    lines = loader.read(report)
    key_fields = parent_fields & select_fields(lambda rule: rule["is_key"])
    invalid_fields = set().union(*(line.bad_fields for line in lines))
    child_fields = select_fields(
        lambda rule: rule["dst_table"] != loader.table or rule["version_role"] == 2
    )
    steps = [
        (loader.insert, parent_fields),
        (loader.update, key_fields | select_fields(lambda rule: rule["is_update"])),
        (loader.add_children, key_fields | child_fields),
    ]
    for step, (run_step, used_fields) in enumerate(steps, 1):
        failed = bool(invalid_fields & used_fields)
        row_count = 0 if failed else run_step([line for line in lines if line.key])
        yield dict(
            report[0],
            step=step,
            failed=failed,
            row_count=row_count,
            bad=invalid_fields & used_fields,
        )


def load_strict_batches(data_dir: str) -> tuple[Loader, list[dict]]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    return loader, [
        step
        for _, report in _group_by_batch(rows)
        for step in _run_strict_steps(loader, report)
    ]


def strict_import(data_dir: str) -> Iterator[dict]:
    return _describe_documents(load_strict_batches(data_dir)[0])


def load_into_database(data_dir: str) -> Iterator[dict]:
    loader, rows = _prepare_staged_load(data_dir, "statements")
    loader.load(rows)
    return _describe_documents(loader)


def import_inbox_to_database(data_dir: str) -> Iterator[dict]:
    for source, table in _TABLES_BY_SOURCE.items():
        loader = Loader(data_dir, table, read_rules_by_source(data_dir)[source])
        for file in accepted_files(data_dir):
            if file.row["src_table"] == source and file.records:
                list(_run_strict_steps(loader, file.staged_rows()))
        for row in _describe_documents(loader):
            yield dict(
                row,
                src_table=source,
                doc_num=None if row["doc_num"] is None else str(row["doc_num"]),
                station=row.get("station", row.get("dep_station")),
                child_rows=row["wagon_rows"],
                child_sum=float(row["wagon_kg"] + row["charge_sum"]),
            )


def import_deliveries_sequentially(data_dir: str, files: list[File]) -> Iterator[dict]:
    """Import the files in the given order and yield each file's row counts and verdict."""
    rules = read_rules_by_source(data_dir)
    loaders = {
        source: Loader(data_dir, table, rules[source])
        for source, table in _TABLES_BY_SOURCE.items()
    }
    for file in files:
        counts = dict.fromkeys(["inserted", "updated", "changed", "children"], 0)
        if file.verdict == "accepted" and (
            loader := loaders.get(file.row["src_table"])
        ):
            valid_lines = loader.sound_lines(file.staged_rows())
            update_columns = loader.parent_columns("is_update", True)
            counts["inserted"] = loader.insert(valid_lines)
            before = [
                [trim_trailing_spaces(row[name]) for name in update_columns]
                for row in loader.parents
            ]
            counts |= {
                "updated": loader.update(valid_lines),
                "children": loader.add_children(valid_lines),
            }
            after = (
                [trim_trailing_spaces(row[name]) for name in update_columns]
                for row in loader.parents
            )
            counts["changed"] = sum(old != new for old, new in zip(before, after))
        yield file.row | counts | {"verdict": file.verdict}


def undo_imports(data_dir: str) -> Iterator[dict]:
    def build_snapshot(should_load) -> dict[tuple, dict]:
        loader, staged_rows = _prepare_staged_load(data_dir, "waybills")
        for report in filter(should_load, dict(_group_by_batch(staged_rows)).values()):
            loader.load(report)
        records = [("waybills", row, row, None) for row in loader.parents]
        records += [
            ("wagons", row, wagon, wagon["wagon_num"])
            for row, wagon in loader.added_children()
        ]
        return {
            (
                table,
                row["old_id"],
                trim_trailing_spaces(row["doc_num"]),
                row["dep_station"],
                wagon_num,
            ): {name: values[name] for name in STORED_TABLES[table].names}
            for table, row, values, wagon_num in records
        }

    before = build_snapshot(lambda report: True)
    after = build_snapshot(
        lambda report: all(f"{r['staged_at']:%Y-%m}" != "2024-10" for r in report)
    )
    for row_key, old_row in before.items():
        if after.get(row_key) != old_row:
            output_row = defaultdict(lambda: None, after.get(row_key, old_row))
            key_columns = (
                "table_name",
                "old_id",
                "doc_num",
                "dep_station",
                "wagon_num",
            )
            yield output_row | dict(
                zip(key_columns, row_key), operation="U" if row_key in after else "D"
            )


def build_corrected_report(data_dir: str) -> tuple[list[Line], set[int]]:
    loader, rows = _prepare_staged_load(data_dir, "waybills")
    corrections = sorted(
        read_rows(data_dir, "waybill_corrections"), key=lambda e: e["correction_id"]
    )
    cell_corrections = (
        entry
        for entry in corrections
        if entry["column_name"] in WAYBILL_CELLS + WAGON_CELLS
    )
    corrections_by_line = group_rows(cell_corrections, lambda entry: entry["line_id"])
    corrected_rows = {}
    for line in loader.read(rows):
        overrides = {
            entry["column_name"]: entry["new_value"]
            for entry in corrections_by_line[line.cells["line_id"]]
        }
        if (
            overrides
            and is_quarantined(line)
            and loader.sound_lines([line.cells | overrides])
        ):
            corrected_rows[line.cells["line_id"]] = line.cells | overrides
    return loader.read([corrected_rows.get(row["line_id"], row) for row in rows]), set(
        corrected_rows
    )


def is_quarantined(line: Line) -> bool:
    return bool(not line.key or line.bad_fields or line.child["wagon_num"] is None)


def reload_quarantine(data_dir: str) -> Iterator[dict]:
    def get_version(values: dict) -> datetime:
        return values["issued_at"] or datetime.min

    loader, rows = _prepare_staged_load(data_dir, "waybills")
    loader.load(rows)
    for row in loader.parents:
        row.update(inserted={}, updated={}, had=len(row["children"]))
    report, corrected_ids = build_corrected_report(data_dir)
    valid_lines = [line for line in report if line.key and not line.bad_fields]
    loader.insert(
        [line for line in valid_lines if line.cells["line_id"] in corrected_ids]
    )
    for key, lines in group_rows(valid_lines, lambda line: line.key).items():
        latest_line = sorted(lines, key=lambda line: get_version(line.parent))[-1]
        stored_rows = loader.by_key[key]
        loader.by_key[key] = [
            row
            for row in stored_rows
            if get_version(row) <= get_version(latest_line.parent)
        ]
        loader.update(
            [latest_line] if latest_line.cells["line_id"] in corrected_ids else []
        )
        loader.add_children(
            [line for line in lines if line.cells["line_id"] in corrected_ids]
        )
    for row in _describe_documents(loader):
        yield dict(row, wagons_added=len(row["children"]) - row.get("had", 0))


def preview_mapping_edit(data_dir: str) -> Iterator[dict]:
    edits = {
        "dep_station": dict(is_key=False, is_update=True),
        "weight_kg": dict(is_update=True),
    }
    columns = [
        f"{prefix}_{metric}"
        for prefix in ("current", "edited")
        for metric in ("inserted", "changed", "wagons")
    ]
    counts_by_doc = defaultdict(lambda: dict.fromkeys(columns, 0))
    current_rules = read_rules_by_source(data_dir)["staged_waybills"]
    edited_rules = [rule | edits.get(rule["dst_field"], {}) for rule in current_rules]
    for mapping, rules in (("current", current_rules), ("edited", edited_rules)):
        loader = Loader(data_dir, "waybills", rules)
        loader.load(_prepare_staged_load(data_dir, "waybills")[1])
        for row, old_row in zip_longest(
            loader.parents, read_rows(data_dir, "waybills"), fillvalue={}
        ):
            counts = counts_by_doc[trim_trailing_spaces(row["doc_num"])]
            counts[f"{mapping}_inserted"] += bool(row["inserted"])
            counts[f"{mapping}_changed"] += sum(
                trim_trailing_spaces(row[name]) != trim_trailing_spaces(old_row[name])
                for name in old_row
            )
            counts[f"{mapping}_wagons"] += sum(
                "inserted" in child for child in row["children"]
            )
    for doc_num, counts in counts_by_doc.items():
        if any(
            counts[name] != counts[name.replace("current", "edited")] for name in counts
        ):
            yield dict(counts, doc_num=doc_num)
