"""Report file parsing and expected results for the file-level queries."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, zip_longest

from tests.by_hand.cells import is_bad, is_blank, typed
from tests.invented import read_rows


def read_rules_by_source(data_dir: str) -> dict[str, list[dict]]:
    rules = defaultdict(list)
    for rule in sorted(
        read_rows(data_dir, "mapping_rules"), key=lambda rule: rule["rule_id"]
    ):
        trimmed = {
            name: value.strip(" ")
            for name, value in rule.items()
            if isinstance(value, str)
        }
        rules[trimmed["src_table"]].append(rule | trimmed)
    return rules


class File:
    def __init__(self, row: dict, rules: list[dict]) -> None:
        self.row, self.rules = row, rules
        self.content = row["file_bytes"] or b""
        self.is_utf8 = self.content.startswith(b"\xef\xbb\xbf")
        self.text = self.content.decode(
            "utf-8-sig" if self.is_utf8 else "cp1251", "replace"
        )
        self.lines = self.text.replace("\n", "").split("\r")
        if not self.lines[-1]:
            self.lines.pop()
        self.header = self.lines[0].split("\t") if self.lines else []
        self.records = {
            line_no: line.split("\t")
            for line_no, line in enumerate(self.lines[1:], 2)
            if line and not line.startswith(("\t", "Итого"))
        }
        fields = dict.fromkeys(rule["src_field"] for rule in rules)
        self.missing = [field for field in fields if field not in self.header]

    @property
    def verdict(self) -> str:
        records = self.records.values()
        rejection_checks = {
            "unknown_source": not self.rules,
            "empty": not self.lines,
            "missing_fields": self.missing,
            "long_record": any(len(cells) > len(self.header) for cells in records),
            "wide_cell": any(len(cell) > 255 for cells in records for cell in cells),
        }
        return next(
            (reason for reason, failed in rejection_checks.items() if failed),
            "accepted",
        )

    def cell(self, cells: list[str], name: str) -> str | None:
        index = self.header.index(name)
        return cells[index] if index < len(cells) else None

    def staged_rows(self) -> list[dict]:
        return [
            {"file_id": self.row["file_id"], "line_no": line_no}
            | {
                rule["src_field"]: self.cell(cells, rule["src_field"])
                for rule in self.rules
            }
            for line_no, cells in self.records.items()
        ]


def read_files(data_dir: str, rules: dict[str, list[dict]] | None = None) -> list[File]:
    rules = rules or read_rules_by_source(data_dir)
    rows = sorted(read_rows(data_dir, "report_files"), key=lambda row: row["file_id"])
    return [File(row, rules[row["src_table"]]) for row in rows]


def accepted_files(
    data_dir: str, rules: dict[str, list[dict]] | None = None
) -> list[File]:
    return [file for file in read_files(data_dir, rules) if file.verdict == "accepted"]


def stage_reports(data_dir: str) -> Iterator[dict]:
    for file in accepted_files(data_dir):
        for row in file.staged_rows():
            cells = [row[rule["src_field"]] for rule in file.rules]
            joined = "\t".join(cell or "" for cell in cells)
            yield file.row | row | {"cells": joined, "null_cells": cells.count(None)}


def check_mapping(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        if file.missing:
            yield dict(
                file.row,
                missing_count=len(file.missing),
                missing_fields=", ".join(file.missing),
            )


def derive_column_names(header: list[str]) -> list[str]:
    names, unnamed_counter = [], count(1)
    for cell in header:
        name = base_name = cell or f"Column{next(unnamed_counter)}"
        suffixes = count(1)
        while name.lower() in map(str.lower, names):
            name = f"{base_name}_{next(suffixes)}"
        names.append(name)
    return names


def report_headers(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        for index, (cell, name) in enumerate(
            zip(file.header, derive_column_names(file.header))
        ):
            rule_ids = [
                rule["rule_id"] for rule in file.rules if rule["src_field"] == cell
            ]
            rule_id = (
                rule_ids[0] if rule_ids and file.header.index(cell) == index else None
            )
            yield dict(
                file.row,
                position=index + 1,
                header_name=cell,
                column_name=name,
                rule_id=rule_id,
            )


def report_verdicts(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        yield dict(
            file.row,
            verdict=file.verdict,
            line_count=len(file.lines),
            record_count=len(file.records),
            empty_lines=file.lines[1:].count(""),
            continuation_lines=sum(line.startswith("\t") for line in file.lines[1:]),
            footer_lines=sum(line.startswith("Итого") for line in file.lines[1:]),
        )


def malformed_records(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        for line_no, cells in file.records.items():
            oversized_positions = [
                position for position, cell in enumerate(cells, 1) if len(cell) > 255
            ]
            if oversized_positions or len(cells) != len(file.header):
                yield dict(
                    file.row,
                    line_no=line_no,
                    cell_count=len(cells),
                    header_count=len(file.header),
                    widest_cell=max(map(len, cells)),
                    wide_position=min(oversized_positions, default=None),
                )


def header_layouts(data_dir: str) -> Iterator[dict]:
    layouts_by_source = defaultdict(lambda: defaultdict(list))
    for file in read_files(data_dir):
        if file.lines:
            layouts_by_source[file.row["src_table"]][file.lines[0]].append(
                file.row["received_at"]
            )
    for source, layouts in layouts_by_source.items():
        most_common_header = max(layouts, key=lambda header: len(layouts[header]))
        for header, received_times in layouts.items():
            names = set(header.split("\t"))
            baseline_names = set(most_common_header.split("\t"))
            yield {
                "src_table": source,
                "header": header,
                "file_count": len(received_times),
                "first_seen": min(received_times),
                "last_seen": max(received_times),
                "is_usual": header == most_common_header,
                "added_names": len(names - baseline_names),
                "removed_names": len(baseline_names - names),
            }


def unmapped_fields(data_dir: str) -> Iterator[dict]:
    files_by_field = defaultdict(list)
    for file in read_files(data_dir):
        for name in set(file.header) - {
            "",
            *(rule["src_field"] for rule in file.rules),
        }:
            if file.rules:
                files_by_field[file.row["src_table"], name].append(file)
    for (source, name), files in files_by_field.items():
        cells = [
            file.cell(record, name)
            for file in files
            for record in file.records.values()
        ]
        lengths = [len(cell) for cell in cells if not is_blank(cell)]
        yield {
            "src_table": source,
            "header_name": name,
            "file_count": len(files),
            "first_seen": min(file.row["received_at"] for file in files),
            "last_seen": max(file.row["received_at"] for file in files),
            "record_count": len(cells),
            "filled_cells": len(lengths),
            "max_length": max(lengths, default=None),
        }


def footer_total_check(data_dir: str) -> Iterator[dict]:
    for file in accepted_files(data_dir):
        measure_fields = [
            rule["src_field"]
            for rule in file.rules
            if rule["dst_field"] in ("load_kg", "total")
        ]
        if not measure_fields:
            continue
        cells = [
            file.cell(record, measure_fields[0]) for record in file.records.values()
        ]
        record_sum = sum(typed(cell, "double") or 0.0 for cell in cells)
        footers = [
            line.split("\t") for line in file.lines[1:] if line.startswith("Итого")
        ]
        footer_total = (
            typed(file.cell(footers[-1], measure_fields[0]), "double")
            if footers
            else None
        )
        outcome = "no_total"
        if footer_total is not None:
            outcome = "ok" if abs(footer_total - record_sum) <= 0.005 else "mismatch"
        invalid_count = sum(is_bad(cell, "double") for cell in cells)
        yield dict(
            file.row,
            record_sum=record_sum,
            bad_cells=invalid_count,
            footer_total=footer_total,
            outcome=outcome,
        )


def transcode_reports(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        yield dict(
            file.row,
            encoding="utf-8" if file.is_utf8 else "windows-1251",
            char_count=len(file.text),
            byte_count=len(file.text.encode()),
            sha256=hashlib.sha256(file.text.encode()).hexdigest(),
        )


def stream_file_intake(data_dir: str) -> Iterator[dict]:
    daily_metrics = defaultdict(Counter)
    for file in read_files(data_dir):
        accepted = int(file.verdict == "accepted")
        daily_metrics[file.row["received_at"].date(), file.row["src_table"]].update(
            file_count=1,
            accepted_files=accepted,
            refused_files=1 - accepted,
            record_count=accepted * len(file.records),
            byte_count=len(file.content),
        )
    for (day, source), metrics in daily_metrics.items():
        yield dict(metrics, intake_day=day, src_table=source)


def stage_all_columns(data_dir: str) -> Iterator[dict]:
    for file in read_files(data_dir):
        records = file.records.items()
        if any(
            len(row) > len(file.header) or max(map(len, row)) > 255
            for _, row in records
        ):
            continue
        for line_no, cells in records:
            named_cells = enumerate(
                zip_longest(derive_column_names(file.header), cells), 1
            )
            for position, (name, cell) in named_cells:
                yield dict(
                    file.row,
                    line_no=line_no,
                    position=position,
                    column_name=name,
                    cell=cell,
                )
