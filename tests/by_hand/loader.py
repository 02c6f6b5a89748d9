"""Reference loader that applies reports sequentially to in-memory tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from freightdock.schemas import STORED_TABLES
from tests.by_hand.cells import is_bad, is_blank, typed
from tests.invented import read_rows

# Maps each parent table to its child table and the void state that blocks a document's insert.
_DOCUMENT_KINDS = {
    "waybills": ("wagons", None),
    "statements": ("statement_charges", "Испорчена"),
    "charge_cards": (None, "Испорчена"),
    "transport_requests": (None, "Испорчен"),
}


def trim_trailing_spaces(value: object) -> object:
    return value.rstrip(" ") if isinstance(value, str) else value


def extract_key(values: dict, columns: Iterable[str]) -> tuple | None:
    key = tuple(trim_trailing_spaces(values[name]) for name in columns)
    return None if None in key or "" in key else key


def group_rows(rows: Iterable, key_func) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


@dataclass
class Line:
    cells: dict
    parent: dict
    child: dict
    fees: list[tuple[int, int, float]]
    bad_fields: set[str]
    key: tuple | None
    is_live: bool
    is_latest: bool = True


class Loader:
    """In-memory loader that tags existing rows with ``old_id``, loaded rows with their staged row."""

    def __init__(self, data_dir: str, table: str, rules: list[dict]) -> None:
        self.table = table
        self.child_table, self.void_state = _DOCUMENT_KINDS[table]
        self.rules = {}
        for rule in rules:
            target = dst_table, column = rule["dst_table"], rule["dst_field"]
            if (
                dst_table in (table, self.child_table)
                and column in STORED_TABLES[dst_table].names
            ):
                self.rules.setdefault(
                    rule["rule_id"] if rule["charge_type_id"] else target, rule
                )
        self.key = self.parent_columns("is_key", True)
        self.versions = self.parent_columns("version_role", 2)

        id_col = STORED_TABLES[table][0].name
        stored_children = (
            read_rows(data_dir, self.child_table) if self.child_table else []
        )
        children_by_parent = group_rows(stored_children, lambda child: child[id_col])
        self.child_count = len(stored_children)
        self.parents = [
            dict(
                row,
                old_id=row[id_col],
                children=children_by_parent[row[id_col]],
                inserted={},
                updated={},
            )
            for row in read_rows(data_dir, table)
        ]
        self.by_key = group_rows(self.parents, lambda row: extract_key(row, self.key))

    def parent_columns(self, flag: str, value: object) -> list[str]:
        parent_rules = (
            rule for rule in self.rules.values() if rule["dst_table"] == self.table
        )
        return [rule["dst_field"] for rule in parent_rules if rule[flag] == value]

    def read(self, report: list[dict]) -> list[Line]:
        lines = [self._read_line(cells) for cells in report]
        group_columns = self.parent_columns("version_role", 1)
        if group_columns and self.versions:
            for group_key, group_lines in group_rows(
                lines, lambda line: extract_key(line.parent, group_columns)
            ).items():
                max_version = [
                    max(column) for column in zip(*map(self._version, group_lines))
                ]
                for line in group_lines:
                    line.is_latest = (
                        group_key is not None and self._version(line) == max_version
                    )
        return lines

    def sound_lines(self, report: list[dict]) -> list[Line]:
        return [line for line in self.read(report) if line.key and not line.bad_fields]

    def load(self, report: list[dict]) -> list[int]:
        lines = self.sound_lines(report)
        return [self.insert(lines), self.update(lines), self.add_children(lines)]

    def insert(self, lines: list[Line]) -> int:
        new_lines = [
            candidates[-1]
            for key, candidates in self._candidates(lines).items()
            if not self.by_key[key]
        ]
        for line in new_lines:
            row = dict.fromkeys(STORED_TABLES[self.table].names) | line.parent
            row |= {
                "old_id": None,
                "children": [],
                "inserted": line.cells,
                "updated": {},
            }
            self.parents.append(row)
            self.by_key[line.key].append(row)
        return len(new_lines)

    def update(self, lines: list[Line]) -> int:
        columns = self.parent_columns("is_update", True)
        matched_count = 0
        for key, candidates in group_rows(
            lines if columns else [], lambda line: line.key
        ).items():
            latest = sorted(candidates, key=self._version)[-1]
            for row in self.by_key[key]:
                row["changed"] = any(
                    row[name] != latest.parent[name] for name in columns
                )
                row.update(
                    {name: latest.parent[name] for name in columns},
                    updated=latest.cells,
                )
                matched_count += 1
        return matched_count

    def add_children(self, lines: list[Line]) -> int:
        initial_count = self.child_count
        for key, candidates in self._candidates(lines).items():
            for row in self.by_key[key]:
                get_new_children = (
                    self._wagons_for
                    if self.child_table == "wagons"
                    else self._charges_for
                )
                for child, line in get_new_children(row, candidates[::-1]):
                    null_row = dict.fromkeys(STORED_TABLES[self.child_table].names)
                    row["children"].append(null_row | child | {"inserted": line.cells})
                    self.child_count += 1
        return self.child_count - initial_count

    def added_children(self) -> list[tuple[dict, dict]]:
        return [
            (row, child)
            for row in self.parents
            for child in row["children"]
            if "inserted" in child
        ]

    def _wagons_for(
        self, row: dict, reversed_lines: list[Line]
    ) -> Iterable[tuple[dict, Line]]:
        seen_wagon_nums = {None} | {wagon["wagon_num"] for wagon in row["children"]}
        for line in reversed_lines:
            if line.child["wagon_num"] not in seen_wagon_nums:
                seen_wagon_nums.add(line.child["wagon_num"])
                yield line.child, line

    def _charges_for(
        self, row: dict, reversed_lines: list[Line]
    ) -> Iterable[tuple[dict, Line]]:
        seen_charge_types = {
            charge["charge_type_id"]
            for charge in row["children"]
            if charge["amount"] is not None
        }
        fees = [(*fee, line) for line in reversed_lines for fee in line.fees]
        for rule_id, charge_type, amount, line in sorted(fees, key=lambda fee: fee[0]):
            if charge_type not in seen_charge_types:
                seen_charge_types.add(charge_type)
                yield {
                    "charge_type_id": charge_type,
                    "amount": amount,
                    "rule_id": rule_id,
                }, line

    def _candidates(self, lines: list[Line]) -> dict[tuple, list[Line]]:
        candidates = (line for line in lines if line.is_latest and line.is_live)
        return group_rows(candidates, lambda line: line.key)

    def _version(self, line: Line) -> list[tuple]:
        return [
            (0,) if line.parent[name] is None else (1, line.parent[name])
            for name in self.versions
        ]

    def _read_line(self, cells: dict) -> Line:
        line = Line(cells, {}, {}, [], set(), None, True)
        for rule in self.rules.values():
            cell = cells[rule["src_field"]]
            column = rule["dst_field"]
            data_type = STORED_TABLES[rule["dst_table"]][column].dataType.simpleString()
            value = typed(cell, data_type)
            if value is None and is_bad(cell, data_type):
                line.bad_fields.add(rule["src_field"])
            if rule["charge_type_id"] is None:
                (line.parent if rule["dst_table"] == self.table else line.child)[
                    column
                ] = value
            elif not is_blank(cell) and trim_trailing_spaces(cell) != "0":
                line.fees.append((rule["rule_id"], rule["charge_type_id"], value))
            if column == "doc_state" and self.void_state:
                line.is_live = trim_trailing_spaces(cell) not in (None, self.void_state)
        line.key = extract_key(line.parent, self.key)
        return line
