"""Test table builders. All values are synthetic, and malformed cells are intentional."""

from __future__ import annotations

import random
import shutil
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from freightdock.schemas import STORED_TABLES, TABLES

NOON = datetime(2024, 9, 1, 12)

_TIMES = [
    datetime(2024, 1, 31, 10),
    datetime(2024, 2, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 8, 1),
    datetime(2024, 8, 9, 23, 59, 59),
]
_STATES = [
    "В пути",
    "В пути ",
    "Выдана",
    "Испорчена",
    "Испорчена  ",
    "ИСПОРЧЕНА",
    "Испорчен",
    "",
]
_NAMES = [
    'ООО "Ромашка"',
    'ООО  "Ромашка" ',
    "АО «Лютик»",
    "a\\b 'c'",
    "Ёж 🦔",
    "\xa0",
    " ",
]
_BAD_CELLS = [
    "x",
    "1 234,5",
    "NaN",
    "1d",
    "1e3",
    "31.02.2024",
    "14.09.24",
    "٣",
    "7\xa0",
    "-",
    "9" * 400,
]


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Return copies of a table's rows that the caller can safely mutate."""
    return [dict(row) for row in _rows_in(f"{data_dir}/{table}.parquet")]


@cache
def _rows_in(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(TABLES[table]))


def make_dataframe(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(to_arrow_table(table, rows), TABLES[table])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_partitioned(spark: SparkSession, data_dir: str, folder: Path) -> str:
    """Copy a dataset, partitioning document tables by month and child tables by existing columns."""
    for table in TABLES.keys() - STORED_TABLES.keys():
        shutil.copy(f"{data_dir}/{table}.parquet", folder)
    child_partition_columns = {
        "wagons": ["resale", "own_type"],
        "statement_charges": ["charge_type_id"],
    }
    for table in STORED_TABLES:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        if table not in child_partition_columns:
            df = df.selectExpr("*", "date_format(issued_at, 'yyyy-MM') AS issue_month")
        partition_columns = child_partition_columns.get(table, ["issue_month"])
        df.write.partitionBy(*partition_columns).parquet(f"{folder}/{table}.parquet")
    return str(folder)


def make_report_file(file_id: int, source: str, *lines: str) -> dict:
    content = "".join(f"{line}\r\n" for line in lines).encode("cp1251")
    return make_delivery(file_id, source, content)


def make_delivery(
    file_id: int, source: str, content: bytes | None, name: str = "report.txt"
) -> dict:
    return dict(
        file_id=file_id,
        src_table=source,
        file_name=name,
        received_at=NOON,
        file_bytes=content,
    )


def generate_messy_tables(rules: list[dict], seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many duplicate keys, versions and wagons."""
    generator = _DataGenerator(random.Random(seed), rules)
    sizes = dict.fromkeys(STORED_TABLES, 25) | {
        "waybills": 40,
        "wagons": 150,
        "statement_charges": 90,
    }
    return {
        **{table: generator.stored(table, size) for table, size in sizes.items()},
        "staged_waybills": generator.staged("staged_waybills", 600),
        "staged_statements": generator.staged("staged_statements", 200),
        "report_files": generator.files(120),
        "change_log": generator.change_log(200),
        "waybill_corrections": generator.corrections(1500),
        "mapping_rules": rules,
        "charge_types": [
            {"charge_type_id": type_id, "charge_name": name}
            for type_id, name in enumerate(["б", "Б", None, " а", "б", "🦔", "￮"], 1)
        ],
    }


class _DataGenerator:
    def __init__(self, rng: random.Random, rules: list[dict]) -> None:
        self.chance = rng
        self.pick = rng.choice
        self.rules = rules

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def value(self, table: str, column: str) -> object:
        data_type = TABLES[table][column].dataType.simpleString()
        if column == "doc_num":
            doc_num = self.chance.randint(1, 30)
            template = self.pick(["Э{}", "Э{}", "Э{} ", "э{}"])
            return template.format(doc_num) if data_type == "string" else doc_num
        if column in ("waybill_id", "statement_id", "request_num", "source_id"):
            return self.chance.randint(1, 45)
        if column.endswith("_code"):
            return self.chance.randint(1, 40)
        values_by_type = {
            "string": _STATES if column == "doc_state" else _NAMES,
            "timestamp_ntz": _TIMES,
            "double": [0.0, 0.0, 1.5, 10.25, -3.0, 11.75],
            "decimal(18,0)": [Decimal(number) for number in range(1, 90)],
            "boolean": [True, False],
        }
        return self.pick(
            values_by_type.get(
                data_type, [1, 2] if column.endswith("station") else [0, 1, 2, 3, 5, 40]
            )
        )

    def cell(self, table: str, column: str) -> str | None:
        if table not in STORED_TABLES or column not in TABLES[table].names:
            return "прочее"
        if self.sometimes(0.06):
            return self.pick([None, "", "  "])
        if self.sometimes(0.004):
            return self.pick(_BAD_CELLS)
        value = self.value(table, column)
        match value:
            case str():
                return value
            case bool():
                representations = ["TRUE", "true", "-2"] if value else ["False", "00"]
            case datetime():
                unpadded = (
                    f"{value.day}.{value.month}.{value.year} {value.hour}:{value:%M}"
                )
                representations = [
                    f"{value:%d.%m.%Y %H:%M:%S}",
                    f"{value}",
                    unpadded,
                    f"{value:%d.%m.%Y}",
                ]
            case float():
                representations = [f"{value:g}", f"{value:.2f}".replace(".", ",")]
            case Decimal():
                representations = [f"{value}", f"{value},5"]
            case _:
                representations = [f"{value}", f"00{value}", f"+{value}"]
        return self.pick(["{}", "{}", " {}", "{}  "]).format(self.pick(representations))

    def stored(self, table: str, size: int) -> list[dict]:
        id_column, *columns = TABLES[table].names
        return [
            {id_column: row_id}
            | {
                name: self.value(table, name)
                for name in columns
                if not self.sometimes(0.1)
            }
            for row_id in self.chance.sample(range(1, size + 5), size)
        ]

    def targets(self, source: str) -> dict[str, tuple[str, str]]:
        return {
            rule["src_field"].strip(): (
                rule["dst_table"].strip(),
                rule["dst_field"].strip(),
            )
            for rule in self.rules
            if rule["src_table"].strip() == source
        }

    def staged(self, table: str, size: int) -> list[dict]:
        return [
            {
                "line_id": line_id,
                "batch_id": self.chance.randint(-2, 25),
                "staged_at": NOON + timedelta(hours=3 * line_id),
                **{
                    name: self.cell(*target)
                    for name, target in self.targets(table).items()
                },
            }
            for line_id in self.chance.sample(range(-5, size), size)
        ]

    def corrections(self, size: int) -> list[dict]:
        targets = self.targets("staged_waybills") | {
            "line_id": ("", ""),
            None: ("", ""),
        }
        columns = [*targets, *["doc_num", "dep_station", "wagon_num"] * 12]
        return [
            {
                "correction_id": correction_id,
                "line_id": self.pick([None, *range(-5, 600)]),
                "column_name": (column := self.pick(columns)),
                "new_value": self.cell(*targets[column]),
                "corrected_at": NOON,
            }
            for correction_id in self.chance.sample(range(size), size)
        ]

    def change_log(self, size: int) -> list[dict]:
        changes = {}
        for _ in range(size):
            key = {
                "change_version": self.chance.randint(1, 20),
                "table_name": self.pick(["waybills", "waybills", "Waybills", "wagons"]),
                "row_id": self.chance.randint(1, 50),
            }
            changes[tuple(key.values())] = key | {
                "operation": self.pick(["I", "I", "U", "U", "D", "i", "U "]),
                "run_id": self.pick([None, 1, 2, 3]),
                "changed_at": self.pick([None, *_TIMES]),
            }
        return self.chance.choices(list(changes.values()), k=2 * size)

    def files(self, count: int) -> list[dict]:
        files = []
        for file_id in self.chance.sample(range(-3, 2 * count), count):
            source = self.pick(
                ["waybill", "statement", "card", "request"] * 4 + ["location", "чек/1"]
            )
            content = self.content(source)
            if self.sometimes(0.1):
                content = self.pick(
                    [
                        None,
                        b"",
                        b"\n",
                        b"\r",
                        b"\xef\xbb\xbf",
                        b"\xef\xbb\xbf\xff\r\x98",
                    ]
                )
            elif files and self.sometimes(0.15):
                original_file = self.pick(files[:4])
                source = original_file["src_table"]
                content = original_file["file_bytes"]
            name = self.pick(
                ["отчёт 1/a+b%20.txt", "../x:y*[1].txt", "_hidden", "", "я" * 300]
            )
            delay = timedelta(
                seconds=self.chance.randint(0, 300_000), microseconds=file_id * 4000
            )
            files.append(
                make_delivery(file_id, source, content, name)
                | {"received_at": NOON + delay}
            )
        return files

    def content(self, source: str) -> bytes:
        targets = self.targets(source)
        header = list(targets)
        targets["ОКПО порта"] = ("waybills", "port_code")
        extra_columns = [
            "",
            "",
            "ОКПО порта",
            "ОКПО порта",
            "a",
            "A",
            "a_1",
            "Column2",
            *header[:2],
        ]
        header += self.chance.sample(extra_columns, self.pick([0, 0, 2, 6]))
        if self.sometimes(0.3):
            self.chance.shuffle(header)
        if header and self.sometimes(0.1):
            header[0] += " "
        lines = ["\t".join(header)]
        for _ in range(self.chance.randint(0, 25)):
            cells = [self.cell(*targets.get(name, ("", ""))) or "" for name in header]
            if self.sometimes(0.05):
                cells = cells[: self.chance.randint(0, len(cells))]
            elif self.sometimes(0.004):
                cells.append("")
            elif self.sometimes(0.1):
                cells[:1] = [self.pick(["Итого", "Итого:", "итого", "", " "])]
            lines.append(self.pick(["\t", "\t", "\n\t"]).join(cells))
        text = "\r\n".join(lines) + self.pick(["", "\r\n", "\r", "\r\n\r\n"])
        if self.sometimes(0.3):
            return text.encode("utf-8-sig")[: self.pick([None, None, -1])]
        return text.encode("cp1251", "replace").replace(b"?", b"\x98")
