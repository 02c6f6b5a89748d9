"""A folder of Parquet tables with atomic commits, so interrupted jobs expose no partial writes.

Parquet cannot be overwritten while it is being read, so every write goes to new folders and becomes
visible only once a commit marker references them. The latest marker fully defines each table::

    <folder>/commits/0000000007.json
    <folder>/data/waybills/<unique name>/_month=2024-09/part-*.parquet

Files are never overwritten or deleted, and only one process may write at a time. ``layout`` defines
the physical layout of a write; a folder's name encodes whether it is sorted and its bucket count.
"""

from __future__ import annotations

import copy
import json
import re
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from freightdock.functions.literals import create_empty_df
from freightdock.functions.text import quote
from freightdock.operators.skew import skew_join
from freightdock.runtime import run_in_parallel, materialise, new_scratch_path
from freightdock.schemas import PARENT_TABLES, STORED_TABLES, TABLES
from freightdock.sources import buckets
from freightdock.sources.filesystem import Folder
from freightdock.sources.layout import (
    NORMALISED_KEY,
    PARENT_PERIOD,
    PERIOD_COLUMN,
    Layout,
    Lookup,
    month_of_folder,
)
from freightdock.sources.tables import table_path

# Column added by ``read_located`` that holds each row's source folder.
FOLDER_COLUMN = "_folder"

# Sentinel for all of a table's folders, accepted in place of a list of folder names.
WHOLE_TABLE = None

_BASE_PREFIX = "base/"
_SORTED_FOLDER_PATTERN = re.compile(r"data/[^/]+/[0-9a-f]+-sorted-([0-9]+)")


@dataclass(frozen=True)
class Part:
    """The output of one table write, stored in ``folders`` relative to the warehouse root.

    ``replaces`` lists the table folders that it supersedes, or is ``WHOLE_TABLE``.
    For a stored table, ``highest_id`` is the ID high-water mark including this write.
    ``separates`` is true if a child row may end up in a different month partition than its parent.
    """

    table: str
    schema: str
    folders: Sequence[str]
    replaces: Sequence[str] | None = ()
    rows: int = 0
    highest_id: int | None = None
    separates: bool = False


class Warehouse:
    """The tables in ``folder``, and the key-value metadata (``facts``) committed with them.

    ``base`` maps table names to read-only Parquet paths, partitioned or not, that hold their
    contents before the first write. It defaults to the ``<name>.parquet`` entries in the folder
    itself. A declared table with no existing data starts empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: Mapping[str, str] | None = None
    ):
        root = Folder(spark, folder)
        self.spark = spark
        self.folder = root.uri
        if base is None:
            parquet_names = (name for name in root.names() if name.endswith(".parquet"))
            base = {
                name.removesuffix(".parquet"): f"{root.uri}/{name}"
                for name in parquet_names
            }
        self._base = dict(base)
        self._base_tables: dict[str, dict[str, Any]] = {}
        self._scanned_ids: dict[str, int] = {}
        self._markers = Folder(spark, f"{root.uri}/commits")
        self._commit_lock = threading.Lock()
        self.commits = self._count_commits()
        marker = (
            json.loads(self._markers.read_note(_format_marker_name(self.commits)))
            if self.commits
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = marker.get("tables", {})
        self.facts: Mapping[str, Any] = marker.get("facts", {})

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables from ``data_dir``."""
        base = {name: table_path(data_dir, name) for name in tables}
        return cls(spark, new_scratch_path(spark, "warehouse"), base)

    def reopen(self) -> Warehouse:
        """Reload the warehouse from storage, as a new process would."""
        return Warehouse(self.spark, self.folder, self._base)

    def original(self) -> Warehouse:
        """Return a snapshot of the tables before the first commit. Use it for reading only."""
        snapshot = copy.copy(self)
        snapshot._tables, snapshot.facts, snapshot.commits, snapshot._scanned_ids = (
            {},
            {},
            0,
            {},
        )
        return snapshot

    def has(self, table: str) -> bool:
        return table in self._tables or table in self._base

    def schema(self, table: str) -> StructType:
        if self.has(table):
            columns = _parse_schema(self._state(table)["schema"])
            return StructType(
                [column for column in columns if not column.name.startswith("_")]
            )
        if table in TABLES:
            return TABLES[table]
        raise LookupError(f"{self.folder} has no table {table!r}")

    def schemas(self, tables: Collection[str]) -> dict[str, StructType]:
        lookups = [partial(self.schema, table) for table in tables]
        return dict(zip(tables, run_in_parallel(self.spark, lookups)))

    def folders(self, table: str) -> list[str]:
        """Return a table's current folders, including base partitions."""
        return self._state(table)["folders"] if self.has(table) else []

    def plain_partitions(self, table: str) -> list[list[str]]:
        """Return a table's unbucketed folders grouped by partition, excluding base data."""
        partitions = defaultdict(list)
        for name in self.folders(table):
            if not name.startswith(_BASE_PREFIX) and _parse_bucket_count(name) <= 1:
                partitions[name.partition("=")[2]].append(name)
        return list(partitions.values())

    def lies_with_parents(self, table: str) -> bool:
        """Return whether all month-partitioned children are known to share their parent's month."""
        return self._tables.get(table, {}).get("lies_with_parents", False)

    def highest_id(self, table: str) -> int:
        """Return a stored table's ID high-water mark, which is at least 0.

        Commits record this value, so a table is scanned only if none has been recorded yet.
        """
        if (
            committed_max_id := self._tables.get(table, {}).get("highest_id")
        ) is not None:
            return committed_max_id
        if table not in self._scanned_ids:
            id_col = quote(self.schema(table)[0].name)
            max_row = self.read(table).select(id_col).orderBy(F.desc(id_col)).first()
            # Legacy commit markers store the high-water mark in ``facts``.
            legacy_max_id = self.facts.get(f"highest id of {table}", 0)
            self._scanned_ids[table] = max(max_row and max_row[0] or 0, legacy_max_id)
        return self._scanned_ids[table]

    def read(
        self, table: str, folders: Sequence[str] | None = WHOLE_TABLE
    ) -> DataFrame:
        """Read a snapshot of the table or selected folders; later commits do not affect it."""
        scans = self._scans(table, folders, self.schema(table), None)
        return reduce(DataFrame.union, (df for df, _ in scans))

    def read_apart(self, table: str) -> tuple[DataFrame, list[DataFrame]]:
        """Return a table's unbucketed rows, and one scan per bucket count for the rest."""
        folders_by_bucket_count = defaultdict(list)
        for name in self.folders(table):
            folders_by_bucket_count[_parse_bucket_count(name) or 1].append(name)
        unbucketed_df = self.read(table, folders_by_bucket_count.pop(1, []))
        return unbucketed_df, [
            self.read(table, folders) for folders in folders_by_bucket_count.values()
        ]

    def read_located(
        self,
        table: str,
        folders: Sequence[str] | None = WHOLE_TABLE,
        hidden: Iterable[StructField] = (),
        lookup: Lookup | None = None,
    ) -> DataFrame:
        """Read like ``read``, adding ``FOLDER_COLUMN`` and the ``hidden`` columns where written.

        If ``lookup`` is given, rows that do not match it may be pruned.
        """
        schema = StructType([*self.schema(table), *hidden])
        scans = self._scans(table, folders, schema, lookup)
        dfs_with_folder = (
            df.selectExpr("*", f"{folder_expr} AS {FOLDER_COLUMN}")
            for df, folder_expr in scans
        )
        return reduce(DataFrame.union, dfs_with_folder)

    def hidden_columns(self, folders: Sequence[str]) -> list[StructField]:
        """Return the hidden columns found in the Parquet footers of the given written folders."""
        paths = (f"{self.folder}/{name}" for name in folders)
        columns = (
            self.spark.read.parquet(*paths, mergeSchema=True)
            .drop(NORMALISED_KEY)
            .schema
        )
        return [column for column in columns if column.name.startswith("_")]

    def read_part(self, part: Part) -> DataFrame:
        """Read the rows of a single write, including hidden columns."""
        schema = _parse_schema(part.schema)
        paths = [f"{self.folder}/{name}" for name in part.folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(
        self,
        table: str,
        rows: DataFrame,
        replaces: Sequence[str] | None = (),
        *,
        layout: Layout | None = None,
        most_rows: int = 0,
        in_place: bool = False,
    ) -> Part:
        """Write rows for a table. They are invisible to readers until the part is committed.

        Rows are appended, unless ``replaces`` lists folders to supersede or is ``WHOLE_TABLE``.
        Columns whose names start with ``_`` are hidden: they are stored with the part but excluded
        from the table schema.

        ``layout`` defaults to the table's layout. Child rows are counted first to choose a bucket
        count if the write may be large, based on ``most_rows`` plus the number of replaced rows.
        With ``in_place``, the caller guarantees that no replaced document changes month.
        """
        layout = layout or Layout.of(table, rows.schema)
        schema = rows.drop(PARENT_PERIOD).schema
        if layout.parent:
            rows = self.with_parent_period(table, rows)
            most_rows += self.read(table, replaces).count() if replaces != () else 0
        metric_exprs = [F.count("*").alias("rows")]
        observation = Observation()
        metric_exprs += [F.max(quote(schema[0].name)).alias("id")] * (
            table in STORED_TABLES
        )
        if layout.parent and buckets.compute_bucket_count(most_rows) > 1:
            rows = materialise(
                layout.labelled(rows).observe(observation, *metric_exprs)
            )
            folders = self._write_buckets(table, rows, layout, observation.get["rows"])
        else:
            rows = layout.clustered(layout.labelled(rows)).observe(
                observation, *metric_exprs
            )
            folders = self._write_files(table, rows, layout)
        metrics = observation.get
        max_id = (
            max(metrics["id"] or 0, self.highest_id(table)) if "id" in metrics else None
        )
        folders = folders if metrics["rows"] else []
        may_break_colocation = (
            table in PARENT_TABLES.values() and replaces != () and not in_place
        )
        return Part(
            table,
            schema.json(),
            folders,
            replaces,
            metrics["rows"],
            max_id,
            may_break_colocation,
        )

    def with_parent_period(
        self, table: str, rows: DataFrame, most_rows: int | None = None
    ) -> DataFrame:
        """Add the ``PARENT_PERIOD`` column required for writing if ``table`` is a child table.

        If ``most_rows`` shows that the input is small, only the referenced parents are looked up.
        """
        if table not in PARENT_TABLES or PARENT_PERIOD in rows.columns:
            return rows
        parents_df = self.read(PARENT_TABLES[table])
        parent_id_col = quote(parents_df.columns[0])
        if most_rows is not None:
            parents_df = Lookup(rows.select(parent_id_col), most_rows).by_id(parents_df)
        period_expr = PERIOD_COLUMN if PERIOD_COLUMN in parents_df.columns else "NULL"
        periods_df = parents_df.selectExpr(
            parent_id_col, f"string({period_expr}) AS {PARENT_PERIOD}"
        )
        joined_df = skew_join(rows, periods_df, parents_df.columns[:1], "left")
        return joined_df.select(*map(quote, rows.columns), PARENT_PERIOD)

    def commit(self, label: str, parts: Iterable[Part] = (), /, **facts: Any) -> None:
        """Atomically commit written parts and ``facts``. Setting a fact to None removes it."""
        with self._commit_lock:
            tables, parts = dict(self._tables), list(parts)
            for part in parts:
                existing_folders = (
                    [] if part.replaces is WHOLE_TABLE else self.folders(part.table)
                )
                replaced_folders = set(part.replaces or ())
                retained_folders = [
                    name for name in existing_folders if name not in replaced_folders
                ]
                tables[part.table] = {
                    "schema": part.schema,
                    "folders": [*retained_folders, *part.folders],
                }
                if part.highest_id is not None:
                    max_id = max(part.highest_id, self.highest_id(part.table))
                    tables[part.table]["highest_id"] = max_id
            for table in PARENT_TABLES.keys() & tables.keys():
                is_colocated = self._stays_with_parents(table, parts)
                tables[table] = {**tables[table], "lies_with_parents": is_colocated}
            merged_facts = {
                key: fact
                for key, fact in {**self.facts, **facts}.items()
                if fact is not None
            }
            marker = {"label": label, "tables": tables, "facts": merged_facts}
            self._markers.write_note(
                _format_marker_name(self.commits + 1), json.dumps(marker)
            )
            self._tables, self.facts, self.commits = (
                tables,
                merged_facts,
                self.commits + 1,
            )

    def publish(
        self,
        label: str,
        /,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        **facts: Any,
    ) -> None:
        """Write several tables in parallel and commit them atomically."""
        writes = [
            partial(self.write, table, df, replaces)
            for replaces, tables in ((WHOLE_TABLE, replace), ((), append))
            for table, df in (tables or {}).items()
        ]
        self.commit(label, run_in_parallel(self.spark, writes), **facts)

    def _scans(
        self,
        table: str,
        folders: Sequence[str] | None,
        schema: StructType,
        lookup: Lookup | None,
    ) -> list[tuple[DataFrame, str]]:
        folders_by_layout = defaultdict(list)
        for name in self.folders(table) if folders is WHOLE_TABLE else folders:
            folders_by_layout[
                name.startswith(_BASE_PREFIX), _parse_bucket_count(name)
            ].append(name)
        scans = [
            self._scan(table, group, schema, lookup)
            for group in folders_by_layout.values()
        ]
        return scans or [(create_empty_df(self.spark, schema), "''")]

    def _scan(
        self,
        table: str,
        folders: Sequence[str],
        schema: StructType,
        lookup: Lookup | None,
    ) -> tuple[DataFrame, str]:
        """Return one scan of folders that share a layout, and a SQL expression for a row's folder."""
        layout = Layout.of(table, schema)
        sort_key = layout.sort_key
        num_buckets = _parse_bucket_count(folders[0])
        columns = [quote(name) for name in schema.names]
        if lookup and sort_key == NORMALISED_KEY and num_buckets:
            schema = StructType([*schema, StructField(NORMALISED_KEY, StringType())])
        reader = self.spark.read.schema(schema)
        folder_expr = f"regexp_extract({_relative_path_sql(self.folder)}, '(.*)/')"
        if folders == [_BASE_PREFIX]:
            df = reader.parquet(self._base[table])
            folder_expr = f"'{_BASE_PREFIX}'"
        elif folders[0].startswith(_BASE_PREFIX):
            root = Folder(self.spark, self._base[table]).uri
            paths = (f"{root}/{name.removeprefix(_BASE_PREFIX)}" for name in folders)
            df = reader.option("basePath", root).parquet(*paths)
            folder_expr = f"'{_BASE_PREFIX}' || substring_index({_relative_path_sql(root)}, '/', 1)"
        elif num_buckets > 1:
            df = buckets.read_bucketed(
                self.spark, self.folder, folders, schema, sort_key, num_buckets
            )
        else:
            df = reader.parquet(*(f"{self.folder}/{name}" for name in folders))
        if lookup:
            df = lookup.narrow(df, layout)
        return df.selectExpr(*columns), folder_expr

    def _stays_with_parents(self, table: str, parts: Sequence[Part]) -> bool:
        """Compute ``lies_with_parents`` after committing ``parts``. New children are colocated."""
        if any(
            part.separates
            for part in parts
            if part.table in (table, PARENT_TABLES[table])
        ):
            return False
        is_replaced = any(
            part.table == table and part.replaces is WHOLE_TABLE for part in parts
        )
        had_month_partitions = any(
            map(month_of_folder, self._tables.get(table, {}).get("folders", ()))
        )
        return is_replaced or not had_month_partitions or self.lies_with_parents(table)

    def _write_buckets(
        self, table: str, rows: DataFrame, layout: Layout, row_count: int
    ) -> list[str]:
        if (num_buckets := buckets.compute_bucket_count(row_count)) == 1:
            return self._write_files(table, layout.clustered(rows), layout)
        non_skewed_df, skewed_df = buckets.split_skewed_rows(rows, layout.sort_key)
        unbucketed_folders = self._write_files(
            table, layout.clustered(skewed_df), layout
        )
        return unbucketed_folders + self._write_files(
            table, non_skewed_df, layout, num_buckets
        )

    def _write_files(
        self, table: str, rows: DataFrame, layout: Layout, num_buckets: int = 1
    ) -> list[str]:
        """Write to a new folder in ``num_buckets`` buckets and return the folders that have rows."""
        name = f"data/{re.sub('[^A-Za-z0-9]+', '_', table)[:60]}/{uuid.uuid4().hex}"
        name += f"-sorted-{num_buckets}" if layout.sort_key else ""
        path = f"{self.folder}/{name}"
        if num_buckets > 1:
            buckets.write_bucketed(rows, path, layout, num_buckets)
        else:
            rows.write.options(**layout.options).partitionBy(
                *layout.partitions
            ).parquet(path)
        if not layout.partition:
            return [name]
        return [
            f"{name}/{partition}" for partition in Folder(self.spark, path).partitions()
        ]

    def _count_commits(self) -> int:
        """Find the latest marker by exponential search; gapless numbering avoids a listing."""
        upper_bound = 1
        while self._markers.has(_format_marker_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._markers.has(_format_marker_name(n)),
        )

    def _state(self, table: str) -> dict[str, Any]:
        if table in self._tables:
            return self._tables[table]
        if table not in self._base_tables:
            self._base_tables[table] = _describe_base(
                self.spark, table, self._base[table]
            )
        return self._base_tables[table]


def _describe_base(spark: SparkSession, table: str, path: str) -> dict[str, Any]:
    """Discover the schema and partitions of an externally written table."""
    columns = {column.name: column for column in spark.read.parquet(path).schema}
    partitions = level_partitions = Folder(spark, path).partitions()
    if partitions and table in TABLES:
        # Spark puts partition columns last and infers their types from the folder names.
        declared_schema = TABLES[table]
        columns = {
            name: columns[name]
            for name in [*declared_schema.names, *columns]
            if name in columns
        }
        while level_partitions:
            name, path = (
                level_partitions[0].partition("=")[0],
                f"{path}/{level_partitions[0]}",
            )
            if name in declared_schema.names:
                columns[name] = declared_schema[name]
            level_partitions = Folder(spark, path).partitions()
    folders = [f"{_BASE_PREFIX}{name}" for name in partitions or [""]]
    return {"schema": StructType(list(columns.values())).json(), "folders": folders}


def _parse_bucket_count(folder: str) -> int:
    """Parse the bucket count from a folder name; return 0 if it is not sorted by the table key."""
    match = _SORTED_FOLDER_PATTERN.match(folder)
    return int(match[1]) if match else 0


def _relative_path_sql(root: str) -> str:
    """Build a SQL expression for a row's source file path, relative to ``root``."""
    depth = len([segment for segment in root.split("/") if segment])
    relative_path_expr = (
        rf"regexp_replace(_metadata.file_path, r'\A(?:[^/]+/+){{{depth}}}', '')"
    )
    return f"url_decode(replace({relative_path_expr}, '+', '%2B'))"


def _format_marker_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
