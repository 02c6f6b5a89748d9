"""Partitioning and sort order of tables, chosen to minimise the files a job reads and rewrites.

- Documents are partitioned by issue month and sorted by document number.
- Child rows are partitioned by their parent's month and sorted by parent id. Large writes are also
  bucketed by that id (see ``buckets``).
- The change log is partitioned by logged table and version range.
- Fully staged records are partitioned by source.

Sorted files have small row groups, each with a Bloom filter on the sort key. A ``Lookup`` pushes a
report's keys down to the Parquet reader, which skips row groups with no match. If there are too
many keys to push down, a Bloom filter built from them drops non-matching rows before the shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from freightdock.functions.text import quote
from freightdock.operators.sieve import BLOOM_FILTER_WORDS, BloomFilter
from freightdock.schemas import PARENT_TABLES, STORED_TABLES

PERIOD_COLUMN = "issued_at"
NUMBER_COLUMN = "doc_num"
ALL_COLUMNS = "all_columns"

# Month partition value for documents with no issue time and for orphaned child rows.
NO_MONTH = "none"

# Optional hidden column that passes the parent's issue time when writing child rows.
PARENT_PERIOD = "_parent_period"
# Hidden column holding a string key, lowercased and with trailing spaces trimmed.
NORMALISED_KEY = "_folded_key"

ROW_GROUP_ROWS = 50_000
VERSIONS_PER_FOLDER = 256

# Predicate pushdown limits: maximum distinct lookup values and minimum scan bytes per lookup row.
# Beyond either limit, almost no row groups would be skipped.
MAX_LOOKUP_VALUES = 10_000
MIN_BYTES_PER_LOOKUP_ROW = 1024

# Otherwise, fall back to a Bloom filter if the scan is large enough, in total and per lookup row,
# unless the lookup has so many rows that it could saturate the filter.
MIN_SIEVED_BYTES = 64 << 20
MIN_BYTES_PER_SIEVE_ROW = 64
MAX_BLOOM_FILTER_ROWS = 64 * BLOOM_FILTER_WORDS


@dataclass(frozen=True)
class Layout:
    """File layout: SQL ``partition_by`` computes ``partition``. Child tables set ``parent``."""

    partition: str | None = None
    partition_by: str | None = None
    sorted_by: StructField | None = None
    parent: str | None = None

    @classmethod
    def of(cls, table: str, schema: StructType) -> Layout:
        """Return the layout for a table based on its name and available columns."""
        fields = {field.name: field for field in schema}
        if table in PARENT_TABLES:
            parent_id = STORED_TABLES[PARENT_TABLES[table]][0].name
            return cls(
                "_month",
                month_partition_sql(PARENT_PERIOD),
                fields[parent_id],
                PARENT_TABLES[table],
            )
        if table == "change_log":
            version_range = f"floor(change_version / {VERSIONS_PER_FOLDER}BD)"
            return cls(
                "_versions",
                f"{partition_name_sql('table_name')} || '.' || {version_range}",
            )
        if table == ALL_COLUMNS:
            return cls("_source", partition_name_sql("src_table"))
        if PERIOD_COLUMN in fields:
            return cls(
                "_month", month_partition_sql(PERIOD_COLUMN), fields.get(NUMBER_COLUMN)
            )
        return UNPARTITIONED

    @property
    def partitions(self) -> list[str]:
        return [self.partition] if self.partition else []

    @property
    def sort_key(self) -> str | None:
        """The physical column used for sorting and lookups."""
        return self.sorted_by and (
            NORMALISED_KEY if _is_text(self.sorted_by) else self.sorted_by.name
        )

    @property
    def options(self) -> dict[str, str]:
        """Parquet writer options. Commit markers replace ``_SUCCESS`` files."""
        base_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        if not self.sort_key:
            return base_options
        return base_options | {
            "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
            f"parquet.bloom.filter.enabled#{self.sort_key}": "true",
            # A lookup probes thousands of keys, so the false positive rate must be very low.
            f"parquet.bloom.filter.fpp#{self.sort_key}": "0.000001",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(512 << 10),
            f"parquet.bloom.filter.candidates.number#{self.sort_key}": "8",
        }

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add the partition and sort key columns."""
        derived_cols = (
            {self.partition: F.expr(self.partition_by)} if self.partition else {}
        )
        if self.sort_key == NORMALISED_KEY:
            derived_cols[NORMALISED_KEY] = F.expr(_normalise_key_sql(self.sorted_by))
        return (
            rows.withColumns(derived_cols).drop(PARENT_PERIOD) if derived_cols else rows
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows, coalescing small months and splitting large ones across tasks.

        The output file count then scales with data size rather than the number of upstream tasks.
        """
        if not self.sort_key:
            return df
        rebalanced = df.hint("rebalance", self.partition)
        return rebalanced.sortWithinPartitions(self.partition, quote(self.sort_key))


UNPARTITIONED = Layout()


@dataclass(frozen=True)
class Lookup:
    """Keys or ids used to pre-filter a scan: a single column with at most ``rows`` rows.

    This only reduces I/O and shuffling. Non-matching rows may still be returned, so the caller
    must still join.
    """

    values: DataFrame
    rows: int

    def narrow(self, scan: DataFrame, layout: Layout) -> DataFrame:
        """Pre-filter a scan on its sort column by predicate pushdown or Bloom filter, if worthwhile.

        String keys can only be pushed down to sorted files, but the Bloom filter works on any file.
        """
        sort_field = layout.sorted_by
        if not sort_field or not isinstance(
            sort_field.dataType, StringType | IntegralType
        ):
            return scan
        scan_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        can_push_down = (
            layout.sort_key in scan.columns
            and scan_bytes >= self.rows * MIN_BYTES_PER_LOOKUP_ROW
        )
        if can_push_down and (literals := self._literals) is not None:
            return scan.filter(
                f"{quote(layout.sort_key)} IN ({literals})" if literals else "false"
            )
        min_scan_bytes = max(MIN_SIEVED_BYTES, self.rows * MIN_BYTES_PER_SIEVE_ROW)
        if scan_bytes >= min_scan_bytes and self.rows <= MAX_BLOOM_FILTER_ROWS:
            return self._sieve.candidates(scan, F.expr(_normalise_key_sql(sort_field)))
        return scan

    def by_id(self, table: DataFrame) -> DataFrame:
        """Apply ``narrow`` to a stored table's id (first) column.

        Each write assigns higher ids than all earlier writes, so min/max statistics skip most
        row groups.
        """
        return self.narrow(table, Layout(sorted_by=table.schema[0]))

    @property
    def _keys(self) -> DataFrame:
        return self.values.selectExpr(
            f"{_normalise_key_sql(self.values.schema[0])} AS value"
        ).dropna()

    @cached_property
    def _literals(self) -> str | None:
        keys = (
            self._keys.distinct()
            .limit(MAX_LOOKUP_VALUES + 1)
            .toArrow()["value"]
            .to_pylist()
        )
        if len(keys) > MAX_LOOKUP_VALUES:
            return None
        if _is_text(self.values.schema[0]):
            return ", ".join(f"string(X'{value.encode().hex()}')" for value in keys)
        return ", ".join(map(str, keys))

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter.of(self._keys)


def partition_name_sql(column: str) -> str:
    """Return SQL for a path-safe partition value: the string if short and simple, else its hash."""
    return (
        rf"if({column} RLIKE r'\A[a-z0-9_]{{1,60}}\z', {column}, sha2({column}, 256))"
    )


def month_partition_sql(column: str) -> str:
    """Return SQL for the month partition value of an issue time column."""
    return f"coalesce(left(string(try_cast({column} AS date)), 7), '{NO_MONTH}')"


def month_of_folder(folder: str) -> str | None:
    """Return the month of a warehouse-written month partition, or None for any other folder."""
    match = re.fullmatch("data/.*/_month=(.*)", folder)
    return match and match[1]


def _is_text(column: StructField) -> bool:
    return isinstance(column.dataType, StringType)


def _normalise_key_sql(column: StructField) -> str:
    return (
        f"lower(rtrim({quote(column.name)}))"
        if _is_text(column)
        else quote(column.name)
    )
