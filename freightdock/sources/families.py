"""Read and rewrite child tables that are partitioned by their parent's month.

Child rows are partitioned by their parent's issue month, so the parents' months, collected at run
time, are used for partition pruning. Pruned folders are never listed. After a write that may have
changed a document's month, pruning is disabled until the child table is compacted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from freightdock.functions.text import quote
from freightdock.operators.matching import filter_children_by_parents
from freightdock.operators.skew import force_shuffle_if_large
from freightdock.schemas import PARENT_TABLES
from freightdock.sources.layout import (
    NO_MONTH,
    PARENT_PERIOD,
    PERIOD_COLUMN,
    Lookup,
    month_partition_sql,
    month_of_folder,
)
from freightdock.sources.warehouse import FOLDER_COLUMN, Warehouse


def read_children(
    warehouse: Warehouse, table: str, parents: DataFrame, max_parents: int
) -> DataFrame:
    """Read the child rows, with ``FOLDER_COLUMN``, of up to roughly ``max_parents`` documents.

    ``parents`` has the id as its first column, and the stored issue time under its own name or as
    ``PARENT_PERIOD``. Within the matching partitions, the ids skip row groups or Bloom-filter rows.
    """
    parent_ids = parents.select(quote(parents.columns[0]))
    folders = _prune_child_folders(warehouse, table, parents)
    stored = warehouse.read_located(
        table, folders, lookup=Lookup(parent_ids, max_parents)
    )
    return filter_children_by_parents(
        stored, force_shuffle_if_large(parent_ids, max_parents)
    )


def read_for_rewrite(
    warehouse: Warehouse,
    table: str,
    folders: Sequence[str],
    hidden_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Read the given folders of any table so the rows can be rewritten to the same partitions.

    Child rows get their month from the folder name, so only base table rows need a parent join.
    """

    def read_folders(names: Sequence[str]) -> DataFrame:
        return warehouse.read_located(table, names, hidden_fields)

    if table not in PARENT_TABLES:
        return read_folders(folders).drop(FOLDER_COLUMN)
    partitioned = read_folders([name for name in folders if month_of_folder(name)])
    rows = partitioned.withColumn(
        PARENT_PERIOD, F.substring_index(FOLDER_COLUMN, "=", -1)
    )
    if base_folders := [name for name in folders if not month_of_folder(name)]:
        rows = rows.union(
            warehouse.with_parent_period(table, read_folders(base_folders))
        )
    return rows.drop(FOLDER_COLUMN)


def _prune_child_folders(
    warehouse: Warehouse, table: str, parents: DataFrame
) -> list[str]:
    """Return the table's folders, excluding months in which none of ``parents`` was issued.

    Base folders are always kept, as are those without a month: a child may predate its parent.
    """
    folders = warehouse.folders(table)
    months = set(map(month_of_folder, folders)) - {None, NO_MONTH}
    # Skip TimestampType columns, whose month depends on the session time zone.
    period_cols = [
        field.name
        for field in parents.schema
        if field.name in (PERIOD_COLUMN, PARENT_PERIOD)
        and field.dataType != TimestampType()
    ]
    if len(months) < 2 or not period_cols or not warehouse.lies_with_parents(table):
        return folders
    parent_months = parents.selectExpr(
        f"{month_partition_sql(period_cols[0])} AS month"
    )
    matched_months = (
        parent_months.filter(F.col("month").isin(sorted(months))).distinct().collect()
    )
    pruned_months = months.difference(row.month for row in matched_months)
    return [name for name in folders if month_of_folder(name) not in pruned_months]
