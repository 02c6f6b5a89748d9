"""Repairs that purge, merge and deduplicate stored rows.

Each repair rewrites only the folders containing deleted or reassigned rows, and commits them
together with change-log entries so that exports propagate the repair to downstream consumers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.changes.edits import build_edits, commit_edits
from freightdock.functions.messages import DELETE, UPDATE
from freightdock.operators.charges import AMOUNT, CHARGE_TYPE
from freightdock.operators.matching import with_child_totals
from freightdock.operators.skew import skew_join, with_group_totals
from freightdock.plans.documents import WAYBILL, DocumentKind
from freightdock.runtime import materialise
from freightdock.sources.families import read_children
from freightdock.sources.warehouse import Warehouse

MERGED_IDS = "merged_waybill_ids"


def cascade_delete(
    warehouse: Warehouse, kind: DocumentKind, condition: Column
) -> dict[str, DataFrame]:
    """Delete documents matching ``condition`` and their children; return the deleted rows by table.

    Child table scans are pruned to the month partitions of those documents.
    """
    documents = build_edits(warehouse.read_located(kind.table).filter(condition))
    deleted = {
        table: build_edits(
            read_children(warehouse, table, documents, documents.count())
        )
        for table in kind.tables[1:]
    }
    deleted[kind.table] = documents
    commit_edits(warehouse, f"delete from {kind.table}", deleted)
    return deleted


def purge_voided_waybills(warehouse: Warehouse) -> DataFrame:
    """Delete voided waybills and their wagons, and return one row per deleted row."""
    deleted = cascade_delete(warehouse, WAYBILL, WAYBILL.is_void())
    waybill_exprs = ("'waybills' AS table_name", "waybill_id AS row_id", "waybill_id")
    wagon_exprs = ("'wagons'", "wagon_id", "waybill_id")
    return (
        deleted["waybills"]
        .selectExpr(*waybill_exprs)
        .union(deleted["wagons"].selectExpr(*wagon_exprs))
    )


def merge_duplicate_waybills(warehouse: Warehouse) -> DataFrame:
    """Keep the first stored waybill per key, reassign wagons to it and drop duplicate wagons.

    Removed ids are mapped to their survivor ids in ``merged_waybill_ids``. Returns one row per
    surviving waybill with its merge counts.
    """
    waybills = warehouse.read_located("waybills")
    wagons = warehouse.read_located("wagons")
    survivor_map = materialise(_map_to_survivor_ids(waybills))
    wagon_actions = materialise(_plan_wagon_actions(wagons, survivor_map))
    duplicates = survivor_map.filter("waybill_id != survivor_id")
    affected_wagons = wagons.join(
        wagon_actions.filter("is_moved OR is_dropped"), "wagon_id"
    )
    operation = F.when(F.col("is_dropped"), DELETE).otherwise(UPDATE)
    edits = {
        "wagons": build_edits(
            affected_wagons.withColumn("waybill_id", F.col("survivor_id")), operation
        ),
        "waybills": build_edits(waybills.join(duplicates, "waybill_id", "left_semi")),
    }
    commit_edits(
        warehouse, "merge duplicate waybills", edits, append={MERGED_IDS: duplicates}
    )

    merge_details = wagon_actions.unionByName(
        duplicates.select("survivor_id"), allowMissingColumns=True
    )
    return with_child_totals(
        warehouse.read("waybills").select("waybill_id", "doc_num", "dep_station"),
        merge_details.withColumnRenamed("survivor_id", "waybill_id"),
        merged_rows=F.count_if(F.col("wagon_id").isNull()),
        wagon_rows=F.count_if(~F.col("is_dropped")),
        wagons_removed=F.count_if("is_dropped"),
    )


def compact_charges(warehouse: Warehouse) -> DataFrame:
    """Drop charges with a null amount and keep the first remaining one per statement and type.

    Returns the retained charges, with ``rows_removed`` counting the rows dropped from each group.
    """
    charges = warehouse.read("statement_charges")
    group_keys = ("statement_id", CHARGE_TYPE)
    id_if_null_key = F.expr(
        f"if(statement_id IS NULL OR {CHARGE_TYPE} IS NULL, charge_id, NULL)"
    )
    id_if_has_amount = F.when(F.col(AMOUNT).isNotNull(), F.col("charge_id"))
    value_columns = [name for name in charges.columns if name not in group_keys]
    deduplicated = materialise(
        charges.groupBy(*group_keys, id_if_null_key)
        .agg(
            *(F.min_by(name, id_if_has_amount).alias(name) for name in value_columns),
            (F.count("*") - 1).alias("rows_removed"),
        )
        .filter("charge_id IS NOT NULL")
        .select(*charges.columns, "rows_removed")
    )
    removed = warehouse.read_located("statement_charges").join(
        deduplicated, "charge_id", "left_anti"
    )
    commit_edits(
        warehouse, "compact charges", {"statement_charges": build_edits(removed)}
    )
    return deduplicated


def _map_to_survivor_ids(waybills: DataFrame) -> DataFrame:
    """Map each waybill id to the id it merges into, which may be its own."""
    key = WAYBILL.key
    keyed = key.attach(waybills).select("waybill_id", *key.names)
    grouped = with_group_totals(
        keyed, key.names, "waybill_id", first_id=(F.min, "waybill_id")
    )
    return grouped.select(
        "waybill_id", F.coalesce("first_id", "waybill_id").alias("survivor_id")
    )


def _plan_wagon_actions(wagons: DataFrame, survivor_map: DataFrame) -> DataFrame:
    """Flag whether each wagon with a stored waybill is reassigned or dropped as a duplicate."""
    wagon_keys = wagons.select("wagon_id", "waybill_id", "wagon_num")
    matched = skew_join(wagon_keys, survivor_map, ["waybill_id"], "inner")
    group_keys = ["survivor_id", "wagon_num"]
    return with_group_totals(
        matched, group_keys, "wagon_id", first_id=(F.min, "wagon_id")
    ).selectExpr(
        "wagon_id",
        "survivor_id",
        "waybill_id != survivor_id AS is_moved",
        "(wagon_id > first_id) IS TRUE AS is_dropped",
    )
