"""Checks on stored rows for the key and referential integrity constraints that imports rely on."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.operators.charges import CHARGE_TYPE
from freightdock.operators.components import connected_components, build_edges_by_tag
from freightdock.operators.skew import skew_join
from freightdock.plans.documents import KINDS, WAYBILL

# Maps each child table to its parent table and the column that identifies a child within a parent.
_CHILD_TABLES = {
    "wagons": ("waybills", "wagon_num"),
    "statement_charges": ("statements", CHARGE_TYPE),
}


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stored row and ``problem``.

    ``tables`` holds the stored tables and ``charge_types``. ``problem`` is ``null_key``,
    ``repeated_key`` (an earlier row has the same key), ``no_parent`` or ``unknown_type``.
    """
    key_dfs = [
        _select_string_keys(tables[kind.table], kind.table, kind.key)
        for kind in KINDS.values()
    ]
    findings = []
    for table, (parent_table, child_key) in _CHILD_TABLES.items():
        parent_id = tables[parent_table].columns[0]
        key_dfs.append(
            _select_string_keys(
                tables[table], table, NaturalKey((child_key,)), parent_id
            )
        )
        orphans = tables[table].join(tables[parent_table], parent_id, "left_anti")
        findings.append(
            _build_findings(orphans, table, tables[table].columns[0], "no_parent")
        )

    charges_with_type = tables["statement_charges"].filter(
        F.col(CHARGE_TYPE).isNotNull()
    )
    unmatched = charges_with_type.join(tables["charge_types"], CHARGE_TYPE, "left_anti")
    findings.append(
        _build_findings(unmatched, "statement_charges", "charge_id", "unknown_type")
    )
    return reduce(
        DataFrame.union,
        findings,
        _find_key_violations(reduce(DataFrame.union, key_dfs)),
    )


def linked_waybill_groups(waybills: DataFrame) -> DataFrame:
    """Group duplicate waybills created when a document was stored again after a correction.

    Two waybills are linked if they share the carrier's id or the natural key, and each group is a
    connected component of those links. ``group_id`` is the smallest waybill id in the group.
    """
    source_id_tag = F.concat(F.lit("id "), F.col("source_id").cast("string"))
    key_tag = F.concat(F.lit("key "), WAYBILL.key.as_text())
    tags = WAYBILL.key.attach(waybills).select(
        F.col("waybill_id").alias("node"),
        F.explode(F.array(source_id_tag, key_tag)).alias("tag"),
    )
    components = connected_components(build_edges_by_tag(tags)).toDF(
        "waybill_id", "group_id"
    )
    non_root_counts = components.groupBy("group_id").agg(F.count("*").alias("others"))
    grouped = (
        waybills.select("waybill_id")
        .join(components, "waybill_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "waybill_id"))
    )
    return skew_join(grouped, non_root_counts, ["group_id"], "left").select(
        "waybill_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )


def _build_findings(
    df: DataFrame, table: str, id_column: str, problem: str
) -> DataFrame:
    return df.select(F.lit(table), id_column, F.lit(problem))


def _select_string_keys(
    df: DataFrame, table: str, natural_key: NaturalKey, *parent_columns: str
) -> DataFrame:
    """Select keys as strings so that a single aggregation can check all tables."""
    key = NaturalKey((*parent_columns, *natural_key.columns))
    columns = (F.lit(table), df.columns[0], key.as_text(), natural_key.is_full())
    return (
        key.attach(df).select(*columns).toDF("table_name", "row_id", "key", "has_key")
    )


def _find_key_violations(keys_df: DataFrame) -> DataFrame:
    duplicate_keys = (
        keys_df.groupBy("table_name", "key")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    problem_expr = "CASE WHEN NOT has_key THEN 'null_key' WHEN row_id > first_id THEN 'repeated_key' END"
    return (
        skew_join(keys_df, duplicate_keys, ["table_name", "key"], "left")
        .selectExpr("table_name", "row_id", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
    )
