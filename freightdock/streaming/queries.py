"""Run the streaming jobs on a data directory's tables in several batches, with a restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.functions.messages import INSERT
from freightdock.operators.skew import skew_join
from freightdock.plans.documents import STATEMENT, WAYBILL, DocumentKind
from freightdock.plans.mapping import read_rules
from freightdock.plans.steps import ORIGIN
from freightdock.schemas import BIGINT, WAGON_CELLS, build_schema
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming import monitors
from freightdock.streaming.imports import start_imports
from freightdock.streaming.replay import (
    split_arrivals_by_hash,
    split_arrivals_by_range,
    replay,
)


def stream_waybill_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wagon added by the streaming waybill import, with its waybill and source file."""
    return _stream_added_children(spark, data_dir, WAYBILL).select(
        "old_id", "doc_num", "dep_station", "doc_state", "file_id", *WAGON_CELLS
    )


def stream_statement_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge added by the streaming import, with its statement and source file."""
    return _stream_added_children(spark, data_dir, STATEMENT).select(
        "old_id", "doc_num", "doc_state", "charge_type_id", "amount", "file_id"
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, rejection, record and byte counts per day and source."""
    arrivals = split_arrivals_by_hash(
        read_table(spark, data_dir, "report_files"), "file_id"
    )
    start_job = partial(monitors.start_intake, rules=read_rules(spark, data_dir))
    return replay(arrivals, Warehouse.trial(spark, data_dir), start_job).read(
        monitors.DAILY_INTAKE
    )


def stream_waybill_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version and state of every waybill in the stream of staged rows."""
    arrivals = split_arrivals_by_hash(
        read_table(spark, data_dir, "staged_waybills"), "batch_id"
    )
    warehouse = replay(
        arrivals, Warehouse.trial(spark, data_dir), monitors.start_waybill_states
    )
    return warehouse.read(monitors.WAYBILL_STATES)


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per hour and table in the change feed."""
    arrivals = split_arrivals_by_hash(
        read_table(spark, data_dir, "change_log"), "row_id"
    )
    warehouse = replay(
        arrivals, Warehouse.trial(spark, data_dir), monitors.start_change_counts
    )
    return warehouse.read(monitors.CHANGE_COUNTS)


def _stream_added_children(
    spark: SparkSession, data_dir: str, kind: DocumentKind
) -> DataFrame:
    """Run the streaming import; return new child rows with their parent's key and final state."""
    arrivals = split_arrivals_by_range(
        read_table(spark, data_dir, "report_files"), "file_id"
    )
    start_job = partial(
        start_imports, rules=read_rules(spark, data_dir), sources=[kind.source]
    )
    warehouse = replay(
        arrivals, Warehouse.trial(spark, data_dir, *kind.tables), start_job
    )

    stored_parents = warehouse.read(kind.table)
    parent_id_col = stored_parents.columns[0]
    is_insert = (F.col("table_name") == kind.table) & (F.col("operation") == INSERT)
    inserts = (
        warehouse.read("change_log")
        .filter(is_insert)
        .withColumnRenamed("row_id", parent_id_col)
    )
    parents = (
        kind.key.attach(stored_parents)
        .join(
            inserts.select(parent_id_col, F.lit(True).alias("is_new")),
            parent_id_col,
            "left",
        )
        .select(
            parent_id_col,
            F.when(F.col("is_new").isNull(), F.col(parent_id_col)).alias("old_id"),
            *kind.key.shown(),
            F.rtrim("doc_state").alias("doc_state"),
        )
    )
    origin_schema = build_schema(**{ORIGIN: build_schema(file_id=BIGINT)})
    children = warehouse.read_located(kind.tables[-1], hidden=origin_schema)
    added_children = children.filter(f"{ORIGIN} IS NOT NULL").select(
        "*", f"{ORIGIN}.file_id"
    )
    return skew_join(added_children, parents, [parent_id_col], "inner")
