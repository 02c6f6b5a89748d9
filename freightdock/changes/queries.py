"""Change-log reports over a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freightdock.changes import log
from freightdock.changes.export import export_table
from freightdock.changes.partitions import read_latest_changes
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse


def last_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from the most recent write to each table."""
    return log.last_changes(
        read_latest_changes(Warehouse.trial(spark, data_dir, "change_log"))
    )


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's net changes, collapsing an insert and later updates into one insert."""
    return log.net_changes(read_table(spark, data_dir, "change_log"))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and summary message for each past import."""
    return log.run_summaries(read_table(spark, data_dir, "change_log"))


def export_waybill_changes(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 8, 1)
) -> DataFrame:
    """Export the waybills changed since a consumer's last sync, with tombstones for deletes."""
    warehouse = Warehouse.trial(spark, data_dir, "change_log", "waybills")
    outbox = Warehouse.trial(spark, data_dir)
    return export_table(warehouse, "waybills", outbox, since).select(
        *("waybill_id", "operation", "change_version"),
        *("doc_num", "dep_station", "doc_state", "arrived_at"),
    )
