"""Helpers for appending records to a warehouse's change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.schemas import TABLES
from freightdock.sources.warehouse import Warehouse


def get_last_run_and_version(warehouse: Warehouse) -> tuple[int, int]:
    """Return the highest ``run_id`` and ``change_version`` assigned so far.

    Every commit that logs changes stores both in its metadata, so the log is scanned only if no
    such commit exists yet.
    """
    if "change_version" in warehouse.facts:
        return warehouse.facts["run_id"], warehouse.facts["change_version"]
    if not warehouse.has("change_log"):
        return 0, 0
    log_df = warehouse.read("change_log")
    run_id, version = log_df.select(F.max("run_id"), F.max("change_version")).first()
    return run_id or 0, version or 0


def build_change_records(
    df: DataFrame,
    table: str,
    operation: Column | str,
    version: int,
    run_id: int | None = None,
) -> DataFrame:
    """Build change records without a timestamp, using the first column of ``df`` as the row id."""
    return df.select(
        F.lit(version).cast("long").alias("change_version"),
        F.lit(table).alias("table_name"),
        F.col(df.columns[0]).cast("long").alias("row_id"),
        F.lit(operation).alias("operation"),
        F.lit(run_id).cast("long").alias("run_id"),
    )


def with_change_timestamp(changes_df: DataFrame) -> DataFrame:
    """Set ``changed_at`` to the current time and select the ``change_log`` schema's columns."""
    return changes_df.withColumn("changed_at", F.localtimestamp()).select(
        TABLES["change_log"].names
    )
