"""Dry runs of repairs on a data folder; repaired tables are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightdock.maintenance import repairs
from freightdock.sources.warehouse import Warehouse


def purge_voided_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waybills and wagons deleted by purging voided waybills."""
    return repairs.purge_voided_waybills(
        Warehouse.trial(spark, data_dir, "waybills", "wagons")
    )


def merge_duplicate_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waybills that remain after merging duplicates."""
    return repairs.merge_duplicate_waybills(
        Warehouse.trial(spark, data_dir, "waybills", "wagons")
    )


def compact_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges that remain after removing null amounts and duplicates."""
    return repairs.compact_charges(
        Warehouse.trial(spark, data_dir, "statement_charges")
    )
