"""Entry points that train and apply the models on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freightdock.models import charges, headers, names, shipments
from freightdock.plans.mapping import read_rules
from freightdock.sources.reports import ArchivedReports
from freightdock.sources.tables import read_table, read_tables

TRAINING_CUTOFF = datetime(2024, 7, 1)


def learn_tariff(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the billed and predicted tariff for each waybill issued on or after ``cutoff``."""
    return shipments.expected_tariffs(read_table(spark, data_dir, "waybills"), cutoff)


def learn_late_arrival(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the late-arrival risk and outcome for each waybill accepted on or after ``cutoff``."""
    return shipments.late_arrival_risks(read_table(spark, data_dir, "waybills"), cutoff)


def suggest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest mapping rules for renamed headers in rejected files."""
    reports = ArchivedReports(read_table(spark, data_dir, "report_files"))
    rules = read_rules(spark, data_dir)
    return headers.suggest_rules(
        reports, headers.find_rejected_files(reports, rules), rules
    )


def recoverable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected files that could be imported with the suggested header renames."""
    reports = ArchivedReports(read_table(spark, data_dir, "report_files"))
    rules = read_rules(spark, data_dir)
    rejected = headers.find_rejected_files(reports, rules)
    return headers.filter_recoverable_files(
        rejected, headers.suggest_rules(reports, rejected, rules)
    )


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored charges that look mistyped or overbilled, most anomalous first."""
    return charges.detect_charge_outliers(
        *read_tables(spark, data_dir, "statements", "statement_charges")
    )


def match_organisation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose codes for consignors and consignees that have a name but no code."""
    return names.propose_codes(*read_tables(spark, data_dir, "waybills", "wagons"))
