"""Report queries over the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdock.analytics import billing, estimates, organisations, traffic
from freightdock.functions.time import timestamp_ntz_literal, seconds_between
from freightdock.operators.matching import with_children
from freightdock.operators.ordering import page
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.rows import convert
from freightdock.sources.tables import read_table, read_tables

_SKEW_PRONE_COLUMNS = ("doc_num", "dep_station", "consignor_code", "owner_code")


def charge_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge types, numbered in name order, with their usage counts."""
    tables = read_tables(spark, data_dir, "charge_types", "statement_charges")
    return billing.summarize_charge_types(*tables)


def waybill_page(
    spark: SparkSession, data_dir: str, start: int | None = None, page_size: int = 80
) -> DataFrame:
    """Return one page of waybills, newest first. ``start`` defaults to the middle of the table."""
    waybills = read_table(spark, data_dir, "waybills").select(
        "waybill_id", "doc_num", "dep_station", "doc_state", "issued_at"
    )
    row_count = waybills.count()
    start = row_count // 2 if start is None else start
    age = seconds_between(F.col("issued_at"), timestamp_ntz_literal(datetime.max))
    return page(
        waybills, age, [F.desc("issued_at"), "waybill_id"], start, page_size, row_count
    )


def waybills_with_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored waybill to its wagons."""
    waybills, wagons = read_tables(spark, data_dir, "waybills", "wagons")
    waybill_columns = ("doc_num", "dep_station", "dest_station", "doc_state")
    wagon_columns = ("wagon_num", "load_kg", "owner_name")
    return with_children(
        waybills.select("waybill_id", *waybill_columns),
        wagons.select("waybill_id", "wagon_id", *wagon_columns),
        count_as="wagon_rows",
    ).select("waybill_id", "wagon_id", *waybill_columns, *wagon_columns, "wagon_rows")


def monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loaded charges by month and charge type."""
    tables = read_tables(
        spark, data_dir, "statements", "statement_charges", "charge_types"
    )
    return billing.monthly_charges(*tables)


def payer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly billed amounts per organisation across waybills, statements and cards."""
    tables = read_tables(spark, data_dir, "waybills", "statements", "charge_cards")
    return billing.payer_ledger(*tables)


def route_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waybills, wagons, tonnage and tariffs by month and route."""
    return traffic.route_volumes(*read_tables(spark, data_dir, "waybills", "wagons"))


def late_deliveries(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 9, 1)
) -> DataFrame:
    """Return waybills that missed their delivery deadline, for use in claims."""
    return traffic.late_deliveries(read_table(spark, data_dir, "waybills"), as_of_date)


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and shipped volumes for each transport request."""
    tables = read_tables(spark, data_dir, "transport_requests", "waybills")
    return traffic.request_fulfilment(*tables)


def wagon_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wagon's trip sequence with idle times and overlaps."""
    return traffic.wagon_turnaround(*read_tables(spark, data_dir, "waybills", "wagons"))


def organisation_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation with its canonical name."""
    tables = read_tables(spark, data_dir, "waybills", "wagons")
    return organisations.organisation_directory(*tables)


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group organisations that can be billed together because they share accounts."""
    return organisations.payer_groups(read_table(spark, data_dir, "waybills"))


def approx_backlog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct waybills and wagons in the staged backlog, by month and overall."""
    spec = staged_waybill_spec().reading_only("wagon_num")
    df = convert(read_table(spark, data_dir, "staged_waybills"), spec, "staged_at")
    return estimates.estimate_backlog_size(df, spec.key)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which document numbers, stations and organisations occur in >= 1% of staged rows."""
    spec = staged_waybill_spec().reading_only(*_SKEW_PRONE_COLUMNS)
    string_exprs = (
        f"rtrim(string({field.name})) AS {field.source}"
        for field in spec.fields
        if field.source in _SKEW_PRONE_COLUMNS
    )
    df = convert(read_table(spark, data_dir, "staged_waybills"), spec).selectExpr(
        *string_exprs
    )
    return estimates.find_heavy_hitters(df, _SKEW_PRONE_COLUMNS)


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile transit time to each destination."""
    return estimates.transit_quantiles(read_table(spark, data_dir, "waybills"))
