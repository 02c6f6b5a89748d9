"""Reports on shipment volumes, routes and delivery times for active waybills and requests only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.time import hours_between, month_start
from freightdock.operators.matching import with_child_totals
from freightdock.operators.ordering import with_group_sequence
from freightdock.operators.skew import skew_join
from freightdock.plans.documents import REQUEST, WAYBILL

_ROUTE_COLUMNS = ("dep_station", "dest_station")


def route_volumes(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Aggregate waybills, wagons, load and tariffs (excluding VAT) by issue month and route."""
    active = WAYBILL.in_force(
        waybills, "issued_at", *_ROUTE_COLUMNS, "dep_tariff", "dest_tariff"
    )
    with_totals = with_child_totals(
        active, wagons, wagon_rows=F.count("*"), load_kg=F.sum("load_kg")
    )
    return with_totals.groupBy(
        month_start("issued_at").alias("month_start"), *_ROUTE_COLUMNS
    ).agg(
        F.count("*").alias("waybill_count"),
        F.sum("wagon_rows").alias("wagon_rows"),
        F.sum("load_kg").alias("load_kg"),
        F.sum(F.zeroifnull("dep_tariff") + F.zeroifnull("dest_tariff")).alias("tariff"),
    )


def late_deliveries(waybills: DataFrame, as_of_date: date) -> DataFrame:
    """Return accepted waybills that arrived past their due date or are overdue on ``as_of_date``."""
    output_columns = ("doc_num", "consignor_code", *_ROUTE_COLUMNS, "dep_tariff")
    active = WAYBILL.in_force(
        waybills, *output_columns, "accepted_at", "arrived_at", "due_at"
    )
    end_date = F.coalesce(F.col("arrived_at").cast("date"), F.lit(as_of_date))
    return (
        active.filter("accepted_at IS NOT NULL")
        .select(
            "waybill_id",
            *output_columns,
            F.col("arrived_at").isNotNull().alias("arrived"),
            F.datediff(end_date, F.col("due_at").cast("date")).alias("days_late"),
        )
        .filter("days_late > 0")
    )


def request_fulfilment(requests: DataFrame, waybills: DataFrame) -> DataFrame:
    """Return each request with its accepted waybill totals and shipped-to-planned wagon ratio."""
    aggregations = {
        "waybill_count": F.count("*"),
        "shipped_wagons": F.sum("wagon_count"),
        "shipped_kg": F.sum("weight_kg"),
    }
    shipped = (
        WAYBILL.in_force(
            waybills, "request_num", "accepted_at", "wagon_count", "weight_kg"
        )
        .filter("accepted_at IS NOT NULL")
        .groupBy(F.col("request_num").alias("doc_num"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    planned = REQUEST.in_force(requests, "doc_num", "planned_wagons", "planned_kg")
    return (
        skew_join(planned, shipped, ["doc_num"], "left")
        .select(
            *planned.columns, *(F.zeroifnull(name).alias(name) for name in aggregations)
        )
        .selectExpr(
            "*",
            "if(planned_wagons > 0, shipped_wagons / planned_wagons, NULL) AS fulfilment",
        )
    )


def wagon_turnaround(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Return one row per physical wagon and trip, with the idle time before the next trip.

    A negative idle time means that the next trip began before this one arrived.
    """
    accepted = WAYBILL.in_force(
        waybills, "accepted_at", "arrived_at", *_ROUTE_COLUMNS
    ).filter("accepted_at IS NOT NULL")
    waybill_wagons = (
        wagons.filter("wagon_num IS NOT NULL")
        .select("waybill_id", "wagon_num")
        .distinct()
    )
    trips = with_group_sequence(
        skew_join(waybill_wagons, accepted, ["waybill_id"], "inner"),
        ["wagon_num"],
        ["accepted_at", "waybill_id"],
        following=["waybill_id", "accepted_at", "dep_station"],
    )
    idle_hours = hours_between(F.col("arrived_at"), F.col("next_accepted_at"))
    return trips.select(
        *("wagon_num", "waybill_id"),
        F.col("position").alias("trip_no"),
        "next_waybill_id",
        idle_hours.alias("idle_hours"),
        (idle_hours < 0).alias("overlapping"),
        (F.col("next_dep_station") == F.col("dest_station")).alias("same_station"),
    )
