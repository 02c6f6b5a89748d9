"""Billing reports by charge type and payer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.time import month_start
from freightdock.operators.charges import AMOUNT, CHARGE_TYPE, label_charge_types
from freightdock.operators.matching import with_child_totals
from freightdock.operators.ordering import with_position
from freightdock.plans.documents import CARD, STATEMENT, WAYBILL


def summarize_charge_types(charge_types: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each charge type with its ``position`` in name order and its stored charge count."""
    ranked = with_position(charge_types, ["charge_name", CHARGE_TYPE], "position")
    ranked = ranked.withColumn("position", (F.col("position") + 1).cast("int"))
    return with_child_totals(ranked, charges, charge_rows=F.count("*"))


def monthly_charges(
    statements: DataFrame, charges: DataFrame, charge_types: DataFrame
) -> DataFrame:
    """Aggregate the charges on active statements by issue month and charge type."""
    statement_totals = (
        charges.filter(F.col(AMOUNT).isNotNull())
        .groupBy("statement_id", CHARGE_TYPE)
        .agg(F.count("*").alias("charges"), F.sum(AMOUNT).alias(AMOUNT))
    )
    monthly_totals = (
        statement_totals.join(
            STATEMENT.in_force(statements, "issued_at"), "statement_id"
        )
        .groupBy(month_start("issued_at").alias("month_start"), CHARGE_TYPE)
        .agg(
            F.sum("charges").alias("charge_count"),
            F.count("*").alias("statement_count"),
            F.sum(AMOUNT).alias(AMOUNT),
        )
    )
    return label_charge_types(monthly_totals, charge_types).select(
        "month_start",
        CHARGE_TYPE,
        "charge_name",
        "charge_count",
        "statement_count",
        AMOUNT,
    )


def payer_ledger(
    waybills: DataFrame, statements: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate the amounts billed on active documents by organisation and month.

    A waybill bills its consignor at departure and its consignee on arrival.
    """
    payer_columns = (
        "consignor_code",
        "dep_tariff",
        "dep_vat",
        "consignee_code",
        "dest_tariff",
        "dest_vat",
    )
    entries = WAYBILL.in_force(waybills, "issued_at", *payer_columns).selectExpr(
        "issued_at",
        f"stack(2, {', '.join(payer_columns)}) AS (payer_code, tariff, vat)",
    )
    for kind, documents in ((STATEMENT, statements), (CARD, cards)):
        billed = kind.in_force(documents, "issued_at", "payer_code", "total")
        billed = billed.selectExpr(
            "issued_at", "payer_code", f"total AS {kind.source}_total"
        )
        entries = entries.unionByName(billed, allowMissingColumns=True)
    amount_columns = ("tariff", "vat", "statement_total", "card_total")
    return entries.groupBy(
        "payer_code", month_start("issued_at").alias("month_start")
    ).agg(
        F.count("*").alias("entry_count"),
        *(F.sum(F.zeroifnull(name)).alias(name) for name in amount_columns),
    )
