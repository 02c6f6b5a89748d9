"""Reconciliation of stored child rows against reported values and declared totals.

Imports insert missing wagons and charges but never update or delete them, so stored rows can drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.operators.charges import AMOUNT, CHARGE_TYPE, MONEY_TOLERANCE
from freightdock.operators.matching import (
    attach_parent_key,
    join_on_natural_key,
    with_child_totals,
)
from freightdock.operators.skew import skew_join
from freightdock.plans.rows import (
    convert,
    match_and_rank_columns,
    latest_versions,
    get_valid_rows,
)
from freightdock.plans.spec import LoadSpec
from freightdock.plans.steps import select_latest_rows
from freightdock.runtime import materialise


def reconcile_wagons(
    staged: DataFrame, waybills: DataFrame, wagons: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Return wagons that differ between a stored waybill and its latest reported version.

    ``finding`` is ``only_stored``, ``only_reported`` or ``load_differs``.
    """
    valid_df = get_valid_rows(staged, spec).selectExpr(
        *match_and_rank_columns(spec),
        "child_wagon_num AS wagon_num",
        "child_load_kg AS reported_kg",
    )
    versions = latest_versions(convert(staged, spec.reading_only()), spec)
    latest = select_latest_rows(
        valid_df, versions, spec, [*spec.key.names, "wagon_num"]
    )
    reported = materialise(
        attach_parent_key(latest, waybills, spec.key).selectExpr(
            "waybill_id", "wagon_num", "reported_kg", "true AS is_reported"
        )
    )
    reported_ids = reported.select("waybill_id").distinct()
    stored = _latest_wagon_loads(
        skew_join(wagons, reported_ids, ["waybill_id"], "left_semi")
    )
    finding_expr = """CASE
        WHEN is_reported IS NULL THEN 'only_stored'
        WHEN is_stored IS NULL THEN 'only_reported'
        WHEN NOT stored_kg <=> reported_kg THEN 'load_differs' END AS finding"""
    return (
        stored.withColumn("is_stored", F.lit(True))
        .join(
            reported.filter("wagon_num IS NOT NULL"),
            ["waybill_id", "wagon_num"],
            "full",
        )
        .selectExpr("waybill_id", "wagon_num", finding_expr, "stored_kg", "reported_kg")
        .filter("finding IS NOT NULL")
    )


def reconcile_charges(
    staged: DataFrame, statements: DataFrame, charges: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Return stored charges that differ from the latest version of their statement.

    ``finding`` is ``revised``, ``withdrawn`` or ``voided``.
    """
    fees_by_type: dict[int, list[str]] = {}
    for fee in spec.fee_fields:
        fees_by_type.setdefault(fee.charge_type_id, []).append(fee.name)
    valid_df = get_valid_rows(staged, spec).select(
        *match_and_rank_columns(spec),
        *(fee.name for fee in spec.fee_fields),
        (spec.kind.is_void() if spec.state_field else F.lit(False)).alias("is_void"),
    )
    versions = latest_versions(convert(staged, spec.reading_only()), spec)
    latest = select_latest_rows(valid_df, versions, spec, spec.key.names)
    reported = join_on_natural_key(
        statements.select("statement_id", *spec.key.columns), latest, spec.key
    )

    stored = (
        charges.filter(F.col(CHARGE_TYPE).isin(list(fees_by_type)))
        .groupBy("statement_id", CHARGE_TYPE)
        .agg(F.sum(AMOUNT).alias("stored_amount"))
    )
    amount = F.when(F.col("is_void"), 0.0)
    for charge_type, fee_columns in fees_by_type.items():
        amount = amount.when(
            F.col(CHARGE_TYPE) == charge_type, F.coalesce(*fee_columns, F.lit(0.0))
        )
    finding_expr = "if(is_void, 'voided', if(reported_amount = 0, 'withdrawn', 'revised')) AS finding"
    return (
        stored.join(reported, "statement_id")
        .withColumn("reported_amount", amount)
        .filter(
            F.abs(F.col("stored_amount") - F.col("reported_amount")) > MONEY_TOLERANCE
        )
        .selectExpr(
            "statement_id",
            CHARGE_TYPE,
            "stored_amount",
            "reported_amount",
            finding_expr,
        )
    )


def check_statement_totals(statements: DataFrame, charges: DataFrame) -> DataFrame:
    """Compare each statement's total with the sum of its charges.

    ``outcome`` is ``no_total``, ``ok``, ``no_charges`` or ``mismatch``.
    """
    with_totals = with_child_totals(
        statements.select("statement_id", "doc_num", "total"),
        charges,
        charge_count=F.count(AMOUNT),
        charge_sum=F.sum(AMOUNT),
    )
    outcome = (
        F.when(F.col("total").isNull(), "no_total")
        .when(F.abs(F.col("total") - F.col("charge_sum")) <= MONEY_TOLERANCE, "ok")
        .when(F.col("charge_count") == 0, "no_charges")
        .otherwise("mismatch")
    )
    return with_totals.withColumn("outcome", outcome)


def check_waybill_totals(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Return waybills whose declared wagon count or weight does not match their stored wagons."""
    aggregations = {"stored_wagons": F.count("*"), "stored_kg": F.sum("stored_kg")}
    with_totals = with_child_totals(
        waybills, _latest_wagon_loads(wagons), **aggregations
    )
    return with_totals.selectExpr(
        *("waybill_id", "wagon_count", "stored_wagons", "weight_kg", "stored_kg"),
        "(wagon_count != stored_wagons) IS TRUE AS count_differs",
        "(weight_kg != stored_kg) IS TRUE AS weight_differs",
    ).filter("count_differs OR weight_differs")


def _latest_wagon_loads(wagons: DataFrame) -> DataFrame:
    """Return the most recently stored load for each waybill and wagon number."""
    return (
        wagons.filter("wagon_num IS NOT NULL")
        .groupBy("waybill_id", "wagon_num")
        .agg(F.max_by("load_kg", "wagon_id").alias("stored_kg"))
    )
