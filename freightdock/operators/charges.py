"""Unpivot fee columns into charge rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.functions.text import quote
from freightdock.operators.conversion import Field
from freightdock.operators.matching import find_new_children

CHARGE_TYPE = "charge_type_id"
AMOUNT = "amount"

# Monetary amounts within this tolerance are considered equal.
MONEY_TOLERANCE = 0.005


def drop_zero_charges(mapped: DataFrame, fees: Sequence[Field]) -> DataFrame:
    """Set fees to null where the raw text is ``0``, which reports use to mean "not charged".

    The check uses the raw text, so ``0,00`` remains a charge with a zero amount.
    """
    fee_exprs = {
        fee.name: F.expr(
            f"CASE WHEN rtrim({quote(fee.cell)}) != '0' THEN {quote(fee.name)} END"
        )
        for fee in fees
    }
    return mapped.withColumns(fee_exprs) if fee_exprs else mapped


def unpivot_charges(
    df: DataFrame, keep_columns: Sequence[str], fees: Sequence[Field]
) -> DataFrame:
    """Return one row per non-null fee: ``keep_columns``, ``rule_id``, charge type and amount."""
    charge_structs = ", ".join(
        f"struct({fee.rule_id}L, {fee.charge_type_id}L, {quote(fee.name)} AS {AMOUNT})"
        for fee in fees
    )
    amount_type = fees[0].data_type.simpleString() if fees else "double"
    schema = f"array<struct<rule_id: bigint, {CHARGE_TYPE}: bigint, {AMOUNT}: {amount_type}>>"
    unpivoted = df.select(
        *keep_columns, F.inline(F.expr(f"CAST(array({charge_structs}) AS {schema})"))
    )
    return unpivoted.filter(F.col(AMOUNT).isNotNull())


def new_charges(
    incoming: DataFrame, stored_charges: DataFrame, parent_id: str
) -> DataFrame:
    """Return incoming charges whose parent has no non-null stored amount of that charge type."""
    with_amount = stored_charges.filter(F.col(AMOUNT).isNotNull())
    return find_new_children(
        incoming, with_amount, parent_id, NaturalKey((CHARGE_TYPE,))
    )


def label_charge_types(df: DataFrame, charge_types: DataFrame) -> DataFrame:
    """Add ``charge_name``, which is null for types missing from the lookup table."""
    return df.join(charge_types.select(CHARGE_TYPE, "charge_name"), CHARGE_TYPE, "left")
