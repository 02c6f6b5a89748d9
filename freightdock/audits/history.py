"""Audits of waybill change history across reports, which the stored tables do not retain.

Every function takes the staged waybill rows returned by ``get_valid_rows``. A long-lived waybill
can appear in every batch, so keys can be skewed even after reducing to one row per batch or
version. Each key's history is therefore computed with ``with_group_sequence`` instead of a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.operators.conversion import Field
from freightdock.operators.ordering import with_group_sequence
from freightdock.operators.skew import max_row_per_key, skew_join
from freightdock.plans.documents import WAYBILL
from freightdock.runtime import materialise

_KEY = WAYBILL.key


def ambiguous_updates(df: DataFrame, update_fields: Sequence[Field]) -> DataFrame:
    """Return keys with conflicting update values in a batch, and the line that takes precedence.

    ``tie_broken`` is true if the latest version itself has conflicts, resolved by line order.
    """
    group_columns = ["batch_id", *_KEY.names]
    update_columns = [
        F.rtrim(field.name) if field.is_text else field.name for field in update_fields
    ]
    variants = df.groupBy(*group_columns, *update_columns).agg(
        F.count("*").alias("rows"),
        F.max(F.struct("issued_at", "line_id")).alias("newest"),
    )
    # Among the variants at the latest version, the first and last line ids are equal
    # if and only if there is a single such variant.
    last_line = F.max("newest")["line_id"]
    first_line = F.expr(
        "max_by(newest.line_id, struct(newest.issued_at, ~newest.line_id))"
    )
    return (
        variants.groupBy("batch_id", *_KEY.shown())
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("variant_count"),
            last_line.alias("winner_line_id"),
            (first_line != last_line).alias("tie_broken"),
        )
        .filter("variant_count > 1")
    )


def stale_updates(df: DataFrame, waybills: DataFrame) -> DataFrame:
    """Find batches whose version of a key is older than one stored or previously reported."""
    batch_versions = (
        df.filter("issued_at IS NOT NULL")
        .groupBy("batch_id", *_KEY.names)
        .agg(F.max("issued_at").alias("issued_at"))
    )
    stored_versions = (
        _KEY.attach(waybills)
        .groupBy(*_KEY.names)
        .agg(F.max("issued_at").alias("stored_issued_at"), F.count("*").alias("copies"))
    )
    history = with_group_sequence(
        batch_versions, _KEY.names, ["batch_id"], max_before=["issued_at"]
    )
    return (
        skew_join(history, stored_versions, _KEY.names, "left")
        .select(
            "batch_id",
            *_KEY.shown(),
            "issued_at",
            F.greatest("max_issued_at_before", "stored_issued_at").alias(
                "known_issued_at"
            ),
            F.col("copies").isNotNull().alias("is_stored"),
        )
        .filter("issued_at < known_issued_at")
    )


def state_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's state in batch order. Requires ``staged_at``."""
    order_columns = ("issued_at", "line_id")
    reported = df.select(
        "batch_id",
        *_KEY.names,
        *order_columns,
        "staged_at",
        F.rtrim("doc_state").alias("doc_state"),
    )
    states = max_row_per_key(reported, ["batch_id", *_KEY.names], order_columns).drop(
        *order_columns
    )
    period_starts = (
        with_group_sequence(states, _KEY.names, ["batch_id"], previous=["doc_state"])
        .filter("position = 1 OR NOT doc_state <=> previous_doc_state")
        .selectExpr(*states.columns, "group_size - position + 1 AS batches_left")
    )
    periods = with_group_sequence(
        period_starts,
        _KEY.names,
        ["batch_id"],
        following=["batch_id", "staged_at", "batches_left"],
    )
    return periods.select(
        *_KEY.shown(),
        F.col("position").alias("period_no"),
        "doc_state",
        F.col("batch_id").alias("from_batch"),
        F.col("next_batch_id").alias("to_batch"),
        F.col("staged_at").alias("valid_from"),
        F.col("next_staged_at").alias("valid_to"),
        (F.col("batches_left") - F.zeroifnull("next_batches_left")).alias(
            "batch_count"
        ),
    )


def wagon_changes(df: DataFrame) -> DataFrame:
    """Count the wagons kept, added and removed in each reissue of a waybill."""
    version_key = [*_KEY.names, "issued_at"]
    version_wagons = materialise(
        df.filter("issued_at IS NOT NULL")
        .select(*version_key, F.col("child_wagon_num").alias("wagon_num"))
        .distinct()
    )
    versions = version_wagons.groupBy(*version_key).agg(
        F.count("wagon_num").alias("wagons")
    )
    reissues = with_group_sequence(
        versions, _KEY.names, ["issued_at"], previous=["issued_at", "wagons"]
    ).filter("position > 1")

    previous_wagons = version_wagons.withColumnRenamed(
        "issued_at", "previous_issued_at"
    )
    joined = skew_join(version_wagons, reissues, version_key, "inner").join(
        previous_wagons.withColumn("was_listed", F.lit(True)),
        previous_wagons.columns,
        "left",
    )
    retained_count = F.count("was_listed")
    return joined.groupBy(*_KEY.shown(), "issued_at", "previous_issued_at").agg(
        retained_count.alias("kept"),
        (F.count("wagon_num") - retained_count).alias("added"),
        (F.max("previous_wagons") - retained_count).alias("removed"),
    )
