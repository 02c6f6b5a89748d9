"""Incremental exports of a stored table for a consumer that maintains a replica."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from freightdock.changes.partitions import read_changes_after
from freightdock.functions.messages import DELETE, INSERT, UPDATE
from freightdock.functions.text import quote
from freightdock.functions.time import timestamp_ntz_literal
from freightdock.runtime import materialise
from freightdock.sources.layout import UNPARTITIONED, Lookup
from freightdock.sources.warehouse import Warehouse


def changed_rows(log_df: DataFrame, stored_df: DataFrame, table: str) -> DataFrame:
    """Return ``operation``, ``change_version`` and current values per logged id of ``table``.

    A row whose latest change is a delete, or that no longer exists, becomes a tombstone with null
    values. The changed ids are computed first and used to prune the scan of ``stored_df``, so a
    small change set never shuffles the whole table.
    """
    id_column, *value_columns = stored_df.columns
    operation = F.col("operation")
    changes_df = materialise(
        log_df.filter(
            (F.col("table_name") == table) & operation.isin(INSERT, UPDATE, DELETE)
        )
        .groupBy(F.col("row_id").alias(id_column))
        .agg(
            F.max("change_version").alias("change_version"),
            F.max_by(operation == DELETE, "change_version").alias("_deleted"),
            F.bool_or(operation == INSERT).alias("_inserted"),
        )
    )
    stored_df = Lookup(changes_df.select(id_column), changes_df.count()).by_id(
        stored_df
    )
    is_deleted = "_deleted OR _stored IS NULL"
    return changes_df.join(
        stored_df.withColumn("_stored", F.lit(True)), id_column, "left"
    ).selectExpr(
        id_column,
        f"if({is_deleted}, '{DELETE}', if(_inserted, '{INSERT}', '{UPDATE}')) AS operation",
        "change_version",
        *(
            f"if({is_deleted}, NULL, {name}) AS {name}"
            for name in map(quote, value_columns)
        ),
    )


def export_table(
    warehouse: Warehouse, table: str, outbox: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Run ``export_changes`` on a warehouse table, reading only the relevant log partitions."""
    checkpoint_version = (
        None if since else outbox.facts.get(_export_checkpoint_key(table))
    )
    log_df = read_changes_after(warehouse, table, checkpoint_version)
    return export_changes(log_df, warehouse.read(table), table, outbox, since)


def export_changes(
    log_df: DataFrame,
    stored_df: DataFrame,
    table: str,
    outbox: Warehouse,
    since: datetime | None = None,
) -> DataFrame:
    """Append the changes of ``table`` to the consumer's outbox and return the written rows.

    The export starts at ``since`` and always includes changes with a null timestamp. Without
    ``since``, it resumes after the version checkpointed by the previous export. The checkpoint is
    committed atomically with the rows.
    """
    checkpoint_key = _export_checkpoint_key(table)
    checkpoint_version = outbox.facts.get(checkpoint_key)
    if since is not None:
        log_df = log_df.filter(
            F.col("changed_at").isNull()
            | (F.col("changed_at") >= timestamp_ntz_literal(since))
        )
    elif checkpoint_version is not None:
        log_df = log_df.filter(F.col("change_version") > checkpoint_version)

    observation = Observation()
    export_df = changed_rows(log_df, stored_df, table).observe(
        observation, F.max("change_version").alias("last")
    )
    part = outbox.write(f"{table}_changes", export_df, layout=UNPARTITIONED)
    versions = [
        version
        for version in (checkpoint_version, observation.get["last"])
        if version is not None
    ]
    outbox.commit(
        checkpoint_key, [part], **{checkpoint_key: max(versions, default=None)}
    )
    return outbox.read_part(part)


def _export_checkpoint_key(table: str) -> str:
    return f"export {table}"
