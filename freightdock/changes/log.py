"""Transformations over a change log whose rows may be duplicated or out of order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.messages import INSERT, UPDATE, summary_text
from freightdock.operators.skew import join_small_aggregate
from freightdock.operators.versions import max_version

# Deduplication key: log rows that match on these columns describe the same change.
CHANGE_KEY = ("change_version", "table_name", "row_id")


def union_changes(*logs: DataFrame) -> DataFrame:
    """Union the change logs of several steps by column name."""
    return reduce(DataFrame.unionByName, logs)


def last_changes(log_df: DataFrame) -> DataFrame:
    """Return the distinct changes from the most recent write to each table."""
    versions_df = max_version(log_df, ["table_name"], ["change_version"])
    latest_df = join_small_aggregate(
        log_df, versions_df, versions_df.columns, "left_semi"
    )
    return latest_df.select(
        "table_name", "row_id", "operation", "change_version", "run_id"
    ).distinct()


def net_changes(log_df: DataFrame) -> DataFrame:
    """Return the net change per run and row: an insert if the run inserted it, else an update."""
    first_insert_version = F.min(
        F.when(F.col("operation") == INSERT, F.col("change_version"))
    )
    return (
        _filter_import_changes(log_df)
        .groupBy("run_id", "table_name", "row_id")
        .agg(
            F.when(first_insert_version.isNull(), UPDATE)
            .otherwise(INSERT)
            .alias("operation"),
            F.coalesce(first_insert_version, F.min("change_version")).alias(
                "change_version"
            ),
        )
    )


def affected_counts(log_df: DataFrame) -> DataFrame:
    """Count the rows affected by each step, identified by run, table and operation."""
    step_columns = ("run_id", "table_name", "operation")
    return (
        _filter_import_changes(log_df)
        .select(*CHANGE_KEY, "run_id", "operation")
        .distinct()
        .groupBy(*step_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.min("change_version").alias("first_version"),
        )
    )


def run_summaries(log_df: DataFrame) -> DataFrame:
    """Return each run's counts and a summary with one message per step.

    A run has at most two steps per table.
    """

    def sum_row_counts(operation: str) -> Column:
        return F.sum(
            F.when(F.col("operation") == operation, F.col("row_count")).otherwise(0)
        )

    step_message = F.struct(
        "first_version", "table_name", "operation", summary_text().alias("text")
    )
    return (
        affected_counts(log_df)
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("step_count"),
            sum_row_counts(INSERT).alias("inserted"),
            sum_row_counts(UPDATE).alias("updated"),
            F.array_join(F.sort_array(F.collect_list(step_message))["text"], " ").alias(
                "summary"
            ),
        )
    )


def _filter_import_changes(log_df: DataFrame) -> DataFrame:
    return log_df.filter(
        F.col("run_id").isNotNull() & F.col("operation").isin(INSERT, UPDATE)
    )
