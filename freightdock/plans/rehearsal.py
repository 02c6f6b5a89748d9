"""Dry-run a strict load of each staged report without writing anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.text import sql_string
from freightdock.operators.conversion import Field, apply_mapping
from freightdock.operators.skew import skew_join
from freightdock.plans.rows import (
    keep_latest,
    latest_versions,
    version_columns,
    version_group_columns,
)
from freightdock.plans.spec import LoadSpec, deduplicate_names
from freightdock.plans.steps import (
    CHILD_STEP,
    INSERT_STEP,
    UPDATE_STEP,
    get_validated_fields_by_step,
)
from freightdock.runtime import materialise


def dry_run_strict_load(
    staged: DataFrame, parents: DataFrame, children: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Evaluate reports independently against the stored tables; return a row per report and step.

    A step is ``failed``, with ``row_count`` 0 and an ``error``, if the report has an invalid cell
    in a column that the step uses. Later steps see the results of earlier ones.

    All reports are evaluated in one pass. Stored rows with duplicate keys are aggregated to a
    count, so joining them to staged rows causes no fan-out.
    """
    report_column = spec.order.report
    child_key = spec.reported_child_key
    fields_by_step = get_validated_fields_by_step(spec)
    first_invalid = {
        f"bad_column_{step}": _first_invalid_field_index(fields)
        for step, fields in fields_by_step.items()
    }
    key_and_version_columns = deduplicate_names(
        [
            report_column,
            *spec.key.names,
            *version_group_columns(spec),
            *version_columns(spec),
        ]
    )
    mapped = apply_mapping(staged, spec.fields, [report_column], spec.options.day_first)
    keyed = child_key.attach(spec.key.attach(mapped)).withColumns(first_invalid)
    rows = materialise(
        keyed.select(*key_and_version_columns, *child_key.names, *first_invalid)
    )

    counts = _counts_per_document(rows, parents, children, spec)
    report_stats = (
        counts.unionByName(
            rows.select(report_column, *first_invalid), allowMissingColumns=True
        )
        .groupBy(report_column)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in counts.columns
                if name != report_column
            ),
            *(F.min(name).alias(name) for name in first_invalid),
        )
    )
    return _explode_step_results(report_stats, report_column, fields_by_step)


def _counts_per_document(
    rows: DataFrame, parents: DataFrame, children: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Count the documents and children to write per report and key, assuming no step fails."""
    report_column = spec.order.report
    key = spec.key
    child_key = spec.reported_child_key
    keyed_parents = key.attach(parents).select(parents.columns[0], *key.names)
    parents_per_key = keyed_parents.groupBy(*key.names).agg(
        F.count("*").alias("copies")
    )
    parents_per_child = _count_parents_with_child(keyed_parents, children, spec)

    child_join_keys = [*key.names, *child_key.names]
    complete_key_rows = rows.filter(key.is_full())
    candidates = keep_latest(complete_key_rows, spec, latest_versions(rows, spec))
    candidates = candidates.select(report_column, *child_join_keys).distinct()
    candidates = skew_join(
        candidates, parents_per_child, child_join_keys, "left"
    ).withColumn("is_child", child_key.is_full())
    documents = (
        candidates.unionByName(
            complete_key_rows.select(report_column, *key.names),
            allowMissingColumns=True,
        )
        .groupBy(report_column, *key.names)
        .agg(
            (F.count("is_child") > 0).alias("is_offered"),
            F.count_if("is_child").alias("children"),
            F.sum("holders").alias("held"),
        )
    )
    is_new = "(copies IS NULL AND is_offered)"
    return skew_join(documents, parents_per_key, key.names, "left").selectExpr(
        report_column,
        f"bigint({is_new}) AS new_documents",
        f"if({is_new}, children, 0) AS children_of_new",
        "copies AS stored_documents",
        "copies * children - coalesce(held, 0) AS children_of_stored",
    )


def _first_invalid_field_index(fields: Sequence[Field]) -> Column:
    """Return the index in ``fields`` of a row's first invalid cell."""
    when_clauses = (
        f"WHEN {field.bad_condition} THEN {index}" for index, field in enumerate(fields)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _count_parents_with_child(
    keyed_parents: DataFrame, children: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Count the stored parents that already have each child, by document key and child key."""
    parent_id = keyed_parents.columns[0]
    reported_key_columns = spec.reported_child_key.names
    stored_child_keys = (
        spec.child_key.attach(children)
        .select(parent_id, *spec.child_key.names)
        .distinct()
    )
    return (
        skew_join(
            stored_child_keys.toDF(parent_id, *reported_key_columns),
            keyed_parents,
            [parent_id],
            "inner",
        )
        .groupBy(*spec.key.names, *reported_key_columns)
        .agg(F.count("*").alias("holders"))
    )


def _explode_step_results(
    report_stats: DataFrame,
    report_column: str,
    fields_by_step: dict[int, Sequence[Field]],
) -> DataFrame:
    insert_succeeded = f"bad_column_{INSERT_STEP} IS NULL"
    row_counts = {
        INSERT_STEP: "new_documents",
        UPDATE_STEP: f"stored_documents + if({insert_succeeded}, new_documents, 0)",
        CHILD_STEP: f"children_of_stored + if({insert_succeeded}, children_of_new, 0)",
    }

    def build_result_sql(step: int) -> str:
        names = ", ".join(sql_string(field.source) for field in fields_by_step[step])
        return f"""struct(
            {step} AS step,
            bad_column_{step} IS NOT NULL AS failed,
            if(bad_column_{step} IS NULL, {row_counts[step]}, 0) AS row_count,
            'bad cells in ' || get(array({names}), bad_column_{step}) AS error)"""

    return report_stats.selectExpr(
        report_column,
        f"inline(array({', '.join(map(build_result_sql, fields_by_step))}))",
    )
