"""Dry-run preview of how a mapping change would affect a load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.plans import steps
from freightdock.plans.rows import convert, latest_versions
from freightdock.plans.spec import LoadSpec
from freightdock.runtime import run_in_parallel, materialise

_EFFECTS = ("inserted", "changed", "children")


def compare_loads(
    staged: DataFrame,
    stored: Sequence[DataFrame],
    current_spec: LoadSpec,
    edited_spec: LoadSpec,
    by: str = "doc_num",
) -> DataFrame:
    """Dry-run loading ``staged`` under both specs and return the ``by`` values whose counts differ.

    Each spec has three counts, prefixed with ``current_`` or ``edited_``: documents ``inserted``,
    values ``changed`` in stored documents, and ``children`` added. ``stored`` holds the document
    table, followed by its child table if it has one.
    """
    specs = {"current": current_spec, "edited": edited_spec}
    dry_runs = [
        partial(_compute_load_effects, staged, stored, spec, by)
        for spec in specs.values()
    ]
    effect_dfs = (
        df.withColumn("mapping", F.lit(label))
        for label, df in zip(specs, run_in_parallel(staged.sparkSession, dry_runs))
    )
    agg_exprs = (
        f"sum(if(mapping = '{label}' AND effect = '{effect}', amount, 0)) AS {label}_{effect}"
        for effect in _EFFECTS
        for label in specs
    )
    diff_condition = " OR ".join(
        f"current_{effect} != edited_{effect}" for effect in _EFFECTS
    )
    return (
        reduce(DataFrame.union, effect_dfs)
        .groupBy(by)
        .agg(*map(F.expr, agg_exprs))
        .filter(diff_condition)
    )


def _compute_load_effects(
    staged: DataFrame, stored: Sequence[DataFrame], spec: LoadSpec, by: str
) -> DataFrame:
    """Return rows of ``by``, ``effect`` and ``amount``, using the same steps as a real load."""
    parents_df = stored[0]
    parent_id = stored[0].columns[0]
    group_key = NaturalKey((by,))
    converted_df = materialise(convert(staged, spec).drop("offending_row"))
    latest_df = latest_versions(converted_df, spec)
    new_documents_df = steps.build_document_inserts(
        converted_df, latest_df, parents_df, spec
    )
    max_id = parents_df.agg(F.max(parent_id)).first()[0] or 0
    inserted_df = materialise(
        steps.conform_with_new_ids(new_documents_df, parents_df.schema, max_id).drop(
            steps.ORIGIN
        )
    )
    documents_df = parents_df.union(inserted_df)

    changed_count = F.size(steps.changed_columns(spec)).cast("long")
    count_dfs = [
        inserted_df.select(
            parent_id, F.lit("inserted").alias("effect"), F.expr("1L AS amount")
        ),
        steps.find_updates(converted_df, parents_df, spec).select(
            parent_id, F.lit("changed"), changed_count
        ),
    ]
    if spec.has_children:
        new_children_df = steps.build_dependent_inserts(
            converted_df, latest_df, documents_df, stored[1], spec
        )
        count_dfs.append(new_children_df.groupBy(parent_id, F.lit("children")).count())
    group_keys_df = group_key.attach(documents_df).select(parent_id, *group_key.shown())
    return (
        reduce(DataFrame.union, count_dfs)
        .join(group_keys_df, parent_id)
        .drop(parent_id)
    )
