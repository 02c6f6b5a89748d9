"""Parity checks between load options, used to assess the impact of a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.plans.rows import convert, match_and_rank_columns, latest_versions
from freightdock.plans.spec import LoadSpec, deduplicate_names
from freightdock.plans.steps import build_document_inserts
from freightdock.runtime import materialise


def compare_inserts(
    staged: DataFrame, target: DataFrame, old: LoadSpec, new: LoadSpec
) -> DataFrame:
    """Return keys whose inserts differ between two load specs for the same mapping.

    ``finding`` is ``only_old`` or ``only_new`` if only one spec inserts the key,
    ``other_version`` if they select different versions, and ``other_row_count`` otherwise.
    """
    key = new.key
    (version_field,) = new.version_fields

    def build_inserts(spec: LoadSpec, side: str) -> DataFrame:
        pruned_spec = spec.reading_only()
        columns = [
            *match_and_rank_columns(spec),
            *(field.name for field in pruned_spec.fields),
        ]
        df = materialise(
            convert(staged, spec).select(
                *deduplicate_names(columns), "is_sound", "is_live"
            )
        )
        return key.attach(
            build_document_inserts(
                df, latest_versions(df, pruned_spec), target, pruned_spec
            )
        ).selectExpr(
            *key.names, f"1 AS {side}_row", f"{version_field.name} AS {side}_version"
        )

    all_inserts = build_inserts(old, "old").unionByName(
        build_inserts(new, "new"), allowMissingColumns=True
    )
    finding_expr = """CASE
        WHEN new_rows = 0 THEN 'only_old'
        WHEN old_rows = 0 THEN 'only_new'
        WHEN NOT old_version <=> new_version THEN 'other_version'
        WHEN old_rows != new_rows THEN 'other_row_count' END"""
    return (
        all_inserts.groupBy(*key.shown())
        .agg(
            *(F.count(f"{side}_row").alias(f"{side}_rows") for side in ("old", "new")),
            *(
                F.max(f"{side}_version").alias(f"{side}_version")
                for side in ("old", "new")
            ),
        )
        .withColumn("finding", F.expr(finding_expr))
        .filter("finding IS NOT NULL")
    )
