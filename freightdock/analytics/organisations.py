"""Reports on the organisations referenced by waybills and wagons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.text import normalize_spaces
from freightdock.operators.components import connected_components, build_edges_by_tag
from freightdock.operators.skew import with_group_totals
from freightdock.runtime import materialise


def count_name_variants(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Count mentions per ``org_code`` and whitespace-normalised ``name``, which may be null."""
    mentions = waybills.selectExpr(
        """stack(3, consignor_code, consignor, consignee_code, consignee, owner_code, owner_name)
           AS (org_code, name)"""
    ).union(wagons.select("owner_code", "owner_name"))
    return (
        mentions.filter("org_code IS NOT NULL")
        .groupBy("org_code", normalize_spaces(F.col("name")).alias("name"))
        .agg(F.count("*").alias("mentions"))
    )


def organisation_directory(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Return one row per organisation code with the most frequent spelling of its name."""
    sort_key = F.when(F.col("name").isNotNull(), F.struct(-F.col("mentions"), "name"))
    return (
        count_name_variants(waybills, wagons)
        .groupBy("org_code")
        .agg(
            F.min_by("name", sort_key).alias("org_name"),
            F.sum("mentions").alias("mention_count"),
            F.count("name").alias("spelling_count"),
        )
    )


def payer_groups(waybills: DataFrame) -> DataFrame:
    """Group organisations linked directly or transitively by shared payment accounts.

    ``group_code`` is the smallest organisation code in the group.
    """
    org_accounts = materialise(
        waybills.selectExpr(
            "stack(2, consignor_code, dep_account, consignee_code, dest_account) AS (node, tag)"
        )
        .filter("node IS NOT NULL")
        .distinct()
    )
    components = connected_components(build_edges_by_tag(org_accounts))

    # Assign each account to its smallest organisation code to avoid double counting.
    assigned_accounts = (
        org_accounts.filter("tag IS NOT NULL")
        .groupBy("tag")
        .agg(F.min("node").alias("node"))
    )
    organisations = (
        org_accounts.select("node")
        .unionByName(assigned_accounts, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.count("tag").alias("accounts"))
        .join(components, "node", "left")
        .selectExpr(
            "int(node) AS org_code",
            "int(coalesce(root, node)) AS group_code",
            "accounts",
        )
    )
    aggregations = {
        "org_count": (F.sum, F.lit(1)),
        "account_count": (F.sum, "accounts"),
    }
    with_totals = with_group_totals(
        materialise(organisations), ["group_code"], "org_code", **aggregations
    )
    return with_totals.select("org_code", "group_code", *aggregations)
