"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.functions.time import hours_between

ALL_MONTHS_LABEL = "all"

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Counters per frequent-items sketch. Count error is at most 3.5 * total rows / MAX_TRACKED_VALUES.
MAX_TRACKED_VALUES = 4096

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

TRANSIT_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_backlog_size(df: DataFrame, key: NaturalKey) -> DataFrame:
    """Count converted rows and estimate distinct waybills and wagons, by month and overall."""
    staged_date = F.col("staged_at").cast("date")
    sketches = df.groupBy(F.trunc(staged_date, "month").alias("month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(key.as_text(), HLL_PRECISION).alias("waybills"),
        F.hll_sketch_agg("child_wagon_num", HLL_PRECISION).alias("wagons"),
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit(ALL_MONTHS_LABEL))
    total_placeholder = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(ALL_MONTHS_LABEL).alias("period")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("waybills")).alias(
                "waybill_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("wagons")).alias("wagon_estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each string column with their estimated counts.

    ``support`` is a fraction of all rows. The threshold is 75% of it to allow for sketch error:
    every value that reaches ``support`` is returned, and none below ``support / 2``.
    """
    threshold = 0.75 * support
    max_tracked = max(MAX_TRACKED_VALUES, int(40 / support))
    top_k_exprs = (
        f"struct('{name}' AS column_name, approx_top_k({name}, {int(2 / threshold)}, {max_tracked}) AS top)"
        for name in columns
    )
    return (
        df.selectExpr(
            "count(*) AS all_rows", f"array({', '.join(top_k_exprs)}) AS sketches"
        )
        .selectExpr("all_rows", "inline(sketches)")
        .selectExpr(
            "all_rows", "column_name", "inline(top) AS (key_value, row_estimate)"
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("row_estimate") >= threshold * F.col("all_rows"))
        )
        .drop("all_rows")
    )


def transit_quantiles(waybills: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours from acceptance to arrival per destination station."""
    hours = hours_between(F.col("accepted_at"), F.col("arrived_at"))
    quantiles = F.percentile_approx(
        hours, list(TRANSIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        waybills.filter("dest_station IS NOT NULL AND arrived_at >= accepted_at")
        .groupBy("dest_station")
        .agg(
            F.count("*").alias("waybill_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(TRANSIT_QUANTILES)
            ),
        )
    )
