"""Outlier detection for mistyped or overbilled charges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.operators.charges import CHARGE_TYPE
from freightdock.operators.ordering import with_position
from freightdock.operators.skew import join_small_aggregate, skew_join
from freightdock.runtime import materialise

# Pseudo-count of typical charges that shrinks each station or payer effect toward zero.
PRIOR_CHARGES = 3

# Cap on one charge's contribution to an effect, on the natural log scale (a factor of 4.5).
MAX_INFLUENCE = 1.5

# Prior standard deviation of a charge type's log amounts, and its weight as a pseudo-count.
PRIOR_SPREAD = 0.5
PRIOR_SPREAD_CHARGES = 10

# An amount off by more than this factor is closer to a missing decimal comma (100x) than to 10x.
TYPO_FACTOR = 30

# Converts median absolute deviation to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826


def detect_charge_outliers(
    statements: DataFrame, charges: DataFrame, min_score: float = 3.5
) -> DataFrame:
    """Rank charges that deviate from the expected amount for their type, station and payer.

    The expected amount is the type's median multiplied by a station factor and a payer factor.
    Medians and clipped residuals keep this baseline robust to the outliers themselves.
    ``score`` is the distance from the expected amount in standard deviations of the type's log
    amounts: at least ``min_score`` for a negative amount, and infinite for a non-finite one.
    ``finding`` is ``not_a_number``, ``negative``, ``misplaced_comma`` or ``overbilled``.
    """
    statement_attrs = statements.select(
        "statement_id", "doc_num", "station", "payer_code"
    )
    df = skew_join(
        charges.filter("amount != 0"), statement_attrs, ["statement_id"], "left"
    ).selectExpr(
        "*",
        f"coalesce(string({CHARGE_TYPE}), 'none') AS type",
        "if(abs(amount) < double('inf'), ln(abs(amount)), NULL) AS level",
    )
    df = materialise(df)
    medians = df.groupBy("type").agg(F.percentile_approx("level", 0.5).alias("usual"))
    df = join_small_aggregate(df, medians, ["type"], "inner")
    df = _apply_group_effect(_apply_group_effect(df, "station"), "payer_code")

    mad = F.percentile_approx(F.abs(F.col("level") - F.col("usual")), 0.5)
    sample_sum_sq = F.count("level") * (_MAD_TO_SIGMA * mad) ** 2
    prior_sum_sq = PRIOR_SPREAD_CHARGES * PRIOR_SPREAD**2
    stddev = F.sqrt(
        (sample_sum_sq + prior_sum_sq) / (F.count("level") + PRIOR_SPREAD_CHARGES)
    )
    stddev_by_type = df.groupBy("type").agg(stddev.alias("spread"))

    abs_residual = F.abs(F.col("level") - F.col("usual"))
    is_outlier = abs_residual / F.col("spread") >= min_score
    finding = (
        F.when(F.col("level").isNull(), "not_a_number")
        .when(F.col("amount") < 0, "negative")
        .when(is_outlier & (F.exp(abs_residual) > TYPO_FACTOR), "misplaced_comma")
        .when(is_outlier & (F.col("level") > F.col("usual")), "overbilled")
    )
    score = F.greatest(abs_residual / F.col("spread"), F.lit(float(min_score)))
    scored = join_small_aggregate(df, stddev_by_type, ["type"], "inner").select(
        *(
            "charge_id",
            "statement_id",
            "doc_num",
            CHARGE_TYPE,
            "station",
            "payer_code",
            "amount",
        ),
        F.exp("usual").alias("usual_amount"),
        F.when(F.col("level").isNull(), math.inf).otherwise(score).alias("score"),
        finding.alias("finding"),
    )
    ranked = with_position(
        scored.filter("finding IS NOT NULL"), [F.desc("score"), "charge_id"], "rank"
    )
    return ranked.withColumn("rank", F.col("rank") + 1)


def _apply_group_effect(df: DataFrame, group_column: str) -> DataFrame:
    """Adjust ``usual`` by each group's mean clipped residual, shrunk toward zero."""
    clipped_residual = F.expr(
        f"least(greatest(level - usual, -{MAX_INFLUENCE}D), {MAX_INFLUENCE}D)"
    )
    effect = F.sum(clipped_residual) / (F.count("*") + PRIOR_CHARGES)
    effects = (
        df.filter("level IS NOT NULL").groupBy(group_column).agg(effect.alias("effect"))
    )
    adjusted = join_small_aggregate(df, effects, [group_column], "left")
    return adjusted.withColumn("usual", F.col("usual") + F.zeroifnull("effect")).drop(
        "effect"
    )
