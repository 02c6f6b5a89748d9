"""Predict shipment tariffs and late-arrival risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.time import hours_between, timestamp_ntz_literal
from freightdock.models.regression import fit_additive

# Station codes increase from west to east, so their difference is a proxy for distance.
_DISTANCE = "abs(double(dest_station) - dep_station) / 1e5"

# Typical wagon load, used to impute a missing wagon count from the weight.
_TYPICAL_LOAD_KG = 50_000
_WAGONS = f"greatest(coalesce(wagon_count, weight_kg / {_TYPICAL_LOAD_KG}), 1)"

_SHIPMENT_FEATURES = (
    f"coalesce({_DISTANCE}, 0)",
    f"coalesce(sqrt({_DISTANCE}), 0)",
    f"coalesce(ln(0.25 + {_DISTANCE}), 0)",
    f"int({_DISTANCE} IS NULL)",
    f"ln({_WAGONS})",
    f"int({_WAGONS} < 1.5)",
    f"if(weight_kg > 0, ln(weight_kg / {_WAGONS} / {_TYPICAL_LOAD_KG}), 0)",
    "int(weight_kg <=> 0)",
)

# A logistic function with this slope approximates the standard normal CDF.
_PROBIT_SLOPE = 1.702
_MIN_SPREAD = 0.05


def expected_tariffs(waybills: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict tariffs for waybills issued on or after ``cutoff``, training on earlier ones.

    A tariff is the product of cargo rate, distance and size, so the model is fitted in log space.
    ``expected_tariff`` is null only if there is no training data.
    """
    is_before_cutoff = F.col("issued_at") < timestamp_ntz_literal(cutoff)
    training_df = waybills.filter(is_before_cutoff).filter(
        "dep_tariff > 0 AND dep_tariff < double('inf')"
    )
    model = fit_additive(
        training_df, F.ln("dep_tariff"), _SHIPMENT_FEATURES, "cargo_code"
    )
    scoring_df = waybills.filter(~is_before_cutoff)
    if model is None:
        scoring_df = scoring_df.withColumn("log_tariff", F.lit(None).cast("double"))
    else:
        scoring_df = model.predict(scoring_df, "log_tariff")
    return scoring_df.select(
        "waybill_id", "dep_tariff", F.exp("log_tariff").alias("expected_tariff")
    )


def late_arrival_risks(waybills: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the risk of missing the due date for waybills accepted on or after ``cutoff``.

    Trains on the transit times of trips completed before the cutoff, which carry more signal than
    a binary late flag. The risk is the probability that transit runs past the end of the due date.
    """
    eligible = waybills.filter("accepted_at IS NOT NULL AND due_at IS NOT NULL")
    is_before_cutoff = F.col("accepted_at") < timestamp_ntz_literal(cutoff)
    training_df = eligible.filter(
        is_before_cutoff & (F.col("arrived_at") < timestamp_ntz_literal(cutoff))
    )
    log_transit_hours = _log_hours(
        hours_between(F.col("accepted_at"), F.col("arrived_at"))
    )
    model = fit_additive(
        training_df, log_transit_hours, _SHIPMENT_FEATURES, "dest_station"
    )

    scoring_df = eligible.filter(~is_before_cutoff)
    risk = F.lit(0.5)
    due_date = F.col("due_at").cast("date")
    if model is not None:
        scoring_df = model.predict(scoring_df, "log_transit")
        log_allowed_hours = _log_hours(
            hours_between(F.col("accepted_at"), due_date.cast("timestamp_ntz")) + 24
        )
        z_score = (log_allowed_hours - F.col("log_transit")) / max(
            model.error, _MIN_SPREAD
        )
        risk = 1 / (1 + F.exp(_PROBIT_SLOPE * z_score))
    was_late = F.col("arrived_at").cast("date") > due_date
    return scoring_df.select(
        "waybill_id", was_late.alias("was_late"), risk.alias("late_risk")
    )


def _log_hours(hours: Column) -> Column:
    return F.ln(F.greatest(hours, F.lit(1.0)))
