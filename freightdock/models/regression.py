"""Linear regression with additive effects for one categorical feature, such as cargo or station."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.operators.skew import join_small_aggregate
from freightdock.runtime import materialise

# A small L2 penalty keeps the fit solvable when features are constant or collinear.
RIDGE = 1e-3

# Smoothing pseudo-count: shrinks each category effect as if it had this many extra zero residuals.
PRIOR_ROWS = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model plus category effects, kept in a DataFrame to support high cardinality.

    ``error`` is the training RMSE of the linear component.
    """

    linear: Column
    category: str
    effects: DataFrame
    lowest: float
    highest: float
    error: float

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add predictions clipped to the training label range. Unseen categories have no effect."""
        raw_prediction = self.linear + F.zeroifnull("_effect")
        clipped = F.least(
            F.greatest(raw_prediction, F.lit(self.lowest)), F.lit(self.highest)
        )
        with_effects = join_small_aggregate(df, self.effects, [self.category], "left")
        return with_effects.withColumn(output_column, clipped).drop("_effect")


def fit_additive(
    df: DataFrame, label: Column, features: Sequence[str], category: str
) -> AdditiveModel | None:
    """Fit an additive model for ``label``, or return ``None`` if there is no training data.

    ``features`` are SQL expressions that must always be finite. The linear component is solved in
    one pass using the normal equations, and each category's effect is its smoothed mean residual.
    """
    feature_array = F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    training_df = materialise(
        df.select(label.alias("label"), feature_array.alias("values"), category)
    )
    min_label, max_label = training_df.select(F.min("label"), F.max("label")).first()
    if min_label is None:
        return None
    regression = LinearRegression(solver="normal", regParam=RIDGE)
    model = regression.fit(
        training_df.select("label", array_to_vector("values").alias("features"))
    )

    def predict_linear(terms: Sequence[str]) -> Column:
        products = (
            f"{float(w)!r}D * ({term})" for w, term in zip(model.coefficients, terms)
        )
        return F.expr(" + ".join(products)) + model.intercept

    residual = F.col("label") - predict_linear(
        [f"values[{i}]" for i in range(len(features))]
    )
    effect = F.sum(residual) / (F.count("*") + PRIOR_ROWS)
    effects = training_df.groupBy(category).agg(effect.alias("_effect"))
    rmse = model.summary.rootMeanSquaredError
    return AdditiveModel(
        predict_linear(features), category, effects, min_label, max_label, rmse
    )
