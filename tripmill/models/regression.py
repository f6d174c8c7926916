"""A generalized linear model with categorical features, fitted on pre-aggregated trips."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize

Factors = Mapping[str, Column]

# Ridge penalty, expressed as a pseudo-count of average trips per category.
_PRIOR_TRIPS = 5.0
# Convergence is quadratic: each step roughly doubles the number of correct digits.
_NEWTON_STEPS = 4


@dataclass(frozen=True)
class FactorModel:
    """An intercept and a materialized table with the additive `effect` of each observed `level`.

    Levels have human-readable names such as `hour=[17]`. Unseen levels have zero effect.
    """

    intercept: float
    effects: DataFrame
    log_odds: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        factors: Factors,
        target: Column,
        family: Literal["gaussian", "binomial"],
        default: float,
        outlier_scale: float = 0.5,
    ) -> "FactorModel":
        """Fit a model of `target` on all rows. If `df` is empty, the model predicts `default`.

        Rows with the same levels and target bucket are aggregated to a count and mean, so the
        input is scanned once and the fit iterates over a table bounded by factor cardinality. A
        Gaussian model is refitted with Cauchy weights: a residual of `outlier_scale` halves a
        row's weight, and extreme outliers such as meter faults get almost none.
        """
        spark = df.sparkSession
        levels = F.array(*(_level_name(name, F.col(name)) for name in factors)).alias(
            "levels"
        )
        keys = [factor.alias(name) for name, factor in factors.items()]
        aggregates = (
            df.groupBy(*keys, F.floor(target / min(outlier_scale, 1)))
            .agg(F.count("*").alias("trips"), F.avg(target).alias("label"))
            .select(levels, "trips", "label")
        )
        aggregates = materialize(aggregates, "model-cells")
        n_trips, label_mean, label_range, vocabulary = (
            aggregates.select(F.explode("levels").alias("level"), "trips", "label")
            .selectExpr(
                f"sum(trips) / {len(factors)}",
                "sum(trips * label) / sum(trips)",
                "max(label) - min(label)",
                "sort_array(collect_set(level))",
            )
            .first()
        )
        if not n_trips or math.isclose(label_range, 0, abs_tol=1e-9):
            empty_effects = spark.createDataFrame([], "level string, effect double")
            return cls(label_mean if n_trips else default, empty_effects)

        aggregates = CountVectorizerModel.from_vocabulary(
            vocabulary, "levels", "features"
        ).transform(aggregates)
        penalty = _PRIOR_TRIPS / n_trips
        estimator = LinearRegression(
            weightCol="trips", regParam=penalty, standardization=False
        )
        if family == "binomial":
            model = _fit_logistic_regression(aggregates, estimator)
        else:
            model = _fit_robust_regression(aggregates, estimator, outlier_scale)
        effects = pa.table(
            {"level": vocabulary, "effect": model.coefficients.toArray()}
        )
        effects = materialize(
            spark.createDataFrame(effects).hint("rebalance"), "model-effects"
        )
        return cls(model.intercept, effects, log_odds=family == "binomial")

    def predict(self, df: DataFrame, factors: Factors) -> DataFrame:
        """Add a `prediction` column. `factors` must match those used to fit the model."""
        effects = broadcast_if_small(self.effects).toDF("_level", "_effect")
        scored = df.withColumn("_total", F.lit(self.intercept))
        linear_predictor = F.col("_total")
        for name, factor in factors.items():
            scored = (
                scored.join(
                    effects, _level_name(name, factor) == F.col("_level"), "left"
                )
                .withColumn(
                    "_total", linear_predictor + F.coalesce("_effect", F.lit(0.0))
                )
                .drop("_level", "_effect")
            )
        prediction = _sigmoid(linear_predictor) if self.log_odds else linear_predictor
        return scored.select(*df.columns, prediction.alias("prediction"))


def _level_name(factor: str, value: Column) -> Column:
    """Format a scalar or struct value as a level name. Null is treated as its own level."""
    return F.concat(F.lit(f"{factor}="), F.array(value).cast("string"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(
    aggregates: DataFrame, estimator: LinearRegression
) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares, without the feature limit of Spark's IRLS."""
    label = F.col("label")
    log_odds = F.col("prediction")
    variance = _sigmoid(log_odds) * _sigmoid(-log_odds)
    irls_cols = {
        "trips": F.col("trips") * variance,
        "label": log_odds + (label - _sigmoid(log_odds)) / variance,
    }
    scored = aggregates.withColumn("prediction", F.lit(0.0))
    for _ in range(_NEWTON_STEPS):
        model = estimator.fit(scored.withColumns(irls_cols).drop("prediction"))
        scored = model.transform(aggregates)
    return model


def _fit_robust_regression(
    aggregates: DataFrame, estimator: LinearRegression, scale: float
) -> LinearRegressionModel:
    residual = (F.col("label") - F.col("prediction")) / scale
    scored = estimator.fit(aggregates).transform(aggregates)
    reweighted = scored.withColumn("trips", F.col("trips") / (1 + residual * residual))
    return estimator.fit(reweighted.drop("prediction"))
