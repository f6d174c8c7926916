"""Evaluate model predictions on held-out data."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.sources.scratch import materialize

log = logging.getLogger(__name__)


class Scored(NamedTuple):
    """A model's predictions, with held-out metric values for the model and a naive baseline.

    A metric value is None if there were too few rows to compute it.
    """

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def report(self) -> "Scored":
        """Log the model and baseline metrics."""
        log.info(
            "Held-out %s: model %s, baseline %s", self.metric, self.model, self.baseline
        )
        return self


def evaluate_against_median_baseline(
    predictions: DataFrame, prediction_col: str, target: Column, training: DataFrame
) -> Scored:
    """Compute the median absolute error of the model and of a training-median baseline.

    The medians are approximate, with a relative rank error of at most 0.01%.
    """
    predictions = materialize(predictions, "predictions")
    training_median = training.agg(F.percentile_approx(target, 0.5)).scalar()
    estimates = F.col(prediction_col), training_median
    errors = (
        F.percentile_approx(F.abs(target - estimate), 0.5) for estimate in estimates
    )
    metric = f"median absolute error of {prediction_col}"
    return Scored(predictions, metric, *predictions.agg(*errors).first()).report()


def area_under_roc(df: DataFrame, probability_col: str, label: Column) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative row.

    Probabilities are bucketed in steps of 0.0001 to avoid sorting the rows; ties count as half.
    Return None unless both classes are present.
    """
    buckets = df.groupBy(F.floor(F.col(probability_col) * 10_000).alias("step")).agg(
        F.count_if(label).cast("double").alias("hits"),
        F.count_if(~label).alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    concordant_pairs = buckets.withColumn("won", F.col("hits") * negatives_below)
    return concordant_pairs.agg(
        F.try_divide(F.sum("won"), F.sum("hits") * F.sum("misses"))
    ).first()[0]
