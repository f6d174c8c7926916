"""Predict trip duration from features known at pickup.

Distance, districts and time of week each multiply the duration by a fitted factor.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import duration_seconds
from tripmill.models.evaluation import Scored, evaluate_against_median_baseline
from tripmill.models.features import (
    is_weekend,
    known_rate_code,
    log_bucket,
    picked_up_before,
    with_districts,
)
from tripmill.models.regression import FactorModel, Factors
from tripmill.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP

# The only trip columns required for training.
TRAINING_COLUMNS = (PICKUP, DROPOFF, ORIGIN, DESTINATION, "trip_distance", "rate_code")

# Fallback prediction when the training set is empty.
_DEFAULT_LOG_SECONDS = math.log(600)


def fit_duration_model(trips: DataFrame, zones: DataFrame) -> FactorModel:
    """Fit on all the given cleaned trips in one scan, downweighting outliers from meter faults."""
    training = with_districts(trips, zones, "pickup", "dropoff")
    target = F.log(duration_seconds())
    return FactorModel.fit(
        training, _factors(), target, "gaussian", _DEFAULT_LOG_SECONDS
    )


def with_predicted_seconds(
    trips: DataFrame, zones: DataFrame, model: FactorModel
) -> DataFrame:
    """Add `predicted_seconds`, which is always positive."""
    scored = model.predict(
        with_districts(trips, zones, "pickup", "dropoff"), _factors()
    )
    return scored.select(*trips.columns, F.exp("prediction").alias("predicted_seconds"))


def predict_duration(trips: DataFrame, zones: DataFrame, held_out_from: date) -> Scored:
    """Train on pickups before `held_out_from`, then predict and evaluate on the remaining trips.

    The trips are scanned more than once, so pass a materialized table such as silver.
    """
    is_training = picked_up_before(held_out_from)
    training = trips.filter(is_training)
    held_out = trips.filter(~is_training)
    predictions = with_predicted_seconds(
        held_out, zones, fit_duration_model(training, zones)
    )
    return evaluate_against_median_baseline(
        predictions, "predicted_seconds", duration_seconds(), training
    )


def _factors() -> Factors:
    miles = F.col("trip_distance")
    same_zone = F.col(ORIGIN) == F.col(DESTINATION)
    return {
        "distance": log_bucket(miles, 8),
        "rough_distance": log_bucket(miles, 1),
        "corridor": F.struct(
            "pickup_district", "dropoff_district", same_zone, miles > 0
        ),
        "hour": F.struct(is_weekend(), F.hour(PICKUP)),
        "rate": known_rate_code(),
    }
