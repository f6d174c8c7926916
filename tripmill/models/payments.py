"""Classify trips as cash or card, to allocate trips with an unknown payment type.

The tip and total amounts are excluded from the features to avoid target leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import CARD, CASH, PAYMENT_LABELS, UNKNOWN_PAYMENT
from tripmill.models.evaluation import Scored, area_under_roc
from tripmill.models.features import (
    known_rate_code,
    log_bucket,
    picked_up_before,
    with_districts,
)
from tripmill.models.regression import FactorModel, Factors
from tripmill.operators.cleaning import fails
from tripmill.schema import PICKUP
from tripmill.sources.scratch import materialize


def fit_cash_payment_model(trips: DataFrame, zones: DataFrame) -> FactorModel:
    """Fit the classifier on card and cash trips in one scan."""
    training = with_districts(trips.filter(_is_labelled()), zones, "pickup", "dropoff")
    return FactorModel.fit(
        training, _factors(), _paid_cash().cast("double"), "binomial", 0.5
    )


def with_cash_probability(
    trips: DataFrame, zones: DataFrame, model: FactorModel
) -> DataFrame:
    """Add `cash_probability`, in the range [0, 1]."""
    scored = model.predict(
        with_districts(trips, zones, "pickup", "dropoff"), _factors()
    )
    return scored.select(*trips.columns, F.col("prediction").alias("cash_probability"))


def infer_cash_payment(
    trips: DataFrame, zones: DataFrame, held_out_from: date
) -> Scored:
    """Train on pickups before `held_out_from` and evaluate on the remaining card and cash trips.

    Predictions cover those held-out trips plus trips of any date with an unknown payment type. The
    trips are scanned more than once, so pass a materialized table such as silver.
    """
    known_codes = [code for code in PAYMENT_LABELS if code != UNKNOWN_PAYMENT]
    is_unknown = fails(F.col("payment_type").isin(known_codes))
    is_training = picked_up_before(held_out_from)
    model = fit_cash_payment_model(trips.filter(is_training), zones)
    trips_to_score = trips.filter(is_unknown | (_is_labelled() & ~is_training))
    predictions = materialize(
        with_cash_probability(trips_to_score, zones, model), "predictions"
    )
    auc = area_under_roc(
        predictions.filter(_is_labelled()), "cash_probability", _paid_cash()
    )
    return Scored(predictions, "area under the ROC curve", auc, 0.5).report()


def _is_labelled() -> Column:
    return F.col("payment_type").isin(CARD, CASH)


def _paid_cash() -> Column:
    return F.col("payment_type") == CASH


def _factors() -> Factors:
    return {
        "origin": F.col("pickup_district"),
        "destination": F.col("dropoff_district"),
        "hour": F.hour(PICKUP),
        "fare": log_bucket(F.col("fare_amount"), 2),
        "party": F.col("passenger_count") >= 3,
        "rate": known_rate_code(),
    }
