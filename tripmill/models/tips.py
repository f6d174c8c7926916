"""Predict tips for trips paid by card. Cash tips are not recorded.

Riders tip a share of the pre-tip amount, so the model is the median share per pickup district and
amount bucket. Segments with too few trips fall back to the global median.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.money import row_total_cents, from_cents
from tripmill.functions.trips import CARD
from tripmill.models.evaluation import Scored, evaluate_against_median_baseline
from tripmill.models.features import log_bucket, picked_up_before, with_districts
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.schema import CHARGE_COLUMNS
from tripmill.sources.scratch import materialize

_ALL_TRIPS = "all"


def fit_tip_shares(
    trips: DataFrame, zones: DataFrame, min_trips: int = 50
) -> DataFrame:
    """Build a small lookup table of the median tip `share` of the pre-tip amount per `segment`."""
    segments = F.explode(F.array(_segment(), F.lit(_ALL_TRIPS)))
    training = (
        with_districts(
            trips.filter(_has_card_tip() & (_pre_tip_amount() > 0)), zones, "pickup"
        )
        .withColumn(
            "tip_share",
            F.rint(F.col("tip_amount") / _pre_tip_amount() * 10_000) / 10_000,
        )
        .select("tip_share", segments.alias("segment"))
    )
    shares = exact_quantiles(
        training, ["segment"], F.col("tip_share"), {"share": percentile(50)}
    )
    is_reliable = (F.col("value_count") >= min_trips) | (F.col("segment") == _ALL_TRIPS)
    return materialize(
        shares.filter(is_reliable).select("segment", "share"), "tip-shares"
    )


def with_predicted_tip(
    trips: DataFrame, zones: DataFrame, shares: DataFrame
) -> DataFrame:
    """Add `predicted_tip`, which is always non-negative."""
    fallback = shares.filter(F.col("segment") == _ALL_TRIPS).first()
    share = F.coalesce("share", F.lit(fallback.share if fallback else 0.0))
    predicted_tip = F.round(F.greatest(_pre_tip_amount(), F.lit(0)) * share, 2)
    return (
        with_districts(trips, zones, "pickup")
        .withColumn("segment", _segment())
        .join(broadcast_if_small(shares), "segment", "left")
        .select(*trips.columns, predicted_tip.alias("predicted_tip"))
    )


def predict_card_tip(trips: DataFrame, zones: DataFrame, held_out_from: date) -> Scored:
    """Train on card trips before `held_out_from`, then predict and evaluate on the remaining ones.

    The trips are scanned more than once, so pass a materialized table such as silver.
    """
    card_trips = trips.filter(_has_card_tip())
    is_training = picked_up_before(held_out_from)
    training = card_trips.filter(is_training)
    held_out = card_trips.filter(~is_training)
    predictions = with_predicted_tip(held_out, zones, fit_tip_shares(training, zones))
    return evaluate_against_median_baseline(
        predictions, "predicted_tip", F.col("tip_amount"), training
    )


def _has_card_tip() -> Column:
    return (F.col("payment_type") == CARD) & (F.col("tip_amount") >= 0)


def _pre_tip_amount() -> Column:
    return from_cents(
        row_total_cents(*(name for name in CHARGE_COLUMNS if name != "tip_amount"))
    )


def _segment() -> Column:
    return F.struct("pickup_district", log_bucket(_pre_tip_amount(), 1)).cast("string")
