"""Score and rank trips with histogram-based anomaly detection.

The model is a set of conditional histograms, one per aspect of a trip: distance given route, fare
given distance, and so on. Frequency counts are robust to the outliers being detected, and the
aspect with the highest excess surprisal explains the score.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import row_total_cents, from_cents, to_cents
from tripmill.functions.trips import (
    duration_seconds,
    fingerprint,
    period_start,
    pickup_hour,
)
from tripmill.models.features import is_weekend, log_bucket, with_districts
from tripmill.operators.joins import broadcast_if_small
from tripmill.schema import CHARGE_COLUMNS, DESTINATION, ORIGIN
from tripmill.sources.scratch import materialize


class Aspect(NamedTuple):
    """The features to score (`judged`) and the features to condition on (`given`)."""

    judged: tuple[str, ...]
    given: tuple[str, ...] = ()


ASPECTS = {
    "route": Aspect(("dropoff_district",), given=(ORIGIN,)),
    "time": Aspect(("pickup_hour",), given=("pickup_district", "weekend")),
    "distance": Aspect(("rough_miles",), given=(ORIGIN, DESTINATION)),
    "duration": Aspect(("rough_seconds",), given=("miles_band", "period_start")),
    "fare": Aspect(("fare_band",), given=("miles_band", "rate_code")),
    "tip": Aspect(("tip_sign", "tip_band"), given=("payment_type",)),
    "fees": Aspect(("fee_signs",), given=("pickup_district", "dropoff_district")),
    "total": Aspect(("gap_sign", "gap_band")),
}

# Smoothing pseudo-count: in rare contexts, a value's probability shrinks toward its marginal.
_PRIOR_TRIPS = 10


def score_anomalies(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `anomaly_score`, `oddest_aspect` and `anomaly_rank`, where rank 1 is the most anomalous.

    The score is the sum of each aspect's excess surprisal, in bits. The trips are scanned twice,
    so pass a materialized table such as silver.
    """
    features = _with_features(trips, zones)
    surprisals = materialize(_compute_excess_surprisal(features), "surprises")
    for name, aspect in ASPECTS.items():
        lookup = surprisals.filter(F.col("aspect") == name).select(
            "given", "value", "excess"
        )
        # Size each histogram separately for broadcast: the small ones have skewed join keys.
        lookup = broadcast_if_small(materialize(lookup, f"surprises-{name}"))
        join_keys = {
            "given": fingerprint(aspect.given),
            "value": fingerprint(aspect.judged),
        }
        features = features.withColumns(join_keys).join(
            lookup.toDF(*join_keys, name), list(join_keys), "left"
        )

    aspect_scores = (
        F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
        for name in ASPECTS
    )
    scored = features.select(
        *trips.columns,
        (F.rint(sum(map(F.col, ASPECTS)) * 100) / 100).alias("anomaly_score"),
        F.greatest(*aspect_scores)["name"].alias("oddest_aspect"),
    )
    return _with_rank(materialize(scored, "scored-trips"))


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    tip_share = F.try_divide("tip_amount", "fare_amount")
    discrepancy = from_cents(
        to_cents("total_amount") - row_total_cents(*CHARGE_COLUMNS)
    )
    fee_cols = ("tolls_amount", "congestion_surcharge", "airport_fee")
    return with_districts(trips, zones, "pickup", "dropoff").withColumns(
        {
            "pickup_hour": pickup_hour(),
            "period_start": period_start(),
            "weekend": is_weekend(),
            "rough_miles": log_bucket(F.col("trip_distance"), 1),
            "miles_band": log_bucket(F.col("trip_distance"), 2),
            "rough_seconds": log_bucket(duration_seconds(), 1),
            "fare_band": log_bucket(F.col("fare_amount"), 2),
            "tip_sign": F.signum(tip_share),
            "tip_band": log_bucket(tip_share, 1),
            "fee_signs": F.struct(*map(F.signum, fee_cols)),
            "gap_sign": F.signum(discrepancy),
            "gap_band": log_bucket(F.abs(discrepancy), 1),
        }
    )


def _compute_excess_surprisal(features: DataFrame) -> DataFrame:
    """Compute the surprisal above the aspect's mean, in bits, per aspect, context and value.

    Conditional counts are leave-one-out, so a unique trip does not inflate its own probability.
    The windows run over histogram cells, whose cardinality is bounded by the routes and buckets.
    """
    cells = [
        F.struct(
            fingerprint(context_cols).alias("given"),
            fingerprint(value_cols).alias("value"),
        ).alias(name)
        for name, (value_cols, context_cols) in ASPECTS.items()
    ]
    count = F.col("count")

    def sum_over(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("aspect", *keys))

    marginal = sum_over(count, "value") / sum_over(count)
    probability = (count - 1 + _PRIOR_TRIPS * marginal) / (
        sum_over(count, "given") - 1 + _PRIOR_TRIPS
    )
    excess = F.col("bits") - sum_over(count * F.col("bits")) / sum_over(count)
    return (
        features.unpivot([], cells, "aspect", "cell")
        .groupBy("aspect", "cell.given", "cell.value")
        .count()
        .withColumn("bits", -F.log2(probability))
        .select(
            "aspect", "given", "value", F.greatest(excess, F.lit(0.0)).alias("excess")
        )
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank trips without a full sort: scores rounded to 0.01 bits have low cardinality."""
    n_higher = F.sum("count").over(Window.orderBy(F.desc("anomaly_score"))) - F.col(
        "count"
    )
    ranks = (
        scored.groupBy("anomaly_score").count().withColumn("anomaly_rank", n_higher + 1)
    )
    ranks = broadcast_if_small(materialize(ranks, "score-ranks"))
    return scored.join(ranks, "anomaly_score").select(*scored.columns, "anomaly_rank")
