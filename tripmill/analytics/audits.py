"""Audits of cleaned trips for mismatched totals, reversals and fare outliers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.money import row_total_cents, from_cents, to_cents
from tripmill.functions.trips import has_route, trip_date
from tripmill.months import Month
from tripmill.operators.cleaning import passing_rows
from tripmill.operators.joins import broadcast_if_small, salted_join
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.operators.versions import ride_versions
from tripmill.schema import CHARGE_COLUMNS, INGESTED_AT, RIDE_KEY, ROUTE_KEY
from tripmill.sources.scratch import materialize

_REVERSED_AMOUNTS = ("fare_amount", "total_amount")
_REVERSAL_KEY = (*RIDE_KEY, *_REVERSED_AMOUNTS)


def fare_total_mismatches(trips: DataFrame) -> DataFrame:
    """Return trips whose total is null or differs from the sum of their charges."""
    charges_cents = row_total_cents(*CHARGE_COLUMNS)
    difference_cents = to_cents("total_amount") - charges_cents
    return trips.filter(~difference_cents.eqNullSafe(0)).withColumns(
        {
            "charges_sum": from_cents(charges_cents),
            "difference": from_cents(difference_cents),
        }
    )


def reversed_trips(trips: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return trips reversed by a bronze row with negated amounts, with their `reversed_at` time.

    Cleaning drops the reversal row but keeps the original trip, which still counts as revenue.
    """
    return salted_join(trips, _reversals(bronze), _REVERSAL_KEY, counted=bronze)


def net_revenue_by_day(bronze: DataFrame, months: Collection[Month]) -> DataFrame:
    """Compute daily trip counts and revenue, as published and net of corrections and reversals.

    Gold counts every version of a corrected ride and includes reversed trips. This report splits
    `gold` into `superseded` versions, `reversed` current versions and the `net` remainder.
    """
    valid_rows = passing_rows(bronze, months)
    versions = ride_versions(valid_rows)
    is_current = F.col("is_current")
    is_reversed = F.col("reversed_at").isNotNull()
    categories = {
        "gold": F.lit(True),
        "superseded": ~is_current,
        "reversed": is_current & is_reversed,
        "net": is_current & ~is_reversed,
    }
    agg_exprs = []
    for name, condition in categories.items():
        cents = F.sum(F.when(condition, row_total_cents("total_amount")).otherwise(0))
        agg_exprs.append(F.count_if(condition).alias(f"{name}_trips"))
        agg_exprs.append(from_cents(cents).alias(f"{name}_revenue"))
    joined = salted_join(
        versions, _reversals(bronze), _REVERSAL_KEY, "left", counted=valid_rows
    )
    return joined.groupBy(trip_date()).agg(*agg_exprs)


def route_fare_quartiles(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Compute the exact `q1_fare` and `q3_fare` for each route with at least `min_trips` trips."""
    positions = {"q1_fare": percentile(25), "q3_fare": percentile(75)}
    routes = exact_quantiles(
        trips.filter(has_route()), ROUTE_KEY, F.col("fare_amount"), positions
    )
    quartiles = routes.filter(F.col("value_count") >= min_trips).select(
        *ROUTE_KEY, *positions
    )
    return materialize(quartiles, "fare-quartiles")


def fare_outliers(
    trips: DataFrame, quartiles: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips with fares over `iqr_multiplier` IQRs below their route's Q1 or above its Q3."""
    fare, q1, q3 = map(to_cents, ("fare_amount", "q1_fare", "q3_fare"))
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        trips.join(broadcast_if_small(quartiles), list(ROUTE_KEY))
        .select(*trips.columns, "q1_fare", "q3_fare", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def _reversals(bronze: DataFrame) -> DataFrame:
    """Deduplicate reversals by ride key and amounts, keeping the earliest as `reversed_at`.

    Amounts are negated so that they match the original trip.
    """
    return (
        bronze.filter((F.col("fare_amount") < 0) & F.col("total_amount").isNotNull())
        .groupBy(*RIDE_KEY, *((-F.col(name)).alias(name) for name in _REVERSED_AMOUNTS))
        .agg(F.min(INGESTED_AT).alias("reversed_at"))
    )
