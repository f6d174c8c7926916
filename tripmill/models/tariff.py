"""Estimate each vendor's effective metered tariff by ordinary least squares."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import MICROS_PER_MINUTE
from tripmill.functions.money import to_cents
from tripmill.functions.trips import METERED_RATE, duration_micros
from tripmill.shipping import ship_package

MAX_MILES, MAX_FARE, MAX_MINUTES = 100, 200, 180

_FIT_COLUMNS = ("base_fare", "per_mile", "per_minute", "rmse")


def fit_fare_tariff(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return each vendor's fitted base fare, per-mile and per-minute rates, and RMSE.

    A single pass over plausible metered trips aggregates integer sums and cross-products. These
    are exact, so a singular system is detected reliably and yields a null fit.
    """
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    metered_trips = trips.where(
        (F.col("rate_code") == METERED_RATE)
        & ((miles > 0) & (miles <= MAX_MILES))
        & ((fare > 0) & (fare < MAX_FARE))
        & (duration_micros() <= MAX_MINUTES * MICROS_PER_MINUTE)
    )
    integer_cols = to_cents("trip_distance"), duration_micros(), to_cents("fare_amount")
    terms = [value.cast("decimal(11)") for value in integer_cols]
    products = [left * right for left, right in combinations_with_replacement(terms, 2)]
    sums = F.array(*(F.sum(term.cast("decimal(38)")) for term in terms + products))
    ship_package(trips.sparkSession)
    solve_udf = F.pandas_udf(
        _solve_batch, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        metered_trips.groupBy("vendor_id")
        .agg(F.count("*").alias("trip_count"), sums.alias("sums"))
        .where(F.col("trip_count") >= min_trips)
        .withColumn("fit", solve_udf("trip_count", "sums"))
        .select("vendor_id", "trip_count", "fit.*")
    )


def _solve_batch(counts: pd.Series, sums: pd.Series) -> pd.DataFrame:
    fits = [
        _solve_normal_equations(int(count), *map(int, totals))
        for count, totals in zip(counts, sums)
    ]
    return pd.DataFrame(fits, columns=_FIT_COLUMNS, dtype="float64")


def _solve_normal_equations(count: int, *sums: int) -> tuple[float | None, ...]:
    """Solve the normal equations for distance d, time t and fare f, in scaled integer units."""
    totals = sums[:3]
    s_dd, s_dt, s_df, s_tt, s_tf, s_ff = (
        count * product - left * right
        for product, (left, right) in zip(
            sums[3:], combinations_with_replacement(totals, 2)
        )
    )
    determinant = s_dd * s_tt - s_dt * s_dt
    if not determinant:
        return (None,) * len(_FIT_COLUMNS)
    distance_rate = Fraction(s_df * s_tt - s_tf * s_dt, determinant)
    time_rate = Fraction(s_tf * s_dd - s_df * s_dt, determinant)
    intercept = (totals[2] - distance_rate * totals[0] - time_rate * totals[1]) / count
    rmse = math.sqrt(s_ff - distance_rate * s_df - time_rate * s_tf) / count
    return (
        intercept / 100.0,
        float(distance_rate),
        time_rate * MICROS_PER_MINUTE / 100.0,
        rmse / 100,
    )
