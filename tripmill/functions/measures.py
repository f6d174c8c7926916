"""Measure definitions shared by all reports.

The measures are `trip_count`, `total_revenue`, `avg_fare`, `avg_distance` and `avg_tip`. Each can
be computed directly from trips, or from stored partial aggregates that are additive across days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.money import (
    exact_mean,
    exact_sum,
    from_cents,
    rounded_mean,
    sum_cents,
)

_AVERAGED = {
    "avg_fare": "fare_amount",
    "avg_distance": "trip_distance",
    "avg_tip": "tip_amount",
}


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named measures from trips."""

    def build_measure(name: str) -> Column:
        if name == "trip_count":
            return F.count("*")
        if name == "total_revenue":
            return exact_sum("total_amount")
        return exact_mean(_AVERAGED[name])

    return [build_measure(name).alias(name) for name in names]


def partial_aggregates() -> list[Column]:
    """Return expressions that aggregate trips into the integral sums and counts measures need."""
    agg_exprs = [
        F.count("*").alias("trips"),
        sum_cents("total_amount").alias("revenue_cents"),
    ]
    for col_name in _AVERAGED.values():
        agg_exprs.append(sum_cents(col_name).alias(f"{col_name}_cents"))
        agg_exprs.append(F.count(col_name).alias(f"{col_name}_count"))
    return agg_exprs


def measures_from_partials(*names: str) -> list[Column]:
    """Return aggregate expressions that merge `partial_aggregates` rows into the named measures."""

    def build_measure(name: str) -> Column:
        if name == "trip_count":
            return F.sum("trips")
        if name == "total_revenue":
            return from_cents("sum(revenue_cents)")
        return rounded_mean(
            f"sum({_AVERAGED[name]}_cents)", f"sum({_AVERAGED[name]}_count)"
        )

    return [build_measure(name).alias(name) for name in names]
