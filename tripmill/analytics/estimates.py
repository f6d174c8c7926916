"""Approximate aggregations that use sketches and sampling to trade bounded error for lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import fingerprint, has_route, pickup_hour, trip_date
from tripmill.operators.joins import union_all
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.schema import ORIGIN, ROUTE_KEY, TRIP_COLUMNS, business_columns

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def fare_quantiles(
    trips: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate fare percentiles per pickup location, with relative rank error of 1/`accuracy`."""
    fractions = [percent / 100 for percent in percents]
    location_stats = trips.groupBy(ORIGIN).agg(
        F.count("*").alias("trip_count"),
        F.percentile_approx("fare_amount", fractions, accuracy).alias("fares"),
    )
    fares_by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "fares"))
    exploded = location_stats.select("*", fares_by_percent.alias("percent", "fare"))
    return exploded.select(ORIGIN, "percent", "trip_count", "fare")


def daily_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trips and routes per pickup date."""
    route_hash = F.when(has_route(), F.xxhash64(*ROUTE_KEY))
    return bronze.groupBy(trip_date()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(fingerprint(business_columns(bronze)), SKETCH_PRECISION).alias(
            "trips"
        ),
        F.hll_sketch_agg(route_hash, SKETCH_PRECISION).alias("routes"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per day, week and month by merging `daily_sketches`."""
    day = F.col("trip_date")
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), day),
        *(F.lit("week"), F.trunc(day, "week")),
        *(F.lit("month"), F.trunc(day, "month")),
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def heavy_hitter_routes(trips: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return routes that account for at least 1/`one_in_n` of the trips that have a route.

    Route cardinality is low relative to the trip count, so each task's partial counts are no larger
    than a frequent-items sketch would be, and they merge in parallel. The counts are therefore exact.
    """
    routes = (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("est_trips"))
    )
    return routes.withColumn(
        "total_trips", routes.agg(F.sum("est_trips")).scalar()
    ).filter(F.col("est_trips") * one_in_n >= F.col("total_trips"))


def sample_trips(trips: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Return a deterministic, hash-based sample of about 1/`one_in_n` of the trips.

    Duplicates have the same hash, so Spark can push the filter down below deduplication and shuffle
    only the sample.
    """
    return trips.filter(
        fingerprint(TRIP_COLUMNS, seed) <= 2**64 // one_in_n - 2**63 - 1
    )


def sampled_hourly_estimate(
    trips: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the trip count and median fare for all 24 hours of the day from a sample."""
    sample = sample_trips(trips, one_in_n, seed).select(pickup_hour(), "fare_amount")
    positions = {"est_median_fare": percentile(50)}
    sample_stats = exact_quantiles(
        sample, ["pickup_hour"], F.col("fare_amount"), positions
    )
    hour_spine = trips.sparkSession.range(24).select(
        F.col("id").cast("int").alias("pickup_hour")
    )
    sample_count = F.coalesce(F.max("value_count"), F.lit(0))
    return (
        union_all([hour_spine, sample_stats])
        .groupBy("pickup_hour")
        .agg(
            sample_count.alias("sampled_trips"),
            (sample_count * one_in_n).alias("est_trip_count"),
            F.max("est_median_fare").alias("est_median_fare"),
        )
    )
