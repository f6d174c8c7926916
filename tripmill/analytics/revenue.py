"""Revenue analytics. Functions that group by borough expect trips enriched with zone names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import days_of
from tripmill.functions.measures import measures
from tripmill.functions.money import from_cents, sum_cents, to_cents
from tripmill.functions.trips import CARD, payment_type_label, pickup_hour, trip_date
from tripmill.months import Month
from tripmill.operators.quantiles import exact_median
from tripmill.operators.series import fill_gaps
from tripmill.schema import ORIGIN

DISTANCE_BANDS = (0, 1, 2, 5, 10, 20, 50)


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by day, borough and payment type, with all subtotals.

    `total_level` is the grouping ID: those dimensions add 4, 2 and 1 respectively when rolled up.
    Trips are pre-aggregated so that the cube does not expand every trip into eight rows.
    """
    base_totals = trips.groupBy(
        trip_date(), "pickup_borough", payment_type_label()
    ).agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("cents"))
    dimensions = ["trip_date", "pickup_borough", "payment_type_label"]
    cube = base_totals.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("trips").alias("trip_count"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )
    return cube.select("total_level", *dimensions, "trip_count", "total_revenue")


def zone_daily_trend(trips: DataFrame, month: Month) -> DataFrame:
    """Return revenue, trend metrics and rank per pickup location for every day of the month."""
    daily_totals = (
        trips.filter(F.col(ORIGIN).isNotNull())
        .groupBy(ORIGIN, trip_date())
        .agg(F.count("*").alias("trip_count"), sum_cents("total_amount").alias("cents"))
    )
    zone_window = Window.partitionBy(ORIGIN).orderBy("trip_date")
    revenue_7d = from_cents(F.sum("cents").over(zone_window.rowsBetween(-6, 0)))
    return fill_gaps(daily_totals, [ORIGIN], "trip_date", days_of(month)).select(
        ORIGIN,
        "trip_date",
        "trip_count",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(zone_window)).alias("revenue_to_date"),
        F.when(F.dayofmonth("trip_date") >= 7, revenue_7d / 7).alias("revenue_7d_avg"),
        from_cents(F.col("cents") - F.lag("cents", 7).over(zone_window)).alias(
            "week_change"
        ),
        F.rank()
        .over(Window.partitionBy("trip_date").orderBy(F.desc("cents")))
        .alias("day_rank"),
    )


def borough_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough pair, with each pair's share of its origin's trips."""
    flows = trips.groupBy("pickup_borough", "dropoff_borough").agg(
        *measures("trip_count", "total_revenue", "avg_distance")
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn("origin_share", F.col("trip_count") / origin_total)


def card_tip_rates(trips: DataFrame) -> DataFrame:
    """Compute card tip frequency and rates by borough and hour. Cash tips are not recorded."""
    tip = F.col("tip_amount")
    fare = F.col("fare_amount")
    card_trips = trips.filter(
        (F.col("payment_type") == CARD) & (fare > 0) & tip.isNotNull()
    )
    keys = ["pickup_borough", "pickup_hour"]
    sum_exprs = {
        "tipped": (tip > 0).cast("int"),
        "tips": to_cents("tip_amount"),
        "fares": to_cents("fare_amount"),
    }
    return exact_median(
        card_trips.select("*", pickup_hour()), keys, tip / fare, sum_exprs
    ).select(
        *keys,
        F.col("value_count").alias("trip_count"),
        (F.col("tipped") / F.col("value_count")).alias("tipped_share"),
        (F.col("tips") / F.col("fares")).alias("tip_rate"),
        F.col("median").alias("median_tip_rate"),
    )


def fares_by_distance(
    trips: DataFrame, band_starts: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Compute trip count, revenue, median fare and fare per mile by rate code and distance band."""
    miles = F.col("trip_distance")
    band = F.coalesce(
        *(F.when(miles >= start, start) for start in sorted(band_starts)[::-1])
    )
    keys = ["rate_code", "band_start"]
    sum_exprs = {
        "revenue": to_cents("total_amount"),
        "fares": to_cents("fare_amount"),
        "miles": to_cents("trip_distance"),
    }
    banded_trips = trips.withColumn("band_start", band)
    return exact_median(banded_trips, keys, F.col("fare_amount"), sum_exprs).select(
        *keys,
        F.col("value_count").alias("trip_count"),
        from_cents("revenue").alias("total_revenue"),
        F.col("median").alias("median_fare"),
        F.try_divide("fares", "miles").alias("fare_per_mile"),
    )
