"""Taxi demand reports by time and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    days_of,
    hour_start,
    local_time,
    micros_between,
    minutes_interval,
)
from tripmill.functions.integers import ceil_div, floor_div
from tripmill.functions.measures import measures
from tripmill.functions.trips import trip_date
from tripmill.months import Month
from tripmill.operators.series import fill_gaps
from tripmill.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP


def weekday_hour_demand(enriched_trips: DataFrame, month: Month) -> DataFrame:
    """Compute the month's total and average trips per borough for all 168 hours of the week."""
    week_hour = (F.weekday(F.to_date(PICKUP)) * 24 + F.hour(PICKUP)).alias("week_hour")
    counts = enriched_trips.groupBy("pickup_borough", week_hour).agg(
        *measures("trip_count")
    )
    weekdays = [day.weekday() for day in month.days]
    weekday_counts = F.lit([weekdays.count(weekday) for weekday in range(7)])
    weekday = floor_div(F.col("week_hour"), 24).cast("int")
    all_week_hours = F.sequence(F.lit(0), F.lit(7 * 24 - 1))
    return fill_gaps(counts, ["pickup_borough"], "week_hour", all_week_hours).select(
        "pickup_borough",
        (weekday + 1).alias("weekday"),
        (F.col("week_hour") % 24).alias("pickup_hour"),
        "trip_count",
        (F.col("trip_count") / weekday_counts[weekday]).alias("avg_trips"),
    )


def hourly_flows(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and `net_inflow` of cabs per location and clock hour."""
    events = F.stack(
        F.lit(2),
        *(F.col(ORIGIN), hour_start(PICKUP), F.lit(True)),
        *(F.col(DESTINATION), hour_start(DROPOFF), F.lit(False)),
    )
    is_pickup = F.col("is_pickup")
    return (
        trips.select(events.alias("location_id", "hour_start", "is_pickup"))
        .filter(F.col("location_id").isNotNull())
        .groupBy("location_id", "hour_start")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def zone_hour_balance(trips: DataFrame) -> DataFrame:
    """Return `hourly_flows` with `day_balance`, each location's net inflow since midnight."""
    day_window = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_flows(trips).withColumn(
        "day_balance", F.sum("net_inflow").over(day_window)
    )


def trips_in_progress(trips: DataFrame, month: Month) -> DataFrame:
    """Count active trips at each minute boundary of the month.

    Each trip emits +1 at its first minute and -1 after its last, regardless of duration. These
    deltas are pre-aggregated per minute, so the running total does not process individual trips.
    """
    start = local_time(month.start)
    minute_count = month.day_count * MINUTES_PER_DAY
    next_minute = ceil_div(micros_between(start, F.col("moment")), MICROS_PER_MINUTE)
    minute_spine = trips.sparkSession.range(minute_count).select("id", F.lit(0))
    minute = F.col("minute")
    deltas = (
        trips.selectExpr(f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (moment, step)")
        .filter(F.col("moment") <= local_time(month.end) - minutes_interval(1))
        .select(F.greatest(next_minute, F.lit(0)).alias("minute"), "step")
        .union(minute_spine)
        .groupBy(minute)
        .agg(F.sum("step").alias("step"))
    )
    # Replicate each delta at every later midnight so the running total can be partitioned by day.
    midnights = F.lit(list(range(0, minute_count, MINUTES_PER_DAY))).cast(
        "array<bigint>"
    )
    delta_minutes = F.array_append(
        F.filter(midnights, lambda midnight: midnight > minute), minute
    )
    day_window = Window.partitionBy(floor_div(minute, MINUTES_PER_DAY)).orderBy(minute)
    return (
        deltas.select(F.explode(delta_minutes).alias("minute"), "step")
        .groupBy(minute)
        .agg(F.sum("step").alias("step"))
        .select(
            (start + minutes_interval(1) * minute).alias("at_time"),
            F.sum("step").over(day_window).alias("active_trips"),
        )
    )


def zone_peak_hour(trips: DataFrame) -> DataFrame:
    """Find each location's busiest 60-minute sliding window, starting at one of its pickups.

    The window starting at t contains the pickups in t's clock hour, minus those before t, plus
    those in the next hour before t + 60 minutes. Shifting the next hour's pickups back by an hour
    reduces this to one running total per location and clock hour, over distinct pickup times only.
    """
    pickup_counts = (
        trips.filter(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN, PICKUP).count()
    )
    count = F.col("count")
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(
        F.lit(2),
        *(F.col(PICKUP), count, zero),
        *(F.col(PICKUP) - minutes_interval(60), zero, count),
    )
    hour_window = Window.partitionBy(ORIGIN, "hour").orderBy("moment", "following")
    full_frame = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = F.sum(F.col("following") - F.col("own")).over(preceding_frame)
    sliding_counts = (
        pickup_counts.select(ORIGIN, stacked_counts.alias("moment", "own", "following"))
        .withColumn("hour", hour_start("moment"))
        .withColumn(
            "in_span", F.sum("own").over(full_frame) + F.coalesce(net_change, zero)
        )
        .filter(F.col("own") > 0)
    )
    return sliding_counts.groupBy(ORIGIN).agg(
        F.min(F.struct(-F.col("in_span"), "moment"))["moment"].alias("peak_start"),
        F.max("in_span").alias("peak_trips"),
        F.sum("own").alias("trip_count"),
    )


def zone_demand_anomalies(
    trips: DataFrame, month: Month, min_score: float = 4.0
) -> DataFrame:
    """Detect anomalous daily pickup counts per location using the median absolute deviation."""
    counts = (
        trips.filter(F.col(ORIGIN).isNotNull())
        .groupBy(ORIGIN, trip_date())
        .agg(*measures("trip_count"))
    )

    def lower_median(column: Column) -> Column:
        sorted_values = F.sort_array(
            F.collect_list(column).over(Window.partitionBy(ORIGIN))
        )
        return sorted_values[(month.day_count - 1) // 2]

    deviation = F.col("trip_count") - F.col("usual_trips")
    return (
        fill_gaps(counts, [ORIGIN], "trip_date", days_of(month))
        .withColumn("usual_trips", lower_median(F.col("trip_count")))
        .withColumn("usual_deviation", lower_median(F.abs(deviation)))
        .withColumn("score", deviation / F.greatest("usual_deviation", F.lit(1)))
        .filter(F.abs("score") >= min_score)
    )
