"""Sessionization of pickups by location. A session (spell) ends when a gap exceeds a threshold.

Sorting pickups per location is heavily skewed: a third of all trips would go to one task. Pickups
are instead pre-aggregated into time slots as long as the gap threshold. A slot cannot span two
sessions, so sessions can be derived from slots alone, a few thousand per location per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import minutes_interval
from tripmill.functions.money import from_cents, sum_cents
from tripmill.functions.trips import trip_date
from tripmill.schema import ORIGIN, PICKUP


def pickup_slots(trips: DataFrame, slot_minutes: int) -> DataFrame:
    """Return first and last pickup, trip count and revenue in cents per location, day and slot."""
    return (
        trips.groupBy(ORIGIN, trip_date(), F.window(PICKUP, f"{slot_minutes} minutes"))
        .agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            F.count("*").alias("trip_count"),
            sum_cents("total_amount").alias("cents"),
        )
        .drop("window")
    )


def windows_from_slots(
    slots: DataFrame, window_minutes: int, step_minutes: int
) -> DataFrame:
    """Sum trips and revenue per location and sliding window. Windows must align to slot bounds."""
    window = F.window(
        "first_pickup", f"{window_minutes} minutes", f"{step_minutes} minutes"
    )
    return (
        slots.groupBy(ORIGIN, window)
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("cents").alias("cents"))
        .select(
            ORIGIN,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trip_count",
            from_cents("cents").alias("total_revenue"),
        )
    )


def sessionize_slots(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge consecutive slots into sessions when their pickups are at most `gap_minutes` apart."""
    location_window = Window.partitionBy(ORIGIN).orderBy("first_pickup")
    gap = F.col("first_pickup") - F.lag("last_pickup").over(location_window)
    return (
        slots.withColumn("starts_spell", gap > minutes_interval(gap_minutes))
        .withColumn("spell", F.count_if("starts_spell").over(location_window))
        .groupBy(ORIGIN, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
        .drop("spell")
    )
