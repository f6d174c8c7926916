"""Minimum fleet size needed to serve each day's trips.

A cab can chain two trips if it has time to drive empty from one to the next. Each such handover
saves a vehicle, so the minimum fleet size is the trip count minus the size of a maximum bipartite
matching of dropoffs to later pickups (Vazifeh et al. 2018).

To avoid pairwise trip comparisons, Spark aggregates dropoffs and pickups into (zone, minute) cells.
Each day is matched on those counts, so the problem size depends only on the number of zones and
minutes. Dropoff and drive times are rounded up and pickup times down, so every handover is also
feasible with the exact timestamps.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.analytics.drive_times import (
    DEFAULT_DRIVE_SECONDS,
    drive_matrix,
    drive_times,
)
from tripmill.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    micros_between,
    start_of_day,
)
from tripmill.functions.integers import ceil_div, floor_div
from tripmill.functions.trips import trip_date
from tripmill.operators.handovers import Cells, match_cabs
from tripmill.operators.joins import broadcast_if_small
from tripmill.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP
from tripmill.shipping import ship_package
from tripmill.sources.scratch import materialize

# Placeholder for null location IDs; the drive time to or from it is always unknown.
NULL_LOCATION_SENTINEL = -(2**63)

_HANDOVERS_SCHEMA = (
    "trip_date date, free_place bigint, free_minute bigint, pickup_place bigint, "
    "pickup_minute bigint, cabs bigint, drive_minutes bigint, drive_is_assumed boolean"
)


def minimum_fleet_size(trips: DataFrame) -> DataFrame:
    """Compute the daily minimum fleet size and the empty driving in the resulting schedules.

    `peak_busy_cabs` is the peak number of cabs in use in any minute, which would be the fleet size
    if empty moves took no time. `assumed_moves` counts moves between locations with no observed path.
    """
    cells = materialize(minute_cells(with_cells(trips)), "minute-cells")
    day_window = Window.partitionBy("trip_date").orderBy("minute")
    daily_stats = (
        cells.groupBy("trip_date", "minute")
        .agg(F.sum("pickups").alias("pickups"), F.sum("freed").alias("freed"))
        .withColumn("busy", F.sum(F.col("pickups") - F.col("freed")).over(day_window))
        .groupBy("trip_date")
        .agg(
            F.sum("pickups").alias("trip_count"), F.max("busy").alias("peak_busy_cabs")
        )
    )
    handover_stats = (
        plan_handovers(cells, drive_times(trips))
        .groupBy("trip_date")
        .agg(
            F.sum("cabs").alias("chained_trips"),
            F.sum(F.when(F.col("drive_minutes") > 0, F.col("cabs"))).alias(
                "empty_moves"
            ),
            F.sum(F.col("cabs") * F.col("drive_minutes")).alias("empty_minutes"),
            F.sum(F.when(F.col("drive_is_assumed"), F.col("cabs"))).alias(
                "assumed_moves"
            ),
        )
    )
    return (
        daily_stats.join(handover_stats, "trip_date", "left")
        .fillna(0)
        .withColumn("fleet_size", F.col("trip_count") - F.col("chained_trips"))
        .select(
            "trip_date",
            "trip_count",
            "fleet_size",
            "peak_busy_cabs",
            "chained_trips",
            "empty_moves",
            "empty_minutes",
            "assumed_moves",
            (F.col("trip_count") / F.col("fleet_size")).alias("trips_per_vehicle"),
        )
    )


def with_cells(trips: DataFrame) -> DataFrame:
    """Add each trip's date and the location and minute of day of its pickup and dropoff."""
    pickup, dropoff = (
        micros_between(start_of_day(PICKUP), F.col(name)) for name in (PICKUP, DROPOFF)
    )
    return trips.withColumns(
        {
            "trip_date": trip_date(),
            "pickup_place": F.coalesce(ORIGIN, F.lit(NULL_LOCATION_SENTINEL)),
            "free_place": F.coalesce(DESTINATION, F.lit(NULL_LOCATION_SENTINEL)),
            "pickup_minute": floor_div(pickup, MICROS_PER_MINUTE),
            "free_minute": F.least(
                ceil_div(dropoff, MICROS_PER_MINUTE), F.lit(MINUTES_PER_DAY)
            ),
        }
    )


def minute_cells(trips_with_cells: DataFrame) -> DataFrame:
    """Count `pickups` and dropoffs (`freed`) per day, location and minute."""
    return (
        trips_with_cells.selectExpr(
            "trip_date",
            "stack(2, pickup_place, pickup_minute, 1, 0, free_place, free_minute, 0, 1)"
            " AS (location_id, minute, pickups, freed)",
        )
        .groupBy("trip_date", "location_id", "minute")
        .agg(F.sum("pickups").alias("pickups"), F.sum("freed").alias("freed"))
    )


def plan_handovers(cells: DataFrame, drive_time_lookup: DataFrame) -> DataFrame:
    """Compute each day's maximum matching of dropoffs to pickups, as cab counts per cell pair."""
    ship_package(cells.sparkSession)
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    return (
        cells.repartitionByRange(num_partitions, "trip_date")
        .groupBy("trip_date", "location_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "pickups", "freed"))).alias(
                "cell"
            )
        )
        .select("trip_date", "location_id", "cell.minute", "cell.pickups", "cell.freed")
        .join(broadcast_if_small(drive_time_lookup), "location_id", "left")
        .groupBy("trip_date")
        .applyInPandas(_plan_day, _HANDOVERS_SCHEMA)
    )


def _plan_day(places: pd.DataFrame) -> pd.DataFrame:
    places = places.sort_values("location_id")
    ids = places["location_id"].to_numpy()
    seconds, is_assumed = drive_matrix(places, ids)
    (
        seconds[ids == NULL_LOCATION_SENTINEL],
        is_assumed[ids == NULL_LOCATION_SENTINEL],
    ) = (DEFAULT_DRIVE_SECONDS, True)
    drive_minutes = -(-seconds // 60)

    place_idx = np.repeat(np.arange(len(ids)), places["minute"].map(len))
    minute, *counts = (
        np.concatenate(list(places[name])) for name in ("minute", "freed", "pickups")
    )
    dropoffs, pickups = (
        Cells(place_idx[n > 0], minute[n > 0], n[n > 0]) for n in counts
    )
    dropoff_idx, pickup_idx, cab_counts = match_cabs(dropoffs, pickups, drive_minutes)
    return pd.DataFrame(
        {
            "trip_date": np.full(len(cab_counts), places["trip_date"].iloc[0]),
            "free_place": ids[dropoffs.place[dropoff_idx]],
            "free_minute": dropoffs.minute[dropoff_idx],
            "pickup_place": ids[pickups.place[pickup_idx]],
            "pickup_minute": pickups.minute[pickup_idx],
            "cabs": cab_counts,
            "drive_minutes": drive_minutes[
                dropoffs.place[dropoff_idx], pickups.place[pickup_idx]
            ],
            "drive_is_assumed": is_assumed[
                dropoffs.place[dropoff_idx], pickups.place[pickup_idx]
            ],
        }
    )
