"""Vehicle schedules for the minimum fleet: an ordered assignment of trips to vehicles.

`plan_handovers` returns cab counts between (zone, minute) cells. Numbering the trips within each
cell turns those counts into one-to-one links, and traversing them gives each vehicle's schedule.

Each day is partitioned by time into blocks of bounded size. One task traverses the links within a
block, producing one trip chain per vehicle and block. Only those chains are then linked with joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.analytics.drive_times import drive_times
from tripmill.analytics.fleet import minute_cells, plan_handovers, with_cells
from tripmill.functions.integers import floor_div
from tripmill.operators.graphs import follow_chains
from tripmill.operators.joins import broadcast_if_small, union_all
from tripmill.operators.numbering import (
    number_by_content,
    number_within_groups,
    salt_bucket,
)
from tripmill.operators.stints import STINTS_SCHEMA, chain_block
from tripmill.schema import DROPOFF, PICKUP, ROUTE_KEY
from tripmill.sources.scratch import materialize

BLOCK_TRIPS = 1_500_000

_PICKUP_CELL = ("pickup_minute", "pickup_place", "trip_date")
_FREE_CELL = ("free_minute", "free_place", "trip_date")
_CAB = (*_FREE_CELL, "free_turn")
_DRIVE = ("drive_minutes", "drive_is_assumed")
_BLOCK = ("trip_date", "period", "crowded_place", "part")


def vehicle_schedules(trips: DataFrame, block_trips: int = BLOCK_TRIPS) -> DataFrame:
    """Add each trip's `vehicle_id`, `position` in the daily schedule and preceding empty drive.

    The daily vehicle count matches `minimum_fleet_size`. Vehicle IDs are arbitrary but
    deterministic, regardless of input partitioning. A task processes about `block_trips` trips at
    a time, and always fewer than twice that. The setting affects performance, not the result.
    """
    if block_trips < 1:
        raise ValueError("block_trips must be positive")
    numbered_trips = materialize(number_by_content(trips, "node"), "numbered-trips")
    trip_nodes = numbered_trips.select("node", PICKUP, DROPOFF, *ROUTE_KEY)
    chains = materialize(_build_trip_chains(trip_nodes, block_trips), "stints")
    exploded = chains.join(
        follow_chains(_link_trip_chains(chains), "length"), "node"
    ).select(
        "head",
        "steps",
        F.posexplode(F.arrays_zip("nodes", *_DRIVE)).alias("step", "trip"),
    )
    assignments = exploded.select(
        F.col("trip.nodes").alias("node"),
        F.col("head").alias("vehicle_id"),
        (F.col("steps") + F.col("step") + 1).alias("position"),
        F.col("trip.drive_minutes").alias("empty_minutes"),
        "trip.drive_is_assumed",
    )
    return numbered_trips.join(assignments, "node").drop("node")


def _build_trip_chains(trip_nodes: DataFrame, block_trips: int) -> DataFrame:
    """Build one chain of consecutive trips per cab and block; see `chain_block` for the format.

    A block is a time range within a day. Skewed minutes are split by location and row number.
    """
    trip_cells = with_cells(trip_nodes).drop(PICKUP, DROPOFF, *ROUTE_KEY)
    cells = materialize(minute_cells(trip_cells), "minute-cells")
    pickup_minutes, free_minutes = _classify_minutes(cells, block_trips)

    def with_skew_key(df: DataFrame) -> DataFrame:
        skewed_location = F.when(F.col("crowded"), F.col("pickup_place"))
        return df.withColumn("crowded_place", skewed_location).drop("crowded")

    flagged = trip_cells.join(pickup_minutes, ["trip_date", "pickup_minute"])
    skewed = number_within_groups(
        flagged.filter("crowded"), _PICKUP_CELL, "node", "turn"
    )
    skewed = skewed.withColumn("part", floor_div(F.col("turn") - 1, block_trips)).drop(
        "turn"
    )
    keyed = (
        flagged.filter("NOT crowded").withColumn("part", F.lit(0)).unionByName(skewed)
    )
    keyed = with_skew_key(keyed).join(free_minutes, ["trip_date", "free_minute"])
    keyed = number_within_groups(
        keyed, _FREE_CELL, "node", "free_turn", large=F.col("crowded")
    )

    handovers = _with_cab_offsets(
        plan_handovers(cells, drive_times(trip_nodes)), block_trips
    )
    handovers = with_skew_key(
        handovers.join(pickup_minutes, ["trip_date", "pickup_minute"])
    )
    # Both sides share columns from `pickup_minutes`; re-alias them to disambiguate the cogroup.
    handovers = handovers.toDF(*handovers.columns)
    return (
        keyed.drop("crowded")
        .withColumn("salt", salt_bucket("node"))
        .groupBy(*_BLOCK)
        .cogroup(handovers.groupBy(*_BLOCK))
        .applyInArrow(chain_block, STINTS_SCHEMA)
    )


def _classify_minutes(
    cells: DataFrame, block_trips: int
) -> tuple[DataFrame, DataFrame]:
    """Flag skewed pickup and free minutes as `crowded`, and assign pickup minutes a `period`."""
    pickups, freed = F.col("pickups"), F.col("freed")
    prior_pickups = (
        F.sum(pickups).over(Window.partitionBy("trip_date").orderBy("minute")) - pickups
    )
    minutes = (
        cells.groupBy("trip_date", "minute")
        .agg(F.sum(pickups).alias("pickups"), F.sum(freed).alias("freed"))
        .withColumn("period", floor_div(prior_pickups, block_trips))
    )
    minutes = broadcast_if_small(materialize(minutes, "minutes"))

    def build_lookup(name: str, cab_count: Column, *extra_cols: str) -> DataFrame:
        is_skewed = (cab_count > block_trips).alias("crowded")
        return minutes.select(
            "trip_date", F.col("minute").alias(name), is_skewed, *extra_cols
        )

    return build_lookup("pickup_minute", pickups, "period"), build_lookup(
        "free_minute", freed
    )


def _with_cab_offsets(handovers: DataFrame, block_trips: int) -> DataFrame:
    """Split handovers at the `part` boundaries of their pickup cell and add cab offsets.

    `free_turn` is the offset within the source cell, and `pickup_turn` within the target part.
    """
    cabs, offset = F.col("cabs"), F.col("pickup_turn")

    def count_preceding_cabs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(cabs).over(window) - cabs

    parts = F.sequence(
        floor_div(offset, block_trips), floor_div(offset + cabs - 1, block_trips)
    )
    part_start = F.col("part") * block_trips
    start = F.greatest(offset, part_start)
    stop = F.least(offset + cabs, part_start + block_trips)
    return (
        # Daily handovers are bounded by the cell count, so the sum and both windows share a shuffle.
        handovers.repartition("trip_date")
        .groupBy(*_PICKUP_CELL, "free_place", "free_minute", *_DRIVE)
        .agg(F.sum(cabs).alias("cabs"))
        .withColumn("free_turn", count_preceding_cabs(_FREE_CELL, _PICKUP_CELL))
        .withColumn("pickup_turn", count_preceding_cabs(_PICKUP_CELL, _FREE_CELL))
        .withColumn("part", F.explode(parts))
        .withColumns(
            {
                "free_turn": F.col("free_turn") + start - offset,
                "pickup_turn": start - part_start,
                "cabs": stop - start,
            }
        )
    )


def _link_trip_chains(chains: DataFrame) -> DataFrame:
    """Return each chain's `node` with the same cab's `previous` chain and that chain's `length`."""
    tails = chains.selectExpr(*_CAB, "node AS previous", "size(nodes) AS length")
    heads = chains.select("node", "trip_date", "cab.*")
    has_previous = F.col("free_turn").isNotNull()
    return union_all(
        [
            heads.filter(has_previous).join(tails, list(_CAB)),
            heads.filter(~has_previous),
        ]
    )
