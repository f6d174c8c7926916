"""Hourly rebalancing of empty cabs from surplus zones to deficit zones.

Spark aggregates trips to one net inflow per zone and hour. Each hour is then solved as a small,
independent transportation problem whose size depends on the number of locations, not trips.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.analytics.demand import hourly_flows
from tripmill.analytics.drive_times import drive_matrix, drive_times
from tripmill.operators.joins import broadcast_if_small
from tripmill.shipping import ship_package

# `hour_start` is passed as a string because outlier dates can exceed the pandas timestamp range.
_MOVES_SCHEMA = (
    "hour_start string, from_location_id bigint, to_location_id bigint, "
    "cabs bigint, drive_seconds bigint, drive_is_assumed boolean"
)


def plan_empty_moves(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the number of empty cabs to move between zones each hour, with drive times.

    Each hour's plan moves as many cabs as supply and demand allow and minimizes total drive time.
    Locations missing from the zone lookup are included with a null name. Pairs with no observed
    path default to a one-hour drive and are flagged with `drive_is_assumed`. Unused surplus gets a
    row with a null destination and unmet demand a row with a null origin, so each location's rows
    sum to its balance.
    """
    ship_package(trips.sparkSession)
    # Fix the partition count so Spark does not coalesce these small but compute-heavy partitions.
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    moves = (
        hourly_flows(trips)
        .where(F.col("net_inflow") != 0)
        .select(F.col("hour_start").cast("string"), "location_id", "net_inflow")
        .repartition(num_partitions, "hour_start")
        .join(broadcast_if_small(drive_times(trips)), "location_id", "left")
        .groupBy("hour_start")
        .applyInPandas(_plan_hour, _MOVES_SCHEMA)
    )
    for prefix in ("from", "to"):
        zone_names = zones.select("locationid", "zone").toDF(
            f"{prefix}_location_id", f"{prefix}_zone"
        )
        moves = moves.join(zone_names, f"{prefix}_location_id", "left")
    return moves.select(
        F.col("hour_start").cast("timestamp_ntz"),
        "from_location_id",
        "from_zone",
        "to_location_id",
        "to_zone",
        "cabs",
        "drive_seconds",
        (F.col("cabs") * F.col("drive_seconds")).alias("total_drive_seconds"),
        "drive_is_assumed",
    )


def min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost maximum flow using successive shortest paths."""
    if supply.sum() > demand.sum():
        return min_cost_flow(demand, supply, cost.T).T
    flow = np.zeros(cost.shape, dtype=np.int64)
    capacity = demand.copy()
    potentials = np.zeros(len(demand))
    for source, remaining in enumerate(supply):
        while remaining:
            sources, sinks = _shortest_augmenting_path(
                source, cost, flow, capacity, potentials
            )
            amount = min(remaining, capacity[sinks[0]], *flow[sources[:-1], sinks[1:]])
            flow[sources, sinks] += amount
            flow[sources[:-1], sinks[1:]] -= amount
            capacity[sinks[0]] -= amount
            remaining -= amount
    return flow


def _shortest_augmenting_path(
    start: int,
    cost: np.ndarray,
    flow: np.ndarray,
    capacity: np.ndarray,
    potentials: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Run Dijkstra's algorithm on the residual graph to find a sink with remaining capacity.

    Increases the potentials of saturated sinks in place, so each source only sends flow to the
    sinks with its lowest reduced cost. Returns the path's forward edges in reverse order.
    """
    distance = cost[start] + potentials
    parent_source = np.full(len(capacity), start)
    unvisited = np.ones(len(capacity), dtype=bool)
    parent_sink = {start: None}
    while not capacity[sink := np.where(unvisited, distance, np.inf).argmin()]:
        unvisited[sink] = False
        for source in flow[:, sink].nonzero()[0].tolist():
            if source not in parent_sink:
                parent_sink[source] = sink
                adjusted_cost = cost[source] + potentials
                new_distance = adjusted_cost + (distance[sink] - adjusted_cost[sink])
                parent_source[new_distance < distance] = source
                np.minimum(distance, new_distance, out=distance)
    potentials += np.maximum(distance[sink] - distance, 0)
    sources, sinks = [], []
    while sink is not None:
        sources.append(parent_source[sink])
        sinks.append(sink)
        sink = parent_sink[parent_source[sink]]
    return sources, sinks


def _plan_hour(balances: pd.DataFrame) -> pd.DataFrame:
    balances = balances.sort_values("location_id")
    surplus = balances[balances["net_inflow"] > 0]
    deficit = balances[balances["net_inflow"] < 0]
    origins = surplus["location_id"].to_numpy()
    destinations = deficit["location_id"].to_numpy()
    supply, demand, rows = (
        surplus["net_inflow"].to_numpy(),
        -deficit["net_inflow"].to_numpy(),
        [],
    )
    if len(supply) and len(demand):
        seconds, is_assumed = drive_matrix(surplus, destinations)
        flow = min_cost_flow(supply, demand, seconds)
        move_idx = origin_idx, dest_idx = flow.nonzero()
        endpoints = origins[origin_idx], destinations[dest_idx]
        rows += zip(*endpoints, flow[move_idx], seconds[move_idx], is_assumed[move_idx])
        supply, demand = supply - flow.sum(axis=1), demand - flow.sum(axis=0)
    rows += [
        (origin, None, count, None, None)
        for origin, count in zip(origins, supply)
        if count
    ]
    rows += [
        (None, dest, count, None, None)
        for dest, count in zip(destinations, demand)
        if count
    ]
    hour = balances["hour_start"].iloc[0]
    return pd.DataFrame([(hour, *row) for row in rows], dtype=object)
