"""Route network analysis and fleet planning queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import fleet, network, schedules
from tripmill.analytics.rebalancing import plan_empty_moves
from tripmill.months import Month
from tripmill.queries.inputs import TARGET_MONTH, read_clean_trips, read_table
from tripmill.schema import DROPOFF, PICKUP, ROUTE_KEY
from tripmill.sources.scratch import materialize


def zone_flow_rank(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Rank locations by the steady-state distribution of cabs implied by trip flows."""
    return network.zone_flow_rank(read_clean_trips(spark, data_dir, month))


def zone_fastest_paths(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Compute all-pairs shortest travel times between locations over observed routes."""
    return network.zone_fastest_paths(read_clean_trips(spark, data_dir, month))


def zone_communities(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Group locations into communities (service areas) in which most trips are internal."""
    trips = read_clean_trips(spark, data_dir, month)
    return network.zone_communities(trips, read_table(spark, data_dir, "zones"))


def empty_cab_rebalancing(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Plan hourly empty-cab moves from surplus to deficit zones, minimizing total driving time."""
    zones = read_table(spark, data_dir, "zones")
    return plan_empty_moves(_load_trip_movements(spark, data_dir, month), zones)


def minimum_fleet_size(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Compute the minimum fleet size needed to serve each day's clean trips."""
    return fleet.minimum_fleet_size(_load_trip_movements(spark, data_dir, month))


def vehicle_schedules(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Assign each clean trip to a vehicle in the minimum-size fleet."""
    return schedules.vehicle_schedules(read_clean_trips(spark, data_dir, month))


def _load_trip_movements(spark: SparkSession, data_dir: str, month: Month) -> DataFrame:
    """Materialize trip times and locations so planning does not rerun cleaning on every read."""
    movements = read_clean_trips(spark, data_dir, month).select(
        PICKUP, DROPOFF, *ROUTE_KEY
    )
    return materialize(movements, "movements")
