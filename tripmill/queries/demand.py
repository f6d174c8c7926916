"""Queries for route statistics and demand by location and time."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import demand, routes
from tripmill.months import Month
from tripmill.queries import sql
from tripmill.queries.inputs import (
    TARGET_MONTH,
    read_clean_trips,
    read_named_trips,
    read_table,
)


def route_summary(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return trip count, revenue, mean fare and mean distance per route."""
    trips = read_clean_trips(spark, data_dir, month)
    return routes.route_summary(trips, read_table(spark, data_dir, "zones"))


ROUTE_SUMMARY_SQL = f"""
SELECT pulocationid, dolocationid, pickup_zone, dropoff_zone, count(*) AS trip_count,
    {sql.total()} AS total_revenue, {sql.mean("fare_amount")} AS avg_fare,
    {sql.mean("trip_distance")} AS avg_distance
FROM {sql.with_zone_names()} GROUP BY ALL
"""


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the three most frequent destinations per pickup location and six-hour period."""
    return routes.top_destinations(read_clean_trips(spark, data_dir, month))


TOP_DESTINATIONS_PER_ZONE_SQL = f"""
SELECT pulocationid, period_start,
    CAST(row_number() OVER (origin ORDER BY trip_count DESC, dolocationid) AS INTEGER) AS position,
    dolocationid, trip_count, trip_count / sum(trip_count) OVER origin AS trip_share
FROM (SELECT pulocationid, dolocationid, {sql.HOUR} // 6 * 6 AS period_start, count(*) AS trip_count
    FROM {sql.CLEAN_TRIPS} WHERE {sql.HAS_ROUTE} GROUP BY ALL)
WINDOW origin AS (PARTITION BY pulocationid, period_start) QUALIFY position <= 3
"""


def route_travel_times(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return p50 and p90 travel times and median speed per route and six-hour period."""
    return routes.route_travel_times(read_clean_trips(spark, data_dir, month))


ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT pulocationid, dolocationid, {sql.HOUR} // 6 * 6 AS period_start, count(*) AS trip_count,
    {sql.nearest_rank("duration", 50)} AS p50_seconds,
    {sql.nearest_rank("duration", 90)} AS p90_seconds,
    {sql.nearest_rank("trip_distance / (duration / 3600)", 50)} AS p50_mph
FROM (SELECT *, {sql.DURATION_MICROS} / 1e6 AS duration FROM {sql.CLEAN_TRIPS} WHERE {sql.HAS_ROUTE})
GROUP BY ALL
"""


def weekday_hour_demand(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return total and mean trip counts per pickup borough, weekday and hour."""
    return demand.weekday_hour_demand(
        read_named_trips(spark, data_dir, month, "pickup"), month
    )


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH trips AS {sql.with_zone_names()}
SELECT grid.pickup_borough, CAST(slot // 24 + 1 AS INTEGER) AS weekday,
    CAST(slot % 24 AS INTEGER) AS pickup_hour, count({sql.PICKUP}) AS trip_count,
    trip_count / if(slot < 72, 5, 4) AS avg_trips
FROM (SELECT pickup_borough, unnest(range(168)) AS slot FROM trips GROUP BY pickup_borough) grid
LEFT JOIN trips ON trips.pickup_borough IS NOT DISTINCT FROM grid.pickup_borough
    AND (isodow({sql.PICKUP}) - 1) * 24 + {sql.HOUR} = slot
GROUP BY grid.pickup_borough, slot
"""


def zone_hour_balance(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return hourly pickups, dropoffs and net inflow per location."""
    return demand.zone_hour_balance(read_clean_trips(spark, data_dir, month))


ZONE_HOUR_BALANCE_SQL = f"""
SELECT *, dropoffs - pickups AS net_inflow, CAST(sum(dropoffs - pickups) OVER (
    PARTITION BY location_id, CAST(hour_start AS DATE) ORDER BY hour_start
    ) AS BIGINT) AS day_balance
FROM (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (leaves) AS pickups, count(*) FILTER (NOT leaves) AS dropoffs
    FROM (SELECT unnest([pulocationid, dolocationid]) AS location_id,
        unnest([{sql.PICKUP}, {sql.DROPOFF}]) AS moment, unnest([true, false]) AS leaves
        FROM {sql.CLEAN_TRIPS})
    WHERE location_id IS NOT NULL GROUP BY ALL)
"""


def trips_under_way(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Count the trips in progress at each minute of the month."""
    return demand.trips_in_progress(read_clean_trips(spark, data_dir, month), month)


TRIPS_UNDER_WAY_SQL = f"""
SELECT at_time, count({sql.PICKUP}) AS active_trips
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MINUTE) marks(at_time)
LEFT JOIN {sql.CLEAN_TRIPS} ON {sql.PICKUP} <= at_time AND {sql.DROPOFF} > at_time
GROUP BY at_time
"""


def zone_peak_hour(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return each pickup location's busiest 60-minute sliding window in the month."""
    return demand.zone_peak_hour(read_clean_trips(spark, data_dir, month))


ZONE_PEAK_HOUR_SQL = f"""
SELECT pulocationid, first({sql.PICKUP} ORDER BY in_span DESC, {sql.PICKUP}) AS peak_start,
    max(in_span) AS peak_trips, count(*) AS trip_count
FROM (SELECT *, count(*) OVER (PARTITION BY pulocationid ORDER BY epoch_us({sql.PICKUP})
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_span
    FROM {sql.CLEAN_TRIPS} WHERE pulocationid IS NOT NULL)
GROUP BY pulocationid
"""


def zone_demand_anomalies(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Detect outliers in each location's daily trip count using median absolute deviation."""
    return demand.zone_demand_anomalies(read_clean_trips(spark, data_dir, month), month)


ZONE_DEMAND_ANOMALIES_SQL = f"""
WITH usual AS (
    SELECT pulocationid, trip_date, trip_count,
        quantile_disc(trip_count, 0.5) OVER (PARTITION BY pulocationid) AS usual_trips
    FROM {sql.LOCATION_DAYS})
SELECT *, quantile_disc(abs(trip_count - usual_trips), 0.5)
        OVER (PARTITION BY pulocationid) AS usual_deviation,
    (trip_count - usual_trips) / greatest(usual_deviation, 1) AS score
FROM usual QUALIFY abs(score) >= 4
"""
