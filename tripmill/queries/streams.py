"""Streaming queries over bronze. Each returns its sink table after the stream terminates."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.months import Month
from tripmill.plans.silver import Silver
from tripmill.queries import gold, sql
from tripmill.queries.inputs import TARGET_MONTH, read_table, stream_table
from tripmill.schema import TRIP_COLUMNS, ZONE_NAME_COLUMNS
from tripmill.sources.scratch import scratch_folder
from tripmill.streaming import live_tables
from tripmill.streaming.arrivals import monitor_quality, route_late_rows
from tripmill.streaming.files import AppendOnlyTable
from tripmill.streaming.silver import stream_into_silver


def stream_silver(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Validate and deduplicate streaming trips, and enrich them with zone names."""
    silver = _build_streaming_silver(
        spark, data_dir, month, read_table(spark, data_dir, "zones")
    )
    return silver.read().select(*TRIP_COLUMNS, *ZONE_NAME_COLUMNS)


STREAM_SILVER_SQL = f"SELECT * FROM {sql.with_zone_names()}"


def stream_revenue_by_zone(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Incrementally update revenue per pickup zone as trips arrive."""
    silver = _build_streaming_silver(
        spark, data_dir, month, read_table(spark, data_dir, "zones")
    )
    return live_tables.update_live_mart(
        silver, scratch_folder(spark, "revenue-by-zone")
    )


STREAM_REVENUE_BY_ZONE_SQL = gold.REVENUE_BY_ZONE_SQL


def stream_zone_demand(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Aggregate pickups and revenue per location in one-hour windows sliding every 15 minutes."""
    silver = _build_streaming_silver(spark, data_dir, month)
    return live_tables.follow_zone_demand(silver, scratch_folder(spark, "zone-demand"))


STREAM_ZONE_DEMAND_SQL = f"""
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trip_count, {sql.total()} AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, {sql.PICKUP})
    - to_minutes(unnest([0, 15, 30, 45])) AS window_start FROM {sql.CLEAN_TRIPS})
GROUP BY ALL
"""


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Sessionize pickups per location, allowing gaps of up to 15 minutes within a session."""
    silver = _build_streaming_silver(spark, data_dir, month)
    return live_tables.follow_busy_spells(silver, scratch_folder(spark, "busy-spells"))


STREAM_ZONE_BUSY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, {sql.PICKUP} > INTERVAL 15 MINUTE
        + lag({sql.PICKUP}) OVER (PARTITION BY pulocationid ORDER BY {sql.PICKUP}) AS after_pause
    FROM {sql.CLEAN_TRIPS} WHERE pulocationid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY pulocationid ORDER BY {sql.PICKUP}) AS spell
    FROM marked)
SELECT pulocationid, min({sql.PICKUP}) AS first_pickup, max({sql.PICKUP}) AS last_pickup,
    count(*) AS trip_count, {sql.total()} AS total_revenue
FROM numbered GROUP BY pulocationid, spell
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's rule failures per ingest date and vendor, and flag high failure rates."""
    bronze_df = stream_table(spark, data_dir, "trips_raw")
    return monitor_quality(bronze_df, scratch_folder(spark, "delivery-quality"))


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT CAST(_ingested_at AS DATE) AS ingest_date, vendor_id, count(*) AS row_count,
    count(*) FILTER (({sql.DROPOFF} > {sql.PICKUP}) IS NOT TRUE) AS bad_time_order,
    count(*) FILTER ((trip_distance >= 0) IS NOT TRUE) AS bad_distance,
    count(*) FILTER ((fare_amount >= 0) IS NOT TRUE) AS bad_fare,
    count(*) FILTER ((passenger_count >= 1) IS NOT TRUE) AS bad_passengers,
    count(*) FILTER (NOT {sql.IS_VALID}) AS invalid_rows, invalid_rows * 5 > row_count AS alert
FROM trips_raw GROUP BY ingest_date, vendor_id
"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route on-time and late-arriving rows to separate tables, and return the late rows."""
    root = scratch_folder(spark, "arrivals")
    on_time_table, late_table = (
        AppendOnlyTable(root / name, root / "checkpoints" / name)
        for name in ("on_time", "late")
    )
    route_late_rows(
        stream_table(spark, data_dir, "trips_raw"), on_time_table, late_table
    )
    return late_table.read()


STREAM_LATE_ROWS_SQL = f"""
SELECT *, CAST({sql.DAY} + 3 AS TIMESTAMP) AS closed_at FROM trips_raw
WHERE _ingested_at >= closed_at
"""


def _build_streaming_silver(
    spark: SparkSession, data_dir: str, month: Month, zones: DataFrame | None = None
) -> Silver:
    root = scratch_folder(spark, "streamed")
    silver = Silver(root / "silver")
    bronze_df = stream_table(spark, data_dir, "trips_raw")
    stream_into_silver(bronze_df, zones, silver, [month], root / "checkpoint")
    return silver
