"""Queries for the gold tables and dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.months import Month
from tripmill.operators import marts
from tripmill.operators.changes import with_change_action
from tripmill.plans.gold import Gold
from tripmill.plans.silver import Silver, rebuild_silver
from tripmill.plans.silver_updates import merge_new_rows
from tripmill.queries import sql
from tripmill.queries.inputs import (
    SECOND_LOAD_FROM,
    TARGET_MONTH,
    ingested_before,
    read_clean_trips,
    read_named_trips,
    read_table,
)
from tripmill.sources.scratch import materialize, scratch_folder


def daily_summary(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Publish trip count, revenue, mean fare and mean distance per day."""
    return _publish_and_read_mart(
        marts.DAILY_SUMMARY, read_clean_trips(spark, data_dir, month)
    )


DAILY_SUMMARY_SQL = f"""
SELECT {sql.DAY} AS trip_date, count(*) AS trip_count, {sql.total()} AS total_revenue,
    {sql.mean("fare_amount")} AS avg_fare, {sql.mean("trip_distance")} AS avg_distance
FROM {sql.CLEAN_TRIPS} GROUP BY ALL
"""


def revenue_by_zone(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Publish trip count, revenue and mean fare per pickup borough and zone."""
    return _publish_and_read_mart(
        marts.REVENUE_BY_ZONE, read_named_trips(spark, data_dir, month, "pickup")
    )


REVENUE_BY_ZONE_SQL = f"""
SELECT pickup_borough, pickup_zone, count(*) AS trip_count, {sql.total()} AS total_revenue,
    {sql.mean("fare_amount")} AS avg_fare
FROM {sql.with_zone_names()} GROUP BY ALL
"""


def hourly_patterns(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Publish trip count and mean fare per hour of day."""
    return _publish_and_read_mart(
        marts.HOURLY_PATTERNS, read_clean_trips(spark, data_dir, month)
    )


HOURLY_PATTERNS_SQL = f"""
SELECT {sql.HOUR} AS pickup_hour, count(*) AS trip_count, {sql.mean("fare_amount")} AS avg_fare
FROM {sql.CLEAN_TRIPS} GROUP BY ALL
"""


def payment_type_breakdown(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Publish trip count, revenue and mean tip per payment type."""
    return _publish_and_read_mart(
        marts.PAYMENT_TYPE_BREAKDOWN, read_clean_trips(spark, data_dir, month)
    )


PAYMENT_TYPE_BREAKDOWN_SQL = f"""
SELECT {sql.PAYMENT_LABEL} AS payment_type_label, count(*) AS trip_count,
    {sql.total()} AS total_revenue, {sql.mean("tip_amount")} AS avg_tip
FROM {sql.CLEAN_TRIPS} GROUP BY ALL
"""


def build_gold(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Write silver, build the four gold tables from it, and return their union."""
    root = scratch_folder(spark, "lake")
    silver = Silver(root / "silver")
    gold = Gold(root / "gold")
    bronze, zones = (
        read_table(spark, data_dir, name) for name in ("trips_raw", "zones")
    )
    rebuild_silver(bronze, zones, silver, [month])
    gold.rebuild(silver.read())
    return marts.union_gold_tables(gold.read())


BUILD_GOLD_SQL = f"""
SELECT gold_table, trip_date, pickup_borough, pickup_zone, pickup_hour, payment_type_label,
    trip_count, total_revenue, avg_fare, avg_distance, avg_tip
FROM (SELECT 'daily_summary' AS gold_table, * FROM ({DAILY_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'revenue_by_zone' AS gold_table, * FROM ({REVENUE_BY_ZONE_SQL})
    UNION ALL BY NAME SELECT 'hourly_patterns' AS gold_table, * FROM ({HOURLY_PATTERNS_SQL})
    UNION ALL BY NAME
    SELECT 'payment_type_breakdown' AS gold_table, * FROM ({PAYMENT_TYPE_BREAKDOWN_SQL}))
"""


def gold_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    month: Month = TARGET_MONTH,
    cutoff: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Build the daily summary as of `cutoff`, upsert later changes and label each row's action."""
    root = scratch_folder(spark, "lake")
    mart = marts.DAILY_SUMMARY
    silver = Silver(root / "silver")
    gold = Gold(root / "gold", [mart])
    bronze = read_table(spark, data_dir, "trips_raw")
    rebuild_silver(bronze.filter(ingested_before(cutoff)), None, silver, [month])
    gold.refresh(silver)
    before = materialize(gold.table(mart).read(), "first-summary")
    merge_new_rows(bronze, None, silver)
    gold.refresh(silver)
    return with_change_action(gold.table(mart).read(), before, mart.keys)


GOLD_INCREMENTAL_UPSERT_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) JOIN (
    SELECT {sql.DAY} AS trip_date, CASE WHEN min(first_seen) >= '2024-01-20' THEN 'inserted'
        WHEN max(first_seen) >= '2024-01-20' THEN 'updated' ELSE 'unchanged' END AS action
    FROM {sql.FIRST_SEEN} GROUP BY ALL) USING (trip_date)
"""


def top_zones(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    trips = read_named_trips(spark, data_dir, month, "pickup")
    return marts.top_zones(marts.REVENUE_BY_ZONE.aggregate(trips))


TOP_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
    pickup_borough NULLS LAST, pickup_zone NULLS LAST) AS INTEGER) AS position, *
FROM ({REVENUE_BY_ZONE_SQL}) QUALIFY position <= 10
"""


def dashboard_datasets(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Publish the gold tables and return the data points for the four dashboard charts."""
    gold = Gold(scratch_folder(spark, "gold"))
    gold.rebuild(read_named_trips(spark, data_dir, month, "pickup"))
    return marts.dashboard_datasets(gold.read())


DASHBOARD_DATASETS_SQL = f"""
SELECT panel, CAST(position AS INTEGER) AS position, label, CAST(value AS DOUBLE) AS value FROM (
    SELECT 'daily_revenue' AS panel, row_number() OVER (ORDER BY trip_date) AS position,
        CAST(trip_date AS VARCHAR) AS label, total_revenue AS value
    FROM ({DAILY_SUMMARY_SQL})
    UNION ALL SELECT 'top_zones', position,
        coalesce(pickup_borough, '?') || ' / ' || coalesce(pickup_zone, '?'), total_revenue
    FROM ({TOP_ZONES_SQL})
    UNION ALL SELECT 'trips_by_hour', row_number() OVER (ORDER BY pickup_hour),
        printf('%02d', pickup_hour), trip_count
    FROM ({HOURLY_PATTERNS_SQL})
    UNION ALL SELECT 'payment_mix',
        row_number() OVER (ORDER BY trip_count DESC, payment_type_label),
        payment_type_label, trip_count
    FROM ({PAYMENT_TYPE_BREAKDOWN_SQL}))
"""


def _publish_and_read_mart(mart: marts.Mart, trips: DataFrame) -> DataFrame:
    gold = Gold(scratch_folder(trips.sparkSession, "gold"))
    gold.publish(mart, mart.aggregate(trips))
    return gold.table(mart).read()
