"""Revenue reporting and fare audit queries."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import audits, revenue
from tripmill.months import Month
from tripmill.operators.cleaning import clean_trips
from tripmill.queries import sql
from tripmill.queries.inputs import (
    TARGET_MONTH,
    read_clean_trips,
    read_named_trips,
    read_table,
)
from tripmill.schema import CHARGE_COLUMNS


def revenue_cube(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Aggregate trips and revenue by day, borough and payment type, including all subtotals."""
    return revenue.revenue_cube(read_named_trips(spark, data_dir, month, "pickup"))


REVENUE_CUBE_SQL = f"""
SELECT CAST(grouping(trip_date, pickup_borough, payment_type_label) AS INTEGER) AS total_level,
    trip_date, pickup_borough, payment_type_label, count(*) AS trip_count,
    {sql.total()} AS total_revenue
FROM (SELECT *, {sql.DAY} AS trip_date, {sql.PAYMENT_LABEL} AS payment_type_label
    FROM {sql.with_zone_names()})
GROUP BY CUBE (trip_date, pickup_borough, payment_type_label) HAVING trip_count > 0
"""


def zone_daily_trend(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return gap-filled daily revenue per pickup location, with trend metrics and daily rank."""
    return revenue.zone_daily_trend(read_clean_trips(spark, data_dir, month), month)


ZONE_DAILY_TREND_SQL = f"""
SELECT pulocationid, trip_date, trip_count, cents / 100 AS revenue,
    sum(cents) OVER in_time / 100 AS revenue_to_date,
    CASE WHEN trip_date >= '2024-01-07'
        THEN avg(cents) OVER (in_time ROWS 6 PRECEDING) / 100 END AS revenue_7d_avg,
    (cents - lag(cents, 7) OVER in_time) / 100 AS week_change,
    CAST(rank() OVER (PARTITION BY trip_date ORDER BY cents DESC) AS INTEGER) AS day_rank
FROM {sql.LOCATION_DAYS} WINDOW in_time AS (PARTITION BY pulocationid ORDER BY trip_date)
"""


def borough_flows(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough."""
    return revenue.borough_flows(
        read_named_trips(spark, data_dir, month, "pickup", "dropoff")
    )


BOROUGH_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count, {sql.total()} AS total_revenue,
    {sql.mean("trip_distance")} AS avg_distance,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS origin_share
FROM {sql.with_zone_names()} GROUP BY pickup_borough, dropoff_borough
"""


def card_tip_rates(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Compute tip frequency and tip rates for card payments, by borough and hour."""
    return revenue.card_tip_rates(read_named_trips(spark, data_dir, month, "pickup"))


CARD_TIP_RATES_SQL = f"""
SELECT pickup_borough, {sql.HOUR} AS pickup_hour, count(*) AS trip_count,
    count(*) FILTER (tip_amount > 0) / count(*) AS tipped_share,
    {sql.total("tip_amount")} / {sql.total("fare_amount")} AS tip_rate,
    median(tip_amount / fare_amount) AS median_tip_rate
FROM {sql.with_zone_names()} WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY ALL
"""


def fares_by_distance(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Aggregate trips, revenue and fares by rate code and distance band."""
    return revenue.fares_by_distance(read_clean_trips(spark, data_dir, month))


FARES_BY_DISTANCE_SQL = f"""
SELECT rate_code,
    list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20, 50] IF edge <= trip_distance]) AS band_start,
    count(*) AS trip_count, {sql.total()} AS total_revenue, median(fare_amount) AS median_fare,
    {sql.total("fare_amount")} / nullif({sql.total("trip_distance")}, 0) AS fare_per_mile
FROM {sql.CLEAN_TRIPS} GROUP BY ALL
"""


def fare_total_mismatches(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return clean trips whose billed total differs from the sum of their charges."""
    return audits.fare_total_mismatches(read_clean_trips(spark, data_dir, month))


FARE_TOTAL_MISMATCHES_SQL = f"""
SELECT {sql.TRIP}, charged / 100 AS charges_sum,
    ({sql.to_cents("total_amount")} - charged) / 100 AS difference
FROM (SELECT *, {" + ".join(f"coalesce({sql.to_cents(name)}, 0)" for name in CHARGE_COLUMNS)} AS charged
    FROM {sql.CLEAN_TRIPS})
WHERE difference IS DISTINCT FROM 0
"""


def match_fare_reversals(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return clean trips that have a matching negative-fare reversal record."""
    trips = read_clean_trips(spark, data_dir, month)
    return audits.reversed_trips(trips, read_table(spark, data_dir, "trips_raw"))


MATCH_FARE_REVERSALS_SQL = f"""
SELECT t.*, min(r._ingested_at) AS reversed_at
FROM {sql.CLEAN_TRIPS} t JOIN trips_raw r
    ON r.{sql.PICKUP} = t.{sql.PICKUP} AND r.{sql.DROPOFF} = t.{sql.DROPOFF}
    AND r.vendor_id IS NOT DISTINCT FROM t.vendor_id
    AND r.pulocationid IS NOT DISTINCT FROM t.pulocationid
    AND r.dolocationid IS NOT DISTINCT FROM t.dolocationid
    AND r.fare_amount < 0 AND r.fare_amount = -t.fare_amount AND r.total_amount = -t.total_amount
GROUP BY ALL
"""


def net_revenue_by_day(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return daily gold revenue net of superseded versions and reversed trips."""
    return audits.net_revenue_by_day(read_table(spark, data_dir, "trips_raw"), [month])


_NET_REVENUE_PARTS = ", ".join(
    f"""count(*) FILTER (kind = '{kind}') AS {kind}_trips,
    coalesce({sql.total(f"if(kind = '{kind}', total_amount, 0)")}, 0) AS {kind}_revenue"""
    for kind in ("superseded", "reversed", "net")
)

NET_REVENUE_BY_DAY_SQL = f"""
WITH notices AS (
    SELECT {sql.TRIP}, max(first_seen) AS seen, max(reversed_at) AS cancelled
    FROM (FROM {sql.FIRST_SEEN} UNION ALL BY NAME ({MATCH_FARE_REVERSALS_SQL})) GROUP BY ALL
), classed AS (
    SELECT *, CASE WHEN seen < max(seen) OVER (PARTITION BY vendor_id, {sql.PICKUP}, {sql.DROPOFF},
            pulocationid, dolocationid) THEN 'superseded'
        WHEN cancelled IS NOT NULL THEN 'reversed' ELSE 'net' END AS kind
    FROM notices)
SELECT {sql.DAY} AS trip_date, count(*) AS gold_trips, coalesce({sql.total()}, 0) AS gold_revenue,
    {_NET_REVENUE_PARTS}
FROM classed GROUP BY ALL
"""


def route_fare_outliers(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return clean trips whose fare is more than 3 * IQR outside their route's quartiles."""
    bronze = read_table(spark, data_dir, "trips_raw")
    quartiles = audits.route_fare_quartiles(clean_trips(bronze, [month]))
    # Duplicates are classified identically, so only the outliers need to be deduplicated again.
    return clean_trips(audits.fare_outliers(bronze, quartiles), [month])


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH quartiles AS (
    SELECT pulocationid, dolocationid, {sql.nearest_rank("fare_amount", 25)} AS q1_fare,
        {sql.nearest_rank("fare_amount", 75)} AS q3_fare
    FROM {sql.CLEAN_TRIPS} GROUP BY ALL HAVING count(*) >= 10)
SELECT {sql.TRIP}, q1_fare, q3_fare, CASE
    WHEN {sql.to_cents("fare_amount")} > 4 * {sql.to_cents("q3_fare")} - 3 * {sql.to_cents("q1_fare")}
    THEN 'high'
    WHEN {sql.to_cents("fare_amount")} < 4 * {sql.to_cents("q1_fare")} - 3 * {sql.to_cents("q3_fare")}
    THEN 'low' END AS side
FROM {sql.CLEAN_TRIPS} JOIN quartiles USING (pulocationid, dolocationid) WHERE side IS NOT NULL
"""
