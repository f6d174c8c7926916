"""Data quality queries for rejected rows and source feed monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import feeds, quality
from tripmill.months import Month
from tripmill.plans.quarantine import quarantine
from tripmill.queries import sql
from tripmill.queries.inputs import (
    FOLLOWING_MONTH,
    TARGET_MONTH,
    read_clean_trips,
    read_table,
)
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources.scratch import scratch_folder
from tripmill.sources.tables import Table

_RULES = {
    "time_order": f"{sql.DROPOFF} > {sql.PICKUP}",
    "distance": "trip_distance >= 0",
    "fare": "fare_amount >= 0",
    "passengers": "passenger_count >= 1",
}


def quality_funnel(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Count the rows dropped by the month filter, validation rules and deduplication."""
    return quality.quality_funnel(read_table(spark, data_dir, "trips_raw"), [month])


QUALITY_FUNNEL_SQL = f"""
WITH counts AS (
    SELECT [count(*), count(*) FILTER ({sql.IN_MONTH}), (SELECT count(*) FROM {sql.PASSING_ROWS}),
        (SELECT count(*) FROM {sql.CLEAN_TRIPS})] AS remaining, unnest([1, 2, 3]) AS stage_no
    FROM trips_raw)
SELECT stage_no, ['month', 'validity', 'duplicates'][stage_no] AS stage,
    remaining[stage_no] AS rows_in, remaining[stage_no] - remaining[stage_no + 1] AS rows_dropped,
    remaining[stage_no + 1] AS rows_out
FROM counts
"""


def rule_failures(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Count the month's rows that fail each validation rule."""
    return quality.rule_failures(read_table(spark, data_dir, "trips_raw"), [month])


RULE_FAILURES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS rule, count(*) FILTER (({predicate}) IS NOT TRUE) AS failed_rows,
    count(*) FILTER (({predicate}) IS NULL) AS null_rows,
    failed_rows / nullif(count(*), 0) AS failed_share
FROM trips_raw WHERE {sql.IN_MONTH}
""" for name, predicate in _RULES.items())


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Write rejected bronze rows and their reasons to a quarantine table, and return it."""
    table = Table(scratch_folder(spark, "quarantine"))
    quarantine(read_table(spark, data_dir, "trips_raw"), table, [month])
    return table.read()


QUARANTINE_REJECTED_TRIPS_SQL = f"""
SELECT *, concat_ws(',', if({sql.IN_MONTH}, NULL, 'month'),
    {", ".join(f"if({predicate}, NULL, '{name}')" for name, predicate in _RULES.items())}) AS reasons
FROM trips_raw WHERE reasons <> ''
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that appear more than once in bronze."""
    return quality.duplicate_trips(read_table(spark, data_dir, "trips_raw"))


DUPLICATE_TRIPS_SQL = f"""
SELECT {sql.TRIP}, count(*) AS copies, count(DISTINCT _source_file) AS source_files,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
    first(_source_file ORDER BY _ingested_at, _source_file) AS first_source_file
FROM trips_raw GROUP BY ALL HAVING copies > 1
"""


def source_file_scorecard(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Count out-of-month, invalid, duplicate and retained rows per source file."""
    return quality.source_file_scorecard(
        read_table(spark, data_dir, "trips_raw"), [month]
    )


SOURCE_FILE_SCORECARD_SQL = f"""
WITH classed AS (
    SELECT _source_file, CASE WHEN NOT {sql.IN_MONTH} THEN 'month' WHEN NOT {sql.IS_VALID} THEN 'rule'
        WHEN row_number() OVER (PARTITION BY {sql.TRIP} ORDER BY _ingested_at, _source_file) > 1
        THEN 'copy' ELSE 'kept' END AS class
    FROM trips_raw)
SELECT _source_file AS source_file, count(*) AS row_count,
    count(*) FILTER (class = 'month') AS out_of_month, count(*) FILTER (class = 'rule') AS invalid,
    count(*) FILTER (class = 'copy') AS duplicates, count(*) FILTER (class = 'kept') AS kept,
    kept / row_count AS pass_rate
FROM classed GROUP BY _source_file
"""


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Reconcile daily bronze amounts with gold revenue, itemizing invalid and duplicate amounts."""
    return quality.revenue_reconciliation(
        read_table(spark, data_dir, "trips_raw"), [month]
    )


REVENUE_RECONCILIATION_SQL = f"""
WITH classed AS (
    SELECT *, CASE WHEN NOT {sql.IS_VALID} THEN 'rule'
        WHEN row_number() OVER (PARTITION BY {sql.TRIP}) > 1 THEN 'copy' ELSE 'kept' END AS class
    FROM trips_raw WHERE {sql.IN_MONTH})
SELECT {sql.DAY} AS trip_date, count(*) AS bronze_rows, coalesce({sql.total()}, 0) AS bronze_amount,
    count(*) FILTER (class = 'rule') AS invalid_rows,
    coalesce({sql.total("if(class = 'rule', total_amount, 0)")}, 0) AS invalid_amount,
    count(*) FILTER (class = 'copy') AS duplicate_rows,
    coalesce({sql.total("if(class = 'copy', total_amount, 0)")}, 0) AS duplicate_amount,
    count(*) FILTER (class = 'kept') AS gold_trips,
    coalesce({sql.total("if(class = 'kept', total_amount, 0)")}, 0) AS gold_revenue
FROM classed GROUP BY ALL
"""


def unmatched_locations(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return location IDs in clean trips that do not resolve to names in the zone lookup."""
    trips = read_clean_trips(spark, data_dir, month)
    return quality.unmatched_locations(trips, read_table(spark, data_dir, "zones"))


UNMATCHED_LOCATIONS_SQL = f"""
SELECT trip_end, location_id, CASE WHEN location_id IS NULL THEN 'null_id'
        WHEN locationid IS NULL THEN 'unlisted' ELSE 'unnamed' END AS problem,
    count(*) AS trip_count, {sql.total()} AS total_revenue
FROM (SELECT unnest(['pickup', 'dropoff']) AS trip_end,
    unnest([pulocationid, dolocationid]) AS location_id, total_amount FROM {sql.CLEAN_TRIPS})
LEFT JOIN zones ON locationid = location_id
WHERE borough IS NULL OR zone IS NULL GROUP BY ALL
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency from dropoff to bronze ingestion, per ingest date and vendor."""
    return feeds.ingest_latency(read_table(spark, data_dir, "trips_raw"))


INGEST_LATENCY_SQL = f"""
SELECT CAST(_ingested_at AS DATE) AS ingest_date, vendor_id, count(*) AS row_count,
    count(*) - count(latency) AS unusable_rows, count(*) FILTER (latency > 172800) AS late_rows,
    {sql.nearest_rank("latency", 50)} AS p50_seconds,
    {sql.nearest_rank("latency", 95)} AS p95_seconds, max(latency) AS max_seconds
FROM (SELECT *, CASE WHEN _ingested_at >= {sql.DROPOFF}
    THEN (epoch_us(_ingested_at) - epoch_us({sql.DROPOFF})) // 1000000 END AS latency
    FROM trips_raw)
GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trip column's null count, distinct count and range, per ingest date."""
    return feeds.column_profile(read_table(spark, data_dir, "trips_raw"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT CAST(_ingested_at AS DATE) AS ingest_date, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, CASE WHEN typeof({name}) IN ('BIGINT', 'DOUBLE')
    THEN TRY_CAST({name} AS DOUBLE) END AS number FROM trips_raw)
GROUP BY ALL
""" for name in TRIP_COLUMNS)


def vendor_feed_gaps(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Find gaps of more than an hour in which a vendor reported no trips."""
    return feeds.vendor_feed_gaps(read_table(spark, data_dir, "trips_raw"), month)


VENDOR_FEED_GAPS_SQL = f"""
SELECT vendor_id, gap_start,
    lead(gap_start) OVER (PARTITION BY vendor_id ORDER BY gap_start) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT vendor_id,
        unnest([{sql.PICKUP}, TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01']) AS gap_start
    FROM trips_raw WHERE {sql.IN_MONTH} AND vendor_id IS NOT NULL)
QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE
"""


def monthly_distribution_drift(
    spark: SparkSession,
    data_dir: str,
    earlier: Month = TARGET_MONTH,
    later: Month = FOLLOWING_MONTH,
) -> DataFrame:
    """Measure distribution drift per feature between two monthly files."""
    return feeds.distribution_drift(
        read_table(spark, data_dir, "trips_monthly"), earlier, later
    )


MONTHLY_DISTRIBUTION_DRIFT_SQL = " UNION ALL ".join(
    f"""
SELECT '{feature}' AS feature, count(*) AS bins, sum(abs(shift)) / 2 AS drift FROM (
    SELECT earlier / nullif(sum(earlier) OVER (), 0)
        - later / nullif(sum(later) OVER (), 0) AS shift
    FROM (SELECT count(*) FILTER (_source_month = '2024-01') AS earlier,
            count(*) FILTER (_source_month = '2024-02') AS later
        FROM trips_monthly WHERE _source_month IN ('2024-01', '2024-02') GROUP BY {bin_expr}))
"""
    for feature, bin_expr in {
        "fare_amount": "floor(fare_amount)",
        "trip_distance": "floor(trip_distance)",
        "passenger_count": "passenger_count",
        "payment_type": "payment_type",
        "pulocationid": "pulocationid",
        "pickup_hour": sql.HOUR,
    }.items()
)


def gold_restatement_history(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return each version of the daily gold totals as restated by late-arriving rows."""
    return feeds.restatement_history(read_table(spark, data_dir, "trips_raw"), [month])


GOLD_RESTATEMENT_HISTORY_SQL = f"""
SELECT DISTINCT {sql.DAY} AS trip_date, first_seen AS known_at,
    CAST(dense_rank() OVER so_far AS INTEGER) AS version_no,
    count(*) OVER (PARTITION BY {sql.DAY}, first_seen) AS new_trips,
    count(*) OVER so_far AS trip_count,
    CAST(sum({sql.to_cents("total_amount")}) OVER so_far AS DOUBLE) / 100 AS total_revenue
FROM {sql.FIRST_SEEN} WINDOW so_far AS (PARTITION BY {sql.DAY} ORDER BY first_seen)
"""
