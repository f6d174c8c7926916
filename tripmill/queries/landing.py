"""Queries for the source files and the landing directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.analytics.feeds import pickup_months
from tripmill.functions.trips import trip_date
from tripmill.operators import changes
from tripmill.operators.joins import null_safe_join
from tripmill.plans.all_layers import run_landing_stage
from tripmill.queries import sql
from tripmill.queries.inputs import read_table
from tripmill.schema import SOURCE_MONTH, TRIP_COLUMNS
from tripmill.sources.landing import DAY_KEY, Landing
from tripmill.sources.monthly import union_sources, conform_schema
from tripmill.sources.schema_store import SchemaStore
from tripmill.sources.scratch import scratch_folder

CONFORMED_LEGACY = f"""(
SELECT * REPLACE (
        {sql.timestamp_from_text(sql.PICKUP)} AS {sql.PICKUP},
        {sql.timestamp_from_text(sql.DROPOFF)} AS {sql.DROPOFF},
        CAST(payment_type AS BIGINT) AS payment_type,
        CASE WHEN passenger_count = floor(passenger_count)
            THEN TRY_CAST(passenger_count AS BIGINT) END AS passenger_count),
    CAST(NULL AS DOUBLE) AS airport_fee, trips_legacy AS original
FROM trips_legacy)"""


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pickup months in each monthly file, across all schema versions."""
    table_names = ("trips_legacy", "trips_monthly", "trips_extended")
    return pickup_months(
        union_sources(read_table(spark, data_dir, name) for name in table_names)
    )


SCAN_MONTHS_SQL = f"""
SELECT _source_month AS source_month, strftime({sql.PICKUP}, '%Y-%m') AS pickup_month,
    strftime({sql.PICKUP}, '%Y-%m') IS DISTINCT FROM _source_month AS stray,
    count(*) AS row_count, count(DISTINCT {sql.DAY}) AS pickup_dates,
    {sql.total()} AS amount_sum, {sql.total("airport_fee")} AS airport_fee_sum
FROM (SELECT * FROM {CONFORMED_LEGACY} UNION ALL BY NAME SELECT * FROM trips_monthly
    UNION ALL BY NAME SELECT * FROM trips_extended)
GROUP BY ALL
"""


def conform_legacy_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy file to the current schema, listing the columns that failed to cast."""
    return conform_schema(read_table(spark, data_dir, "trips_legacy")).select(
        *TRIP_COLUMNS, "unreadable"
    )


CONFORM_LEGACY_MONTH_SQL = f"""
SELECT {sql.TRIP}, nullif(concat_ws(',',
    if(passenger_count IS NULL AND original.passenger_count IS NOT NULL, 'passenger_count', NULL),
    if({sql.DROPOFF} IS NULL AND original.{sql.DROPOFF} IS NOT NULL, '{sql.DROPOFF}', NULL),
    if({sql.PICKUP} IS NULL AND original.{sql.PICKUP} IS NOT NULL, '{sql.PICKUP}', NULL)
    ), '') AS unreadable
FROM {CONFORMED_LEGACY}
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the legacy and extended files against the stored monthly schema."""
    store = SchemaStore(scratch_folder(spark, "schema"))
    store.save(read_table(spark, data_dir, "trips_monthly").schema)
    table_names = ("trips_legacy", "trips_extended")
    return store.drift_report(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


SCHEMA_DRIFT_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, column_name,
    CASE WHEN s.kind IS NULL THEN 'added' WHEN f.kind IS NULL THEN 'missing'
        ELSE 'retyped' END AS change,
    s.kind AS stored_type, f.kind AS found_type, coalesce(filled, 0) AS filled_rows
FROM {sql.column_types("trips_monthly")} s FULL JOIN {sql.column_types(table)} f USING (column_name)
LEFT JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
    INTO NAME counted VALUE filled) ON lower(counted) = column_name
WHERE s.kind IS DISTINCT FROM f.kind
""" for table in ("trips_legacy", "trips_extended"))


def land_months_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files and compute daily totals from the landed data."""
    landing = Landing(scratch_folder(spark, "landing"))
    run_landing_stage(read_table(spark, data_dir, "trips_monthly"), landing)
    return landing.day_totals()


LAND_MONTHS_BY_DAY_SQL = f"""
SELECT _source_month AS source_month, {sql.DAY} AS pickup_date, count(*) AS row_count,
    {sql.total()} AS amount_sum
FROM trips_monthly GROUP BY ALL
"""


def reland_reissued_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, overwrite the reissued days and return the resulting daily totals."""
    landing = _land_monthly_files(spark, data_dir)
    reissue = read_table(spark, data_dir, "trips_reissued")
    run_landing_stage(reissue, landing, replace=True)
    reissued_days = reissue.select(SOURCE_MONTH, trip_date(), F.lit(True)).toDF(
        *DAY_KEY, "reissued"
    )
    daily_totals = null_safe_join(
        landing.day_totals(), reissued_days.distinct(), DAY_KEY, "left"
    )
    return daily_totals.fillna({"reissued": False})


RELAND_REISSUED_DAYS_SQL = f"""
SELECT _source_month AS source_month, {sql.DAY} AS pickup_date, count(*) AS row_count,
    {sql.total()} AS amount_sum, reissued
FROM (SELECT *, true AS reissued FROM trips_reissued
    UNION ALL SELECT *, false FROM trips_monthly m WHERE NOT {sql.is_reissued("m")})
GROUP BY ALL
"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips added or removed by the reissued data."""
    versions = (
        read_table(spark, data_dir, name)
        for name in ("trips_monthly", "trips_reissued")
    )
    return changes.reissue_diff(*versions)


REISSUE_DIFF_SQL = f"""
SELECT _source_month AS source_month, {sql.TRIP},
    count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, true AS is_new FROM trips_reissued
    UNION ALL SELECT *, false FROM trips_monthly m WHERE {sql.is_reissued("m")})
GROUP BY ALL HAVING old_copies <> new_copies
"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files and return an inventory, including out-of-month and missing days."""
    return _land_monthly_files(spark, data_dir).inventory()


def landing_day_slice(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 31)
) -> DataFrame:
    """Land the monthly files and read the raw rows for one pickup date."""
    return _land_monthly_files(spark, data_dir).read_day(day)


LANDING_DAY_SLICE_SQL = (
    f"SELECT {sql.TRIP} FROM trips_monthly WHERE {sql.DAY} = '2024-01-31'"
)


def _land_monthly_files(spark: SparkSession, data_dir: str) -> Landing:
    landing = Landing(scratch_folder(spark, "landing"))
    landing.write(read_table(spark, data_dir, "trips_monthly"))
    return landing
