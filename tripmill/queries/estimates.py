"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import estimates
from tripmill.months import Month
from tripmill.operators.cleaning import in_months
from tripmill.queries import sql
from tripmill.queries.inputs import TARGET_MONTH, read_clean_trips, read_table
from tripmill.sources.scratch import scratch_folder
from tripmill.sources.tables import Table


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Estimate the median and tail fare quantiles per pickup location."""
    return estimates.fare_quantiles(read_clean_trips(spark, data_dir, month))


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Write daily sketches of bronze and use them to estimate distinct trip and route counts."""
    bronze = read_table(spark, data_dir, "trips_raw").filter(in_months([month]))
    sketches = Table(scratch_folder(spark, "daily-sketches"))
    sketches.replace(estimates.daily_sketches(bronze))
    return estimates.distinct_counts(sketches.read())


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the heavy-hitter routes, estimated to account for at least 0.2% of trips each."""
    return estimates.heavy_hitter_routes(read_clean_trips(spark, data_dir, month))


APPROX_HEAVY_ROUTES_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS est_trips,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_trips
FROM {sql.CLEAN_TRIPS} WHERE {sql.HAS_ROUTE} GROUP BY pulocationid, dolocationid
QUALIFY est_trips >= 0.002 * total_trips
"""


def sampled_hourly_estimate(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Estimate hourly demand and median fare from a deterministic 10% sample of clean trips."""
    return estimates.sampled_hourly_estimate(read_clean_trips(spark, data_dir, month))
