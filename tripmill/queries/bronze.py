"""Queries that ingest landed files into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.money import exact_sum_or_zero
from tripmill.months import Month
from tripmill.operators.joins import union_all
from tripmill.plans.lake import Lake
from tripmill.queries import sql
from tripmill.queries.inputs import TARGET_MONTH, read_table
from tripmill.schema import SOURCE_MONTH, business_columns
from tripmill.sources.scratch import scratch_folder


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, stream them into bronze and return the bronze table."""
    lake = Lake.at(scratch_folder(spark, "lake"))
    lake.landing.write(read_table(spark, data_dir, "trips_monthly"))
    lake.bronze.ingest()
    return lake.bronze.read()


def bronze_resume(
    spark: SparkSession, data_dir: str, first: Month = TARGET_MONTH
) -> DataFrame:
    """Return bronze totals after each of three runs: one month, the other months, no new files."""
    lake = Lake.at(scratch_folder(spark, "lake"))
    source = read_table(spark, data_dir, "trips_monthly")
    is_first = F.col(SOURCE_MONTH) == str(first)
    run_stats, previous_count = [], 0
    for run_no, batch in enumerate(
        [source.filter(is_first), source.filter(~is_first), None], 1
    ):
        if batch is not None:
            lake.landing.write(batch)
        report = lake.bronze.ingest()
        # A DataFrame's file listing is fixed at creation, so later runs do not affect it.
        run_stats.append(
            lake.bronze.read().agg(
                F.lit(run_no).alias("run_no"),
                (F.count("*") - previous_count).alias("rows_appended"),
                F.count("*").alias("rows_total"),
                exact_sum_or_zero("total_amount").alias("amount_sum"),
            )
        )
        previous_count = report.row_count
    return union_all(run_stats)


BRONZE_RESUME_SQL = f"""
SELECT 1 AS run_no, count(*) AS rows_appended, count(*) AS rows_total,
    coalesce({sql.total()}, 0) AS amount_sum
FROM trips_monthly WHERE _source_month = '2024-01'
UNION ALL
SELECT 2, count(*) FILTER (_source_month <> '2024-01'), count(*), coalesce({sql.total()}, 0)
FROM trips_monthly
UNION ALL
SELECT 3, 0, count(*), coalesce({sql.total()}, 0) FROM trips_monthly
"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files, then one with new columns, and return bronze's business columns."""
    lake = Lake.at(scratch_folder(spark, "lake"), evolve_schema=True)
    for name in ("trips_monthly", "trips_extended"):
        source = read_table(spark, data_dir, name)
        lake.landing.write(source, replace=True)
        lake.bronze.ingest()
    # An empty source writes no landing files, so its columns may be missing from bronze.
    df = union_all([lake.bronze.read(), source.limit(0)])
    return df.select(business_columns(df))


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
SELECT {sql.TRIP}, access_fee, driver_note
FROM (SELECT * FROM trips_monthly UNION ALL BY NAME SELECT * FROM trips_extended)
"""
