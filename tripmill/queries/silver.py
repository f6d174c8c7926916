"""Full builds and incremental updates of the silver table.

The incremental queries replay bronze's ingestion history: rows ingested before a cutoff form
the initial load, and the remaining rows are then applied to the stored table.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import month_label
from tripmill.functions.measures import measures
from tripmill.functions.money import exact_sum_or_zero
from tripmill.months import Month
from tripmill.operators.zones import merge_zone_updates
from tripmill.plans import silver_updates
from tripmill.plans.corrections import RideVersions
from tripmill.plans.silver import LOAD_NO, Silver, rebuild_silver
from tripmill.queries import sql
from tripmill.queries.inputs import (
    FOLLOWING_MONTH,
    SECOND_LOAD_FROM,
    TARGET_MONTH,
    ingested_before,
    read_table,
)
from tripmill.schema import TRIP_COLUMNS, ZONE_NAME_COLUMNS
from tripmill.sources.scratch import scratch_folder


def build_silver(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Write the month's clean trips to silver with lineage and zone names, and return them."""
    bronze, zones = _read_bronze_and_zones(spark, data_dir)
    return _build_silver(bronze, zones, [month]).read().drop(LOAD_NO, "trip_date")


BUILD_SILVER_SQL = f"""
SELECT dolocationid, pulocationid, * EXCLUDE (dolocationid, pulocationid)
FROM {sql.with_zone_names(sql.PASSING_ROWS)}
QUALIFY row_number() OVER (PARTITION BY {sql.TRIP} ORDER BY _ingested_at, _source_file) = 1
"""


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    month: Month = TARGET_MONTH,
    cutoff: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Build silver, merge new rows, and return each trip with the `load_no` that inserted it."""
    bronze, zones = _read_bronze_and_zones(spark, data_dir)
    silver = _build_silver(bronze.filter(ingested_before(cutoff)), zones, [month])
    silver_updates.merge_new_rows(bronze, zones, silver)
    return silver.read().select(
        *TRIP_COLUMNS, *ZONE_NAME_COLUMNS, F.col(LOAD_NO).alias("load_no")
    )


SILVER_INCREMENTAL_MERGE_SQL = f"""
SELECT * EXCLUDE (first_seen), if(first_seen < '2024-01-20', 1, 2) AS load_no
FROM {sql.with_zone_names(sql.FIRST_SEEN)}
"""


def silver_backfill_month(
    spark: SparkSession,
    data_dir: str,
    months: Collection[Month] = (TARGET_MONTH, FOLLOWING_MONTH),
    backfill: Month = TARGET_MONTH,
    cutoff: date = date(2024, 2, 4),
) -> DataFrame:
    """Backfill one month of a multi-month silver table and return the table's daily totals."""
    bronze, zones = _read_bronze_and_zones(spark, data_dir)
    silver = _build_silver(bronze.filter(ingested_before(cutoff)), zones, months)
    silver_updates.backfill_month(bronze, zones, silver, backfill)
    daily_totals = (
        silver.read().groupBy("trip_date").agg(*measures("trip_count", "total_revenue"))
    )
    trip_month = month_label("trip_date").alias("trip_month")
    return daily_totals.select("trip_date", trip_month, "trip_count", "total_revenue")


SILVER_BACKFILL_MONTH_SQL = f"""
SELECT {sql.DAY} AS trip_date, strftime({sql.PICKUP}, '%Y-%m') AS trip_month,
    count(*) AS trip_count, {sql.total()} AS total_revenue
FROM (SELECT DISTINCT {sql.TRIP} FROM trips_raw WHERE {sql.IS_VALID} AND ({sql.IN_MONTH}
    OR strftime({sql.PICKUP}, '%Y-%m') = '2024-02' AND _ingested_at < '2024-02-04'))
GROUP BY ALL
"""


def silver_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    month: Month = TARGET_MONTH,
    cutoff: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Upsert two loads and return the current version of each ride."""
    bronze = read_table(spark, data_dir, "trips_raw")
    versions = RideVersions(scratch_folder(spark, "ride-versions"))
    versions.upsert(bronze.filter(ingested_before(cutoff)), [month])
    versions.upsert(bronze.filter(~ingested_before(cutoff)), [month])
    return versions.current()


SILVER_APPLY_CORRECTIONS_SQL = f"""
SELECT *, count(*) OVER ride - count(*) OVER (ride ORDER BY first_seen DESC) AS superseded
FROM {sql.FIRST_SEEN}
WINDOW ride AS (PARTITION BY vendor_id, {sql.PICKUP}, {sql.DROPOFF}, pulocationid, dolocationid)
QUALIFY first_seen = max(first_seen) OVER ride
"""


def silver_retract_delivery(
    spark: SparkSession,
    data_dir: str,
    month: Month = TARGET_MONTH,
    ingest_date: date = date(2024, 1, 28),
) -> DataFrame:
    """Retract one delivery from silver and summarize the deleted and remaining trips per day."""
    bronze = read_table(spark, data_dir, "trips_raw")
    silver = _build_silver(bronze, None, [month])
    deleted = silver_updates.retract_delivery(bronze, None, silver, ingest_date)
    remaining = (
        silver.read()
        .groupBy("trip_date")
        .agg(
            F.count("*").alias("trips_left"),
            exact_sum_or_zero("total_amount").alias("revenue_left"),
        )
    )
    return deleted.join(remaining, "trip_date", "full").fillna(0)


SILVER_RETRACT_DELIVERY_SQL = f"""
SELECT {sql.DAY} AS trip_date, count(*) FILTER (gone) AS trips_deleted,
    count(*) FILTER (NOT gone) AS trips_left,
    coalesce({sql.total("if(gone, NULL, total_amount)")}, 0) AS revenue_left
FROM (SELECT {sql.TRIP}, bool_and(CAST(_ingested_at AS DATE) = '2024-01-28') AS gone
    FROM {sql.PASSING_ROWS} GROUP BY ALL)
GROUP BY ALL
"""


def silver_refresh_zone_names(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Apply zone lookup updates to silver and return the trips whose zone names changed."""
    bronze, zones = _read_bronze_and_zones(spark, data_dir)
    silver = _build_silver(bronze, zones, [month])
    revised_zones = merge_zone_updates(
        zones, read_table(spark, data_dir, "zone_updates")
    )
    return silver_updates.refresh_zone_names(revised_zones, silver).select(
        *TRIP_COLUMNS, *ZONE_NAME_COLUMNS
    )


SILVER_REFRESH_ZONE_NAMES_SQL = f"""
SELECT * FROM {sql.with_zone_names(zones=sql.REVISED_ZONES)} EXCEPT SELECT * FROM {sql.with_zone_names()}
"""


def _read_bronze_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trips_raw"), read_table(
        spark, data_dir, "zones"
    )


def _build_silver(
    bronze: DataFrame, zones: DataFrame | None, months: Collection[Month]
) -> Silver:
    silver = Silver(scratch_folder(bronze.sparkSession, "silver"))
    rebuild_silver(bronze, zones, silver, months)
    return silver
