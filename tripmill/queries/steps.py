"""Individual pipeline steps as standalone queries, for inspecting each step's output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import day_label, month_label
from tripmill.functions.money import exact_mean, exact_sum
from tripmill.functions.trips import (
    ingest_date,
    payment_type_label,
    pickup_hour,
    trip_date,
)
from tripmill.months import Month
from tripmill.operators import cleaning, marts, zones
from tripmill.operators.joins import union_all
from tripmill.plans.lake import Lake
from tripmill.queries import gold, landing, sql
from tripmill.queries.inputs import (
    TARGET_MONTH,
    read_clean_trips,
    read_named_trips,
    read_table,
    stream_table,
    table_location,
)
from tripmill.reporting import preview
from tripmill.schema import (
    ADDED,
    CHARGE_COLUMNS,
    INGESTED_AT,
    MISSING,
    PICKUP,
    RETYPED,
    SOURCE_FILE,
    SOURCE_MONTH,
    business_columns,
)
from tripmill.sources.schema_store import SchemaStore, describe_schema_changes
from tripmill.sources.scratch import scratch_folder
from tripmill.sources.tables import Table
from tripmill.streaming.bronze import with_lineage
from tripmill.streaming.files import AppendOnlyTable, upsert_aggregate

_TABLES = (
    "trips_raw",
    "trips_monthly",
    "trips_reissued",
    "trips_legacy",
    "trips_extended",
    "zones",
    "zone_updates",
    "zone_csv_lines",
)


# Reading and writing


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bronze table."""
    return read_table(spark, data_dir, "trips_raw")


TABLE_SCAN_SQL = "SELECT * FROM trips_raw"


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table."""
    return union_all(
        read_table(spark, data_dir, table_name).agg(
            F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table_name in _TABLES
    )


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _TABLES
)


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bronze rows by ingestion time."""
    bronze_df = table_scan(spark, data_dir)
    return preview(bronze_df, order=[INGESTED_AT, *bronze_df.columns])


PREVIEW_BRONZE_SQL = f"""
SELECT {sql.TRIP}, _ingested_at, _source_file FROM (
    SELECT _ingested_at, * EXCLUDE (_ingested_at) FROM trips_raw ORDER BY ALL NULLS FIRST LIMIT 5)
"""


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly trips to a table, overwrite it with the reissued trips and read it back."""
    table = Table(scratch_folder(spark, "table"))
    for table_name in ("trips_monthly", "trips_reissued"):
        table.replace(read_table(spark, data_dir, table_name))
    return table.read()


TABLE_OVERWRITE_SQL = "SELECT * FROM trips_reissued"


def land_by_day(spark: SparkSession, data_dir: str, times: int = 1) -> DataFrame:
    """Land the monthly files, partitioned by source month and pickup date, and read them back."""
    landing = Lake.at(scratch_folder(spark, "lake")).landing
    for _ in range(times):
        landing.write(read_table(spark, data_dir, "trips_monthly"))
    return landing.read()


LAND_BY_DAY_SQL = f"""
SELECT {sql.TRIP}, _source_month AS source_month, {sql.DAY} AS pickup_date FROM trips_monthly
"""


def reland_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the same files twice and return the result, to show that the write is idempotent."""
    return land_by_day(spark, data_dir, times=2)


RELAND_IDEMPOTENT_SQL = LAND_BY_DAY_SQL


def distinct_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly files' distinct pickup dates, including out-of-month dates and null."""
    return rows_per_day(spark, data_dir).select("pickup_date")


DISTINCT_PICKUP_DATES_SQL = (
    f"SELECT DISTINCT {sql.DAY} AS pickup_date FROM trips_monthly"
)


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the monthly files by pickup date, before cleaning."""
    return _count_rows_by(
        read_table(spark, data_dir, "trips_monthly"), trip_date().alias("pickup_date")
    )


ROWS_PER_DAY_SQL = f"""
SELECT {sql.DAY} AS pickup_date, count(*) AS row_count FROM trips_monthly GROUP BY ALL
"""


# Streaming and lineage


def stream_file_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `rows_per_day` from a streaming file source."""
    table = Table(scratch_folder(spark, "rows-per-day"))
    counts_df = _count_rows_by(
        stream_table(spark, data_dir, "trips_monthly"), trip_date().alias("pickup_date")
    )
    upsert_aggregate(counts_df, table, ["pickup_date"], table.folder / "_checkpoint")
    return table.read()


STREAM_FILE_SOURCE_SQL = ROWS_PER_DAY_SQL


def stream_append_sink(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Stream the monthly files into an append-only table and read it back."""
    root = scratch_folder(spark, "appended")
    table = AppendOnlyTable(root / "table", root / "checkpoint")
    for _ in range(runs):
        table.append(stream_table(spark, data_dir, "trips_monthly"))
    return table.read()


STREAM_APPEND_SINK_SQL = "SELECT * FROM trips_monthly"


def stream_incremental_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append stream twice; the second run resumes from the checkpoint with no new files."""
    return stream_append_sink(spark, data_dir, runs=2)


STREAM_INCREMENTAL_RESUME_SQL = STREAM_APPEND_SINK_SQL


def stream_schema_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the monthly files' schema, then report schema drift in the newer files."""
    store = SchemaStore(scratch_folder(spark, "schema"))
    for name in ("trips_monthly", "trips_extended"):
        store.track(
            table_location(spark, data_dir, name), allow=[ADDED, MISSING, RETYPED]
        )
    return describe_schema_changes(
        name, read_table(spark, data_dir, name), store.latest_changes()
    )


STREAM_SCHEMA_TRACKING_SQL = f"""
SELECT * FROM ({landing.SCHEMA_DRIFT_REPORT_SQL}) WHERE source_table = 'trips_extended'
"""


def lineage_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null and distinct ingestion timestamps per source month."""
    lineage_df = with_lineage(read_table(spark, data_dir, "trips_monthly"))
    return lineage_df.groupBy(F.col(SOURCE_MONTH).alias("source_month")).agg(
        F.count(INGESTED_AT).alias("stamped_rows"),
        F.count_distinct(INGESTED_AT).alias("stamps"),
    )


LINEAGE_INGESTED_AT_SQL = """
SELECT _source_month AS source_month, count(*) AS stamped_rows, CAST(1 AS BIGINT) AS stamps
FROM trips_monthly GROUP BY ALL
"""


def lineage_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the monthly files by source file name."""
    lineage_df = with_lineage(read_table(spark, data_dir, "trips_monthly"))
    return _count_rows_by(
        lineage_df, F.substring_index(SOURCE_FILE, "/", -1).alias("file_name")
    )


# Cleaning


def filter_month(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return bronze rows with a pickup in the given month."""
    return table_scan(spark, data_dir).filter(cleaning.in_months([month]))


FILTER_MONTH_SQL = f"SELECT * FROM trips_raw WHERE {sql.IN_MONTH}"


def rule_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows where dropoff is after pickup."""
    return table_scan(spark, data_dir).filter(cleaning.TRIP_RULES["time_order"])


RULE_TIME_ORDER_SQL = f"SELECT * FROM trips_raw WHERE {sql.DROPOFF} > {sql.PICKUP}"


def rule_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a non-negative distance."""
    return table_scan(spark, data_dir).filter(cleaning.TRIP_RULES["distance"])


RULE_DISTANCE_SQL = "SELECT * FROM trips_raw WHERE trip_distance >= 0"


def rule_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a non-negative fare."""
    return table_scan(spark, data_dir).filter(cleaning.TRIP_RULES["fare"])


RULE_FARE_SQL = "SELECT * FROM trips_raw WHERE fare_amount >= 0"


def rule_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with at least one passenger."""
    return table_scan(spark, data_dir).filter(cleaning.TRIP_RULES["passengers"])


RULE_PASSENGERS_SQL = "SELECT * FROM trips_raw WHERE passenger_count >= 1"


def valid_trips(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the month's rows that pass all validation rules, including duplicates."""
    return cleaning.passing_rows(table_scan(spark, data_dir), [month])


VALID_TRIPS_SQL = f"SELECT * FROM {sql.PASSING_ROWS}"


def without_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bronze business columns, which form the deduplication key."""
    bronze_df = table_scan(spark, data_dir)
    return bronze_df.select(business_columns(bronze_df))


WITHOUT_LINEAGE_SQL = f"SELECT {sql.TRIP} FROM trips_raw"


def dedup_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze without validating it, keeping the earliest ingested record per trip."""
    return cleaning.earliest_copies(table_scan(spark, data_dir))


DEDUP_BUSINESS_SQL = f"""
SELECT * FROM trips_raw
QUALIFY row_number() OVER (PARTITION BY {sql.TRIP} ORDER BY _ingested_at, _source_file) = 1
"""


# Enrichment


def zone_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that reference each zone, in its pickup and dropoff roles."""
    bronze_df = table_scan(spark, data_dir)
    lookup_df = read_table(spark, data_dir, "zones")
    return union_all(
        zones.alias_zone_lookup(lookup_df, trip_end)
        .join(_count_rows_by(bronze_df, join_key), join_key)
        .select(F.lit(trip_end), "*")
        .toDF("trip_end", "location_id", "borough", "zone", "row_count")
        for trip_end, join_key in zones.TRIP_ENDS.items()
    )


ZONE_ROLES_SQL = """
SELECT trip_end, location_id, borough, zone, count(*) AS row_count
FROM (SELECT unnest(['pickup', 'dropoff']) AS trip_end,
    unnest([pulocationid, dolocationid]) AS location_id FROM trips_raw)
JOIN zones ON locationid = location_id GROUP BY ALL
"""


def join_pickup_zone(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Enrich clean trips with the pickup borough and zone."""
    return read_named_trips(spark, data_dir, month, "pickup")


JOIN_PICKUP_ZONE_SQL = f"""
SELECT pulocationid, * EXCLUDE (pulocationid, dropoff_borough, dropoff_zone) FROM {sql.with_zone_names()}
"""


def join_dropoff_zone(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Enrich clean trips with the dropoff borough and zone."""
    return read_named_trips(spark, data_dir, month, "dropoff")


JOIN_DROPOFF_ZONE_SQL = f"""
SELECT dolocationid, * EXCLUDE (dolocationid, pickup_borough, pickup_zone) FROM {sql.with_zone_names()}
"""


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by payment type code and label."""
    return _count_rows_by(
        table_scan(spark, data_dir), "payment_type", payment_type_label()
    )


PAYMENT_LABEL_SQL = f"""
SELECT payment_type, {sql.PAYMENT_LABEL} AS payment_type_label, count(*) AS row_count
FROM trips_raw GROUP BY ALL
"""


# Date keys, rounding and sorting


def rows_by_trip_and_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by trip date and ingestion date."""
    return _count_rows_by(table_scan(spark, data_dir), trip_date(), ingest_date())


ROWS_BY_TRIP_AND_INGEST_DATE_SQL = f"""
SELECT {sql.DAY} AS trip_date, CAST(_ingested_at AS DATE) AS ingest_date, count(*) AS row_count
FROM trips_raw GROUP BY ALL
"""


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by pickup year and month, which exposes out-of-range dates."""
    date_parts = F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias(
        "pickup_month"
    )
    return _count_rows_by(table_scan(spark, data_dir), *date_parts)


ROWS_BY_MONTH_SQL = f"""
SELECT CAST(year({sql.PICKUP}) AS INTEGER) AS pickup_year,
    CAST(month({sql.PICKUP}) AS INTEGER) AS pickup_month, count(*) AS row_count
FROM trips_raw GROUP BY ALL
"""


def rows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by pickup hour."""
    return _count_rows_by(table_scan(spark, data_dir), pickup_hour())


ROWS_BY_HOUR_SQL = f"""
SELECT {sql.HOUR} AS pickup_hour, count(*) AS row_count FROM trips_raw GROUP BY ALL
"""


def rows_by_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by the month and day labels used to name source batches."""
    return _count_rows_by(table_scan(spark, data_dir), trip_date()).select(
        month_label("trip_date").alias("month_label"),
        day_label("trip_date").alias("day_label"),
        "row_count",
    )


ROWS_BY_PERIOD_LABEL_SQL = f"""
SELECT strftime({sql.PICKUP}, '%Y-%m') AS month_label,
    strftime({sql.PICKUP}, '%Y-%m-%d') AS day_label, count(*) AS row_count
FROM trips_raw GROUP BY ALL
"""


def charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of each bronze charge per vendor, exact to two decimal places."""
    charges_df = table_scan(spark, data_dir).unpivot(
        "vendor_id", list(CHARGE_COLUMNS), "charge", "amount"
    )
    return charges_df.groupBy("vendor_id", "charge").agg(
        exact_sum("amount").alias("amount_sum"),
        exact_mean("amount").alias("avg_amount"),
    )


CHARGE_TOTALS_SQL = f"""
SELECT vendor_id, charge, {sql.total("amount")} AS amount_sum, {sql.mean("amount")} AS avg_amount
FROM trips_raw UNPIVOT INCLUDE NULLS (amount FOR charge IN ({", ".join(CHARGE_COLUMNS)})) GROUP BY ALL
"""


def sort_by_key(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the daily summary sorted by date."""
    summary_df = marts.DAILY_SUMMARY.aggregate(read_clean_trips(spark, data_dir, month))
    return summary_df.orderBy(marts.DAILY_SUMMARY.order())


SORT_BY_KEY_SQL = f"{gold.DAILY_SUMMARY_SQL} ORDER BY trip_date"


def sort_by_measure(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return revenue by zone in descending order of revenue."""
    revenue_df = marts.REVENUE_BY_ZONE.aggregate(
        read_named_trips(spark, data_dir, month, "pickup")
    )
    return revenue_df.orderBy(marts.REVENUE_BY_ZONE.order())


SORT_BY_MEASURE_SQL = f"""
{gold.REVENUE_BY_ZONE_SQL} ORDER BY total_revenue DESC, pickup_borough, pickup_zone
"""


def _count_rows_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
