"""End-to-end pipeline queries, from the monthly source files to the gold layer."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.months import Month
from tripmill.operators.cleaning import fails
from tripmill.operators.joins import union_all
from tripmill.operators.marts import MARTS, union_gold_tables
from tripmill.plans import all_layers, reissues
from tripmill.plans.lake import BRONZE_NAME, SILVER_NAME, ZONES_NAME, Lake
from tripmill.plans.quarantine import quarantine
from tripmill.plans.zone_lookup import apply_zone_updates, store_zones
from tripmill.queries import gold, landing, sql
from tripmill.queries.inputs import (
    SECOND_LOAD_FROM,
    TARGET_MONTH,
    ingested_before,
    read_table,
)
from tripmill.schema import (
    DROPOFF,
    HAS_UNREADABLE,
    PICKUP,
    SOURCE_FILE,
    SOURCE_MONTH,
    TRIP_COLUMNS,
    raw_column,
)
from tripmill.sources.monthly import union_sources
from tripmill.sources.scratch import materialize, scratch_folder
from tripmill.streaming.files import read_file_stream

_LEGACY_MONTH = Month(2023, 12)


def run_all_layers(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Run the full pipeline on the monthly files and return totals for each output table."""
    source, zones = (
        read_table(spark, data_dir, name) for name in ("trips_monthly", "zones")
    )
    root = scratch_folder(spark, "lake")
    return all_layers.run_all_layers(
        source, zones, root, [month], retry_delay_seconds=0
    ).totals()


RUN_ALL_LAYERS_SQL = f"""
WITH clean AS (SELECT DISTINCT {sql.TRIP} FROM trips_monthly WHERE {sql.IN_MONTH} AND {sql.IS_VALID}),
silver AS {sql.with_zone_names("clean")},
sizes(table_name, row_count) AS (
    SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'daily_summary', count(DISTINCT {sql.DAY}) FROM silver
    UNION ALL SELECT 'revenue_by_zone', count(DISTINCT [pickup_borough, pickup_zone]) FROM silver
    UNION ALL SELECT 'hourly_patterns', count(DISTINCT {sql.HOUR}) FROM silver
    UNION ALL SELECT 'payment_type_breakdown', count(DISTINCT {sql.PAYMENT_LABEL}) FROM silver)
SELECT unnest(['landing', 'bronze']) AS table_name, count(*) AS row_count, count(*) AS trip_count,
    coalesce({sql.total()}, 0) AS amount_sum
FROM trips_monthly
UNION ALL
SELECT *, (SELECT count(*) FROM silver), (SELECT coalesce({sql.total()}, 0) FROM silver) FROM sizes
"""


def update_all_layers(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return the gold tables after a full load and an incremental load of late rows and new files.

    The full load reads the month's file without its evening dropoffs, which arrive late.
    """
    source, zones = (
        read_table(spark, data_dir, name) for name in ("trips_monthly", "zones")
    )
    root = scratch_folder(spark, "lake")
    is_late = fails((F.col(SOURCE_MONTH) == str(month)) & (F.hour(DROPOFF) < 21))
    all_layers.run_all_layers(
        source.filter(~is_late), zones, root, [month], retry_delay_seconds=0
    )
    lake = all_layers.update_all_layers(
        source.filter(is_late), root, retry_delay_seconds=0
    )
    return union_gold_tables(lake.gold.read())


UPDATE_ALL_LAYERS_SQL = (
    f"WITH trips_raw AS (SELECT * FROM trips_monthly) {gold.BUILD_GOLD_SQL}"
)


def apply_reissue(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Run a full load, apply reissued data for some of its days, and return the gold tables."""
    source, zones = (
        read_table(spark, data_dir, name) for name in ("trips_monthly", "zones")
    )
    root = scratch_folder(spark, "lake")
    lake = all_layers.run_all_layers(
        source, zones, root, [month], retry_delay_seconds=0
    )
    reissues.apply_reissue(read_table(spark, data_dir, "trips_reissued"), lake)
    return union_gold_tables(lake.gold.read())


APPLY_REISSUE_SQL = f"""
WITH trips_raw AS (
    SELECT * FROM trips_reissued
    UNION ALL SELECT * FROM trips_monthly m WHERE NOT {sql.is_reissued("m")})
{gold.BUILD_GOLD_SQL}
"""


def preserve_raw_values(
    spark: SparkSession, data_dir: str, month: Month = _LEGACY_MONTH
) -> DataFrame:
    """Return quarantined bronze rows from the legacy-schema file with their raw source values."""
    lake = Lake.at(scratch_folder(spark, "lake"))
    for name in ("trips_monthly", "trips_legacy"):
        source = union_sources([read_table(spark, data_dir, name)])
        lake.landing.write(source)
        lake.bronze.ingest()
    # An empty source writes no landing file, so its columns may be missing from the bronze schema.
    bronze = union_all([lake.bronze.read(), source.drop(SOURCE_MONTH).limit(0)])
    quarantine(
        bronze.filter(F.col(HAS_UNREADABLE).isNotNull()), lake.quarantine, [month]
    )
    return lake.quarantine.read().select(
        *TRIP_COLUMNS,
        "reasons",
        raw_column(PICKUP),
        raw_column(DROPOFF),
        F.col(raw_column("passenger_count")).cast("double"),
        HAS_UNREADABLE,
        SOURCE_FILE,
    )


# Selects every column except the landing file path.
QUARANTINED_RAW_VALUES_SQL = f"""
SELECT {sql.TRIP}, concat_ws(',',
        if(strftime({sql.PICKUP}, '%Y-%m') = '2023-12', NULL, 'month'),
        if({sql.DROPOFF} > {sql.PICKUP}, NULL, 'time_order'),
        if(trip_distance >= 0, NULL, 'distance'), if(fare_amount >= 0, NULL, 'fare'),
        if(passenger_count >= 1, NULL, 'passengers')) AS reasons,
    original.{sql.PICKUP} AS _raw_pickup, original.{sql.DROPOFF} AS _raw_dropoff,
    original.passenger_count AS _raw_passenger_count,
    {sql.PICKUP} IS NULL AND _raw_pickup IS NOT NULL
        OR {sql.DROPOFF} IS NULL AND _raw_dropoff IS NOT NULL
        OR passenger_count IS NULL AND _raw_passenger_count IS NOT NULL AS _has_unreadable
FROM {landing.CONFORMED_LEGACY} WHERE reasons <> ''
"""


def serve_layers_by_name(
    spark: SparkSession,
    data_dir: str,
    month: Month = TARGET_MONTH,
    cutoff: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Return row and trip counts per catalog table after each of two loads."""
    root = scratch_folder(spark, "lake")
    namespace = f"lake_{uuid.uuid4().hex}"
    location = (root / "schema").uri().replace("'", r"\'")
    spark.sql(f"CREATE SCHEMA {namespace} LOCATION '{location}'")
    lake = Lake.serve(root, namespace)
    raw = read_table(spark, data_dir, "trips_raw")

    def run_load(run_no: int, batch: DataFrame) -> DataFrame:
        # These rows already have lineage columns, so they bypass the landing layer.
        batch.write.mode("append").parquet((root / "inbox").path)
        lake.bronze.table.append(read_file_stream(root / "inbox"))
        all_layers.run_silver_stage(lake, [month])
        lake.gold.refresh(lake.silver, everything=True)
        counts = _catalog_table_counts(spark, namespace)
        return materialize(
            counts.select(F.lit(run_no).alias("run_no"), "*"), "table-sizes"
        )

    store_zones(read_table(spark, data_dir, "zones"), lake.zones)
    initial_counts = run_load(1, raw.filter(ingested_before(cutoff)))
    apply_zone_updates(read_table(spark, data_dir, "zone_updates"), lake.zones)
    return initial_counts.union(run_load(2, raw.filter(~ingested_before(cutoff))))


SERVE_LAYERS_BY_NAME_SQL = " UNION ALL ".join(
    f"""(
WITH loaded AS (SELECT * FROM trips_raw WHERE {load_filter}),
clean AS (SELECT DISTINCT {sql.TRIP} FROM loaded WHERE {sql.IN_MONTH} AND {sql.IS_VALID})
SELECT {run_no} AS run_no, 'taxi_trips_raw' AS table_name, count(*) AS row_count,
    count(*) AS trip_count FROM loaded
UNION ALL SELECT {run_no}, 'taxi_zone_lookup', count(*), NULL FROM {zones}
UNION ALL SELECT {run_no},
    unnest(['taxi_trips_clean', 'daily_summary', 'revenue_by_zone', 'hourly_patterns',
        'payment_type_breakdown']),
    unnest([count(*), count(DISTINCT {sql.DAY}), count(DISTINCT [pickup_borough, pickup_zone]),
        count(DISTINCT {sql.HOUR}), count(DISTINCT {sql.PAYMENT_LABEL})]),
    count(*)
FROM {sql.with_zone_names("clean", zones)})"""
    for run_no, load_filter, zones in (
        (1, "_ingested_at < '2024-01-20'", "zones"),
        (2, "true", sql.REVISED_ZONES),
    )
)


def _catalog_table_counts(spark: SparkSession, namespace: str) -> DataFrame:
    count_exprs = {
        BRONZE_NAME: "count(*)",
        ZONES_NAME: "bigint(NULL)",
        SILVER_NAME: "count(*)",
    }
    count_exprs |= {mart.name: "coalesce(sum(trip_count), 0)" for mart in MARTS}
    return union_all(
        spark.table(f"{namespace}.{name}").selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{count_expr} AS trip_count",
        )
        for name, count_expr in count_exprs.items()
    )
