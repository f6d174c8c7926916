"""Queries for loading, upserting and versioning the zone lookup table."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.months import Month
from tripmill.operators.marts import REVENUE_BY_ZONE
from tripmill.operators.zones import (
    pickups_per_version,
    with_pickup_names_as_of,
    zone_history,
)
from tripmill.plans.zone_lookup import apply_zone_updates, store_zones, zones_from_csv
from tripmill.queries import sql
from tripmill.queries.inputs import TARGET_MONTH, read_clean_trips, read_table
from tripmill.sources.scratch import scratch_folder
from tripmill.sources.tables import Table


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone CSV lines, write the lookup table and read it back."""
    lookup_table = Table(scratch_folder(spark, "zones"))
    store_zones(
        zones_from_csv(read_table(spark, data_dir, "zone_csv_lines")), lookup_table
    )
    return lookup_table.read()


LOAD_ZONE_LOOKUP_SQL = r"""
WITH records AS (
    SELECT line_no, [
        replace(if(field LIKE '"%', field[2:-2], field), '""', '"')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM zone_csv_lines
    WHERE regexp_full_match(line_text, '(\d{1,18}|"\d{1,18}")(,("([^"]|"")*"|[^",]*)){3}')
), typed AS (
    SELECT line_no, CAST(fields[1] AS BIGINT) AS locationid, [
        if(field IN ('', 'N/A', 'n/a', 'NA', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
            'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, field)
        FOR field IN fields] AS texts
    FROM records)
SELECT locationid, texts[2] AS borough, texts[3] AS zone, texts[4] AS service_zone FROM typed
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no) = 1
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup table, upsert the zone updates and report the action for each location."""
    lookup_table = Table(scratch_folder(spark, "zones"))
    lookup_table.replace(read_table(spark, data_dir, "zones"))
    return apply_zone_updates(read_table(spark, data_dir, "zone_updates"), lookup_table)


ZONE_LOOKUP_UPSERT_SQL = f"""
SELECT r.*, CASE WHEN z.locationid IS NULL THEN 'inserted'
    WHEN r IS DISTINCT FROM z THEN 'updated' ELSE 'unchanged' END AS action
FROM {sql.REVISED_ZONES} r LEFT JOIN zones z ON z.locationid = r.locationid
"""


def zone_name_history(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return each SCD Type 2 zone version with its validity period and the month's pickup count."""
    return pickups_per_version(
        read_clean_trips(spark, data_dir, month), _load_zone_history(spark, data_dir)
    )


ZONE_NAME_HISTORY_SQL = f"""
WITH history AS (
    SELECT *, (SELECT min(effective_at) FROM zone_updates u WHERE u.locationid = v.locationid
        AND (v.valid_from IS NULL OR u.effective_at > v.valid_from)) AS valid_to
    FROM (
        SELECT locationid, borough, zone, service_zone, effective_at AS valid_from FROM zone_updates
        QUALIFY update_id = max(update_id) OVER (PARTITION BY locationid, effective_at)
        UNION ALL SELECT *, NULL FROM zones) v)
SELECT history.*, count(pulocationid) AS trip_count
FROM history LEFT JOIN {sql.CLEAN_TRIPS} ON pulocationid = locationid
    AND coalesce(valid_from <= {sql.PICKUP}, true) AND coalesce({sql.PICKUP} < valid_to, true)
GROUP BY ALL
"""


def revenue_by_zone_as_of_pickup(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Aggregate revenue per zone, resolving names with a point-in-time join on pickup time."""
    trips_df = read_clean_trips(spark, data_dir, month)
    history_df = _load_zone_history(spark, data_dir)
    return REVENUE_BY_ZONE.aggregate(with_pickup_names_as_of(trips_df, history_df))


REVENUE_BY_ZONE_AS_OF_PICKUP_SQL = f"""
WITH dated AS (
    SELECT t.*, coalesce(
        (SELECT [borough, zone] FROM zone_updates
            WHERE locationid = t.pulocationid AND effective_at <= t.{sql.PICKUP}
            ORDER BY effective_at DESC, update_id DESC LIMIT 1),
        (SELECT [borough, zone] FROM zones WHERE locationid = t.pulocationid)) AS place
    FROM {sql.CLEAN_TRIPS} t)
SELECT place[1] AS pickup_borough, place[2] AS pickup_zone, count(*) AS trip_count,
    {sql.total()} AS total_revenue, {sql.mean("fare_amount")} AS avg_fare
FROM dated GROUP BY ALL
"""


def _load_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_history(
        *(read_table(spark, data_dir, name) for name in ("zones", "zone_updates"))
    )
