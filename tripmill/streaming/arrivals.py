"""Monitor data quality and route late-arriving bronze rows, before any cleaning."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import MINUTES_PER_DAY, start_of_day, minutes_interval
from tripmill.functions.trips import ingest_date
from tripmill.operators.cleaning import TRIP_RULES, fails, is_valid
from tripmill.schema import INGESTED_AT, PICKUP
from tripmill.sources.folders import Folder
from tripmill.sources.tables import Table
from tripmill.streaming.files import AppendOnlyTable, upsert_aggregate

log = logging.getLogger(__name__)


def delivery_quality(bronze: DataFrame, alert_percent: int = 20) -> DataFrame:
    """Count rule failures per ingest date and vendor; `alert` flags a high invalid-row rate."""
    failures = {f"bad_{name}": fails(F.expr(rule)) for name, rule in TRIP_RULES.items()}
    return (
        bronze.groupBy(ingest_date(), "vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(failed).alias(name) for name, failed in failures.items()),
            F.count_if(fails(is_valid())).alias("invalid_rows"),
        )
        .withColumn(
            "alert", F.col("invalid_rows") * 100 > F.col("row_count") * alert_percent
        )
    )


def monitor_quality(
    bronze: DataFrame, folder: Folder, alert_percent: int = 20
) -> DataFrame:
    """Update and return the `delivery_quality` table, logging a warning if it has alerts."""
    table = Table(folder)
    metrics = delivery_quality(bronze, alert_percent)
    upsert_aggregate(
        metrics, table, ["ingest_date", "vendor_id"], folder / "_checkpoint"
    )
    alert_count, last_date = (
        table.read().filter("alert").agg(F.count("*"), F.max("ingest_date")).first()
    )
    if alert_count:
        log.warning(
            "%d deliveries over %d%% invalid, last on %s",
            alert_count,
            alert_percent,
            last_date,
        )
    return table.read()


def route_late_rows(
    bronze: DataFrame,
    on_time: AppendOnlyTable,
    late: AppendOnlyTable,
    grace_hours: int = 48,
) -> None:
    """Append each row to `on_time` or `late`, based on the lateness cutoff for its pickup date.

    Lateness is derived from the row's ingestion time rather than a watermark, so it is independent
    of batching. Each table has its own checkpoint and resumes from it after a restart.
    """
    cutoff = _lateness_cutoff(grace_hours)
    is_late = F.col(INGESTED_AT) >= cutoff
    late_df = bronze.filter(is_late).withColumn("closed_at", cutoff)
    late.append(late_df)
    on_time.append(bronze.filter(fails(is_late)))


def _lateness_cutoff(grace_hours: int) -> Column:
    return start_of_day(PICKUP) + minutes_interval(MINUTES_PER_DAY + 60 * grace_hours)
