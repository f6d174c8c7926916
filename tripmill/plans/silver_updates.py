"""Incremental updates to silver. Each job rewrites or appends to only the affected partitions."""

import logging
from collections.abc import Collection
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.integers import ceil_div
from tripmill.functions.trips import fingerprint
from tripmill.months import Month
from tripmill.operators.cleaning import (
    earliest_copies,
    earliest_copies_in,
    earliest_copies_not_in,
    fails,
    is_valid,
    on_days,
    passing_rows,
)
from tripmill.operators.joins import prefilter_by_key_hash
from tripmill.operators.zones import with_zone_names
from tripmill.plans.silver import (
    LOAD_NO,
    Load,
    Silver,
    as_silver_rows,
    compute_intake_stats,
)
from tripmill.schema import INGESTED_AT, ZONE_NAME_COLUMNS, business_columns
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import distinct_days

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class MergeReport(NamedTuple):
    """Row counts for a merge into silver; `skipped` counts duplicate trips."""

    rejected: int
    skipped: int
    inserted: int


def merge_new_rows(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver
) -> MergeReport:
    """Merge the bronze rows ingested after silver's high-water mark."""
    new_rows = bronze.filter(~_is_processed(bronze, silver.begin()))
    return insert_missing_trips(new_rows, zones, silver, up_to_date=True)


def insert_missing_trips(
    batch: DataFrame, zones: DataFrame | None, silver: Silver, up_to_date: bool = False
) -> MergeReport:
    """Clean a batch of bronze rows and append the trips that are not already in silver.

    Duplicates share a pickup date, so only the partitions that the batch touches are scanned.
    Set `up_to_date` if no other rows are pending, to advance the high-water mark past this batch.
    """
    previous_load = silver.begin()
    batch = silver.admitted(batch, previous_load)
    stats = compute_intake_stats(batch, previous_load.months, previous_load.rules)
    if not stats.row_count:
        return MergeReport(0, 0, 0)
    high_water_mark = (
        stats.ingested_through if up_to_date else previous_load.ingested_through
    )
    load = previous_load.next(days=stats.days, ingested_through=high_water_mark)

    incoming = passing_rows(batch, load.months, load.rules)
    if set(stats.days).isdisjoint(silver.table.days()):
        new_trips = earliest_copies(incoming)
    else:
        trip_hash = fingerprint(business_columns(incoming))
        existing = silver.table.read_days(stats.days)
        existing = prefilter_by_key_hash(existing, incoming, stats.valid, trip_hash)
        new_trips = earliest_copies_not_in(incoming, existing)
    silver.table.append(as_silver_rows(new_trips, zones, load))
    silver.record(load)

    inserted = (
        silver.table.read_days(stats.days).filter(F.col(LOAD_NO) == load.number).count()
    )
    report = MergeReport(
        stats.row_count - stats.valid, stats.valid - inserted, inserted
    )
    log.info(
        "Silver load %d rejected %d rows, skipped %d, inserted %d", load.number, *report
    )
    return report


def rebuild_days(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver, days: Collection[date]
) -> None:
    """Rebuild only the given date partitions from bronze, ignoring any outside silver's months."""
    previous_load = silver.begin()
    days = {day for month in previous_load.months for day in month.days}.intersection(
        days
    )
    if not days:
        return
    # Write-ahead entry: gold must refresh these days even if a retry finds nothing to repair.
    silver.record(write_ahead_load := previous_load.next(days=days))
    load = write_ahead_load.next()
    valid_rows = silver.admitted(bronze, load).filter(
        on_days(days) & is_valid(load.rules)
    )
    silver.table.replace_days(
        as_silver_rows(earliest_copies(valid_rows), zones, load), days
    )
    silver.record(load)
    log.info("Silver load %d rebuilt %d days", load.number, len(days))


def backfill_month(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver, month: Month
) -> None:
    """Add or rebuild one month from all of bronze, leaving other months unchanged."""
    previous_load = silver.begin()
    load = previous_load.next(days=month.days, months={*previous_load.months, month})
    valid_rows = passing_rows(silver.admitted(bronze, load), [month], load.rules)
    silver.table.replace_days(
        as_silver_rows(earliest_copies(valid_rows), zones, load), month.days
    )
    silver.record(load)
    log.info("Silver load %d rebuilt %s", load.number, month)


def retract_delivery(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver, ingest_date: date
) -> DataFrame:
    """Retract all rows ingested on `ingest_date`. See `retract_rows`."""
    return retract_rows(
        bronze, zones, silver, f"to_date({INGESTED_AT}) = DATE '{ingest_date}'"
    )


def retract_rows(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver, condition: str
) -> DataFrame:
    """Permanently exclude from silver the bronze rows whose lineage matches a SQL predicate.

    A trip with a non-retracted duplicate is kept under that duplicate's lineage. Bronze is not
    modified. Returns `trips_deleted` per `trip_date`.
    """
    previous_load = silver.begin()
    predicate = F.expr(condition)
    days = compute_intake_stats(
        bronze.filter(predicate), previous_load.months, previous_load.rules
    ).days
    load = previous_load.next(
        days=days, withdrawn={*previous_load.withdrawn, condition}
    )

    existing = silver.table.read_days(days)
    retracted = existing.filter(predicate)
    candidates = silver.admitted(bronze, load).filter(
        on_days(days) & is_valid(load.rules)
    )
    replacements = as_silver_rows(
        earliest_copies_in(candidates, retracted), zones, load
    )
    replacements = materialize(replacements, "rescued-trips")
    deltas = retracted.select("trip_date", F.lit(1).alias("deleted")).unionByName(
        replacements.select("trip_date", F.lit(-1).alias("deleted"))
    )
    deleted_counts = deltas.groupBy("trip_date").agg(
        F.sum("deleted").alias("trips_deleted")
    )
    deleted_counts = materialize(deleted_counts, "deleted-trips")

    silver.table.replace_days(
        existing.filter(fails(predicate)).unionByName(replacements), days
    )
    silver.record(load)
    log.info("Silver load %d withdrew rows on %d days", load.number, len(days))
    return deleted_counts


def refresh_zone_names(zones: DataFrame, silver: Silver) -> DataFrame:
    """Update silver's zone names from the current lookup and return the changed trips."""
    previous_load = silver.begin()
    zone_names = F.struct(*ZONE_NAME_COLUMNS)
    is_stale = F.col("_stored_names") != zone_names

    def rejoin_zones(df: DataFrame) -> DataFrame:
        return with_zone_names(
            df.withColumn("_stored_names", zone_names).drop(*ZONE_NAME_COLUMNS), zones
        )

    # Rows that already have the next load number were updated by a run that failed before commit.
    is_affected = is_stale | (F.col(LOAD_NO) > previous_load.number)
    days = distinct_days(rejoin_zones(silver.read()).filter(is_affected), "trip_date")
    load = previous_load.next(days=days)
    load_no = F.when(is_stale, load.number).otherwise(F.col(LOAD_NO))
    trips = rejoin_zones(silver.table.read_days(days)).withColumn(LOAD_NO, load_no)
    silver.table.replace_days(trips.drop("_stored_names"), days)
    silver.record(load)
    log.info("Silver load %d refreshed zone names on %d days", load.number, len(days))
    return silver.table.read_days(days).filter(F.col(LOAD_NO) == load.number)


def compact_days(silver: Silver, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Compact the partitions that have too many files for their size and return their dates.

    Rows are unchanged, so gold and the streams need no refresh. Replaced files are deleted.
    """
    silver.begin()
    compacted: dict[date, int] = {}
    # Larger files compress better, so another pass may reduce a partition's file count further.
    while pending := _plan_compaction(silver, target_bytes).items() - compacted.items():
        days, counts = zip(*sorted(pending))
        day_idx = F.array_position(F.lit(list(days)), F.col("trip_date")) - 1
        offset = F.lit([0, *accumulate(counts)])[day_idx]
        n_files = F.lit(list(counts))[day_idx]
        trips = silver.table.read_days(days)
        partition_id = offset + F.pmod(F.hash(*trips.columns), n_files)
        silver.table.replace_days(
            trips.repartitionById(sum(counts), partition_id), days
        )
        compacted.update(pending)
    log.info("Compacted %d days of silver", len(compacted))
    return sorted(compacted)


def _plan_compaction(silver: Silver, target_bytes: int) -> dict[date, int]:
    """Return the target file count for each partition that needs compaction."""
    sizes = silver.table.day_sizes().withColumn(
        "wanted", ceil_div(F.col("bytes"), target_bytes)
    )
    return dict(sizes.filter("files > wanted").select("trip_date", "wanted").collect())


def _is_processed(bronze: DataFrame, load: Load) -> Column:
    if load.ingested_through is None:
        return F.lit(False)
    high_water_mark = F.lit(load.ingested_through).cast(
        bronze.schema[INGESTED_AT].dataType
    )
    return F.col(INGESTED_AT) <= high_water_mark
