"""Silver layer: deduplicated valid trips with zone names, partitioned by pickup date."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, fields, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripmill.functions.trips import trip_date
from tripmill.months import Month
from tripmill.operators.cleaning import (
    TRIP_RULES,
    Rules,
    earliest_copies,
    fails,
    in_months,
    is_valid,
    passing_rows,
)
from tripmill.operators.grouping import SlotSizes, time_slot
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.zones import with_zone_names
from tripmill.reporting import TableReport, report_table, write_and_count
from tripmill.schema import INGESTED_AT, SOURCE_FILE, raw_columns
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.tables import DailyTable, Table, repartition_by_day

log = logging.getLogger(__name__)

LOAD_NO = "_load_no"


@dataclass(frozen=True)
class Load:
    """Metadata for one silver load and the resulting table state.

    Attributes:
        number: The load's sequence number, starting at 1.
        days: The pickup date partitions that this load may have modified.
        months: The months that silver covers.
        rules: The validation rules applied to the stored trips.
        ingested_through: The high-water mark of processed `_ingested_at` values, as an ISO string.
        withdrawn: SQL predicates matching the bronze rows to exclude from silver.
    """

    number: int = 0
    days: Collection[date] = ()
    months: Collection[Month] = ()
    rules: Rules = field(default_factory=lambda: TRIP_RULES)
    ingested_through: str | None = None
    withdrawn: Collection[str] = ()

    def next(self, **changes: object) -> "Load":
        """Return a copy with the next load number and the given field changes."""
        return replace(self, number=self.number + 1, **changes)


@dataclass(frozen=True)
class Silver:
    """The silver table and its load journal.

    Rows contain the business columns, the lineage of the earliest duplicate, `_load_no` (the load
    that inserted or last updated the row), `trip_date` and, if built with a lookup, zone names.
    A load is recorded after its rows are written; any job that fails in between is safe to retry.
    """

    folder: Folder
    view: str | None = None

    @property
    def table(self) -> DailyTable:
        """The trips table, partitioned by `trip_date`."""
        return DailyTable(self.folder, "trip_date", view=self.view)

    @property
    def withdrawn_files(self) -> Table:
        """The table listing the `_source_file` of each landed file superseded by a reissue."""
        return Table(self.folder / "_withdrawn_files")

    def read(self) -> DataFrame:
        """Read all stored trips."""
        return self.table.read()

    def last_load(self) -> Load:
        """Return the latest load, or a default load numbered 0 if none is recorded."""
        record = self._journal.latest()
        return _parse_load(record) if record else Load()

    def built(self) -> Load:
        """Return the latest load, raising `FileNotFoundError` if silver has not been built."""
        load = self.last_load()
        if not load.number:
            raise FileNotFoundError(f"Silver has not been built at {self.folder.path}")
        return load

    def begin(self) -> Load:
        """Recover from any interrupted write and return `built()`. Call before modifying silver."""
        self.table.recover()
        return self.built()

    def admitted(self, bronze: DataFrame, load: Load) -> DataFrame:
        """Filter out the bronze rows retracted as of `load` and drop the raw value columns."""
        for condition in load.withdrawn:
            bronze = bronze.filter(fails(F.expr(condition)))
        if self.withdrawn_files.exists():
            superseded_files = broadcast_if_small(self.withdrawn_files.read())
            bronze = bronze.join(superseded_files, SOURCE_FILE, "anti").select(
                bronze.columns
            )
        return bronze.drop(*raw_columns(bronze.columns))

    def load_stream(self) -> DataFrame:
        """Return a streaming DataFrame with the `days` of each load."""
        self.built()
        reader = self.folder.spark.readStream.option("maxFileAge", "36500d")
        return reader.schema("days array<date>").json(self._journal.folder.path)

    def loads_after(self, load_no: int) -> list[Load]:
        """Return the loads recorded after `load_no`."""
        return [_parse_load(record) for record in self._journal.records(after=load_no)]

    def record(self, load: Load) -> None:
        """Commit a load to the journal."""
        list_fields = {
            name: sorted(getattr(load, name))
            for name in ("days", "months", "withdrawn")
        }
        self._journal.add(vars(load) | list_fields | {"rules": dict(load.rules)})

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_loads")


class IntakeStats(NamedTuple):
    """Statistics for a batch of bronze rows, from one scan of the columns used in cleaning."""

    row_count: int
    in_month: int
    valid: int
    days: list[date]
    ingested_through: str | None
    slot_sizes: SlotSizes | None


class RebuildReport(NamedTuple):
    """Counts of rows dropped at each cleaning stage, and a summary of the resulting table."""

    out_of_month: int
    invalid: int
    duplicates: int
    table: TableReport


def rebuild_silver(
    bronze: DataFrame,
    zones: DataFrame | None,
    silver: Silver,
    months: Iterable[Month],
    allow: Collection[str] = (),
    rules: Rules | None = None,
) -> RebuildReport:
    """Overwrite silver with the clean trips for the given months, reading all of bronze.

    `allow` lists the kinds of schema change to accept. Validation initially uses `TRIP_RULES`; new
    `rules` also apply to every later job on the table. Retracted deliveries remain excluded.
    """
    months = sorted(set(months))
    previous_load = silver.last_load()
    rules = previous_load.rules if rules is None else rules
    bronze = silver.admitted(bronze, previous_load)
    stats = compute_intake_stats(bronze, months, rules, by_slot=True)
    load = previous_load.next(
        days={
            *stats.days,
            *(day for month in previous_load.months for day in month.days),
        },
        months=months,
        rules=rules,
        ingested_through=stats.ingested_through,
    )
    trips = earliest_copies(passing_rows(bronze, months, rules), stats.slot_sizes)
    silver_rows = as_silver_rows(trips, zones, load)
    row_count = write_and_count(silver_rows, partial(silver.table.replace, allow=allow))
    silver.record(load)

    table_report = report_table("silver", silver.read(), row_count=row_count)
    report = RebuildReport(
        out_of_month=stats.row_count - stats.in_month,
        invalid=stats.in_month - stats.valid,
        duplicates=stats.valid - table_report.row_count,
        table=table_report,
    )
    log.info(
        "Dropped %d rows outside the months, %d invalid rows and %d duplicates",
        *report[:3],
    )
    return report


def as_silver_rows(trips: DataFrame, zones: DataFrame | None, load: Load) -> DataFrame:
    """Add the silver columns to deduplicated trips and repartition them by day for writing."""
    trips = repartition_by_day(trips.withColumn("trip_date", trip_date()), "trip_date")
    # Join zone names after the shuffle; joining first would nearly double the shuffle size.
    enriched = trips if zones is None else with_zone_names(trips, zones)
    return enriched.withColumn(LOAD_NO, F.lit(load.number))


def compute_intake_stats(
    bronze: DataFrame, months: Iterable[Month], rules: Rules, by_slot: bool = False
) -> IntakeStats:
    """Count rows by cleaning stage and, if `by_slot` is set, valid rows by `time_slot`.

    This runs as a separate scan because metrics observed upstream of the write's shuffles would
    double-count rows when a lost task is recomputed.
    """
    in_month = in_months(months)
    is_accepted = in_month & is_valid(rules)
    group_keys = ["day", "slot"] if by_slot else ["day"]
    # One group per in-range day and per slot; rejected rows fall into the null groups.
    counts = (
        bronze.select(
            F.when(is_accepted, trip_date()).alias("day"),
            F.when(is_accepted, time_slot()).alias("slot"),
            in_month.alias("in_month"),
            INGESTED_AT,
        )
        .groupingSets([[key] for key in group_keys], *group_keys)
        .agg(
            (F.grouping("day") == 0).alias("by_day"),
            F.count("*").alias("rows"),
            F.count_if("in_month").alias("in_month"),
            F.max(INGESTED_AT).alias("latest"),
        )
        .collect()
    )
    day_groups = [group for group in counts if group.by_day]
    slot_sizes = (
        {g.slot: g.rows for g in counts if g.slot is not None} if by_slot else None
    )
    valid_counts = {group.day: group.rows for group in day_groups if group.day}
    tz_aware = isinstance(bronze.schema[INGESTED_AT].dataType, TimestampType)
    latest = max(
        (g.latest.astimezone() if tz_aware else g.latest for g in day_groups),
        default=None,
    )
    return IntakeStats(
        row_count=sum(group.rows for group in day_groups),
        in_month=sum(group.in_month for group in day_groups),
        valid=sum(valid_counts.values()),
        days=sorted(valid_counts),
        ingested_through=latest.isoformat() if latest else None,
        slot_sizes=slot_sizes,
    )


def _parse_load(record: dict) -> Load:
    parsed = {
        "days": [date.fromisoformat(day) for day in record["days"]],
        "months": [Month.parse(month) for month in record["months"]],
    }
    return Load(**{f.name: record[f.name] for f in fields(Load)} | parsed)
