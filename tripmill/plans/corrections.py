"""Ride version history table, in which each correction supersedes the previous record."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tripmill.functions.trips import trip_date
from tripmill.months import Month
from tripmill.operators.cleaning import passing_rows
from tripmill.operators.grouping import SlotSizes, count_slots, time_slot
from tripmill.operators.joins import BROADCAST_BYTES, is_small
from tripmill.operators.versions import ride_versions
from tripmill.schema import INGESTED_AT, business_columns
from tripmill.sources.folders import Folder
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import DailyTable, distinct_days, repartition_by_day


@dataclass(frozen=True)
class RideVersions:
    """The persisted version history of every ride.

    Superseded versions are flagged and retained, so a redelivered version is recognised as a
    duplicate rather than treated as a new correction.
    """

    folder: Folder

    @property
    def table(self) -> DailyTable:
        """All versions, with `first_seen`, `is_current` and the ride's `superseded` count."""
        return DailyTable(self.folder, "trip_date")

    def current(self) -> DataFrame:
        """Return the latest version of each ride, including ties."""
        return self.table.read().filter("is_current").drop("is_current", "trip_date")

    def upsert(self, bronze: DataFrame, months: Iterable[Month]) -> None:
        """Upsert valid bronze rows. The operation is idempotent and independent of batch order."""
        batch = passing_rows(bronze, months).select(
            *business_columns(bronze), INGESTED_AT
        )
        if not self.table.exists():
            self.table.replace(_partition_versions_by_day(batch))
            return
        self.table.recover()
        days, sizes = _days_and_slot_sizes(batch)
        stored = self.table.read_days(days).withColumnRenamed("first_seen", INGESTED_AT)
        existing = stored.select(batch.columns)
        if sizes is not None:
            sizes = Counter(sizes) + Counter(count_slots(existing))
        self.table.replace_days(
            _partition_versions_by_day(existing.unionByName(batch), sizes), days
        )


def _days_and_slot_sizes(df: DataFrame) -> tuple[list[date], SlotSizes | None]:
    """Return a batch's affected days and slot counts (None for a small batch) in one scan."""
    if is_small(df, BROADCAST_BYTES):
        return distinct_days(df, trip_date()), None
    keys = df.select(trip_date(), time_slot().alias("slot"))
    counts = keys.groupingSets([["trip_date"], ["slot"]], "trip_date", "slot").count()
    counts = materialize(counts, "delivery-counts")
    sizes = dict(counts.filter("slot IS NOT NULL").select("slot", "count").collect())
    return distinct_days(counts.filter("slot IS NULL"), "trip_date"), sizes


def _partition_versions_by_day(
    df: DataFrame, sizes: SlotSizes | None = None
) -> DataFrame:
    return repartition_by_day(
        ride_versions(df, sizes).select("*", trip_date()), "trip_date"
    )
