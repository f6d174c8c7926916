"""Gold layer: small aggregate tables for dashboards."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.marts import MARTS, Mart, daily_totals
from tripmill.plans.silver import Silver
from tripmill.reporting import TableReport, report_table, write_and_count
from tripmill.schema import ADDED, MISSING, RETYPED
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import DailyTable, Table, repartition_by_day

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Gold:
    """One table per mart under a common folder, each with a catalog view if `namespace` is set."""

    folder: Folder
    marts: Sequence[Mart] = MARTS
    namespace: str | None = None

    def table(self, mart: Mart) -> Table:
        """Return a mart's table. Marts keyed by `trip_date` are date-partitioned for upserts."""
        folder = self.folder / mart.name
        view = self.namespace and f"{self.namespace}.{mart.name}"
        if "trip_date" in mart.keys:
            return DailyTable(folder, "trip_date", view=view)
        return Table(folder, view=view)

    @property
    def totals(self) -> DailyTable:
        """The `daily_totals` table that `refresh` persists between runs."""
        return DailyTable(self.folder / "daily_totals", "trip_date")

    def read(self) -> dict[str, DataFrame]:
        """Read all mart tables, keyed by name."""
        return {mart.name: self.table(mart).read() for mart in self.marts}

    def publish(
        self, mart: Mart, df: DataFrame, days: list[date] | None = None
    ) -> TableReport:
        """Overwrite a mart's table, or only the given `days` if it is date-partitioned."""
        table, row_count = self.table(mart), None
        if days is not None and isinstance(table, DailyTable):
            table.replace_days(df.filter(F.col("trip_date").isin(days)), days)
        else:
            row_count = write_and_count(df, table.replace)
        return report_table(
            mart.name, table.read(), mart.preview_rows, mart.order(), row_count
        )

    def rebuild(self, trips: DataFrame) -> list[TableReport]:
        """Rebuild all marts from one scan of cleaned trips, keeping no incremental state."""
        if self._progress.latest():
            self._progress.add({})
        return self._publish_all(
            materialize(daily_totals(trips, self.marts), "daily-totals")
        )

    def refresh(self, silver: Silver, everything: bool = False) -> list[date]:
        """Incrementally refresh all marts from the changed silver days, and return those days.

        In date-partitioned tables, only the changed partitions are upserted or cleared. The other
        tables are small and are fully re-aggregated. No data is written if no day has changed.
        A full refresh runs on the first call, when the marts change, or if `everything` is set.
        """
        mart_specs = [[mart.name, *mart.keys, *mart.measures] for mart in self.marts]
        previous_state = self._progress.latest()
        current_state = {"silver_load": silver.built().number, "marts": mart_specs}
        if (
            everything
            or not previous_state
            or previous_state.get("marts") != mart_specs
        ):
            days = silver.table.days()
            self.totals.replace(
                self._totals_of(silver.read()), allow=[ADDED, MISSING, RETYPED]
            )
            self._publish_all(self.totals.read())
        else:
            loads = silver.loads_after(previous_state["silver_load"])
            changed_days = {day for load in loads for day in load.days}
            days = sorted(changed_days & {*silver.table.days(), *self.totals.days()})
            if days:
                self.totals.replace_days(
                    self._totals_of(silver.table.read_days(days)), days
                )
                self._publish_all(self.totals.read(), days)
        if current_state != previous_state:
            self._progress.add(current_state)
        log.info("Recomputed the totals of %d days", len(days))
        return days

    @property
    def _progress(self) -> Journal:
        return Journal(self.totals.folder / "_progress")

    def _totals_of(self, trips: DataFrame) -> DataFrame:
        return repartition_by_day(daily_totals(trips, self.marts), "trip_date")

    def _publish_all(
        self, totals: DataFrame, days: list[date] | None = None
    ) -> list[TableReport]:
        # These jobs are small and I/O-bound, so run them concurrently.
        with ThreadPoolExecutor() as pool:
            futures = []
            for mart in self.marts:
                publish = inheritable_thread_target(self.folder.spark)(self.publish)
                futures.append(pool.submit(publish, mart, mart.roll_up(totals), days))
        return [future.result() for future in futures]
