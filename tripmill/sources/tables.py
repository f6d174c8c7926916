"""Parquet tables that stay readable when a write fails.

Spark's overwrite mode clears a folder before writing. These tables write each replacement to a new
subfolder instead, and switch to it only after the write succeeds. Previous versions are retained
for active readers; `superseded_folders` lists them for a retention policy.

Concurrent writers are not supported.
"""

import hashlib
import secrets
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.operators.joins import null_safe_join
from tripmill.schema import check_schema, empty_dataframe
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.views import point_view

_DATA_PREFIX = "data-"
_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers a month of daily partitions. A task that reaches this limit sorts its remaining rows.
_OPEN_FILES = 32


class UnfinishedSwapError(RuntimeError):
    """Raised when a partition overwrite is in progress or its job was killed partway through."""


def repartition_by_day(rows: DataFrame, day_column: str) -> DataFrame:
    """Repartition by day with a rebalance hint, so large days are split across tasks."""
    return rows.hint("rebalance", day_column)


def distinct_days(rows: DataFrame, day_column: Column | str) -> list[date]:
    """Return the distinct dates in `day_column`, sorted."""
    return sorted(row[0] for row in rows.select(day_column).distinct().collect())


@dataclass(frozen=True)
class Table:
    """An unpartitioned table for dimensions and aggregates. Each write refreshes its `view`."""

    folder: Folder
    view: str | None = field(default=None, kw_only=True)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def location(self) -> Folder:
        """Return the current version's location, a plain Parquet folder that any tool can read."""
        return self._current()[0]

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        location, schema = self._current()
        return (
            location.spark.read.schema(schema)
            .parquet(location.path)
            .select(schema.names)
        )

    def replace(self, rows: DataFrame, allow: Collection[str] = ()) -> None:
        """Atomically replace all rows; a failed write leaves the table unchanged.

        `allow` lists the kinds of schema change to accept; any other raises `SchemaDriftError`.
        """
        if self.exists():
            check_schema(self._current()[1], rows.schema, allow)
        folder_name = _DATA_PREFIX + uuid.uuid4().hex
        with self._writer(rows) as writer:
            writer.parquet((self.folder / folder_name).path)
        self._versions.add({"folder": folder_name, "schema": rows.schema.jsonValue()})
        self.point_view()

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        if not self.exists():
            self.replace(rows)
            return
        location = self._checked_location(rows)
        # Hadoop commits all completed tasks with the same attempt ID, including those of a killed
        # job. A unique ID prevents this write from committing that job's rows to the table.
        with self._writer(rows) as writer:
            writer.option(_ATTEMPT_NUMBER, secrets.randbits(31)).parquet(
                location.path, "append"
            )
        self.point_view()

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert `rows`, replacing any existing rows with the same keys. Idempotent."""
        if not self.exists():
            self.replace(rows)
            return
        self._checked_location(rows)
        rows.persist()
        try:
            self._merge(rows, keys)
        finally:
            rows.unpersist()

    def point_view(self) -> None:
        """Point the table's view, if any, at the current version."""
        if self.view and self.exists():
            point_view(self.view, *self._current())

    def superseded_folders(self) -> list[Folder]:
        """List the folders of previous versions and failed writes, which new readers never use."""
        names = [name for name in self.folder.names() if name.startswith(_DATA_PREFIX)]
        current = self.location() if self.exists() else None
        return [self.folder / name for name in names if self.folder / name != current]

    @property
    def _versions(self) -> Journal:
        return Journal(self.folder / "_versions")

    def _current(self) -> tuple[Folder, StructType]:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}")
        return self.folder / version["folder"], StructType.fromJson(version["schema"])

    def _checked_location(self, rows: DataFrame) -> Folder:
        location, schema = self._current()
        check_schema(schema, rows.schema)
        return location

    @contextmanager
    def _writer(self, rows: DataFrame) -> Iterator[DataFrameWriter]:
        yield rows.write

    def _merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        unmatched = null_safe_join(self.read(), rows, keys, "anti")
        self.replace(unmatched.unionByName(rows).hint("rebalance"))


@dataclass(frozen=True)
class DailyTable(Table):
    """A table partitioned by a non-null date, so updates rewrite only the affected partitions.

    Each task writes one file per day in its input. Rows read from the table can be written back
    as is; pass other DataFrames through `repartition_by_day` first.
    """

    day_column: str

    def read(self) -> DataFrame:
        """Read the table. Raises `UnfinishedSwapError` instead of returning partial data."""
        if days := self._half_swapped_days():
            raise UnfinishedSwapError(
                f"{len(days)} days of {self.folder.path} are half replaced. If that job is no "
                "longer running, repeat it; any job that changes the table restores them first."
            )
        return super().read()

    def days(self) -> list[date]:
        """List the partition dates without reading any rows."""
        prefix = f"{self.day_column}="
        names = [name for name in self.location().names() if name.startswith(prefix)]
        return [date.fromisoformat(name.removeprefix(prefix)) for name in names]

    def day_sizes(self) -> DataFrame:
        """Return each partition's file count (`files`) and size (`bytes`) without opening files."""
        spark = self.folder.spark
        files = empty_dataframe(
            spark, StructType.fromDDL(f"{self.day_column} date, length bigint")
        )
        if self.days():
            files = spark.read.format("binaryFile").load(self.location().path)
        size_aggs = F.count("*").alias("files"), F.sum("length").alias("bytes")
        return files.groupBy(self.day_column).agg(*size_aggs)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        return self.read().filter(F.col(self.day_column).isin(sorted(days)))

    def replace_days(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for `days` with `rows`, which must all belong to those days.

        Spark commits the partitions only after every task has succeeded, so `rows` may be derived
        from the partitions being overwritten. The commit is not atomic across partitions, so until
        it completes, a marker points to a backup of the old rows that `recover` can restore.
        """
        if not days:
            return
        self._checked_location(rows)
        old_digests = self._listings(map(str, days))
        with self.folder.working_folder(_DATA_PREFIX) as backup:
            self.read_days(days).write.mode("append").parquet(backup.path)
            self._swaps.add({"copy": backup.name, "old_files": old_digests})
            self._overwrite_days(rows, days)
            self._swaps.add({})

    def recover(self) -> None:
        """Roll back an interrupted partition overwrite. Only the table's writer may call this."""
        if days := self._half_swapped_days():
            backup = self.folder / self._marker()["copy"]
            backup_df = backup.spark.read.schema(self._current()[1]).parquet(
                backup.path
            )
            self._overwrite_days(
                backup_df.filter(F.col(self.day_column).isin(days)), days
            )
        if self._marker():
            self._swaps.add({})

    def superseded_folders(self) -> list[Folder]:
        """List previous versions and failed writes, excluding any backup `recover` may need."""
        backup_name = self._marker().get("copy")
        return [
            folder
            for folder in super().superseded_folders()
            if folder.name != backup_name
        ]

    @property
    def _swaps(self) -> Journal:
        return Journal(self.location() / "_swaps")

    def _marker(self) -> dict:
        """Return the marker of an unfinished partition overwrite, or an empty dict if none."""
        return (self._swaps.latest() or {}) if self.exists() else {}

    def _half_swapped_days(self) -> list[date]:
        if not (marker := self._marker()):
            return []
        changed = (
            self._listings(marker["old_files"]).items() - marker["old_files"].items()
        )
        return sorted(date.fromisoformat(day) for day, _ in changed)

    def _overwrite_days(self, rows: DataFrame, days: Collection[date]) -> None:
        location = self.location()
        partitions = [location / f"{self.day_column}={day}" for day in days]
        old_files = {partition: partition.names() for partition in partitions}
        with self._writer(rows) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                location.path, "overwrite"
            )
        # Dynamic overwrite skips partitions with no new rows, so clear their old files explicitly.
        for partition, names in old_files.items():
            if names and partition.names() == names:
                rows.drop(self.day_column).limit(0).write.mode("overwrite").parquet(
                    partition.path
                )
        self.point_view()

    def _listings(self, days: Iterable[str]) -> dict[str, str]:
        """Return a digest of the file names in each day's partition."""
        location = self.location()
        listings = {
            day: "/".join((location / f"{self.day_column}={day}").names())
            for day in days
        }
        return {
            day: hashlib.sha256(names.encode()).hexdigest()
            for day, names in listings.items()
        }

    def _checked_location(self, rows: DataFrame) -> Folder:
        self.recover()
        return super()._checked_location(rows)

    @contextmanager
    def _writer(self, rows: DataFrame) -> Iterator[DataFrameWriter]:
        """Yield a writer that keeps one file open per day, avoiding the default per-task sort."""
        conf = rows.sparkSession.conf
        original_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, int(original_limit) or _OPEN_FILES)
        try:
            yield rows.write.partitionBy(self.day_column)
        finally:
            conf.set(_OPEN_FILES_SETTING, original_limit)

    def _merge(self, rows: DataFrame, keys: Sequence[str]) -> None:
        days = distinct_days(rows, self.day_column)
        unmatched = null_safe_join(self.read_days(days), rows, keys, "anti")
        self.replace_days(
            repartition_by_day(unmatched.unionByName(rows), self.day_column), days
        )
