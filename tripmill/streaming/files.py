"""A Parquet streaming source, with append and upsert sinks."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripmill.schema import empty_dataframe
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.tables import Table
from tripmill.sources.views import point_view

# About a terabyte per batch, which limits reprocessing after a failure in a large backlog.
FILES_PER_BATCH = 10_000


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint does not belong to the target table or is out of sync with it."""


def read_file_stream(
    source: Folder,
    schema: StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream each Parquet file at or under a path once, without partition discovery."""
    path = source.path
    if source.is_file():
        # The file source requires a folder or a glob, so build a glob matching only this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    if schema is None:
        schema = (
            source.spark.read.option("recursiveFileLookup", True).parquet(path).schema
        )
    # By default Spark silently skips files over a week older than the newest one it has seen.
    reader = source.spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    return reader.schema(schema).parquet(path)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with exactly-once appends from a single stream, and that stream's checkpoint.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """

    folder: Folder
    checkpoint: Folder
    view: str | None = None

    def exists(self) -> bool:
        """Return whether a stream has ever been started on the table."""
        return self._layouts.latest() is not None

    def schema(self) -> StructType:
        """Return the latest stream's schema; columns missing from older files read as null."""
        record = self._layouts.latest()
        if record is None:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}")
        return StructType.fromJson(record)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.folder.spark.read.schema(self.schema()).parquet(self.folder.path)

    def read_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the committed rows as a stream."""
        return read_file_stream(self.folder, self.schema(), files_per_batch)

    def append(self, stream: DataFrame) -> None:
        """Append all available data from the stream, then stop."""
        self._claim_checkpoint()
        if self._layouts.latest() != stream.schema.jsonValue():
            self._layouts.add(stream.schema.jsonValue())
        writer = stream.writeStream.format("parquet").option("path", self.folder.path)
        _run_available_now(writer, self.checkpoint)
        self.point_view()

    def point_view(self) -> None:
        """Refresh the table's view, if any, with the current schema."""
        if self.view and self.exists():
            has_evolved = bool(self._layouts.records(after=1))
            point_view(self.view, self.folder, self.schema(), has_evolved)

    @property
    def _layouts(self) -> Journal:
        return Journal(self.folder / "_layouts")

    def _claim_checkpoint(self) -> None:
        """Pair the table with its checkpoint on first use, and validate the pairing on later runs.

        With a new or stale checkpoint, the sink would treat new batches as already committed and
        silently skip them.
        """
        owner_journals = [
            Journal(folder / "_owner") for folder in (self.folder, self.checkpoint)
        ]
        sink_batch = _get_last_batch_id(self.folder / "_spark_metadata")
        planned_batch = _get_last_batch_id(self.checkpoint / "offsets")
        if sink_batch < 0 and planned_batch < 0:
            pair_record = {"pair": uuid.uuid4().hex}
            for journal in owner_journals:
                journal.add(pair_record)
            return
        in_sync = (
            _get_last_batch_id(self.checkpoint / "commits")
            <= sink_batch
            <= planned_batch
        )
        if not in_sync or owner_journals[0].latest() != owner_journals[1].latest():
            raise CheckpointMismatchError(
                f"The progress in {self.checkpoint.path} is not that of {self.folder.path}"
            )


def for_each_batch(
    stream: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch` on each available batch of a stateless stream. It must be idempotent."""
    _run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)


def upsert_aggregate(
    agg_df: DataFrame, table: Table, keys: Sequence[str], checkpoint: Folder
) -> None:
    """Upsert the updated groups of a streaming aggregation after each batch.

    The table stores totals rather than increments, so a replayed batch is not double-counted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            table.replace(batch_df)
        else:
            table.upsert(batch_df, keys)

    _run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint
    )
    if _get_last_batch_id(checkpoint / "commits") < 0:
        write_batch(empty_dataframe(agg_df.sparkSession, agg_df.schema), 0)


def _run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def _get_last_batch_id(log_folder: Folder) -> int:
    """Return the highest batch ID in a Spark streaming log, or -1 if there is none."""
    stems = (name.removesuffix(".compact") for name in log_folder.names())
    return max((int(stem) for stem in stems if stem.isdigit()), default=-1)
