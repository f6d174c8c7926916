"""Bronze layer: ingest every landed row exactly once, adding only lineage columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from tripmill.reporting import TableReport, report_table
from tripmill.schema import (
    ADDED,
    INGESTED_AT,
    MISSING,
    SOURCE_FILE,
    TRIP_SCHEMA,
    empty_dataframe,
)
from tripmill.sources.folders import Folder
from tripmill.sources.schema_store import SchemaStore
from tripmill.streaming.files import FILES_PER_BATCH, AppendOnlyTable, read_file_stream

_LINEAGE_SCHEMA = (
    StructType().add(INGESTED_AT, TimestampType()).add(SOURCE_FILE, StringType())
)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path to each row."""
    return df.withColumns(
        {INGESTED_AT: F.current_timestamp(), SOURCE_FILE: F.col("_metadata.file_path")}
    )


@dataclass(frozen=True)
class BronzeTable:
    """The raw trip table and its landing folder.

    A file whose schema differs from the stored schema fails ingestion before any of its rows are
    appended. With `evolve_schema`, files may add or omit columns, but never change their types.
    """

    landing: Folder
    table: AppendOnlyTable
    evolve_schema: bool = False
    files_per_batch: int = FILES_PER_BATCH

    @property
    def schema_store(self) -> SchemaStore:
        """The store that tracks the schema of the landed files."""
        return SchemaStore(self.table.folder / "_source_schema")

    def arrivals(self, schema: StructType) -> DataFrame:
        """Read the landing folder as a stream with lineage columns."""
        return with_lineage(
            read_file_stream(self.landing, schema, self.files_per_batch)
        )

    def ingest(self) -> TableReport:
        """Append the files that have landed since the last run, then stop.

        Schemas are validated just before the stream starts, so wait for uploads to finish first.
        """
        allowed_changes = (ADDED, MISSING) if self.evolve_schema else ()
        schema = self.schema_store.track(self.landing, allowed_changes)
        if schema is not None:
            self.table.append(self.arrivals(schema))
        return report_table("bronze", self.read())

    def read(self) -> DataFrame:
        """Return all ingested rows, or an empty DataFrame if no file has landed yet."""
        if self.table.exists():
            return self.table.read()
        return empty_dataframe(
            self.landing.spark, StructType([*TRIP_SCHEMA, *_LINEAGE_SCHEMA])
        )
