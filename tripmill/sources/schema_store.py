"""Persist the expected ingestion schema to detect schema drift in later files."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.operators.joins import union_all
from tripmill.schema import (
    ADDED,
    MISSING,
    SchemaChange,
    check_schema,
    raw_columns,
    schema_changes,
    merge_schemas,
)
from tripmill.shipping import ship_package
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.tables import Table
from tripmill.sources.task_files import open_file

log = logging.getLogger(__name__)

# All part files from one Spark write share a schema and have the same UUID in their names.
_WRITE_ID_PATTERN = r"/part-\d+-(\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12})[^/]*$"
_DRIFT_ENTRIES_TYPE = """array<struct<
    column_name string, change string, stored_type string, found_type string, filled_rows bigint
>>"""


@dataclass(frozen=True)
class SchemaStore:
    """A stored schema and a record of the files already validated against it."""

    folder: Folder

    def load(self) -> StructType | None:
        """Return the stored schema, or None if there is none."""
        record = Journal(self.folder).latest()
        return StructType.fromJson(record["schema"]) if record else None

    def save(self, schema: StructType, changes: Sequence[SchemaChange] = ()) -> None:
        """Save `schema` as the current schema."""
        Journal(self.folder).add({"schema": schema.jsonValue(), "changes": changes})

    def track(self, source: Folder, allow: Collection[str] = ()) -> StructType | None:
        """Validate newly arrived Parquet files and return the schema to read them with.

        On the first run, the file with the most columns defines the schema. Each distinct schema
        is validated separately, so a complete file cannot mask columns missing from another. Only
        the change types in `allow` and differences in raw columns are accepted; new columns are
        merged into the stored schema. Returns None if no file has arrived yet.
        """
        stored_schema = self.load()
        checked = Table(self.folder / "checked")
        if not source.exists():
            return stored_schema
        writes = _select_file_per_write(source)
        writes = (
            writes.join(checked.read(), "write", "anti") if checked.exists() else writes
        )
        file_schemas = _layouts(writes)
        if not file_schemas:
            return stored_schema
        schema = stored_schema or max(map(_drop_raw_fields, file_schemas), key=len)
        expected, changes = _drop_raw_fields(schema), {}
        for file_schema in file_schemas:
            changes |= dict.fromkeys(
                check_schema(expected, _drop_raw_fields(file_schema), allow)
            )
            # Files that add the same column must also agree on its type.
            check_schema(schema, file_schema, [ADDED, MISSING, *allow])
            schema = merge_schemas(schema, file_schema)
        for change in changes:
            log.warning("Accepted schema change: %s", change)
        self.save(schema, list(changes))
        checked.append(writes.select("write"))
        return schema

    def latest_changes(self) -> list[SchemaChange]:
        """Return the schema changes detected in the most recently tracked files."""
        record = Journal(self.folder).latest()
        return [SchemaChange(*change) for change in record["changes"]] if record else []

    def drift_report(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Report drift from the stored schema by source and column, with non-null row counts."""
        stored_schema = self.load()
        if stored_schema is None:
            raise FileNotFoundError(f"No schema has been stored at {self.folder.path}")
        return union_all(
            describe_schema_changes(name, df, schema_changes(stored_schema, df.schema))
            for name, df in sources.items()
        )


def describe_schema_changes(
    source_name: str, df: DataFrame, changes: Sequence[SchemaChange]
) -> DataFrame:
    """Return one row per schema change in a source, with the affected column's non-null count."""

    def build_entry(change: SchemaChange) -> Column:
        quoted_name = "`" + change.column_name.replace("`", "``") + "`"
        non_null_count = F.count(
            F.lit(None) if change.change == MISSING else quoted_name
        )
        fields = (
            F.lit(text).cast("string").alias(name)
            for name, text in change._asdict().items()
        )
        return F.struct(*fields, non_null_count.alias("filled_rows"))

    entries = F.array(*map(build_entry, changes)).cast(_DRIFT_ENTRIES_TYPE)
    return df.agg(entries.alias("entries")).select(
        F.lit(source_name).alias("source_table"), F.inline("entries")
    )


def _select_file_per_write(source: Folder) -> DataFrame:
    """Select one `path` per `write`: a Spark job's part files, or a single non-Spark file."""
    reader = source.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    path = F.col("_metadata.file_path")
    write_id = F.coalesce(
        F.nullif(F.regexp_extract(path, _WRITE_ID_PATTERN, 1), F.lit("")), path
    )
    return (
        reader.load(source.path)
        .groupBy(write_id.alias("write"))
        .agg(F.min(path).alias("path"))
    )


def _layouts(writes: DataFrame) -> list[StructType]:
    """Return the schemas of representative files. Executors read the footers of non-Spark files."""
    is_single_file = F.col("write") == F.col("path")
    groups = writes.groupBy(F.when(~is_single_file, F.col("write"))).agg(
        F.min("path"), F.count("*")
    )
    group_sizes = {path: size for _, path, size in groups.collect()}
    sample_paths = set(group_sizes)
    if max(group_sizes.values(), default=0) > 1:
        ship_package(writes.sparkSession)
        by_schema = writes.filter(is_single_file).groupBy(
            F.arrow_udf(_read_schemas, "string")("path")
        )
        sample_paths |= {path for _, path in by_schema.agg(F.min("path")).collect()}
    reader = writes.sparkSession.read.option("recursiveFileLookup", True)
    return [reader.parquet(unquote(path)).schema for path in sorted(sample_paths)]


def _read_schemas(paths: pa.Array) -> pa.Array:
    def read_schema_string(path: str) -> str:
        with open_file(path) as file:
            return str(
                [(field.name, str(field.type)) for field in pq.read_schema(file)]
            )

    return pa.array(map(read_schema_string, paths.to_pylist()), pa.string())


def _drop_raw_fields(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name not in raw_columns(schema.names)]
    )
