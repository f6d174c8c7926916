"""The landing zone: all source rows as Parquet, partitioned by source month and pickup date.

Source month is part of the partition key so that an out-of-month January trip in February's file
cannot overwrite the partition loaded from January's file for that date.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tripmill.functions.clock import day_label, month_label
from tripmill.functions.money import exact_sum
from tripmill.operators.joins import null_safe_join, union_all
from tripmill.schema import (
    PICKUP,
    SOURCE_FILE,
    SOURCE_MONTH,
    TRIP_SCHEMA,
    business_columns,
    empty_dataframe,
    raw_columns,
)
from tripmill.sources.folders import Folder

_DAY_KEY_SCHEMA = (
    StructType().add("source_month", StringType()).add("pickup_date", DateType())
)
DAY_KEY = tuple(_DAY_KEY_SCHEMA.names)
Day = tuple[str, date | None]

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_VALID_MONTH_PATTERN = r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Landing:
    """Daily partitions under `source_month=.../pickup_date=...`; `days` restricts reads if set.

    Each batch appended to an existing partition is stored in its own subdirectory.
    """

    folder: Folder
    days: Collection[Day] | None = None

    def is_empty(self) -> bool:
        """Return True if no partitions have been written yet."""
        return not self.folder.count("source_month=*")

    def write(self, source_df: DataFrame, replace: bool = False) -> "Landing":
        """Write a batch that has a `_source_month` column and return a view of its partitions.

        Other partitions are untouched. With `replace`, matching partitions are overwritten and
        bronze re-ingests them. Otherwise the batch is appended, minus the rows of any earlier batch
        in the same partition that it fully contains. Replaying a batch is therefore a no-op, a file
        that has grown adds only its new rows, and all late-arriving rows are appended.
        """
        batch_df = _with_day_key(source_df)
        is_initial_load = self.is_empty()
        row_counts = None if is_initial_load else _count_rows_by_day(batch_df)
        batch_partitions = Landing(self.folder, row_counts)
        if is_initial_load or replace:
            # Dynamic overwrite moves whole partitions into place, so any that exists is complete.
            writer = (
                _day_partitioned_writer(batch_df)
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.parquet(self.folder.path)
        else:
            self._add(batch_partitions._without_repeats(batch_df, row_counts))
        return batch_partitions

    def days_of(self, source_df: DataFrame) -> "Landing":
        """Return a view restricted to the partitions that `source_df` covers."""
        return Landing(self.folder, _count_rows_by_day(_with_day_key(source_df)))

    def read(self, schema: StructType = TRIP_SCHEMA) -> DataFrame:
        """Read landed rows with the columns in `schema`, plus source_month and pickup_date."""
        return self._scan("parquet", schema).drop(SOURCE_FILE)

    def read_day(self, day: date) -> DataFrame:
        """Read one pickup date across all source months, without listing other dates' files."""
        pattern = _partition_glob([day])
        if not self.folder.count(pattern):
            return empty_dataframe(self.folder.spark, TRIP_SCHEMA)
        reader = self.folder.spark.read.options(
            recursiveFileLookup=True, mergeSchema=True
        )
        return reader.parquet((self.folder / pattern).path)

    def day_sizes(self) -> DataFrame:
        """Return `row_count` and `file_count` per partition, without reading any data columns."""
        by_partition = self._scan("parquet", TRIP_SCHEMA).groupBy(*DAY_KEY)
        return by_partition.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(SOURCE_FILE).alias("file_count"),
        )

    def day_totals(self) -> DataFrame:
        """Return `row_count` and the billed total `amount_sum` per partition."""
        by_partition = self.read().groupBy(*DAY_KEY)
        return by_partition.agg(
            F.count("*").alias("row_count"),
            exact_sum("total_amount").alias("amount_sum"),
        )

    def files(self) -> DataFrame:
        """List each data file's partition, path, length and `_source_file` without opening it."""
        files_df = self._scan("binaryFile", StructType.fromDDL(_BINARY_FILE_COLUMNS))
        return files_df.select(*DAY_KEY, "path", "length", SOURCE_FILE)

    def inventory(self) -> DataFrame:
        """Count files and bytes per day, marked `landed`, `stray` (out-of-month) or `missing`."""
        files_df = self.files()
        is_valid_month = F.col("source_month").rlike(_VALID_MONTH_PATTERN)
        first_day = F.when(
            is_valid_month, F.concat("source_month", F.lit("-01")).try_cast("date")
        )
        calendar_days = F.explode(F.sequence(first_day, F.last_day(first_day)))
        expected_df = (
            files_df.select("source_month")
            .distinct()
            .withColumn("pickup_date", calendar_days)
        )
        status = (
            F.when(F.count("path") == 0, "missing")
            .when(month_label("pickup_date") == F.col("source_month"), "landed")
            .otherwise("stray")
        )
        return (
            union_all([files_df, expected_df])
            .groupBy(*DAY_KEY)
            .agg(
                day_label("pickup_date").alias("day_label"),
                status.alias("status"),
                F.count("path").alias("file_count"),
                F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
            )
            .drop("pickup_date")
        )

    def _without_repeats(self, df: DataFrame, row_counts: dict[Day, int]) -> DataFrame:
        """Subtract each earlier batch that `df` fully contains, respecting duplicate counts."""
        landed_df = self._scan("parquet", df.drop(*DAY_KEY).schema)
        landed_df = landed_df.withColumn(
            "_delivery", F.regexp_replace(SOURCE_FILE, "/[^/]*$", "")
        )
        # Parquet footer counts rule out larger batches, so late rows avoid a full partition scan.
        batch_counts = landed_df.groupBy(*DAY_KEY, "_delivery").count().collect()
        candidates = [
            path
            for *key, path, count in batch_counts
            if count <= row_counts[tuple(key)]
        ]
        if not candidates:
            return df
        incoming_counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_offered"))
        landed_groups = landed_df.filter(F.col("_delivery").isin(candidates)).groupBy(
            *df.columns, "_delivery"
        )
        replayed_batches_df = (
            null_safe_join(
                landed_groups.agg(F.count("*").alias("_held")),
                incoming_counts_df,
                df.columns,
                "left",
            )
            .groupBy("_delivery")
            .agg(F.expr("every(coalesce(_offered, 0) >= _held) AS in_full"))
            .filter("in_full")
        )
        is_replayed = F.col("_delivery").isin(
            [path for path, _ in replayed_batches_df.collect()]
        )
        return df.exceptAll(landed_df.filter(is_replayed).select(df.columns))

    def _add(self, df: DataFrame) -> None:
        """Append to each partition atomically, so a rerun writes only the remaining partitions."""
        with self.folder.working_folder("_delivery-") as staging_dir:
            _day_partitioned_writer(df).mode("append").parquet(staging_dir.path)
            for month in (
                name for name in staging_dir.names() if name.startswith("source_month=")
            ):
                for day in (staging_dir / month).names():
                    target = self.folder / month / day
                    target = (
                        target / staging_dir.name.lstrip("_")
                        if target.exists()
                        else target
                    )
                    (staging_dir / month / day).move_to(target)

    def _scan(self, file_format: str, schema: StructType) -> DataFrame:
        spark = self.folder.spark
        read_schema = StructType([*schema, *_DAY_KEY_SCHEMA])
        is_full_scan = self.days is None
        pattern = (
            "source_month=*"
            if is_full_scan
            else _partition_glob(day for _, day in self.days)
        )
        if not self.folder.count(pattern):
            return empty_dataframe(spark, read_schema.add(SOURCE_FILE, StringType()))
        reader = spark.read.format(file_format).option("basePath", self.folder.path)
        location = self.folder if is_full_scan else self.folder / pattern
        df = reader.schema(read_schema).load(location.path)
        # Partition paths encode empty strings and nulls identically; source_month is never null.
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_path")).fillna(
            "", "source_month"
        )
        return df if is_full_scan else df.filter(_matches_days(self.days))


def _with_day_key(source_df: DataFrame) -> DataFrame:
    return source_df.select(
        *business_columns(source_df),
        *raw_columns(source_df.columns),
        F.col(SOURCE_MONTH).alias("source_month"),
        F.to_date(PICKUP).alias("pickup_date"),
    )


def _count_rows_by_day(df: DataFrame) -> dict[Day, int]:
    return {
        (month, day): count
        for month, day, count in df.groupBy(*DAY_KEY).count().collect()
    }


def _day_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return df.hint("rebalance", *DAY_KEY).write.partitionBy(*DAY_KEY)


def _partition_glob(dates: Iterable[date | None]) -> str:
    partition_values = sorted({str(day or _HIVE_DEFAULT_PARTITION) for day in dates})
    return "source_month=*/pickup_date={" + ",".join(partition_values) + "}"


def _matches_days(days: Iterable[Day]) -> Column:
    label = F.concat_ws(
        "/", F.coalesce(day_label("pickup_date"), F.lit("")), "source_month"
    )
    return label.isin([f"{day or ''}/{month}" for month, day in days])
