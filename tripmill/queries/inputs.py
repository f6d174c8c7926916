"""Input tables for the queries, each a Parquet file or directory at `<data_dir>/<name>.parquet`.

- `trips_raw`: a bronze log, with `_ingested_at` and `_source_file`.
- `trips_monthly`: the publisher's monthly files, with `_source_month`.
- `trips_reissued`: corrected data for some days in the monthly files.
- `trips_legacy`, `trips_extended`: monthly files with an older and a newer schema.
- `zones`, `zone_updates`: the zone lookup and its updates.
- `zone_csv_lines`: a lookup CSV file as numbered lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import local_time
from tripmill.months import Month
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.zones import with_zone_names
from tripmill.schema import INGESTED_AT
from tripmill.sources.folders import Folder
from tripmill.streaming.files import read_file_stream

TARGET_MONTH = Month(2024, 1)
FOLLOWING_MONTH = Month(2024, 2)
# Default ingestion date cutoff between the initial and second loads in incremental queries.
SECOND_LOAD_FROM = date(2024, 1, 20)


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of an input table."""
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return read_file_stream(table_location(spark, data_dir, name))


def read_clean_trips(spark: SparkSession, data_dir: str, month: Month) -> DataFrame:
    """Read and clean the month's trips directly from bronze."""
    return clean_trips(read_table(spark, data_dir, "trips_raw"), [month])


def read_named_trips(
    spark: SparkSession, data_dir: str, month: Month, *endpoints: str
) -> DataFrame:
    """Read the month's clean trips with zone names for the given endpoints (pickup, dropoff)."""
    trips = read_clean_trips(spark, data_dir, month)
    return with_zone_names(trips, read_table(spark, data_dir, "zones"), endpoints)


def ingested_before(day: date) -> Column:
    """Return a predicate matching bronze rows ingested before the start of `day`."""
    return F.col(INGESTED_AT) < local_time(day)
