"""Builders for small test DataFrames and helpers for comparing results."""

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tripmill.months import Month
from tripmill.schema import (
    DROPOFF,
    INGESTED_AT,
    PICKUP,
    SOURCE_FILE,
    SOURCE_MONTH,
    TRIP_SCHEMA,
)

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)


def at(iso_string: str | None) -> datetime | None:
    """Parse an ISO string as a local datetime, or return None if it is missing or empty."""
    return datetime.fromisoformat(iso_string) if iso_string else None


def trip(
    pickup: str | None = "2024-01-15 08:00",
    minutes: float | None = 10,
    route: tuple[int | None, int | None] = (1, 2),
    ingested: str = "2024-01-16 02:00",
    **values: object,
) -> dict:
    """Build a trip record from valid defaults and the given overrides."""
    start_time = at(pickup or "2024-01-15 08:00")
    return {
        "vendor_id": 1,
        PICKUP: at(pickup),
        DROPOFF: None if minutes is None else start_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code": 1,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 1.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        INGESTED_AT: at(ingested),
        SOURCE_FILE: f"/landing/{ingested[:10]}.parquet",
        SOURCE_MONTH: "2024-01",
    } | values


def make_bronze_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a trips DataFrame with lineage columns."""
    lineage = StructField(INGESTED_AT, TimestampNTZType()), StructField(
        SOURCE_FILE, StringType()
    )
    return _frame(spark, trips, StructType([*TRIP_SCHEMA, *lineage]))


def make_source_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a trips DataFrame with the source month column."""
    return _frame(
        spark,
        trips,
        StructType([*TRIP_SCHEMA, StructField(SOURCE_MONTH, StringType())]),
    )


def make_trips_df(spark: SparkSession, *trips: dict) -> DataFrame:
    """Create a trips DataFrame with only the business columns."""
    return _frame(spark, trips, TRIP_SCHEMA)


def make_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(columns)
    return _frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def make_zones_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a zone lookup DataFrame. Defaults to three zones, the last with a null name."""
    default_rows = [
        (1, "North", "Alpha", "Central"),
        (2, "North", "Beta", "Outer"),
        (3, "South", None),
    ]
    columns = "locationid bigint, borough string, zone string, service_zone string"
    return make_df(spark, columns, *(rows or default_rows))


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.select(*(columns or rows.columns)).collect()))


def values(rows: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    column_values = [row[0] for row in rows.select(column).collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def _frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
