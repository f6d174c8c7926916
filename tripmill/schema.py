"""Trip schema definition and schema drift detection.

Trips have no ID column, so all business columns together form the natural key. Columns with a
leading underscore are metadata and are excluded from that key.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "pulocationid"
DESTINATION = "dolocationid"

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
SOURCE_MONTH = "_source_month"
# Rows converted from another schema keep their raw values as strings through landing and bronze.
HAS_UNREADABLE = "_has_unreadable"
_RAW_PREFIX = "_raw_"

TRIP_SCHEMA = (
    StructType()
    .add("vendor_id", LongType())
    .add(PICKUP, TimestampNTZType())
    .add(DROPOFF, TimestampNTZType())
    .add("passenger_count", LongType())
    .add("trip_distance", DoubleType())
    .add("rate_code", LongType())
    .add("store_and_fwd_flag", StringType())
    .add(ORIGIN, LongType())
    .add(DESTINATION, LongType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("congestion_surcharge", DoubleType())
    .add("airport_fee", DoubleType())
    .add("total_amount", DoubleType())
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

ROUTE_KEY = (ORIGIN, DESTINATION)
# Key that matches a trip to its corrections and reversals.
RIDE_KEY = (PICKUP, DROPOFF, "vendor_id", ORIGIN, DESTINATION)
# Itemized charges; these should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ZONE_NAME_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")

ADDED = "added"
MISSING = "missing"
RETYPED = "retyped"


class SchemaChange(NamedTuple):
    """A column that differs between two schemas; its type is None where it is absent."""

    column_name: str
    change: str
    stored_type: str | None
    found_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name} {self.change} ({self.stored_type} -> {self.found_type})"


class SchemaDriftError(ValueError):
    """Raised when incoming data differs from the stored schema in a disallowed way."""


def business_columns(df: DataFrame) -> list[str]:
    """Return the non-metadata columns, which together identify a trip."""
    return [name for name in df.columns if name[:1] != "_"]


def raw_column(name: str) -> str:
    """Return the name of the column that holds a converted column's raw value."""
    return _RAW_PREFIX + {PICKUP: "pickup", DROPOFF: "dropoff"}.get(name, name)


def raw_columns(names: Iterable[str]) -> list[str]:
    """Filter `names` to the raw-value columns and the parse failure flag."""
    return [
        name for name in names if name.startswith(_RAW_PREFIX) or name == HAS_UNREADABLE
    ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def schema_changes(stored: StructType, incoming: StructType) -> list[SchemaChange]:
    """Return added, missing and retyped columns, ignoring case, column order and nullability."""
    stored_types = _types_by_name(stored)
    incoming_types = _types_by_name(incoming)
    changes = []
    for name in stored_types | incoming_types:
        old_type = stored_types.get(name)
        new_type = incoming_types.get(name)
        if old_type != new_type:
            change_type = (
                ADDED if old_type is None else MISSING if new_type is None else RETYPED
            )
            changes.append(SchemaChange(name, change_type, old_type, new_type))
    return changes


def check_schema(
    stored: StructType, incoming: StructType, allow: Collection[str] = ()
) -> list[SchemaChange]:
    """Return the changes from `stored` to `incoming`; raise on any change type not in `allow`."""
    changes = schema_changes(stored, incoming)
    disallowed = [str(change) for change in changes if change.change not in allow]
    if disallowed:
        raise SchemaDriftError(f"Refused schema change: {', '.join(disallowed)}")
    return changes


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return the stored schema with any new columns from `incoming` appended."""
    stored_types = _types_by_name(stored)
    return StructType(
        [
            *stored,
            *(field for field in incoming if field.name.lower() not in stored_types),
        ]
    )


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {
        field.name.lower(): field.dataType.simpleString().lower() for field in schema
    }
