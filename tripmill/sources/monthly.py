"""Read the publisher's monthly files, whose schema has changed over the years."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tripmill.months import Month
from tripmill.operators.joins import union_all
from tripmill.schema import (
    HAS_UNREADABLE,
    RETYPED,
    SOURCE_MONTH,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    raw_column,
    schema_changes,
)

log = logging.getLogger(__name__)

# Spark's cast alone would also accept truncated times, fractional seconds and time zone offsets.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LONG_LIMIT = 2.0**63


def read_monthly_files(
    spark: SparkSession, path_template: str, months: Iterable[Month]
) -> DataFrame:
    """Read one Parquet file or folder per month, each with its own schema, into one DataFrame.

    `{month}` in the template is replaced with `YYYY-MM`, which is also added as `_source_month`.
    Months with a different schema are conformed, and a warning counts the rows with failed casts.
    """
    monthly_dfs = []
    for month_label in sorted({str(month) for month in months}):
        df = spark.read.parquet(path_template.format(month=month_label))
        _warn_on_schema_drift(month_label, df)
        monthly_dfs.append(df.withColumn(SOURCE_MONTH, F.lit(month_label)))
    return union_sources(monthly_dfs)


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Conform the sources to the trip schema and union them, keeping any extra columns."""
    return union_all(conform_schema(df).drop("unreadable") for df in sources)


def conform_schema(df: DataFrame) -> DataFrame:
    """Rename and cast the trip columns to match the trip schema; other columns pass through.

    Missing columns are filled with null. A value that fails to cast also becomes null, and its
    column is listed in `unreadable` (alphabetical, comma-separated, null if none). Each cast column
    keeps its original value as a string in its `raw_column`, and `_has_unreadable` flags rows with
    a failed cast.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns, cast_failures, raw_values = [], {}, []
    for target in TRIP_SCHEMA:
        field = source_fields.get(target.name)
        if field is None:
            value = F.lit(None).cast(target.dataType)
        elif field.dataType == target.dataType:
            value = F.col(field.name)
        else:
            value = _cast_field(field, target.dataType)
            cast_failures[target.name] = F.col(field.name).isNotNull() & value.isNull()
            raw_values.append(
                F.col(field.name).cast("string").alias(raw_column(target.name))
            )
        columns.append(value.alias(target.name))
    extra_cols = [
        field.name for name, field in source_fields.items() if name not in TRIP_COLUMNS
    ]
    unreadable = F.concat_ws(
        ",", *(F.when(cast_failures[name], name) for name in sorted(cast_failures))
    )
    if raw_values:
        extra_cols += [*raw_values, (unreadable != "").alias(HAS_UNREADABLE)]
    return df.select(
        *columns, *extra_cols, F.nullif(unreadable, F.lit("")).alias("unreadable")
    )


def _warn_on_schema_drift(month_label: str, df: DataFrame) -> None:
    changes = schema_changes(TRIP_SCHEMA, df.schema)
    for change in changes:
        log.warning(
            "The file of %s differs from the trip layout: %s", month_label, change
        )
    if any(change.change == RETYPED for change in changes):
        failed_count = (
            conform_schema(df).filter(F.col("unreadable").isNotNull()).count()
        )
        log.warning(
            "%d rows of %s hold a value that cannot be converted",
            failed_count,
            month_label,
        )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType) and isinstance(
        target_type, TimestampNTZType
    ):
        trimmed = F.trim(value)
        return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast(target_type))
    if isinstance(field.dataType, FractionalType) and isinstance(target_type, LongType):
        is_valid_long = (
            (value == F.rint(value)) & (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)
        )
        return F.when(is_valid_long, value.try_cast(target_type))
    return value.try_cast(target_type)
