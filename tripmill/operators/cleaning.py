"""Trip cleaning: filtering by pickup month, validation and deduplication."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.months import Month
from tripmill.operators.grouping import SlotSizes, aggregate_per_trip
from tripmill.schema import DROPOFF, INGESTED_AT, PICKUP, SOURCE_FILE, business_columns

Rules = Mapping[str, str]

# Validation rules by name, as SQL predicates. A null operand fails a rule.
TRIP_RULES: Rules = {
    "time_order": f"{DROPOFF} > {PICKUP}",
    "distance": "trip_distance >= 0",
    "fare": "fare_amount >= 0",
    "passengers": "passenger_count >= 1",
}


def in_months(months: Iterable[Month]) -> Column:
    """Build a filter for pickups in `months`, using ranges to allow predicate pushdown."""
    return _picked_up_within((month.start, month.end) for month in months)


def on_days(days: Iterable[date]) -> Column:
    """Build a filter like `in_months` for `days`, merging consecutive days into one range."""
    starts = set(days)
    ends = {day + timedelta(days=1) for day in starts}
    return _picked_up_within(zip(sorted(starts - ends), sorted(ends - starts)))


def is_valid(rules: Rules = TRIP_RULES) -> Column:
    """Return whether a row passes every validation rule."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()) or "true")


def fails(condition: Column) -> Column:
    """Return whether `condition` is false or null. The result is never null."""
    return ~condition.eqNullSafe(True)


def passing_rows(
    bronze: DataFrame, months: Iterable[Month], rules: Rules = TRIP_RULES
) -> DataFrame:
    """Return the valid rows in `months`, including duplicates."""
    return bronze.filter(in_months(months) & is_valid(rules))


def rejected_rows(
    bronze: DataFrame, months: Iterable[Month], rules: Rules = TRIP_RULES
) -> DataFrame:
    """Return the rows that are invalid or outside `months`, listing failed checks in `reasons`."""
    checks = {"month": in_months(months)} | {
        name: F.expr(rule) for name, rule in rules.items()
    }
    reasons = F.concat_ws(
        ",", *(F.when(fails(check), name) for name, check in checks.items())
    )
    return bronze.filter(fails(checks["month"] & is_valid(rules))).withColumn(
        "reasons", reasons
    )


def clean_trips(
    bronze: DataFrame, months: Iterable[Month], rules: Rules = TRIP_RULES
) -> DataFrame:
    """Return the valid, deduplicated trips in `months`, without lineage columns.

    Heavily duplicated trips are deduplicated map-side, so even a billion duplicates cost only one
    shuffled row per task.
    """
    trips = passing_rows(bronze, months, rules).select(business_columns(bronze))
    return aggregate_per_trip(lambda df: df.distinct(), trips)


def trip_key_columns(rows: DataFrame) -> list[str]:
    """Return the business columns, ordered for use as a sort or join key.

    Pickup comes first: it is nearly unique, so sorts rarely compare beyond their 8-byte prefix.
    """
    return sorted(business_columns(rows), key=lambda name: name.lower() != PICKUP)


def earliest_copies(rows: DataFrame, sizes: SlotSizes | None = None) -> DataFrame:
    """Deduplicate trips, keeping the first ingested row and breaking ties by smallest source path.

    `sizes` holds the row counts per slot, if known; see `aggregate_per_trip`.
    """
    keys = trip_key_columns(rows)
    earliest = F.min(_metadata(rows)).alias("_first")
    deduplicated = aggregate_per_trip(
        lambda df: df.groupBy(keys).agg(earliest), rows, sizes=sizes
    )
    return deduplicated.select("*", "_first.*").select(rows.columns)


def earliest_copies_in(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Deduplicate `rows` like `earliest_copies`, keeping only those present in `trips`."""
    return _deduplicate_and_compare(rows, trips).filter("_held").select(rows.columns)


def earliest_copies_not_in(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Deduplicate `rows` like `earliest_copies`, keeping only those missing from `trips`."""
    return (
        _deduplicate_and_compare(rows, trips).filter("NOT _held").select(rows.columns)
    )


def _deduplicate_and_compare(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Deduplicate `rows` and flag matches in `trips` in one shuffle; a join would add a second."""
    keys = trip_key_columns(rows)
    candidates = rows.select(*keys, _metadata(rows).alias("_first"))
    aggs = F.min("_first").alias("_first"), F.bool_or(F.isnull("_first")).alias("_held")
    return (
        aggregate_per_trip(
            lambda df: df.groupBy(keys).agg(*aggs), candidates, trips.select(keys)
        )
        .filter(F.col("_first").isNotNull())
        .select("*", "_first.*")
    )


def _metadata(rows: DataFrame) -> Column:
    """Build a struct of the non-business columns that sorts the earliest ingested row first."""
    lineage = [INGESTED_AT, SOURCE_FILE]
    keys = business_columns(rows)
    return F.struct(
        *lineage, *(name for name in rows.columns if name not in keys + lineage)
    )


def _picked_up_within(ranges: Iterable[tuple[date, date]]) -> Column:
    predicates = (
        f"{PICKUP} >= TIMESTAMP_NTZ '{start}' AND {PICKUP} < TIMESTAMP_NTZ '{end}'"
        for start, end in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
