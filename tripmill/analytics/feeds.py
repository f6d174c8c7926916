"""Source feed monitoring: data profiling, ingestion latency, gaps and distribution drift."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tripmill.functions.clock import (
    MICROS_PER_SECOND,
    local_time,
    micros_between,
    minutes_interval,
    month_label,
)
from tripmill.functions.integers import floor_div
from tripmill.functions.money import from_cents, sum_cents
from tripmill.functions.trips import ingest_date, trip_date
from tripmill.months import Month
from tripmill.operators.cleaning import in_months, passing_rows
from tripmill.operators.joins import union_all
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.operators.versions import first_sightings
from tripmill.schema import (
    DROPOFF,
    INGESTED_AT,
    ORIGIN,
    PICKUP,
    SOURCE_MONTH,
    business_columns,
)


def pickup_months(source: DataFrame) -> DataFrame:
    """Summarize each monthly source file by pickup month, flagging out-of-month pickups."""
    daily_totals = source.groupBy(
        F.col(SOURCE_MONTH).alias("source_month"), trip_date()
    ).agg(
        F.count("*").alias("row_count"),
        sum_cents("total_amount").alias("amount"),
        sum_cents("airport_fee").alias("airport_fee"),
    )
    return (
        daily_totals.withColumn("pickup_month", month_label("trip_date"))
        .withColumn("stray", ~F.col("pickup_month").eqNullSafe(F.col("source_month")))
        .groupBy("source_month", "pickup_month", "stray")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("trip_date").alias("pickup_dates"),
            from_cents(F.sum("amount")).alias("amount_sum"),
            from_cents(F.sum("airport_fee")).alias("airport_fee_sum"),
        )
    )


def ingest_latency(bronze: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Summarize dropoff-to-ingestion latency in whole seconds, per ingest date and vendor.

    Rows with a null dropoff or negative latency count as unusable and are excluded from the
    latency statistics.
    """
    micros = micros_between(F.col(DROPOFF), F.col(INGESTED_AT).cast("timestamp_ntz"))
    latency = F.col("latency")
    latencies = bronze.select(
        ingest_date(),
        "vendor_id",
        F.when(micros >= 0, floor_div(micros, MICROS_PER_SECOND)).alias("latency"),
    )
    group_keys = ["ingest_date", "vendor_id"]
    count_exprs = {
        "row_count": F.lit(1),
        "unusable_rows": latency.isNull().cast("int"),
        "late_rows": F.when(latency > late_after_hours * 3600, 1).otherwise(0),
    }
    positions = {
        "p50_seconds": percentile(50),
        "p95_seconds": percentile(95),
        "max_seconds": percentile(100),
    }
    quantiles = exact_quantiles(latencies, group_keys, latency, positions, count_exprs)
    return quantiles.select(*group_keys, *count_exprs, *positions)


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each business column per ingest date: nulls, exact distinct count and numeric range.

    All columns are profiled in one scan. Values are unpivoted into one slot column per data type,
    which avoids the precision loss and cost of casting to string.
    """
    fields = [bronze.schema[name] for name in business_columns(bronze)]
    types = dict.fromkeys(field.dataType for field in fields)
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(types)}

    def build_row(index: int, field: StructField) -> list[Column]:
        slot_values = (
            (
                F.col(field.name)
                if data_type == field.dataType
                else F.lit(None).cast(data_type)
            )
            for data_type in types
        )
        return [F.lit(index), *slot_values]

    stacked = F.stack(
        F.lit(len(fields)), *(col for f in enumerate(fields) for col in build_row(*f))
    )
    value_counts = (
        bronze.select(ingest_date(), *business_columns(bronze))
        .select("ingest_date", stacked.alias("column_no", *slots))
        .groupBy("ingest_date", "column_no", *slots)
        .count()
    )
    has_value = F.greatest(F.lit(False), *map(F.isnotnull, slots))
    numeric_cols = (
        F.col(slot) for slot in slots if isinstance(slots[slot], NumericType)
    )
    numeric_value = F.coalesce(
        *(col.cast("double") for col in (*numeric_cols, F.lit(None)))
    )
    column_name = F.lit([field.name for field in fields])[F.col("column_no")]
    return value_counts.groupBy("ingest_date", column_name.alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def vendor_feed_gaps(
    bronze: DataFrame, month: Month, threshold_minutes: int = 60
) -> DataFrame:
    """Find each vendor's pickup gaps longer than the threshold, including at the month boundaries.

    Such a gap cannot fit inside a tumbling window of `threshold_minutes`, so only the first and last
    pickup of each window are sorted: a few hundred rows per vendor, regardless of trip volume.
    """
    buckets = (
        bronze.filter(in_months([month]) & F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", F.window(PICKUP, f"{threshold_minutes} minutes"))
        .agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("first")
    preceding_gap = F.struct(
        F.coalesce(F.lag("last").over(vendor_window), local_time(month.start)).alias(
            "gap_start"
        ),
        F.col("first").alias("gap_end"),
    )
    final_gap = F.struct(
        F.col("last").alias("gap_start"), local_time(month.end).alias("gap_end")
    )
    gaps = F.array(
        preceding_gap, F.when(F.lead("first").over(vendor_window).isNull(), final_gap)
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    return (
        buckets.withColumn("pauses", gaps)
        .select("vendor_id", F.inline("pauses"))
        .filter(gap_duration > minutes_interval(threshold_minutes))
        .withColumn("gap_seconds", gap_duration.cast("long"))
    )


def distribution_drift(source: DataFrame, earlier: Month, later: Month) -> DataFrame:
    """Compute each feature's total variation distance between two source months.

    The distance is 0 for identical distributions and 1 for disjoint ones.
    """
    features = {
        "fare_amount": F.floor("fare_amount"),
        "trip_distance": F.floor("trip_distance"),
        "passenger_count": F.col("passenger_count"),
        "payment_type": F.col("payment_type"),
        ORIGIN: F.col(ORIGIN),
        "pickup_hour": F.hour(PICKUP),
    }
    months = {"earlier": str(earlier), "later": str(later)}
    bins = (
        source.filter(F.col(SOURCE_MONTH).isin(*months.values()))
        .select(SOURCE_MONTH, *(expr.alias(name) for name, expr in features.items()))
        .unpivot(SOURCE_MONTH, list(features), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            *(
                F.count_if(F.col(SOURCE_MONTH) == months[label]).alias(label)
                for label in months
            )
        )
    )
    totals = bins.groupBy("feature").agg(
        *(F.sum(label).alias(f"{label}_rows") for label in months)
    )
    old_share, new_share = (F.try_divide(label, f"{label}_rows") for label in months)
    share_diffs = bins.join(totals, "feature").withColumn(
        "shift", F.abs(new_share - old_share)
    )
    all_features = source.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    return (
        union_all([share_diffs, all_features])
        .groupBy("feature")
        .agg(F.count("earlier").alias("bins"), (F.sum("shift") / 2).alias("drift"))
    )


def restatement_history(bronze: DataFrame, months: Collection[Month]) -> DataFrame:
    """Return daily published trip counts and revenue as of each ingestion run that changed them."""
    increments = (
        first_sightings(passing_rows(bronze, months))
        .groupBy(trip_date(), F.col("first_seen").alias("known_at"))
        .agg(F.count("*").alias("new_trips"), sum_cents("total_amount").alias("cents"))
    )
    day_window = Window.partitionBy("trip_date").orderBy("known_at")
    return increments.select(
        "trip_date",
        "known_at",
        F.row_number().over(day_window).alias("version_no"),
        "new_trips",
        F.sum("new_trips").over(day_window).alias("trip_count"),
        from_cents(F.sum("cents").over(day_window)).alias("total_revenue"),
    )
