"""Data quality reports on which bronze rows are dropped during cleaning, and why."""

from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.measures import measures
from tripmill.functions.money import from_cents, to_cents
from tripmill.functions.trips import trip_date
from tripmill.months import Month
from tripmill.operators.cleaning import (
    TRIP_RULES,
    Rules,
    clean_trips,
    earliest_copies,
    fails,
    in_months,
    is_valid,
    passing_rows,
    trip_key_columns,
)
from tripmill.operators.grouping import aggregate_per_trip
from tripmill.operators.joins import union_all
from tripmill.operators.zones import TRIP_ENDS
from tripmill.schema import INGESTED_AT, SOURCE_FILE, business_columns


def quality_funnel(
    bronze: DataFrame, months: Collection[Month], rules: Rules = TRIP_RULES
) -> DataFrame:
    """Count input, dropped and output rows at each cleaning stage.

    A dropped row is attributed to the first stage it fails.
    """
    in_month = in_months(months)
    filter_counts = bronze.agg(
        F.count("*").alias("bronze"),
        F.count_if(in_month).alias("month"),
        F.count_if(in_month & is_valid(rules)).alias("validity"),
    )
    deduplicated_count = clean_trips(bronze, months, rules).agg(
        F.count("*").alias("duplicates")
    )
    stage_counts = union_all([filter_counts, deduplicated_count])
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.max(prev_stage).alias("rows_in"),
            (F.max(prev_stage) - F.max(stage)).alias("rows_dropped"),
            F.max(stage).alias("rows_out"),
        )
        for stage_no, (prev_stage, stage) in enumerate(
            pairwise(stage_counts.columns), start=1
        )
    )
    return stage_counts.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def rule_failures(
    bronze: DataFrame, months: Collection[Month], rules: Rules = TRIP_RULES
) -> DataFrame:
    """Count the rows in `months` that fail each validation rule, and how many fail due to nulls."""

    def build_rule_stats(name: str, rule: Column) -> Column:
        failed_count = F.count_if(fails(rule))
        return F.struct(
            F.lit(name).alias("rule"),
            failed_count.alias("failed_rows"),
            F.count_if(rule.isNull()).alias("null_rows"),
            F.try_divide(failed_count, F.count("*")).alias("failed_share"),
        )

    rule_stats = F.array(
        *(build_rule_stats(name, F.expr(rule)) for name, rule in rules.items())
    )
    return (
        bronze.filter(in_months(months))
        .agg(rule_stats.alias("rules"))
        .select(F.inline("rules"))
    )


def duplicate_trips(bronze: DataFrame) -> DataFrame:
    """Return duplicated trips, valid or not, with their copy counts and ingestion lineage.

    Duplicates are pre-aggregated per file, so no task has to hold all of a trip's source files.
    """
    return aggregate_per_trip(_aggregate_duplicates, bronze)


def _aggregate_duplicates(bronze: DataFrame) -> DataFrame:
    key_cols = trip_key_columns(bronze)
    per_file = bronze.groupBy(*key_cols, SOURCE_FILE).agg(
        F.count("*").alias("copies"),
        F.min(INGESTED_AT).alias("first"),
        F.max(INGESTED_AT).alias("last"),
    )
    earliest = F.min(F.struct("first", SOURCE_FILE))
    return (
        per_file.groupBy(key_cols)
        .agg(
            F.struct(
                F.sum("copies").alias("copies"),
                F.count("*").alias("source_files"),
                earliest["first"].alias("first_ingested_at"),
                F.max("last").alias("last_ingested_at"),
                earliest[SOURCE_FILE].alias("first_source_file"),
            ).alias("_copies")
        )
        .select(*business_columns(bronze), "_copies.*")
        .filter(F.col("copies") > 1)
    )


def source_file_scorecard(bronze: DataFrame, months: Collection[Month]) -> DataFrame:
    """Count each source file's rows that reach silver, and its dropped rows by reason."""
    in_month = in_months(months)
    bronze_flags = bronze.select(
        SOURCE_FILE,
        F.lit(True).alias("row_count"),
        fails(in_month).alias("out_of_month"),
        (in_month & fails(is_valid())).alias("invalid"),
    )
    deduplicated = earliest_copies(passing_rows(bronze, months))
    flags = union_all(
        [bronze_flags, deduplicated.select(SOURCE_FILE, F.lit(True).alias("kept"))]
    )
    return (
        flags.groupBy(F.col(SOURCE_FILE).alias("source_file"))
        .agg(*(F.count_if(flag).alias(flag) for flag in flags.columns[1:]))
        .selectExpr(
            "source_file",
            "row_count",
            "out_of_month",
            "invalid",
            "row_count - out_of_month - invalid - kept AS duplicates",
            "kept",
            "kept / row_count AS pass_rate",
        )
    )


def revenue_reconciliation(bronze: DataFrame, months: Collection[Month]) -> DataFrame:
    """Break down daily bronze row counts and amounts into invalid, duplicate and gold totals."""
    key_cols = business_columns(bronze)
    trips = aggregate_per_trip(
        lambda df: df.groupBy(key_cols).count(), bronze.filter(in_months(months))
    )
    copy_count, valid = F.col("count"), is_valid()
    category_counts = {
        ("bronze_rows", "bronze_amount"): copy_count,
        ("invalid_rows", "invalid_amount"): F.when(valid, 0).otherwise(copy_count),
        ("duplicate_rows", "duplicate_amount"): F.when(valid, copy_count - 1).otherwise(
            0
        ),
        ("gold_trips", "gold_revenue"): F.when(valid, 1).otherwise(0),
    }
    cents = F.coalesce(to_cents("total_amount"), F.lit(0))
    agg_exprs = []
    for (count_col, amount_col), count in category_counts.items():
        agg_exprs += [
            F.sum(count).alias(count_col),
            from_cents(F.sum(count * cents)).alias(amount_col),
        ]
    return trips.groupBy(trip_date()).agg(*agg_exprs)


def unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report trips and revenue for location IDs that are null, not in the lookup, or unnamed."""
    location_cols = [F.col(location).alias(end) for end, location in TRIP_ENDS.items()]
    location_totals = (
        trips.unpivot("total_amount", location_cols, "trip_end", "location_id")
        .groupBy("trip_end", "location_id")
        .agg(*measures("trip_count", "total_revenue"))
    )
    problem = (
        F.when(F.col("location_id").isNull(), "null_id")
        .when(F.col("locationid").isNull(), "unlisted")
        .when(F.col("borough").isNull() | F.col("zone").isNull(), "unnamed")
    )
    return (
        location_totals.join(zones, F.col("location_id") == F.col("locationid"), "left")
        .select(
            "trip_end",
            "location_id",
            problem.alias("problem"),
            "trip_count",
            "total_revenue",
        )
        .filter(F.col("problem").isNotNull())
    )
