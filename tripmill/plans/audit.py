"""Reconcile silver against bronze by row content and repair mismatched days."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import trip_date
from tripmill.operators.cleaning import passing_rows, trip_key_columns
from tripmill.operators.grouping import aggregate_per_trip
from tripmill.plans.gold import Gold
from tripmill.plans.silver import Silver
from tripmill.plans.silver_updates import rebuild_days
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import distinct_days

log = logging.getLogger(__name__)


def audit_silver(bronze: DataFrame, silver: Silver) -> DataFrame:
    """Return `missing_rows`, `surplus_rows` and a `damaged` flag for each `trip_date`.

    Missing rows are valid bronze trips absent from silver. Surplus rows are silver rows that are
    duplicates, match no valid trip or are in the wrong date partition. Both tables are compared
    in a single aggregation on the trip key columns.
    """
    load = silver.built()
    valid = passing_rows(silver.admitted(bronze, load), load.months, load.rules)
    keys = ["trip_date", *trip_key_columns(valid)]
    expected = valid.withColumn("trip_date", trip_date()).selectExpr(
        *keys, "1 AS due", "0 AS held"
    )
    actual = silver.read().selectExpr(*keys, "0 AS due", "1 AS held")
    excess_agg = (F.sum("held") - F.max("due")).alias("excess")
    excess = F.col("excess")
    return (
        aggregate_per_trip(
            lambda df: df.groupBy(keys).agg(excess_agg), expected, actual
        )
        .groupBy("trip_date")
        .agg(
            F.count_if(excess < 0).alias("missing_rows"),
            F.sum(F.greatest(excess, F.lit(0))).alias("surplus_rows"),
            F.bool_or(excess != 0).alias("damaged"),
        )
    )


def repair_layers(
    bronze: DataFrame, zones: DataFrame | None, silver: Silver, gold: Gold
) -> DataFrame:
    """Reprocess mismatched days from bronze through silver and gold, and return the audit results.

    Bronze and the matching days are not modified. A rerun completes an interrupted repair,
    because gold is refreshed even when no mismatches remain.
    """
    silver.begin()
    audit_results = materialize(audit_silver(bronze, silver), "audit")
    mismatched_days = distinct_days(audit_results.filter("damaged"), "trip_date")
    for day in mismatched_days:
        log.warning("Silver disagrees with bronze on %s", day)
    rebuild_days(bronze, zones, silver, mismatched_days)
    gold.refresh(silver)
    return audit_results
