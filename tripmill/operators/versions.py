"""Version tracking for corrected rides.

A correction resends a ride with different amounts, so exact deduplication keeps both it and the
record it should replace. The version with the latest `first_seen` is treated as current.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.grouping import (
    SlotSizes,
    estimate_hot_key_share,
    count_slots,
    aggregate_per_trip,
)
from tripmill.operators.joins import BROADCAST_BYTES, is_small, salted_join
from tripmill.schema import INGESTED_AT, RIDE_KEY, business_columns


def first_sightings(rows: DataFrame, sizes: SlotSizes | None = None) -> DataFrame:
    """Deduplicate bronze rows, keeping each one's earliest ingestion time as `first_seen`."""
    trip_cols = business_columns(rows)
    first_seen = F.min(INGESTED_AT).alias("first_seen")
    return aggregate_per_trip(
        lambda df: df.groupBy(trip_cols).agg(first_seen), rows, sizes=sizes
    )


def ride_versions(rows: DataFrame, sizes: SlotSizes | None = None) -> DataFrame:
    """Return distinct bronze rows with `first_seen`, `is_current` and a `superseded` count per ride.

    Uses aggregations rather than a window to handle skewed ride keys. Only the few corrected
    rides are joined back, with salting to spread hot keys across tasks.

    All rows of a ride have the same trip times, so one `count_slots` result detects skew for both
    the aggregation and the join. Pass it as `sizes` if it has already been computed.
    """
    if sizes is None and not is_small(rows, BROADCAST_BYTES):
        sizes = count_slots(rows)
    trip_cols = business_columns(rows)
    versions = first_sightings(rows, sizes)
    corrected_rides = (
        versions.groupBy(*RIDE_KEY, "first_seen")
        .count()
        .groupBy(*RIDE_KEY)
        .agg(
            F.max("first_seen").alias("latest"),
            (F.sum("count") - F.max_by("count", "first_seen")).alias("superseded"),
        )
        .filter(F.col("superseded") > 0)
    )
    key_share = 1.0 if sizes is None else estimate_hot_key_share(sizes)
    joined = salted_join(
        versions, corrected_rides, RIDE_KEY, "left", counted=rows, key_share=key_share
    )
    return joined.select(
        *trip_cols,
        "first_seen",
        F.coalesce("superseded", F.lit(0)).alias("superseded"),
        (F.col("first_seen") == F.coalesce("latest", "first_seen")).alias("is_current"),
    )
