"""Zone dimension: enrich trips with zone names and apply updates to the lookup table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small, null_safe_join, union_all
from tripmill.schema import DESTINATION, ORIGIN, PICKUP, ZONE_ATTRIBUTES

TRIP_ENDS = {"pickup": ORIGIN, "dropoff": DESTINATION}


def alias_zone_lookup(zones: DataFrame, endpoint: str) -> DataFrame:
    """Rename the lookup columns for one trip endpoint, `pickup` or `dropoff`."""
    lookup = zones.select("locationid", "borough", "zone")
    return lookup.toDF(TRIP_ENDS[endpoint], f"{endpoint}_borough", f"{endpoint}_zone")


def with_zone_names(
    trips: DataFrame, zones: DataFrame, endpoints: Iterable[str] = TRIP_ENDS
) -> DataFrame:
    """Add borough and zone for the given endpoints. Null or unmatched IDs get null names."""
    zones = broadcast_if_small(zones)
    for endpoint in endpoints:
        trips = trips.join(
            alias_zone_lookup(zones, endpoint), TRIP_ENDS[endpoint], "left"
        )
    return trips


def require_unique_ids(zones: DataFrame) -> None:
    """Raise if the lookup has duplicate location IDs, which would fan out trips in a join."""
    duplicate = zones.groupBy("locationid").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"The zone lookup lists location {duplicate[0]} more than once"
        )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return each location's latest update by `effective_at`, breaking ties by max `update_id`."""
    latest_attrs = F.max_by(
        F.struct(*ZONE_ATTRIBUTES), F.struct("effective_at", "update_id")
    )
    latest = updates.groupBy("locationid").agg(latest_attrs.alias("winner"))
    return latest.select("locationid", "winner.*")


def merge_zone_updates(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the lookup with the latest update for each location upserted."""
    return zones.join(updates, "locationid", "anti").unionByName(
        latest_updates(updates)
    )


def zone_history(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each location, with intervals [`valid_from`, `valid_to`).

    A null bound means unbounded. The versions of a location never overlap.
    """
    revisions = (
        updates.groupBy("locationid", F.col("effective_at").alias("valid_from"))
        .agg(F.max_by(F.struct(*ZONE_ATTRIBUTES), "update_id").alias("winner"))
        .select("locationid", "winner.*", "valid_from")
    )
    versions = union_all([zones.select("locationid", *ZONE_ATTRIBUTES), revisions])
    location_window = Window.partitionBy("locationid").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(location_window))


def with_pickup_names_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the pickup borough, zone and `valid_from` using a point-in-time join on pickup time."""
    pickup = F.col(PICKUP)
    start = F.col("valid_from")
    end = F.col("valid_to")
    join_conditions = [
        F.col(ORIGIN) == F.col("locationid"),
        start.isNull() | (start <= pickup),
        end.isNull() | (pickup < end),
    ]
    name_cols = F.col("borough").alias("pickup_borough"), F.col("zone").alias(
        "pickup_zone"
    )
    joined = trips.join(broadcast_if_small(history), join_conditions, "left")
    return joined.select(*trips.columns, *name_cols, "valid_from")


def pickups_per_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add `trip_count` to `zone_history`, counting pickups in each version's validity interval."""
    enriched = with_pickup_names_as_of(trips, history)
    counts = enriched.groupBy(F.col(ORIGIN).alias("locationid"), "valid_from").count()
    joined = null_safe_join(history, counts, ["locationid", "valid_from"], "left")
    return joined.select(
        *history.columns, F.coalesce("count", F.lit(0)).alias("trip_count")
    )
