"""Feature engineering helpers shared across models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import local_time
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.zones import TRIP_ENDS
from tripmill.schema import PICKUP


def picked_up_before(cutoff_date: date) -> Column:
    """Return whether the pickup is in the training period, strictly before `cutoff_date`."""
    return F.col(PICKUP) < local_time(cutoff_date)


def is_weekend(timestamp_col: str = PICKUP) -> Column:
    """Return whether a local timestamp falls on Saturday or Sunday."""
    return F.weekday(F.to_date(timestamp_col)) >= 5


def known_rate_code() -> Column:
    """Return the rate code if it is one of the six defined by the publisher, otherwise null."""
    return F.when(F.col("rate_code").between(1, 6), F.col("rate_code"))


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index of a value, or null if the value is not positive."""
    return F.floor(F.log2(value) * buckets_per_doubling)


def with_districts(df: DataFrame, zones: DataFrame, *trip_ends: str) -> DataFrame:
    """Add `pickup_district` or `dropoff_district`: the zone's borough and service area."""
    zones = broadcast_if_small(zones)
    district = F.concat_ws(" / ", "borough", "service_zone")
    for end in trip_ends:
        districts = zones.select("locationid", district).toDF(
            TRIP_ENDS[end], f"{end}_district"
        )
        df = df.join(districts, TRIP_ENDS[end], "left")
    return df
