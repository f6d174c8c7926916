"""Incrementally update silver from the bronze stream.

A duplicate may arrive weeks after the original, so no watermark is safe, and `dropDuplicates` would
have to hold every trip in the state store. Silver already holds that history, so each batch is
deduplicated against the daily partitions it touches, which also makes batch replays idempotent.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tripmill.months import Month
from tripmill.plans.silver import Silver, rebuild_silver
from tripmill.plans.silver_updates import insert_missing_trips
from tripmill.schema import empty_dataframe
from tripmill.sources.folders import Folder
from tripmill.streaming.files import for_each_batch


def stream_into_silver(
    bronze: DataFrame,
    zones: DataFrame | None,
    silver: Silver,
    months: Collection[Month],
    checkpoint: Folder,
) -> None:
    """Validate and deduplicate available bronze rows, add zone names, and load them into silver."""
    if not silver.last_load().number:
        rebuild_silver(
            empty_dataframe(bronze.sparkSession, bronze.schema), zones, silver, months
        )
    if set(silver.built().months) != set(months):
        raise ValueError(f"Silver at {silver.folder.path} was built for other months")
    for_each_batch(
        bronze, checkpoint, lambda df, _: insert_missing_trips(df, zones, silver)
    )
