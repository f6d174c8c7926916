"""How long an empty cab needs between locations, as fleet planning uses it."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.analytics.network import leg_times
from tripmill.functions.trips import has_route
from tripmill.operators.graphs import shortest_paths
from tripmill.schema import DESTINATION, ORIGIN, ROUTE_KEY
from tripmill.sources.scratch import materialize

# Assumed where no chain of observed trips links two places.
DEFAULT_DRIVE_SECONDS = 3600


def drive_times(trips: DataFrame) -> DataFrame:
    """Per `location_id` with any leg: the locations in `reach_ids` and the `reach_seconds` to each.

    Times are those of the fastest chain of legs, whether or not the lookup lists their ends. Both
    directions of a leg are pooled, so that thinly served locations get a time too.
    """
    ends = {ORIGIN: F.least(*ROUTE_KEY), DESTINATION: F.greatest(*ROUTE_KEY)}
    legs = leg_times(trips.where(has_route()).withColumns(ends))
    reach = (
        shortest_paths(
            legs.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
        )
        .groupBy(F.col("src").alias("location_id"))
        .agg(F.collect_list(F.struct("dst", "distance")).alias("reach"))
        .selectExpr(
            "location_id", "reach.dst AS reach_ids", "reach.distance AS reach_seconds"
        )
    )
    return materialize(reach, "drive-times")


def drive_matrix(
    origins: pd.DataFrame, destination_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inside a task: the seconds to some locations in ascending order, and which are only assumed.

    `origins` are locations with their columns of `drive_times`, which are null if they have no leg.
    """
    seconds = np.where(origins[["location_id"]].to_numpy() == destination_ids, 0, -1)
    for row, (ids, times) in enumerate(
        zip(origins["reach_ids"], origins["reach_seconds"])
    ):
        if ids is not None:
            columns = np.searchsorted(destination_ids, ids).clip(
                max=len(destination_ids) - 1
            )
            wanted = destination_ids[columns] == ids
            seconds[row, columns[wanted]] = times[wanted]
    return np.where(seconds < 0, DEFAULT_DRIVE_SECONDS, seconds), seconds < 0
