"""Graph analytics with locations as nodes and routes as edges.

Trips are pre-aggregated to one row per route, so the iterative algorithms do not rescan them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import MICROS_PER_SECOND
from tripmill.functions.integers import ceil_div
from tripmill.functions.trips import duration_micros, has_route
from tripmill.operators.communities import find_communities
from tripmill.operators.graphs import page_rank, shortest_paths
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.schema import DESTINATION, ORIGIN, ROUTE_KEY


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each location's PageRank, with edges weighted by trip count."""
    return page_rank(_trip_counts(trips), damping).selectExpr(
        "node AS location_id",
        "score",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
    )


def leg_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Build edges weighted by median trip duration in seconds.

    Self-loops and routes with fewer than `min_trips` trips are excluded.
    """
    interzone_trips = trips.filter(F.col(ORIGIN) != F.col(DESTINATION))
    seconds = ceil_div(duration_micros(), MICROS_PER_SECOND)
    route_medians = exact_quantiles(
        interzone_trips, ROUTE_KEY, seconds, {"weight": percentile(50)}
    )
    return _as_edges(route_medians.filter(F.col("value_count") >= min_trips), "weight")


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times for all location pairs connected by `leg_times` edges."""
    return shortest_paths(leg_times(trips, min_trips)).selectExpr(
        "src AS origin_id",
        "dst AS destination_id",
        "distance AS best_seconds",
        "hops AS legs",
        "direct AS direct_seconds",
    )


def zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities in the trip graph that are at least as self-contained as the boroughs."""
    boroughs = zones.selectExpr("locationid AS node", "borough AS label")
    return find_communities(_trip_counts(trips), boroughs).selectExpr(
        "node AS location_id", "community AS community_id", "degree AS link_trips"
    )


def _trip_counts(trips: DataFrame) -> DataFrame:
    return _as_edges(trips.filter(has_route()).groupBy(*ROUTE_KEY).count(), "count")


def _as_edges(routes: DataFrame, weight_col: str) -> DataFrame:
    return routes.select(*ROUTE_KEY, weight_col).toDF("src", "dst", "weight")
