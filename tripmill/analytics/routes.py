"""Origin-destination route analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.measures import measures
from tripmill.functions.trips import duration_seconds, has_route, period_start
from tripmill.operators.quantiles import exact_quantiles, percentile
from tripmill.operators.zones import with_zone_names
from tripmill.schema import DESTINATION, ORIGIN, ROUTE_KEY


def route_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips by route. Zone names are joined after aggregation to keep the join small."""
    metrics = ("trip_count", "total_revenue", "avg_fare", "avg_distance")
    routes = trips.groupBy(*ROUTE_KEY).agg(*measures(*metrics))
    return with_zone_names(routes, zones).select(
        *ROUTE_KEY, "pickup_zone", "dropoff_zone", *metrics
    )


def top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most frequent destinations per origin and six-hour period."""
    routes = (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEY, period_start())
        .agg(*measures("trip_count"))
    )
    window = Window.partitionBy(ORIGIN, "period_start")
    return routes.select(
        ORIGIN,
        "period_start",
        F.row_number()
        .over(window.orderBy(F.desc("trip_count"), DESTINATION))
        .alias("position"),
        DESTINATION,
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(window)).alias("trip_share"),
    ).filter(F.col("position") <= top_n)


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute exact p50 and p90 duration and median speed per route and six-hour period."""
    keys = [*ROUTE_KEY, "period_start"]
    # Unpivot duration and speed into two groups per route and period to rank both in one pass.
    unpivoted = (
        trips.filter(has_route())
        .select(
            *ROUTE_KEY,
            period_start(),
            "trip_distance",
            duration_seconds().alias("seconds")
        )
        .selectExpr(
            *keys,
            "stack(2, false, seconds, true, trip_distance * 3600 / seconds) AS (is_speed, x)"
        )
    )
    percentiles = {"p50": percentile(50), "p90": percentile(90)}
    quantiles = exact_quantiles(unpivoted, [*keys, "is_speed"], F.col("x"), percentiles)
    is_speed = F.col("is_speed")
    return quantiles.groupBy(keys).agg(
        F.max("value_count").alias("trip_count"),
        F.max(F.when(~is_speed, F.col("p50"))).alias("p50_seconds"),
        F.max(F.when(~is_speed, F.col("p90"))).alias("p90_seconds"),
        F.max(F.when(is_speed, F.col("p50"))).alias("p50_mph"),
    )
