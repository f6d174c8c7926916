"""Forecast hourly pickups per location."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import hour_start, local_time, minutes_interval
from tripmill.models.evaluation import Scored
from tripmill.models.features import is_weekend, with_districts
from tripmill.months import Month
from tripmill.operators.series import fill_gaps
from tripmill.schema import ORIGIN, PICKUP
from tripmill.sources.scratch import materialize

# (grouping keys, prior strength), from coarse to fine. The prior strength is the expected trip
# count at which half of a group's observed deviation is applied.
_SEASONAL_ADJUSTMENTS = (
    (("weekend", "hour"), 1),
    (("weekday", "hour"), 100),
    (("pickup_district", "weekend", "hour"), 30),
    ((ORIGIN, "hour"), 8),
    ((ORIGIN, "weekend", "hour"), 30),
    ((ORIGIN, "weekend"), 30),
)


def forecast_zone_demand(
    trips: DataFrame, zones: DataFrame, month: Month, forecast_from: date
) -> Scored:
    """Return predicted and actual hourly pickups from `forecast_from` to the end of the month.

    Each location's baseline is its mean hourly demand. It is scaled by city, district and location
    seasonality in turn, so low-volume locations shrink toward the broader patterns. The model
    runs on hourly aggregates, whose row count does not grow with trip volume.
    """
    counts = (
        trips.filter(F.col(ORIGIN).isNotNull())
        .groupBy(ORIGIN, hour_start(PICKUP).alias("hour_start"))
        .agg(F.count("*").alias("actual_trips"))
    )
    one_hour = minutes_interval(60)
    time_spine = F.sequence(
        local_time(month.start), local_time(month.end) - one_hour, one_hour
    )
    is_training = F.col("hour_start") < local_time(forecast_from)

    def mask_holdout(name: str) -> Column:
        return F.when(is_training, F.col(name))

    demand = (
        with_districts(
            fill_gaps(counts, [ORIGIN], "hour_start", time_spine), zones, "pickup"
        )
        .withColumn(
            "baseline",
            F.avg(mask_holdout("actual_trips")).over(Window.partitionBy(ORIGIN)),
        )
        .filter(F.col("baseline") > 0)
        .withColumns(
            {
                "predicted_trips": F.col("baseline"),
                "hour": F.hour("hour_start"),
                "weekday": F.weekday(F.to_date("hour_start")),
                "weekend": is_weekend("hour_start"),
            }
        )
    )
    for keys, prior in _SEASONAL_ADJUSTMENTS:
        observed, expected = (
            F.coalesce(
                F.sum(mask_holdout(name)).over(Window.partitionBy(*keys)), F.lit(0)
            )
            + prior
            for name in ("actual_trips", "predicted_trips")
        )
        demand = demand.withColumn(
            "predicted_trips", F.col("predicted_trips") * observed / expected
        )

    columns = [ORIGIN, "hour_start", "actual_trips", "predicted_trips"]
    forecast = materialize(
        demand.filter(~is_training).select(*columns, "baseline"), "forecast"
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_trips")) ** 2))
        for prediction_col in ("predicted_trips", "baseline")
    )
    metrics = forecast.agg(*rmse_exprs).first()
    return Scored(
        forecast.select(columns), "root mean squared error", *metrics
    ).report()
