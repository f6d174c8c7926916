"""Models of fares, durations, tips, payments and demand. The month's last week is held out."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.models import (
    anomalies,
    demand_forecast,
    durations,
    payments,
    tariff,
    tips,
    zone_clusters,
)
from tripmill.models.features import picked_up_before
from tripmill.months import Month
from tripmill.queries.inputs import TARGET_MONTH, read_clean_trips, read_table
from tripmill.sources.scratch import materialize


def fit_fare_tariff(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Estimate each vendor's base fare, per-mile rate and per-minute rate."""
    return tariff.fit_fare_tariff(read_clean_trips(spark, data_dir, month))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Predict trip durations in the holdout week, training on the preceding weeks."""
    trips, zones = _load_trips_and_zones(
        spark, data_dir, month, durations.TRAINING_COLUMNS
    )
    return durations.predict_duration(trips, zones, _last_week_start(month)).predictions


def predict_card_tip(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Predict tips for card trips in the holdout week, training on the preceding weeks."""
    trips, zones = _load_trips_and_zones(spark, data_dir, month)
    return tips.predict_card_tip(trips, zones, _last_week_start(month)).predictions


def infer_payment_type(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Predict cash payment probability for holdout trips and all trips of unknown payment type."""
    trips, zones = _load_trips_and_zones(spark, data_dir, month)
    return payments.infer_cash_payment(
        trips, zones, _last_week_start(month)
    ).predictions


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return forecast and actual hourly pickups per location for the holdout week."""
    trips = read_clean_trips(spark, data_dir, month)
    zones = read_table(spark, data_dir, "zones")
    return demand_forecast.forecast_zone_demand(
        trips, zones, month, _last_week_start(month)
    ).predictions


def cluster_zones_by_demand(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Group pickup locations into four clusters by daily demand profile."""
    return zone_clusters.cluster_zones_by_demand(
        read_clean_trips(spark, data_dir, month)
    )


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, month: Month = TARGET_MONTH
) -> DataFrame:
    """Return each clean trip with its anomaly score, rank and most anomalous feature."""
    return anomalies.score_anomalies(*_load_trips_and_zones(spark, data_dir, month))


def _last_week_start(month: Month) -> date:
    return month.end - timedelta(days=7)


def _load_trips_and_zones(
    spark: SparkSession,
    data_dir: str,
    month: Month,
    training_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized clean trips and the zone lookup.

    Materializing avoids repeating the cleaning for training, prediction and evaluation.
    If `training_columns` is given, all other columns are nulled for trips before the holdout week.
    """
    trips = read_clean_trips(spark, data_dir, month)
    is_holdout = ~picked_up_before(_last_week_start(month))
    unused_columns = set(trips.columns).difference(training_columns or trips.columns)
    trips = trips.withColumns(
        {name: F.when(is_holdout, F.col(name)) for name in unused_columns}
    )
    trips = materialize(trips, "clean-trips")
    return trips, read_table(spark, data_dir, "zones")
