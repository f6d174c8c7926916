"""Test the models for holdout accuracy, data leakage and handling of small training sets."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    JANUARY,
    bag,
    make_df,
    trip,
    make_trips_df,
    values,
    make_zones_df,
)
from tests.comparison import connect
from tripmill.models.anomalies import score_anomalies
from tripmill.models.demand_forecast import forecast_zone_demand
from tripmill.models.durations import (
    fit_duration_model,
    predict_duration,
    with_predicted_seconds,
)
from tripmill.models.payments import infer_cash_payment
from tripmill.models.regression import FactorModel
from tripmill.models.tariff import fit_fare_tariff
from tripmill.models.tips import predict_card_tip
from tripmill.models.zone_clusters import cluster_zones_by_demand, refine_clusters
from tripmill.queries import models, sql
from tripmill.queries.inputs import read_clean_trips, read_table
from tripmill.schema import DROPOFF, PICKUP
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import Table

SPLIT_DATE = date(2024, 1, 25)
HOLDOUT_FILTER = f"day({PICKUP}) >= 25"
parametrize_tables = pytest.mark.parametrize("tables", ["medium_tables", "awkward"])


@pytest.fixture(scope="module")
def trips(spark, medium_tables):
    return materialize(read_clean_trips(spark, medium_tables, JANUARY), "test")


@pytest.fixture(scope="module")
def zones(spark, medium_tables):
    return read_table(spark, medium_tables, "zones")


def test_factor_model_recovers_additive_effects_with_null_and_empty_levels(spark):
    factors = {
        "number": F.expr("nullif(id % 3, 0)"),
        "text": F.expr("repeat('x', int(id % 2))"),
    }
    df = spark.range(60_000).withColumn("truth", F.expr("7 + id % 3 * 2 - id % 2 * 5"))
    model = FactorModel.fit(df, factors, F.col("truth"), "gaussian", default=0.0)
    assert model.predict(df, factors).where("abs(prediction - truth) > 0.01").isEmpty()


def test_factor_model_fits_every_level_of_high_cardinality_factor(spark):
    factors = {"level": F.expr("id % 700")}
    df = spark.range(700_000).withColumn("truth", F.expr("id % 700 / 700"))
    model = FactorModel.fit(df, factors, F.col("truth"), "gaussian", default=0.0)
    assert model.effects.count() == 700
    assert model.predict(df, factors).where("abs(prediction - truth) > 0.01").isEmpty()


def test_factor_model_is_robust_to_outliers(spark):
    factors = {"level": F.expr("id % 3")}
    df = spark.range(30_000).withColumn(
        "reading", F.expr("if(id % 100 = 0, 20, id % 3)")
    )
    model = FactorModel.fit(df, factors, F.col("reading"), "gaussian", default=0.0)
    assert model.predict(df, factors).where("abs(prediction - id % 3) > 0.01").isEmpty()


def test_restored_model_gives_identical_predictions(trips, zones, folder):
    model = fit_duration_model(trips, zones)
    Table(folder).replace(model.effects)
    restored_model = FactorModel(model.intercept, Table(folder).read())
    expected_df, actual_df = (
        with_predicted_seconds(trips, zones, m) for m in (model, restored_model)
    )
    assert values(expected_df, "predicted_seconds") == values(
        actual_df, "predicted_seconds"
    )


def test_duration_error_is_at_most_half_of_baseline(trips, zones):
    evaluation = predict_duration(trips, zones, SPLIT_DATE)
    pdf = evaluation.predictions.toPandas()
    errors = (pdf[DROPOFF] - pdf[PICKUP]).dt.total_seconds() - pdf["predicted_seconds"]
    assert evaluation.model == pytest.approx(errors.abs().median(), rel=0.01)
    assert evaluation.model <= 0.5 * evaluation.baseline


def test_tip_error_is_at_most_three_quarters_of_baseline(trips, zones):
    evaluation = predict_card_tip(trips, zones, SPLIT_DATE)
    pdf = evaluation.predictions.toPandas()
    errors = pdf["tip_amount"] - pdf["predicted_tip"]
    assert evaluation.model == pytest.approx(errors.abs().median(), abs=0.02)
    assert evaluation.model <= 0.75 * evaluation.baseline


def test_cash_classifier_meets_auc_threshold(trips, zones):
    evaluation = infer_cash_payment(trips, zones, SPLIT_DATE)
    pdf = evaluation.predictions.where("payment_type IN (1, 2)").toPandas()
    is_cash = pdf["payment_type"] == 2
    auc = (pdf["cash_probability"].rank()[is_cash].mean() - (is_cash.sum() + 1) / 2) / (
        ~is_cash
    ).sum()
    assert evaluation.model == pytest.approx(auc, abs=0.002)
    assert auc >= 0.62


def test_forecast_beats_mean_baseline_without_holdout_leakage(trips, zones):
    train_df = trips.where(f"NOT {HOLDOUT_FILTER}")
    evaluation, train_only_evaluation = (
        forecast_zone_demand(df, zones, JANUARY, SPLIT_DATE) for df in (trips, train_df)
    )
    pdf = evaluation.predictions.toPandas()
    hourly_means = train_df.toPandas()["pulocationid"].value_counts() / 576

    assert len(pdf) == 168 * len(hourly_means)
    forecasts = pdf["predicted_trips"], pdf["pulocationid"].map(hourly_means)
    for forecast, reported_rmse in zip(
        forecasts, (evaluation.model, evaluation.baseline)
    ):
        assert reported_rmse == pytest.approx(
            ((forecast - pdf["actual_trips"]) ** 2).mean() ** 0.5
        )
    assert evaluation.model <= 0.95 * evaluation.baseline
    expected = pytest.approx(sorted(pdf["predicted_trips"]))
    assert values(train_only_evaluation.predictions, "predicted_trips") == expected


@pytest.mark.parametrize(
    "model, hidden",
    [
        (
            predict_duration,
            {DROPOFF: f"{DROPOFF} + INTERVAL 1 HOUR", "fare_amount": "1D"},
        ),
        (predict_card_tip, {"tip_amount": "tip_amount * 3"}),
        (infer_cash_payment, {"payment_type": "if(payment_type = 2, 1, payment_type)"}),
    ],
)
def test_predictions_have_no_target_leakage(trips, zones, model, hidden):
    hidden = {"tip_amount": "tip_amount * 2", "total_amount": "0D"} | hidden
    perturbed_df = trips.withColumns(
        {
            name: F.expr(f"if({HOLDOUT_FILTER}, {expr}, {name})")
            for name, expr in hidden.items()
        }
    )
    expected_df, actual_df = (
        model(df, zones, SPLIT_DATE).predictions for df in (trips, perturbed_df)
    )
    assert values(expected_df, expected_df.columns[-1]) == pytest.approx(
        values(actual_df, expected_df.columns[-1])
    )


@pytest.mark.parametrize(
    "query, wanted, low, high",
    [
        (models.predict_trip_duration, HOLDOUT_FILTER, 1, 1e5),
        (
            models.predict_card_tip,
            f"{HOLDOUT_FILTER} AND payment_type = 1 AND tip_amount >= 0",
            0,
            1e12,
        ),
        (
            models.infer_payment_type,
            f"""if(payment_type IN (1, 2), {HOLDOUT_FILTER},
                coalesce(payment_type, 5) NOT IN (3, 4, 6))""",
            0,
            1,
        ),
    ],
    ids=["duration", "tip", "payment"],
)
def test_edge_case_trips_get_predictions_within_bounds(
    spark, awkward, query, wanted, low, high
):
    actual = query(spark, awkward).collect()
    expected = (
        connect(awkward)
        .sql(f"SELECT * FROM {sql.CLEAN_TRIPS} WHERE {wanted}")
        .fetchall()
    )
    assert len(actual) == len(expected) and {row[:-1] for row in actual} == set(
        expected
    )
    assert all(low <= row[-1] <= high for row in actual)


@pytest.mark.parametrize(
    "model", [predict_duration, predict_card_tip, infer_cash_payment]
)
@pytest.mark.parametrize("training", [0, 1, 2])
def test_models_handle_empty_and_tiny_training_sets(spark, model, training):
    train_trips = [trip(), trip("2024-01-16 20:00", 30, (3, 3), payment_type=2)][
        :training
    ]
    holdout_trip = trip(
        "2024-01-27 03:00", route=(None, 77), rate_code=None, trip_distance=0.0
    )
    (row,) = model(
        make_trips_df(spark, *train_trips, holdout_trip),
        make_zones_df(spark),
        SPLIT_DATE,
    ).predictions.collect()
    assert 0 <= row[-1] < 1e5


@parametrize_tables
def test_tariff_fit_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT vendor_id, list([1, trip_distance, {sql.DURATION_MICROS} / 6e7, fare_amount]) FROM {sql.CLEAN_TRIPS}
        WHERE rate_code = 1 AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0
            AND fare_amount < 200 AND {sql.DURATION_MICROS} <= 180 * 6e7
        GROUP BY ALL HAVING count(*) >= 30"""
    rows_by_vendor = dict(connect(data_dir).sql(statement).fetchall())
    actual = {
        row[0]: row[1:] for row in models.fit_fare_tariff(spark, data_dir).collect()
    }
    assert rows_by_vendor and actual.keys() == rows_by_vendor.keys()
    for vendor, rows in rows_by_vendor.items():
        samples = np.array(rows)
        coefficients, (rss,), *_ = np.linalg.lstsq(samples[:, :3], samples[:, 3])
        expected = (len(rows), *coefficients, (rss / len(rows)) ** 0.5)
        assert actual[vendor] == pytest.approx(expected, rel=1e-9)


def test_tariff_fit_is_exact_without_noise_and_null_when_collinear(spark):
    noiseless_trips = [
        trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for miles in (1.0, 2.0, 7.0)
        for minutes in range(1, 11)
    ]
    collinear_trips = [
        trip(minutes=3 * n, trip_distance=n / 10, vendor_id=None) for n in range(1, 31)
    ]
    actual = bag(
        fit_fare_tariff(
            make_trips_df(spark, *noiseless_trips, *collinear_trips, trip(vendor_id=2))
        )
    )
    assert actual == {
        (1, 30, 3.0, 2.5, 0.5, 0.0): 1,
        (None, 30, None, None, None, None): 1,
    }


@parametrize_tables
def test_every_location_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""SELECT pulocationid, list({sql.HOUR}) FROM {sql.CLEAN_TRIPS}
        WHERE pulocationid IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1"""
    locations, hours_by_zone = zip(*connect(data_dir).sql(statement).fetchall())
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in hours_by_zone]
    )

    actual = sorted(models.cluster_zones_by_demand(spark, data_dir).collect())

    ids, counts, labels, distances = map(np.array, zip(*actual))
    assert (tuple(ids), tuple(counts)) == (locations, tuple(map(len, hours_by_zone)))
    assert len(set(labels)) == 4 and all(
        label == ids[labels == label].min() for label in labels
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances.diagonal())
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    hours_by_zone = {1: [8], 2: [8, 8], 3: [8, 20]}
    trips = [
        trip(f"2024-01-15 {h:02d}:00", route=(z, 1))
        for z, hours in hours_by_zone.items()
        for h in hours
    ]
    clusters_df = cluster_zones_by_demand(make_trips_df(spark, *trips), min_trips=1)
    assert sorted(bag(clusters_df)) == [(1, 1, 1, 0.0), (2, 2, 1, 0.0), (3, 2, 3, 0.0)]


def test_empty_cluster_is_reseeded(spark):
    shares = {1: 0.0, 2: 0.1, 3: 0.5, 4: 1.0}
    rows = ((zone, [share] * 24) for zone, share in shares.items())
    profiles_df = make_df(spark, "pulocationid long, profile array<double>", *rows)
    assignments_df = refine_clusters(profiles_df, [[0.0] * 24, [9.0] * 24, [9.0] * 24])
    clusters_df = assignments_df.groupBy("prediction").agg(
        F.sort_array(F.collect_list("pulocationid"))
    )
    assert sorted(zones for _, zones in clusters_df.collect()) == [[1, 2], [3], [4]]


def test_injected_anomalies_rank_in_top_percentile_with_correct_reason(
    spark, trips, zones
):
    scored_df = score_anomalies(trips, zones)
    normal_trip = (
        scored_df.where("payment_type = 1")
        .orderBy("anomaly_score", PICKUP)
        .first()
        .asDict()
    )
    anomaly_overrides = {
        "fare": {
            name: normal_trip[name] + 9e3 for name in ("fare_amount", "total_amount")
        },
        "tip": {
            name: normal_trip[name] + 9e4 for name in ("tip_amount", "total_amount")
        },
        "total": {"total_amount": -7e3},
        "duration": {DROPOFF: normal_trip[DROPOFF].replace(year=2025)},
    }
    anomalous_trips = [
        normal_trip | overrides | {"store_and_fwd_flag": name}
        for name, overrides in anomaly_overrides.items()
    ]

    pdf = score_anomalies(
        trips.union(make_trips_df(spark, *anomalous_trips)), zones
    ).toPandas()

    assert len(pdf) == trips.count() + len(anomaly_overrides)
    assert (
        pdf["anomaly_rank"] == pdf["anomaly_score"].rank(method="min", ascending=False)
    ).all()
    injected_pdf = pdf[pdf["store_and_fwd_flag"].isin(anomaly_overrides)]
    assert (injected_pdf["oddest_aspect"] == injected_pdf["store_and_fwd_flag"]).all()
    assert (injected_pdf["anomaly_rank"] <= len(pdf) / 100).all()
