"""Boundary-value tests for cleaning rules and gold aggregates, with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    FEBRUARY,
    JANUARY,
    at,
    bag,
    make_bronze_df,
    trip,
    values,
    make_zones_df,
)
from tripmill.analytics.quality import quality_funnel, rule_failures
from tripmill.operators import marts
from tripmill.operators.cleaning import (
    clean_trips,
    earliest_copies,
    on_days,
    passing_rows,
    rejected_rows,
)
from tripmill.operators.zones import with_zone_names


def payment_fields(payment_type, distance, fare, tip, total):
    columns = (
        "payment_type",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return dict(zip(columns, (payment_type, distance, fare, tip, total)))


VALID = [
    trip(),
    trip(tip_amount=2.01, total_amount=13.01),
    trip("2024-01-01 00:00", 5, (2, 1), **payment_fields(2, 0.0, 0.0, 0.0, 0.0)),
    trip("2024-01-31 23:59:59", 20, (99, 1), **payment_fields(5, 5.0, 20.0, 0.0, 21.0)),
    trip(
        "2024-01-15 18:00", 10, (None, 99), **payment_fields(None, 1.0, 5.0, None, -6.0)
    ),
    trip("2024-01-15 18:30", 15, (3, 3), **payment_fields(0, 3.0, 15.0, 1.0, 17.0)),
]
OUT_OF_MONTH = [trip("2024-02-01 00:00"), trip("2009-01-15 08:00"), trip(None)]
INVALID = [
    trip(minutes=0),
    trip(minutes=-10),
    trip(minutes=None),
    trip(trip_distance=-0.01),
    trip(passenger_count=0, fare_amount=-0.01),
    trip(passenger_count=None),
]
EXPECTED_GOLD = {
    marts.DAILY_SUMMARY: [
        (date(2024, 1, 1), 1, 0.0, 0.0, 0.0),
        (date(2024, 1, 15), 4, 37.01, 10.0, 2.0),
        (date(2024, 1, 31), 1, 21.0, 20.0, 5.0),
    ],
    marts.REVENUE_BY_ZONE: [
        ("North", "Alpha", 2, 26.01, 10.0),
        ("South", None, 1, 17.0, 15.0),
        (None, None, 2, 15.0, 12.5),
        ("North", "Beta", 1, 0.0, 0.0),
    ],
    marts.HOURLY_PATTERNS: [(0, 1, 0.0), (8, 2, 10.0), (18, 2, 10.0), (23, 1, 20.0)],
    marts.PAYMENT_TYPE_BREAKDOWN: [
        ("Credit card", 2, 26.01, 2.01),
        ("Other", 2, 11.0, 1.0),
        ("Cash", 1, 0.0, 0.0),
        ("Unknown", 1, 21.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark):
    return make_bronze_df(
        spark, *VALID, trip(ingested="2024-01-20"), *OUT_OF_MONTH, *INVALID
    )


def test_quality_funnel_counts_each_dropped_row_once(bronze):
    assert sorted(bag(quality_funnel(bronze, [JANUARY]))) == [
        (1, "month", 16, 3, 13),
        (2, "validity", 13, 6, 7),
        (3, "duplicates", 7, 1, 6),
    ]


def test_row_is_counted_under_every_failed_rule(bronze):
    actual = bag(rule_failures(bronze, [JANUARY]), "rule", "failed_rows", "null_rows")
    expected = [
        ("distance", 1, 0),
        ("fare", 1, 0),
        ("passengers", 2, 1),
        ("time_order", 3, 1),
    ]
    assert sorted(actual) == expected


def test_union_of_passing_and_rejected_rows_equals_input(bronze):
    rejected_df = rejected_rows(bronze, [JANUARY])
    assert bag(passing_rows(bronze, [JANUARY])) + bag(
        rejected_df.drop("reasons")
    ) == bag(bronze)
    assert {"month,time_order", "fare,passengers"} <= set(
        values(rejected_df, "reasons")
    )


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_direct_aggregation_and_rollup_match_expected_gold(spark, bronze, mart):
    trips = with_zone_names(clean_trips(bronze, [JANUARY]), make_zones_df(spark))
    for df in (mart.aggregate(trips), mart.roll_up(marts.daily_totals(trips))):
        assert (
            list(map(tuple, df.orderBy(mart.order()).collect())) == EXPECTED_GOLD[mart]
        )


def test_months_and_rules_are_configurable(bronze):
    assert clean_trips(bronze, [JANUARY, FEBRUARY]).count() == len(VALID) + 1
    assert clean_trips(bronze, []).count() == 0
    rules = {
        "dear_or_free": "fare_amount > 12 OR fare_amount = 0",
        "near": "trip_distance < 5",
    }
    assert values(clean_trips(bronze, [JANUARY], rules), "fare_amount") == [0.0, 15.0]


def test_date_filter_handles_contiguous_and_non_contiguous_days(bronze):
    days = [date(2024, 2, 1), date(2024, 1, 1), date(2024, 1, 31), date(2024, 1, 14)]
    actual = values(bronze.filter(on_days(days)), "tpep_pickup_datetime")
    assert actual == [at("2024-01-01"), at("2024-01-31 23:59:59"), at("2024-02-01")]
    assert bronze.filter(on_days([])).count() == 0


def test_dedup_takes_all_lineage_columns_from_earliest_record(spark):
    duplicates_df = make_bronze_df(
        spark,
        trip(ingested="2024-01-17", _source_file="a"),
        trip(ingested="2024-01-16", _source_file="c"),
        trip(ingested="2024-01-16", _source_file="b"),
    )
    actual = bag(earliest_copies(duplicates_df), "_ingested_at", "_source_file")
    assert actual == {(at("2024-01-16"), "b"): 1}


def test_dedup_key_includes_added_columns_except_metadata(spark):
    duplicates_df = make_bronze_df(
        spark, trip(_source_file="a"), trip(_source_file="b")
    )
    assert (
        earliest_copies(
            duplicates_df.withColumn("_batch", F.col("_source_file"))
        ).count()
        == 1
    )
    assert (
        earliest_copies(duplicates_df.withColumn("note", F.col("_source_file"))).count()
        == 2
    )


def test_column_names_are_case_insensitive(spark, bronze):
    renames = {"pulocationid": "PULocationID", "dolocationid": "DOLocationID"}
    zones = make_zones_df(spark).toDF("LocationID", "Borough", "Zone", "service_zone")
    trips = with_zone_names(
        clean_trips(bronze.withColumnsRenamed(renames), [JANUARY]), zones
    )
    assert set(bag(marts.REVENUE_BY_ZONE.aggregate(trips))) == set(
        EXPECTED_GOLD[marts.REVENUE_BY_ZONE]
    )
