"""Test that per-trip aggregation bounds partition sizes and matches a plain aggregation."""

import pytest
from pyspark.sql import functions as F

from tests.builders import JANUARY, bag, make_bronze_df, trip
from tests.comparison import assert_matches_sql, equivalent_sql
from tripmill.operators import grouping
from tripmill.operators.cleaning import (
    clean_trips,
    earliest_copies,
    earliest_copies_not_in,
)
from tripmill.operators.grouping import aggregate_per_trip
from tripmill.operators.versions import first_sightings
from tripmill.queries import gold, layers, quality, silver, streams
from tripmill.schema import DROPOFF, PICKUP

TASK_ROWS = 40
TRIPS = [trip(f"2024-01-15 {n // 60:02d}:{n % 60:02d}") for n in range(1440)]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(grouping, "_UNCOUNTED_BYTES", 0)


@pytest.fixture
def tasks_by_time(spark, small_tasks, monkeypatch):
    """Record the partition count of each repartition by pickup and dropoff time."""
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, n_partitions, *keys):
        if list(map(str, keys)) == [PICKUP, DROPOFF]:
            partition_counts.append(n_partitions)
        return original_repartition(df, n_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    return partition_counts


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    "collapse",
    [
        earliest_copies,
        lambda df: clean_trips(df, [JANUARY]),
        lambda df: earliest_copies_not_in(df, df.withColumn("extra", F.lit(9.0))),
        first_sightings,
    ],
)
def test_partition_size_stays_bounded_as_input_grows(spark, small_tasks, collapse):
    for trips in (TRIPS[:400], TRIPS):
        sizes = partition_sizes(collapse(make_bronze_df(spark, *trips, *trips[:50])))
        assert sum(sizes) == len(trips)
        assert max(sizes) <= 2 * TASK_ROWS


def test_skewed_timestamp_keys_are_aggregated_separately(spark, small_tasks):
    null_time_trips = [trip(None, None, extra=float(n % 100)) for n in range(600)]
    bronze_df = make_bronze_df(spark, *TRIPS, *[TRIPS[0]] * 600, *null_time_trips)
    captured_dfs = []

    def spy_distinct(df):
        captured_dfs.append(df)
        return df.distinct()

    assert bag(aggregate_per_trip(spy_distinct, bronze_df)) == bag(bronze_df.distinct())
    non_skewed_df, skewed_df = captured_dfs
    assert max(partition_sizes(non_skewed_df)) <= 2 * TASK_ROWS
    assert 1201 <= skewed_df.count() < 1201 + TASK_ROWS


@pytest.mark.parametrize(
    "query",
    [
        layers.serve_layers_by_name,
        gold.build_gold,
        silver.build_silver,
        streams.stream_revenue_by_zone,
        streams.stream_silver,
        streams.stream_zone_demand,
        quality.source_file_scorecard,
        quality.duplicate_trips,
        quality.revenue_reconciliation,
        quality.gold_restatement_history,
    ],
)
def test_query_aggregates_trips_in_small_partitions(
    spark, small_tables, tasks_by_time, query
):
    assert_matches_sql(query(spark, small_tables), equivalent_sql(query), small_tables)
    assert max(tasks_by_time, default=0) >= 2000 / TASK_ROWS
