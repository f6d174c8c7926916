"""Tests for physical plan properties that only matter at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import JANUARY, bag
from tripmill.operators import joins
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.marts import daily_totals
from tripmill.plans.silver import Silver, rebuild_silver
from tripmill.plans.silver_updates import insert_missing_trips
from tripmill.queries import demand, gold, quality, revenue, zones
from tripmill.queries.inputs import read_clean_trips, read_table
from tripmill.schema import PICKUP
from tripmill.sources.tables import DailyTable, repartition_by_day


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_shuffle(
    spark, small_tables, plan
):
    plan_text = plan(read_clean_trips(spark, small_tables, JANUARY))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_text)
    assert f"GreaterThanOrEqual({PICKUP},2024-01-01" in pushed_filters
    assert f"LessThan({PICKUP},2024-02-01" in pushed_filters
    assert "GreaterThanOrEqual(fare_amount,0.0)" in pushed_filters
    assert parse_plan_operators(plan_text)[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert parse_plan_operators(plan_text).count("Exchange") == 1


def test_gold_scans_once_with_partition_and_column_pruning(
    spark, small_tables, folder, plan
):
    silver = Silver(folder)
    bronze, lookup = (
        read_table(spark, small_tables, name) for name in ("trips_raw", "zones")
    )
    rebuild_silver(bronze, lookup, silver, [JANUARY])

    plan_text = plan(
        daily_totals(silver.table.read_days([date(2024, 1, 5), date(2024, 1, 9)]))
    )

    assert (
        parse_plan_operators(plan_text).count("Scan"),
        parse_plan_operators(plan_text).count("Exchange"),
    ) == (1, 1)
    assert re.search(
        r"PartitionFilters: \[trip_date#\d+ IN \(2024-01-05,2024-01-09\)", plan_text
    )
    assert "_source_file" not in plan_text and "dropoff" not in plan_text


@pytest.mark.parametrize(
    "query", [gold.top_zones, revenue.borough_flows, zones.revenue_by_zone_as_of_pickup]
)
def test_zone_lookups_use_broadcast_joins(spark, small_tables, plan, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_strategies = {
        name
        for name in parse_plan_operators(plan(query(spark, small_tables)))
        if "Join" in name
    }
    assert join_strategies == {"BroadcastHashJoin"}


def test_lookup_over_broadcast_limit_uses_shuffle_join_with_same_result(
    spark, small_tables, plan, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = spark.range(9).toDF("locationid")
    lookup = read_table(spark, small_tables, "zones")
    broadcast_join, shuffle_join = (
        ids.join(broadcast_if_small(lookup, n), "locationid") for n in (2**20, 10)
    )
    assert "BroadcastExchange" in parse_plan_operators(plan(broadcast_join))
    assert "BroadcastExchange" not in parse_plan_operators(plan(shuffle_join))
    assert bag(broadcast_join) == bag(shuffle_join)


@pytest.mark.parametrize(
    "query",
    [
        demand.route_travel_times,
        demand.top_destinations_per_zone,
        demand.trips_under_way,
        demand.weekday_hour_demand,
        demand.zone_hour_balance,
        demand.zone_peak_hour,
        quality.column_profile,
        quality.duplicate_trips,
        quality.gold_restatement_history,
        quality.ingest_latency,
        quality.source_file_scorecard,
        quality.vendor_feed_gaps,
        revenue.card_tip_rates,
        revenue.match_fare_reversals,
        revenue.net_revenue_by_day,
        revenue.route_fare_outliers,
        revenue.zone_daily_trend,
    ],
)
def test_reports_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_tables, plan, query
):
    plan_text = plan(query(spark, small_tables))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan_text
    )


def test_merge_prefilters_existing_trips_with_semi_join_before_shuffle(
    spark, small_tables, folder, plan, monkeypatch
):
    silver = Silver(folder)
    bronze = read_table(spark, small_tables, "trips_raw")
    rebuild_silver(bronze, None, silver, [JANUARY])
    plans = []
    monkeypatch.setattr(DailyTable, "append", lambda _table, df: plans.append(plan(df)))

    insert_missing_trips(bronze, None, silver)
    monkeypatch.setattr(joins, "_BROADCAST_HASHES", 10)
    insert_missing_trips(bronze, None, silver)

    assert ["BroadcastHashJoin LeftSemi" in plan_text for plan_text in plans] == [
        True,
        False,
    ]
    assert parse_plan_operators(plans[0]).index(
        "BroadcastHashJoin"
    ) < parse_plan_operators(plans[0]).index("Exchange")


def test_quantiles_prune_unneeded_buckets_before_shuffle(spark, small_tables, plan):
    plan_text = plan(demand.route_travel_times(spark, small_tables))
    assert "BroadcastHashJoin LeftSemi" in plan_text
    assert parse_plan_operators(plan_text).index(
        "BroadcastHashJoin"
    ) < parse_plan_operators(plan_text).index("Exchange")


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, folder, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    day = (
        F.when(F.col("id") % 1000 > 0, date(2024, 1, 2))
        .otherwise(date(2024, 1, 1))
        .alias("day")
    )
    table = DailyTable(folder, "day")

    df = spark.range(100_000, numPartitions=8).select(F.xxhash64("id").alias("x"), day)
    table.replace(repartition_by_day(df, "day"))

    files = table.read().inputFiles()
    assert sum("day=2024-01-02" in path for path in files) >= 4
    assert sum("day=2024-01-01" in path for path in files) == 1
    assert table.read().count() == 100_000
