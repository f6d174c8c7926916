"""Edge-case tests for each report, using synthetic trips and hand-calculated expected values."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    bag,
    make_bronze_df,
    make_source_df,
    make_df,
    trip,
    make_zones_df,
)
from tests.comparison import assert_matches_sql
from tripmill.queries import (
    demand,
    gold,
    landing,
    layers,
    quality,
    revenue,
    steps,
    zones,
)

DAY = date(2024, 1, 15)
LATER = {"ingested": "2024-01-18"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given bronze rows, the three default zones, and any additional tables."""

    def run_query(query, *trips, **tables):
        tables = {
            "trips_raw": make_bronze_df(spark, *trips),
            "zones": make_zones_df(spark),
        } | tables
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def rows(*expected):
    return Counter(expected)


def make_distinct_trips(count, pickup="2024-01-15 08:00", **overrides):
    return [trip(pickup, vendor_id=i, **overrides) for i in range(count)]


def test_days_are_sorted_by_date(run):
    days = run(
        steps.sort_by_key,
        *(trip(f"2024-01-{day:02d}") for day in (9, 30, 2, 17, 1, 25)),
    )
    assert [row.trip_date.day for row in days.collect()] == [1, 2, 9, 17, 25, 30]


def test_zones_are_sorted_by_revenue_then_name_with_nulls_last(run):
    amounts = {1: None, 3: 5.0, 99: 5.0, 2: 9.0}
    trips = [
        trip(route=(zone, 1), total_amount=amount) for zone, amount in amounts.items()
    ]
    expected = [("North", "Beta"), ("South", None), (None, None), ("North", "Alpha")]
    assert [row[:2] for row in run(steps.sort_by_measure, *trips).collect()] == expected


def test_top_zones_breaks_ties_by_name(spark, run):
    lookup = make_zones_df(
        spark, *((zone, "North", chr(ord("k") - zone)) for zone in range(11))
    )
    result = run(
        gold.top_zones, *(trip(route=(zone, 1)) for zone in range(11)), zones=lookup
    )
    assert bag(result, "position", "pickup_zone") == rows(*enumerate("abcdefghij", 1))


def test_lineage_counts_rows_per_source_file(spark, tmp_path):
    (source_dir := tmp_path / "trips_monthly.parquet").mkdir()
    for name, count in (("a.parquet", 1), ("b.parquet", 3)):
        pq.write_table(
            make_source_df(spark, *make_distinct_trips(count)).toArrow(),
            source_dir / name,
        )
    result = steps.lineage_source_file(spark, str(tmp_path))
    assert bag(result) == rows(("a.parquet", 1), ("b.parquet", 3))


def test_daily_average_includes_extreme_distances(run):
    days = run(gold.daily_summary, trip(trip_distance=5e16), trip(trip_distance=0.0))
    assert bag(days) == rows((DAY, 2, 26.0, 10.0, 2.5e16))


@pytest.mark.parametrize("tables", ["small_tables", "awkward"])
def test_quarantined_rows_preserve_raw_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = layers.preserve_raw_values(spark, data_dir)
    assert not result.isEmpty() and result.filter("_source_file IS NULL").isEmpty()
    assert_matches_sql(
        result.drop("_source_file"), layers.QUARANTINED_RAW_VALUES_SQL, data_dir
    )


def test_duplicate_trips_breaks_ingest_time_ties_by_smallest_path(run):
    duplicates = [trip(_source_file=path) for path in "bBB"] + [
        trip(_source_file="A", **LATER)
    ]
    result = run(quality.duplicate_trips, *duplicates, trip(tip_amount=2.01))
    assert bag(result, "copies", "source_files", "first_source_file") == rows(
        (4, 3, "B")
    )


def test_scorecard_assigns_each_row_to_one_category(run):
    first_batch = [
        trip(),
        trip(None, fare_amount=-1.0),
        trip(minutes=0),
        trip(minutes=0),
    ]
    assert bag(run(quality.source_file_scorecard, *first_batch, trip(**LATER))) == rows(
        ("/landing/2024-01-16.parquet", 4, 1, 2, 0, 1, 0.25),
        ("/landing/2024-01-18.parquet", 1, 0, 0, 1, 0, 0.0),
    )


def test_repeated_invalid_rows_count_as_invalid_not_duplicates(run):
    reversal = trip(fare_amount=-10.0, total_amount=-13.0)
    result = run(quality.revenue_reconciliation, *[trip()] * 3, reversal, reversal)
    assert bag(result) == rows((DAY, 5, 13.0, 2, -26.0, 2, 26.0, 1, 13.0))


def test_unmatched_locations_reports_both_pickup_and_dropoff(run):
    result = run(
        quality.unmatched_locations, trip(route=(None, 3)), trip(route=(1, 99))
    )
    assert bag(result) == rows(
        ("pickup", None, "null_id", 1, 13.0),
        ("dropoff", 3, "unnamed", 1, 13.0),
        ("dropoff", 99, "unlisted", 1, 13.0),
    )


def test_ingest_latency_of_exactly_two_days_is_not_late(run):
    times = ("08:10:00.9", "08:10:01", "00:10")
    trips = [trip(ingested=f"2024-01-17 {time}") for time in times]
    result = run(
        quality.ingest_latency, *trips, trip("2024-01-18", ingested="2024-01-17")
    )
    assert bag(result) == rows(
        (date(2024, 1, 17), 1, 4, 1, 1, 172_800, 172_801, 172_801)
    )


def test_column_profile_distinguishes_empty_string_from_null(run):
    trips = trip(store_and_fwd_flag="", extra=-1.0), trip(
        store_and_fwd_flag=None, extra=2.0
    )
    profile = bag(run(quality.column_profile, *trips).drop("ingest_date"))
    assert ("store_and_fwd_flag", 2, 1, 1, None, None) in profile
    assert {("extra", 2, 0, 2, -1.0, 2.0), ("airport_fee", 2, 2, 0, None, None)} < set(
        profile
    )


def test_feed_gap_of_exactly_one_hour_is_not_reported(run):
    pickups = ("2024-01-01 01:00", "2024-01-01 02:00:00.5", "2024-01-31 23:00")
    gaps = run(quality.vendor_feed_gaps, *map(trip, pickups))
    assert bag(gaps, "gap_start", "gap_seconds") == rows(
        (at(pickups[0]), 3600), (at(pickups[1]), (30 * 24 + 21) * 3600 - 1)
    )


def test_drift_bins_round_down_and_include_null_bin(spark, run):
    january = [trip(fare_amount=fare) for fare in (-0.5, 0.5, 0.9, None)]
    monthly = make_source_df(
        spark, *january, trip(fare_amount=0.0, _source_month="2024-02")
    )
    drift = bag(run(quality.monthly_distribution_drift, trips_monthly=monthly))
    assert {("fare_amount", 3, 0.5), ("payment_type", 1, 0.0)} < set(drift)


def test_redelivered_trip_does_not_cause_restatement(run):
    trips = trip(total_amount=None), trip(**LATER), trip(ingested="2024-01-19")
    assert bag(run(quality.gold_restatement_history, *trips)) == rows(
        (DAY, at("2024-01-16 02:00"), 1, 1, 1, None),
        (DAY, at("2024-01-18"), 2, 1, 2, 13.0),
    )


def test_reissue_diff_reports_correction_as_delete_and_insert(spark, run):
    old_df = make_source_df(spark, trip(), trip(), trip(extra=2.0), trip("2024-01-16"))
    new_df = make_source_df(spark, trip(), trip(extra=3.0))
    result = run(landing.reissue_diff, trips_monthly=old_df, trips_reissued=new_df)
    changes = bag(result, "extra", "old_copies", "new_copies")
    assert changes == rows((1.0, 2, 1), (2.0, 1, 0), (3.0, 0, 1))


def test_as_of_join_includes_effective_time_and_uses_latest_update(spark, run):
    columns = "update_id long, locationid long, zone string, effective_at timestamp_ntz"
    entries = [
        (2, 1, "New", at("2024-01-15 08:00")),
        (1, 1, "Draft", at("2024-01-15 08:00")),
    ]
    updates = make_df(
        spark, f"{columns}, borough string, service_zone string", *entries
    )
    trips = trip(), trip("2024-01-15 07:59:59")
    result = run(zones.revenue_by_zone_as_of_pickup, *trips, zone_updates=updates)
    assert bag(result, "pickup_borough", "pickup_zone") == rows(
        (None, "New"), ("North", "Alpha")
    )


def test_cube_level_distinguishes_subtotal_from_null_borough(run):
    cube = run(revenue.revenue_cube, trip(), trip(route=(99, 1))).filter(
        "total_level IN (5, 7)"
    )
    actual = bag(cube, "total_level", "pickup_borough", "trip_count")
    assert actual == rows((5, "North", 1), (5, None, 1), (7, None, 2))


def test_trends_require_full_week_and_ties_share_rank(run):
    trips = trip("2024-01-01", total_amount=14.0), trip("2024-01-08", route=(2, 1))
    trend = run(revenue.zone_daily_trend, *trips)
    trend = trend.filter("pulocationid = 1 AND day(trip_date) IN (6, 7, 8)")
    assert bag(
        trend, "revenue_to_date", "revenue_7d_avg", "week_change", "day_rank"
    ) == rows((14.0, None, None, 1), (14.0, 2.0, None, 1), (14.0, 0.0, -14.0, 2))


def test_borough_flows_round_half_up_and_compute_share_per_origin(run):
    intra_borough_trips = [trip(trip_distance=miles) for miles in (1.0, 1.01)]
    flows = run(
        revenue.borough_flows,
        *intra_borough_trips,
        *make_distinct_trips(6, route=(2, None)),
    )
    assert bag(flows) == rows(
        ("North", "North", 2, 26.0, 1.01, 0.25), ("North", None, 6, 78.0, 2.0, 0.75)
    )


def test_tip_rates_exclude_cash_and_zero_fare_trips(run):
    eligible = [trip(tip_amount=tip) for tip in (-1.0, 0.0, 5.0, 6.0)]
    excluded = trip(payment_type=2), trip(fare_amount=0.0), trip(tip_amount=None)
    result = run(revenue.card_tip_rates, *eligible, *excluded)
    assert bag(result) == rows(("North", 8, 4, 0.5, 0.25, 0.25))


def test_distance_band_lower_bound_is_inclusive(run):
    distance_fare_pairs = ((0.0, 3.0), (2.0, 10.0), (4.99, 3.98), (5.0, 20.0))
    trips = (
        trip(trip_distance=miles, fare_amount=fare)
        for miles, fare in distance_fare_pairs
    )
    bands = run(revenue.fares_by_distance, *trips)
    actual = bag(bands, "band_start", "median_fare", "fare_per_mile")
    assert actual == rows((0, 3.0, None), (2, 6.99, 2.0), (5, 20.0, 4.0))


def test_fare_mismatches_flag_one_cent_but_ignore_floating_point_error(run):
    matching = trip(fare_amount=0.1, extra=0.2, tip_amount=None, total_amount=0.3)
    mismatched = trip(total_amount=12.99), trip(total_amount=None)
    result = run(revenue.fare_total_mismatches, matching, *mismatched)
    assert bag(result, "charges_sum", "difference") == rows((13.0, -0.01), (13.0, None))


def test_reversal_may_arrive_first_but_must_negate_both_amounts(run):
    negated = {"fare_amount": -10.0, "total_amount": -13.0, "vendor_id": None}
    reversals = trip(ingested="2024-01-15", **negated), trip(**LATER, **negated)
    trips = trip(vendor_id=None), trip(vendor_id=None, total_amount=13.01), trip()
    result = run(revenue.match_fare_reversals, *reversals, *trips)
    expected = rows((None, 13.0, at("2024-01-15")))
    assert bag(result, "vendor_id", "total_amount", "reversed_at") == expected


def test_fare_outliers_exclude_boundary_values_and_routes_under_ten_trips(run):
    fares = (6.99, 7.0, 10.0, 10.0, 10.0, 11.0, 11.0, 11.0, 14.0, 14.01)
    eligible = [trip(vendor_id=i, fare_amount=fare) for i, fare in enumerate(fares)]
    below_min_count = [
        *make_distinct_trips(8, route=(2, 1)),
        trip(route=(2, 1), fare_amount=900.0),
    ]
    result = run(revenue.route_fare_outliers, *eligible, *below_min_count)
    assert bag(result, "fare_amount", "side") == rows((6.99, "low"), (14.01, "high"))


def test_route_summary_groups_by_location_id_not_name(run):
    result = run(
        demand.route_summary,
        trip(route=(3, 3)),
        trip(route=(3, None), total_amount=None),
    )
    assert bag(result) == rows(
        (3, 3, None, None, 1, 13.0, 10.0, 2.0),
        (3, None, None, None, 1, None, 10.0, 2.0),
    )


def test_top_destinations_break_ties_by_lowest_id_and_compute_share_of_total(run):
    trips = [
        trip(route=(1, dropoff_id)) for dropoff_id in (7, 5, 1, None)
    ] + make_distinct_trips(5, route=(1, 9))
    result = run(demand.top_destinations_per_zone, *trips, trip("2024-01-15 05:59"))
    assert bag(result.drop("pulocationid", "trip_count")) == rows(
        (6, 1, 9, 0.625), (6, 2, 1, 0.125), (6, 3, 5, 0.125), (0, 1, 2, 1.0)
    )


def test_travel_times_use_nearest_rank_percentiles(run):
    result = run(
        demand.route_travel_times, *(trip(minutes=minutes) for minutes in range(1, 11))
    )
    assert bag(result) == rows((1, 2, 6, 10, 300.0, 540.0, 20.0))


def test_weekday_demand_averages_over_weekday_occurrences_in_month(run):
    result = run(
        demand.weekday_hour_demand, trip("2024-01-31 23:59"), trip("2024-01-04 00:00")
    )
    expected = rows(("North", 3, 23, 1, 0.2), ("North", 4, 0, 1, 0.25))
    assert (result.count(), bag(result.filter("trip_count > 0"))) == (168, expected)


def test_zone_balance_resets_at_midnight(run):
    trips = trip("2024-01-31 22:00", route=(1, None)), trip(
        "2024-01-31 23:50", route=(1, 1)
    )
    assert bag(
        run(demand.zone_hour_balance, *trips), "hour_start", "day_balance"
    ) == rows(
        (at("2024-01-31 22:00"), -1),
        (at("2024-01-31 23:00"), -2),
        (at("2024-02-01"), 1),
    )


def test_trip_is_in_progress_at_pickup_but_not_at_dropoff(run):
    result = run(
        demand.trips_under_way,
        trip(minutes=2),
        trip("2024-01-15 09:00:10", minutes=0.5),
    )
    expected = rows((at("2024-01-15 08:00"), 1), (at("2024-01-15 08:01"), 1))
    assert (result.count(), bag(result.filter("active_trips > 0"))) == (
        44_640,
        expected,
    )


def test_peak_hour_excludes_window_end_and_breaks_ties_by_earliest_start(run):
    pickups = ("2024-01-15 23:30", "2024-01-16 00:29:59", "2024-01-16 00:30")
    assert bag(run(demand.zone_peak_hour, *map(trip, pickups))) == rows(
        (1, at(pickups[0]), 2, 3)
    )


def test_anomalies_flag_four_trips_but_not_three_in_low_demand_zone(run):
    result = run(
        demand.zone_demand_anomalies,
        *make_distinct_trips(4),
        *make_distinct_trips(3, "2024-01-16"),
    )
    assert bag(result) == rows((1, DAY, 4, 0, 0, 4.0))
