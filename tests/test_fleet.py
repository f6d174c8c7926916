"""Test fleet sizing and rebalancing against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, bag, trip, make_trips_df, make_zones_df
from tests.comparison import connect
from tripmill.analytics import schedules
from tripmill.analytics.fleet import minimum_fleet_size
from tripmill.analytics.rebalancing import min_cost_flow, plan_empty_moves
from tripmill.analytics.schedules import vehicle_schedules
from tripmill.operators.graphs import follow_chains
from tripmill.operators.handovers import Cells, match_cabs
from tripmill.operators.numbering import number_within_groups
from tripmill.queries import demand, network, sql
from tripmill.schema import DROPOFF, PICKUP

# Three trips on January 2 for each leg: zone 1 to 2 takes 10 minutes, and 2 to 3 takes 5.
ROAD_NETWORK_TRIPS = [
    trip(f"2024-01-02 0{hour}:00", minutes, route)
    for hour in (1, 3, 5)
    for minutes, route in ((10, (1, 2)), (5, (2, 3)))
]
parametrize_tables = pytest.mark.parametrize("tables", ["small_tables", "awkward"])


def max_matching_size(adjacency):
    row_by_column = {}

    def try_augment(row, visited):
        for column in np.flatnonzero(adjacency[row]):
            if column not in visited:
                visited.add(column)
                if column not in row_by_column or try_augment(
                    row_by_column[column], visited
                ):
                    row_by_column[column] = row
                    return True
        return False

    return sum(try_augment(row, set()) for row in range(len(adjacency)))


def random_cells(rng, n_locations):
    locations, minutes = np.nonzero(
        rng.random((n_locations, 25)) < rng.uniform(0.02, 0.4)
    )
    return Cells(locations, minutes, rng.integers(1, 4, len(locations)))


def test_match_cabs_finds_maximum_bipartite_matching():
    rng = np.random.default_rng(0)
    for _ in range(200):
        drive_minutes = rng.integers(0, 12, (5, 5))
        dropoffs = random_cells(rng, 5)
        pickups = random_cells(rng, 5)
        feasible = (
            dropoffs.minute[:, None] + drive_minutes[dropoffs.place][:, pickups.place]
            <= pickups.minute
        )

        dropoff_idx, pickup_idx, cab_counts = match_cabs(
            dropoffs, pickups, drive_minutes
        )

        assert feasible[dropoff_idx, pickup_idx].all() and (cab_counts > 0).all()
        assert (
            np.bincount(dropoff_idx, cab_counts, len(dropoffs.cabs)) <= dropoffs.cabs
        ).all()
        assert (
            np.bincount(pickup_idx, cab_counts, len(pickups.cabs)) <= pickups.cabs
        ).all()
        cab_adjacency = feasible.repeat(dropoffs.cabs, axis=0).repeat(
            pickups.cabs, axis=1
        )
        assert cab_counts.sum() == max_matching_size(cab_adjacency)


def test_min_cost_flow_matches_brute_force_assignment():
    rng = np.random.default_rng(0)
    for _ in range(200):
        sources, sinks = (rng.integers(0, 4, rng.integers(1, 7)) for _ in range(2))
        supplies, demands = (
            np.bincount(units, minlength=4) for units in (sources, sinks)
        )
        cost = rng.integers(0, 9, (4, 4))
        max_flow = min(len(sources), len(sinks))

        flow = min_cost_flow(supplies, demands, cost)

        assert flow.min() >= 0 and flow.sum() == max_flow
        assert (flow.sum(axis=1) <= supplies).all() and (
            flow.sum(axis=0) <= demands
        ).all()
        unit_costs = (
            cost[sources][:, sinks]
            if len(sources) == max_flow
            else cost[sources][:, sinks].T
        )
        assignments = np.array(list(permutations(range(unit_costs.shape[1]), max_flow)))
        assert (flow * cost).sum() == unit_costs[np.arange(max_flow), assignments].sum(
            axis=1
        ).min()


def test_salted_groups_are_numbered_without_gaps(spark):
    df = spark.range(300).selectExpr("id", "least(id, 3) AS cell")
    numbered_df = number_within_groups(df, ["cell"], "id", "turn", salts=7)
    expected = [
        (0, 1),
        (1, 1),
        (2, 1),
        *((3, row_number) for row_number in range(1, 298)),
    ]
    assert bag(numbered_df, "cell", "turn") == Counter(expected)


def test_salting_only_large_groups_preserves_row_numbers(spark):
    df = spark.range(300).selectExpr("id", "least(id div 20, 3) AS cell")
    numbered_df = number_within_groups(
        df, ["cell"], "id", "turn", salts=7, large=F.col("cell") == 3
    )
    assert bag(numbered_df) == bag(
        number_within_groups(df, ["cell"], "id", "turn", salts=7)
    )


def test_cab_is_reused_only_if_next_pickup_is_reachable_in_time(spark):
    trips = [
        *(trip("2024-01-10 08:00", 10, (2, 3)), trip("2024-01-10 08:25", 10, (1, 1))),
        *(
            trip("2024-01-11 08:00", 10, (3, 3)),
            trip("2024-01-11 08:24:59", 10, (1, 1)),
        ),
        *(
            trip("2024-01-12 08:00", 10, (1, None)),
            trip("2024-01-12 08:30", 10, (None, 1)),
        ),
        *(
            trip("2024-01-13 08:00", 10, (1, 999)),
            trip("2024-01-13 09:10", 3000, (1, 1)),
        ),
    ]
    days = minimum_fleet_size(
        make_trips_df(spark, *ROAD_NETWORK_TRIPS, *trips)
    ).collect()
    actual = {
        d.trip_date.day: (d.fleet_size, d.peak_busy_cabs, d.empty_minutes) for d in days
    }
    assert [actual[day] for day in range(10, 14)] == [
        (1, 1, 15),
        (2, 1, 0),
        (2, 1, 0),
        (1, 1, 60),
    ]
    assert {day.trip_date.day for day in days if day.assumed_moves} == {13}


def test_surplus_cab_moves_to_nearest_shortage(spark):
    trips = [trip(route=(None, 3)), trip(route=(1, 999)), trip(route=(2, None))]
    moves_df = plan_empty_moves(
        make_trips_df(spark, *ROAD_NETWORK_TRIPS, *trips), make_zones_df(spark)
    )
    actual = bag(moves_df.filter("day(hour_start) = 15"))
    assert actual == {
        (at("2024-01-15 08:00"), 3, None, 2, "Beta", 1, 300, 300, False): 1,
        (at("2024-01-15 08:00"), 999, None, 1, "Alpha", 1, 3600, 3600, True): 1,
    }


def test_locations_missing_from_lookup_use_observed_routes(spark):
    trips = [
        trip(route=(None, 3)),
        trip(route=(None, 3), extra=2.0),
        trip(route=(1, None)),
    ]
    moves_df = plan_empty_moves(
        make_trips_df(spark, *ROAD_NETWORK_TRIPS, *trips),
        make_zones_df(spark, (7, "Elsewhere")),
    )
    columns = "from_location_id", "to_location_id", "cabs", "drive_seconds"
    assert set(bag(moves_df.filter("day(hour_start) = 15"), *columns)) == {
        (3, 1, 1, 900),
        (3, None, 1, None),
    }


def test_schedules_do_not_depend_on_partitioning(spark):
    peak_trips = [
        trip(f"2024-01-15 {8 + n % 3:02d}:00", route=(1, 1), extra=float(n))
        for n in range(30)
    ]
    trips_df = make_trips_df(spark, *ROAD_NETWORK_TRIPS, *peak_trips)
    repartitioned_df = trips_df.repartition(5).sortWithinPartitions(F.desc("extra"))
    assert bag(vehicle_schedules(trips_df)) == bag(vehicle_schedules(repartitioned_df))


def test_follow_chains_receives_one_row_per_vehicle_and_block(spark, monkeypatch):
    link_counts = []

    def spy_follow_chains(links_df, *args):
        link_counts.append(links_df.count())
        return follow_chains(links_df, *args)

    monkeypatch.setattr(schedules, "follow_chains", spy_follow_chains)
    hourly_trips = [
        trip(f"2024-01-15 {n // 2:02d}:00", route=(1, 1), extra=float(n))
        for n in range(40)
    ]

    schedules_df = vehicle_schedules(make_trips_df(spark, *hourly_trips))

    assert bag(schedules_df, "position") == {
        (position,): 2 for position in range(1, 21)
    }
    assert link_counts == [2]


def test_schedules_do_not_depend_on_block_size(spark):
    peak_trips = [
        trip(f"2024-01-15 {8 + n % 3:02d}:00", route=(1, 1), extra=float(n))
        for n in range(32)
    ]
    routes = [(1, 2), (2, 3), (3, None), (None, 1), (2, 1)]
    all_day_trips = [
        trip(f"2024-01-15 {n // 3:02d}:{n % 3}0", 25, routes[n % 5]) for n in range(72)
    ]
    trips_df = make_trips_df(spark, *ROAD_NETWORK_TRIPS, *peak_trips, *all_day_trips)
    assert bag(vehicle_schedules(trips_df, block_trips=4)) == bag(
        vehicle_schedules(trips_df)
    )


@parametrize_tables
def test_moves_match_hourly_surplus_and_shortage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"SELECT hour_start, location_id, net_inflow FROM ({demand.ZONE_HOUR_BALANCE_SQL})"
    balance = {row[:2]: row[2] for row in connect(data_dir).sql(statement).fetchall()}
    sent, received = Counter(), Counter()

    for move in network.empty_cab_rebalancing(spark, data_dir).collect():
        sent[move.hour_start, move.from_location_id] += move.cabs
        received[move.hour_start, move.to_location_id] += move.cabs

    for (hour, location_id), net_inflow in balance.items():
        assert (sent[hour, location_id], received[hour, location_id]) == (
            max(net_inflow, 0),
            max(-net_inflow, 0),
        )
        assert not (sent[hour, None] and received[hour, None])


@parametrize_tables
def test_fleet_size_is_between_peak_busy_cabs_and_trip_count(spark, request, tables):
    days = network.minimum_fleet_size(spark, request.getfixturevalue(tables)).collect()
    assert days and all(
        0 < d.peak_busy_cabs <= d.fleet_size <= d.trip_count for d in days
    )


@parametrize_tables
def test_schedules_are_feasible_and_match_minimum_fleet_size(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    days = network.minimum_fleet_size(spark, data_dir).collect()
    trips = (
        network.vehicle_schedules(spark, data_dir)
        .orderBy("vehicle_id", "position")
        .collect()
    )

    assert Counter(row[:-4] for row in trips) == Counter(
        connect(data_dir).sql(f"SELECT * FROM {sql.CLEAN_TRIPS}").fetchall()
    )
    vehicle_counts = Counter()
    empty_minutes = Counter()
    for _, rows in groupby(trips, key=lambda row: row.vehicle_id):
        schedule = list(rows)
        (day,) = {row[PICKUP].date() for row in schedule}
        assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
        for prev_trip, next_trip in pairwise(schedule):
            assert (
                prev_trip[DROPOFF] + timedelta(minutes=next_trip.empty_minutes)
                <= next_trip[PICKUP]
            )
        vehicle_counts[day] += 1
        empty_minutes[day] += sum(row.empty_minutes for row in schedule)
    assert vehicle_counts == {day.trip_date: day.fleet_size for day in days}
    assert empty_minutes == {day.trip_date: day.empty_minutes for day in days}
