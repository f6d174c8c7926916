"""Test exact quantiles against a sorted reference, and estimates against their error bounds."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import JANUARY, bag, make_df
from tests.comparison import connect
from tripmill.analytics.estimates import sampled_hourly_estimate
from tripmill.operators.cleaning import clean_trips
from tripmill.operators.quantiles import exact_median, exact_quantiles, percentile
from tripmill.queries import estimates, sql
from tripmill.queries.inputs import read_table

VALUES = st.one_of(
    st.none(),
    st.sampled_from([-0.0, 0.0, 1.0]),
    st.floats(1, 1.01),
    st.floats(-1e300, 1e300),
)
GROUPS = st.dictionaries(
    st.none() | st.integers(0, 20),
    st.lists(VALUES, min_size=1, max_size=40),
    min_size=6,
)
parametrize_tables = pytest.mark.parametrize("tables", ["medium_tables", "awkward"])


@given(GROUPS)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
def test_exact_quantiles_match_sorted_reference(spark, groups):
    df = make_df(
        spark, "key int, x double", *((k, x) for k, xs in groups.items() for x in xs)
    )
    percents = (1, 25, 50, 90, 100)
    positions = {f"p{percent}": percentile(percent) for percent in percents}
    quantiles = exact_quantiles(df, ["key"], F.col("x"), positions, {"rows": F.lit(1)})

    actual = {row.key: row for row in quantiles.collect()}
    medians = {
        row.key: row.median for row in exact_median(df, ["key"], F.col("x")).collect()
    }

    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        sorted_values = sorted(x for x in group if x is not None)
        assert (actual[key].value_count, actual[key].rows) == (
            len(sorted_values),
            len(group),
        )
        assert medians[key] == (
            statistics.median(sorted_values) if sorted_values else None
        )
        for percent in percents:
            expected = (
                sorted_values[-(-len(sorted_values) * percent // 100) - 1]
                if sorted_values
                else None
            )
            assert actual[key][f"p{percent}"] == expected


def fares_by(group_expr, data_dir):
    statement = (
        f"SELECT {group_expr}, list(fare_amount) FROM {sql.CLEAN_TRIPS} GROUP BY ALL"
    )
    return {
        key: np.array(fares)
        for key, fares in connect(data_dir).sql(statement).fetchall()
    }


@parametrize_tables
def test_approx_fare_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fares = fares_by("pulocationid", data_dir)
    actual = estimates.approx_fare_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(fares)
    for location, percent, count, fare in actual:
        zone_fares = fares[location]
        target_rank = count * percent / 100
        tolerance = 0.005 * count + 1
        assert count == len(zone_fares) and fare in zone_fares
        assert (
            (zone_fares < fare).sum() + 1 - tolerance
            <= target_rank
            <= (zone_fares <= fare).sum() + tolerance
        )


@parametrize_tables
def test_approx_distinct_counts_are_within_tolerance_at_each_grain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        SELECT grain, CAST(date_trunc(grain, {sql.PICKUP}) AS DATE), count(*),
            count(DISTINCT ({sql.TRIP})),
            count(DISTINCT (pulocationid, dolocationid)) FILTER ({sql.HAS_ROUTE})
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM trips_raw)
        WHERE {sql.IN_MONTH} GROUP BY ALL ORDER BY ALL"""
    actual = sorted(estimates.approx_distinct_trips(spark, data_dir).collect())
    for row, exact in zip(
        actual, connect(data_dir).sql(statement).fetchall(), strict=True
    ):
        assert row[:3] == exact[:3]
        assert row[3:] == pytest.approx(exact[3:], rel=0.05)


@parametrize_tables
def test_sample_has_expected_size_and_median(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fares = fares_by(sql.HOUR, data_dir)
    actual = sorted(estimates.sampled_hourly_estimate(spark, data_dir).collect())
    assert [row.pickup_hour for row in actual] == list(range(24))
    for hour, sample_size, estimate, median in actual:
        hour_fares = fares.get(hour, np.array([]))
        assert abs(sample_size - 0.1 * len(hour_fares)) <= 2 + 1.5 * math.sqrt(
            len(hour_fares)
        )
        assert estimate == 10 * sample_size and (median is None) == (sample_size == 0)
        if sample_size:
            assert (
                max((hour_fares < median).mean(), (hour_fares > median).mean())
                <= 0.5 + 2.5 / sample_size**0.5
            )


def test_sample_is_unaffected_by_row_order_and_duplicates(spark, small_tables):
    bronze = read_table(spark, small_tables, "trips_raw")
    expected, actual = (
        bag(sampled_hourly_estimate(clean_trips(df, [JANUARY])))
        for df in (bronze, bronze.union(bronze).repartition(5))
    )
    assert expected == actual
