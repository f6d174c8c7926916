"""Test monetary, timestamp and date functions against exact Python arithmetic."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, bag, make_df
from tripmill.functions import clock
from tripmill.functions.integers import ceil_div, floor_div
from tripmill.functions.money import exact_mean, exact_sum, exact_sum_or_zero
from tripmill.functions.trips import fingerprint, payment_type_label
from tripmill.months import Month


def test_exact_sum_and_mean_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [rng.randint(-300, 300) for _ in range(rng.randint(1, 6))] for _ in range(300)
    ]
    groups += [[100, 101], [-100, -101], [10**15, 1, 2]]
    rows = [(key, cents / 100) for key, group in enumerate(groups) for cents in group]
    amounts_df = make_df(spark, "key int, amount double", *rows)

    actual = (
        amounts_df.groupBy("key")
        .agg(exact_sum("amount"), exact_mean("amount"))
        .collect()
    )

    assert len(actual) == len(groups)
    for key, total, mean in actual:
        expected_total = Decimal(sum(groups[key])) / 100
        assert total == float(expected_total)
        assert mean == float(
            (expected_total / len(groups[key])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


@pytest.mark.parametrize("fault", [5e16, -3e30, 1e300])
def test_extreme_outlier_causes_no_overflow_or_precision_loss(spark, fault):
    amounts_df = make_df(spark, "amount double", (fault,), *[(1.25,)] * 999).coalesce(1)
    total, mean = amounts_df.agg(exact_sum("amount"), exact_mean("amount")).first()
    expected = Decimal(fault) + Decimal("1248.75")
    assert (total, mean) == pytest.approx(
        (float(expected), float(expected / 1000)), rel=1e-15
    )


def test_aggregates_handle_all_null_input(spark):
    amounts_df = make_df(spark, "amount double", (None,))
    actual_df = amounts_df.agg(
        exact_sum("amount"), exact_mean("amount"), exact_sum_or_zero("amount")
    )
    assert tuple(actual_df.first()) == (None, None, 0.0)


def test_integer_division_is_exact_beyond_double_precision(spark):
    numbers = [-(2**60) - 1, -8, -7, -1, 0, 1, 7, 8, 2**60 + 1]
    df = make_df(spark, "n bigint", *((n,) for n in numbers))
    actual = df.select("n", floor_div(F.col("n"), 7), ceil_div(F.col("n"), 7)).collect()
    assert sorted(map(tuple, actual)) == [(n, n // 7, -(-n // 7)) for n in numbers]


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = at("2024-09-29 03:10:00.000001")
    pairs = [
        (at("2024-09-29 02:00"), dst_gap_timestamp),
        (dst_gap_timestamp, at("1969-12-31 23:59:59.5")),
        (datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59, 999999)),
    ]
    actual_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", *pairs).select(
        clock.micros_between(F.col("a"), F.col("b")),
        clock.hour_start("b"),
        clock.month_label("a"),
        clock.day_label("a"),
    )
    assert list(map(tuple, actual_df.collect())) == [
        (
            (b - a) // timedelta(microseconds=1),
            b.replace(minute=0, second=0, microsecond=0),
            a.isoformat()[:7],
            a.isoformat()[:10],
        )
        for a, b in pairs
    ]


def test_payment_type_label_accepts_custom_mapping(spark):
    codes_df = make_df(spark, "payment_type bigint", (1,), (2**32 + 1,), (None,))
    labels_df = codes_df.select(payment_type_label({1: "Rider's card"}, default="?"))
    assert bag(labels_df) == {("Rider's card",): 1, ("?",): 2}


def test_fingerprint_distinguishes_null_positions(spark):
    df = make_df(spark, "a int, b int", (5, None), (None, 5), (5, None))
    assert sorted(bag(df.select(fingerprint(["a", "b"]).alias("hash"))).values()) == [
        1,
        2,
    ]


def test_month_computes_days_and_exclusive_end():
    leap_month = Month.parse("2024-02")
    assert (str(leap_month), len(leap_month.days), leap_month.end) == (
        "2024-02",
        29,
        date(2024, 3, 1),
    )
    assert Month(2023, 12).end == date(2024, 1, 1)


@pytest.mark.parametrize("label", ["2024-13", "2024-1", "January", "2024-01-01"])
def test_month_parse_rejects_invalid_labels(label):
    with pytest.raises(ValueError):
        Month.parse(label)
