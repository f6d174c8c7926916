"""Test how many times jobs scan their input, and that reusing counts does not change results."""

from collections import Counter, defaultdict

import pytest

from tests.builders import FEBRUARY, JANUARY, bag, make_bronze_df, trip
from tripmill.operators import grouping, joins
from tripmill.operators.cleaning import TRIP_RULES, passing_rows
from tripmill.plans.corrections import RideVersions
from tripmill.plans.silver import Silver, compute_intake_stats, rebuild_silver
from tripmill.plans.silver_updates import backfill_month
from tripmill.schema import INGESTED_AT, RIDE_KEY, TRIP_COLUMNS
from tripmill.sources.tables import DailyTable

MONTHS = [JANUARY, FEBRUARY]
ORDINARY = [trip(f"2024-01-15 {n // 60:02d}:{n % 60:02d}") for n in range(1440)]
REJECTED = [
    trip(None),
    trip(minutes=None),
    trip(fare_amount=None),
    trip("2023-12-31 23:00"),
]
NULL_KEYS = {"route": (None, None), "vendor_id": None}
MIXED = [
    *ORDINARY,
    *ORDINARY[:9],
    *REJECTED,
    *[trip(**NULL_KEYS)] * 2,
    trip("2024-02-01 08:00"),
]
SKEWED = [*MIXED, *(trip(extra=float(n % 150), **NULL_KEYS) for n in range(400))]
LATE_BATCH = [
    *REJECTED,
    *[trip(tip_amount=5.0, ingested="2024-01-28", **NULL_KEYS)] * 2,
    trip(tip_amount=None, ingested="2024-01-28", **NULL_KEYS),
    trip(ingested="2024-01-29", **NULL_KEYS),
    trip("2024-01-27 08:00", ingested="2024-01-28"),
]

parametrize_bronze = pytest.mark.parametrize(
    "trips", [MIXED, SKEWED, REJECTED, []], ids=["mixed", "busy", "rejected", "empty"]
)


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 200)
    monkeypatch.setattr(grouping, "_UNCOUNTED_BYTES", 0)
    monkeypatch.setattr(joins, "_BROADCAST_FILES", 0)


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_rebuild_scans_bronze_once_to_count_and_once_to_write(spark, folder):
    bronze, rows_read = with_read_counter(make_bronze_df(spark, *MIXED))

    report = rebuild_silver(bronze, None, Silver(folder), MONTHS)

    assert rows_read.value == 2 * len(MIXED)
    assert report[:3] == (2, 2, 10)


@parametrize_bronze
def test_intake_stats_with_slot_counts_match_separate_scans(spark, trips):
    bronze = make_bronze_df(spark, *trips)
    base_stats = compute_intake_stats(bronze, MONTHS, TRIP_RULES)
    slot_sizes = grouping.count_slots(passing_rows(bronze, MONTHS))

    combined_stats = compute_intake_stats(bronze, MONTHS, TRIP_RULES, by_slot=True)

    assert combined_stats == base_stats._replace(slot_sizes=slot_sizes)
    assert (combined_stats.row_count, combined_stats.valid) == (
        len(trips),
        sum(slot_sizes.values()),
    )


@parametrize_bronze
def test_rebuild_and_backfill_deduplicate_valid_trips(spark, folder, trips):
    bronze = make_bronze_df(spark, *trips)
    silver = Silver(folder)
    expected = bag(passing_rows(bronze, MONTHS).select(*TRIP_COLUMNS).distinct())

    rebuild_silver(bronze, None, silver, MONTHS)
    assert bag(silver.read(), *TRIP_COLUMNS) == expected
    backfill_month(bronze, None, silver, JANUARY)
    assert bag(silver.read(), *TRIP_COLUMNS) == expected


def test_upsert_scans_batch_once_to_count_and_once_to_write(spark, folder):
    versions = RideVersions(folder)
    for trips in (MIXED, [*MIXED, *LATE_BATCH]):
        batch_df, rows_read = with_read_counter(make_bronze_df(spark, *trips))
        versions.upsert(batch_df, MONTHS)
        assert rows_read.value == 2 * len(trips)


@pytest.mark.parametrize(
    "first, second, salted",
    [(MIXED, LATE_BATCH, False), (SKEWED, ORDINARY, True), (ORDINARY, SKEWED, True)],
    ids=["nowhere", "stored", "delivered"],
)
def test_upsert_salts_skewed_ride_keys(
    spark, folder, monkeypatch, capsys, first, second, salted
):
    versions = RideVersions(folder)
    versions.upsert(make_bronze_df(spark, *first), MONTHS)
    monkeypatch.setattr(
        DailyTable, "replace_days", lambda _table, df, _days: df.explain()
    )

    versions.upsert(make_bronze_df(spark, *second), MONTHS)

    assert ("_salt" in capsys.readouterr().out) == salted


@pytest.mark.parametrize(
    "first, second",
    [
        (MIXED, LATE_BATCH),
        (SKEWED, LATE_BATCH),
        (LATE_BATCH, REJECTED),
        ([], LATE_BATCH),
        ([], []),
    ],
    ids=["mixed", "busy", "then rejected", "first empty", "both empty"],
)
def test_upserts_keep_latest_versions_of_each_ride(spark, folder, first, second):
    rides, expected = defaultdict(dict), Counter()
    rows = passing_rows(make_bronze_df(spark, *first, *second), MONTHS).collect()
    for row in sorted(rows, key=lambda row: row[INGESTED_AT]):
        first_seen = rides[tuple(row[name] for name in RIDE_KEY)]
        first_seen.setdefault(
            tuple(row[name] for name in TRIP_COLUMNS), row[INGESTED_AT]
        )
    for first_seen in rides.values():
        latest_ts = max(first_seen.values())
        latest_versions = [
            version for version, ts in first_seen.items() if ts == latest_ts
        ]
        expected.update(
            (*version, latest_ts, len(first_seen) - len(latest_versions))
            for version in latest_versions
        )

    versions = RideVersions(folder)
    for trips in (first, second):
        versions.upsert(make_bronze_df(spark, *trips), MONTHS)

    assert bag(versions.current()) == expected
