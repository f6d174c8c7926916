"""Test that incremental maintenance of silver and gold matches a full rebuild."""

import shutil
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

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
from tripmill.operators.changes import with_change_action
from tripmill.operators.cleaning import TRIP_RULES
from tripmill.operators.marts import DAILY_SUMMARY, Mart
from tripmill.plans.audit import audit_silver, repair_layers
from tripmill.plans.corrections import RideVersions
from tripmill.plans.gold import Gold
from tripmill.plans.silver import Silver, rebuild_silver
from tripmill.plans.silver_updates import (
    backfill_month,
    compact_days,
    insert_missing_trips,
    merge_new_rows,
    refresh_zone_names,
    retract_delivery,
)
from tripmill.schema import MISSING
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import DailyTable, UnfinishedSwapError

EARLY = [
    trip(total_amount=1.0, route=(None, 3)),
    trip(total_amount=1.0, route=(None, 3)),
    trip("2024-01-10 08:00", total_amount=2.0),
    trip(minutes=0),
    trip("2024-02-01 08:00", total_amount=9.0),
]
LATE = [
    trip(total_amount=1.0, route=(None, 3), ingested="2024-01-28"),
    trip(total_amount=3.0, ingested="2024-01-28"),
    trip("2024-01-27 08:00", total_amount=4.0, ingested="2024-01-28"),
    trip(fare_amount=-1.0, ingested="2024-01-28"),
]
RESENT = [trip(total_amount=3.0, ingested="2024-01-30")]


class CrashBeforeCommitSilver(Silver):
    """Simulate a crash after a job writes its rows but before it records the load."""

    def record(self, load):
        raise OSError("storage is away")


@pytest.fixture
def zones(spark):
    return make_zones_df(spark)


@pytest.fixture
def bronze(spark):
    return make_bronze_df(spark, *EARLY, *LATE, *RESENT)


@pytest.fixture
def silver(spark, folder, zones):
    silver_layer = Silver(folder / "silver")
    rebuild_silver(make_bronze_df(spark, *EARLY), zones, silver_layer, [JANUARY])
    return silver_layer


def totals(silver):
    return values(silver.read(), "total_amount")


def test_rebuild_reports_dropped_row_counts(bronze, zones, silver):
    report = rebuild_silver(bronze, zones, silver, [JANUARY])
    assert report[:3] == (1, 2, 3)
    assert report.table.row_count == len(report.table.preview) == 4


def test_merge_is_incremental_and_idempotent(bronze, zones, silver):
    files = set(silver.read().inputFiles())
    assert merge_new_rows(bronze, zones, silver) == (1, 2, 2)
    assert merge_new_rows(bronze, zones, silver) == (0, 0, 0)
    assert totals(silver) == [1.0, 2.0, 3.0, 4.0]
    assert files < set(silver.read().inputFiles())


def test_merge_supports_timezone_aware_ingest_timestamps(bronze, zones, folder):
    tz_aware_df = bronze.withColumn(
        "_ingested_at", F.col("_ingested_at").cast("timestamp")
    )
    silver = Silver(folder)
    rebuild_silver(
        tz_aware_df.filter("_ingested_at < '2024-01-20'"), zones, silver, [JANUARY]
    )
    assert merge_new_rows(tz_aware_df, zones, silver) == (1, 2, 2)
    assert merge_new_rows(tz_aware_df, zones, silver) == (0, 0, 0)


def test_merge_retry_after_crash_before_commit_creates_no_duplicates(
    bronze, zones, silver
):
    with pytest.raises(OSError):
        merge_new_rows(bronze, zones, CrashBeforeCommitSilver(silver.folder))
    merge_new_rows(bronze, zones, silver)

    assert totals(silver) == [1.0, 2.0, 3.0, 4.0]
    assert date(2024, 1, 27) in silver.last_load().days


def test_merge_loads_rows_not_yet_processed_by_stream(spark, bronze, zones, silver):
    insert_missing_trips(make_bronze_df(spark, *RESENT), zones, silver)
    merge_new_rows(bronze, zones, silver)
    assert totals(silver) == [1.0, 2.0, 3.0, 4.0]


def test_merge_requires_existing_table(bronze, zones, folder):
    with pytest.raises(FileNotFoundError):
        merge_new_rows(bronze, zones, Silver(folder))


def test_backfill_adds_month_and_defers_other_months_to_next_merge(
    bronze, zones, silver
):
    for _ in range(2):
        backfill_month(bronze, zones, silver, FEBRUARY)
        assert totals(silver) == [1.0, 2.0, 9.0]
    merge_new_rows(bronze, zones, silver)
    assert totals(silver) == [1.0, 2.0, 3.0, 4.0, 9.0]


def test_trip_is_deleted_only_when_all_its_deliveries_are_retracted(
    bronze, zones, silver
):
    merge_new_rows(bronze, zones, silver)

    def retract(day):
        deleted = retract_delivery(bronze, zones, silver, date(2024, 1, day))
        return sum(values(deleted, "trips_deleted"))

    assert (retract(28), totals(silver)) == (1, [1.0, 2.0, 3.0])
    assert values(silver.read().filter("total_amount = 3"), "_ingested_at") == [
        at("2024-01-30")
    ]
    assert (retract(28), totals(silver)) == (0, [1.0, 2.0, 3.0])
    assert (retract(30), totals(silver)) == (1, [1.0, 2.0])


def test_retracted_delivery_is_never_reloaded(bronze, zones, silver):
    retract_delivery(bronze, zones, silver, date(2024, 1, 28))
    merge_new_rows(bronze, zones, silver)
    assert totals(silver) == [1.0, 2.0, 3.0]
    backfill_month(bronze, zones, silver, JANUARY)
    assert totals(silver) == [1.0, 2.0, 3.0]
    rebuild_silver(bronze, zones, silver, [JANUARY])
    assert totals(silver) == [1.0, 2.0, 3.0]


def test_zone_name_refresh_rewrites_only_affected_partitions(spark, silver):
    updated_zones = make_zones_df(
        spark, (1, "North", "Alpha"), (2, "North", "Beta"), (3, "South", "Gamma")
    )
    unaffected_files = {
        path for path in silver.read().inputFiles() if "2024-01-10" in path
    }

    assert values(refresh_zone_names(updated_zones, silver), "dropoff_zone") == [
        "Gamma"
    ]
    assert refresh_zone_names(updated_zones, silver).count() == 0
    assert totals(silver) == [1.0, 2.0]
    assert unaffected_files and unaffected_files < set(silver.read().inputFiles())


def test_merge_ignores_uncommitted_output_of_killed_job(bronze, zones, silver):
    table_dir = Path(silver.table.location().path)
    partition = "trip_date=2024-01-10"
    orphaned_dir = (
        table_dir / "_temporary" / "0" / "task_202401280200_0001_m_000000" / partition
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        next((table_dir / partition).glob("*.parquet")),
        orphaned_dir / "part-killed.parquet",
    )

    merge_new_rows(bronze, zones, silver)

    assert totals(silver) == [1.0, 2.0, 3.0, 4.0]


def test_rebuild_validation_rules_persist_for_later_jobs(spark, bronze, zones, silver):
    rules = {**TRIP_RULES, "odd_total": "total_amount % 2 = 1"}
    rebuild_silver(make_bronze_df(spark, *EARLY), zones, silver, [JANUARY], rules=rules)
    assert totals(silver) == [1.0]
    merge_new_rows(bronze, zones, silver)
    assert totals(silver) == [1.0, 3.0]
    backfill_month(bronze, zones, silver, JANUARY)
    assert totals(silver) == [1.0, 3.0]
    rebuild_silver(bronze, zones, silver, [JANUARY])
    assert totals(silver) == [1.0, 3.0]


def test_compaction_merges_small_files_and_preserves_rows(bronze, zones, silver):
    merge_new_rows(bronze, zones, silver)
    before = bag(silver.read())

    assert compact_days(silver) == [date(2024, 1, 15)]

    assert compact_days(silver) == []
    assert bag(silver.read()) == before
    assert len(silver.read().inputFiles()) == len(silver.table.days())


def test_compaction_splits_large_partition_by_target_file_size(spark, silver):
    large_df = make_bronze_df(
        spark, *(trip(total_amount=float(amount)) for amount in range(3000))
    )
    rebuild_silver(large_df, None, silver, [JANUARY], allow=[MISSING])
    silver.table.replace(silver.read().repartition(40))

    assert compact_days(silver, target_bytes=15_000) == [date(2024, 1, 15)]

    _, file_count, size_bytes = silver.table.day_sizes().first()
    assert 1 < file_count <= -(-size_bytes // 15_000)
    assert (compact_days(silver, target_bytes=15_000), len(totals(silver))) == (
        [],
        3000,
    )


@pytest.mark.parametrize("job", ["renaming", "compaction"])
def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, bronze, zones, silver, monkeypatch, job
):
    merge_new_rows(bronze, zones, silver)
    updated_zones = make_zones_df(spark, (1, "West", "Alpha"))
    run_job = (
        compact_days
        if job == "compaction"
        else partial(refresh_zone_names, updated_zones)
    )

    def crash_after_deleting_partition(table, _df, days):
        shutil.rmtree((table.location() / f"trip_date={min(days)}").path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyTable, "_overwrite_days", crash_after_deleting_partition)
        run_job(silver)
    with pytest.raises(UnfinishedSwapError):
        silver.read()
    assert silver.table.superseded_folders() == []

    run_job(silver)

    assert totals(silver) == [1.0, 2.0, 3.0, 4.0]
    assert ("West" in values(silver.read(), "pickup_borough")) == (job == "renaming")


def refreshed_days(gold, silver):
    days = gold.refresh(silver)
    for mart in gold.marts:
        assert bag(gold.table(mart).read()) == bag(mart.aggregate(silver.read()))
    return [day.day for day in days]


def test_daily_summary_reflects_merges_and_retractions(bronze, zones, silver, folder):
    gold = Gold(folder / "gold", [DAILY_SUMMARY])

    def refresh():
        before = materialize(gold.table(DAILY_SUMMARY).read(), "test")
        refreshed_days(gold, silver)
        after = with_change_action(
            gold.table(DAILY_SUMMARY).read(), before, ["trip_date"]
        )
        return {row.trip_date.day: row.action for row in after.collect()}

    assert refreshed_days(gold, silver) == [10, 15]
    merge_new_rows(bronze, zones, silver)
    assert refresh() == {10: "unchanged", 15: "updated", 27: "inserted"}
    assert set(refresh().values()) == {"unchanged"}
    retract_delivery(bronze, zones, silver, date(2024, 1, 28))
    assert refresh() == {10: "unchanged", 15: "unchanged"}


def test_all_gold_tables_refresh_from_changed_partitions(
    spark, bronze, zones, silver, folder
):
    gold = Gold(folder / "gold")
    assert refreshed_days(gold, silver) == [10, 15]

    merge_new_rows(bronze, zones, silver)
    assert refreshed_days(gold, silver) == [15, 27]

    updated_zones = make_zones_df(
        spark, (1, "North", "Alpha"), (2, "North", "Beta"), (3, "South", "Gamma")
    )
    with pytest.raises(OSError):
        refresh_zone_names(updated_zones, CrashBeforeCommitSilver(silver.folder))
    refresh_zone_names(updated_zones, silver)
    assert refreshed_days(gold, silver) == [15]

    rebuild_silver(bronze, zones, silver, [FEBRUARY])
    assert refreshed_days(gold, silver) == [10, 15, 27, 1]


def test_gold_refresh_skips_unaffected_partitions_and_is_noop_without_changes(
    bronze, zones, silver, folder
):
    gold = Gold(folder / "gold")

    def list_files(pattern):
        return set(Path(gold.folder.path).rglob(pattern))

    gold.refresh(silver)
    unaffected_files, affected_files = (
        list_files(f"trip_date=2024-01-{day}/*.parquet") for day in (10, 15)
    )
    merge_new_rows(bronze, zones, silver)
    gold.refresh(silver)
    files_after = list_files("*")
    assert (
        len(unaffected_files) == 2
        and unaffected_files < files_after
        and not affected_files & files_after
    )

    compact_days(silver)
    assert gold.refresh(silver) == gold.refresh(silver) == []
    assert list_files("*.parquet") < files_after


def test_audit_counts_discrepancies_and_repair_skips_intact_partitions(
    bronze, zones, silver, folder
):
    merge_new_rows(bronze, zones, silver)
    expected = bag(silver.read().drop("_load_no"))
    trips = silver.read()
    gold = Gold(folder / "gold")
    wrong_partition_df = trips.filter("total_amount = 3").withColumn(
        "trip_date", F.lit(date(2024, 1, 20))
    )
    silver.table.replace(trips.filter("total_amount != 4").union(wrong_partition_df))
    gold.refresh(silver)
    intact_files = {
        path for path in silver.read().inputFiles() if "2024-01-20" not in path
    }

    findings = repair_layers(bronze, zones, silver, gold).collect()

    counts = {day.day: (missing, surplus) for day, missing, surplus, _ in findings}
    assert counts == {10: (0, 0), 15: (0, 0), 20: (0, 1), 27: (1, 0)}
    assert bag(silver.read().drop("_load_no")) == expected and intact_files < set(
        silver.read().inputFiles()
    )
    assert refreshed_days(gold, silver) == []
    assert audit_silver(bronze, silver).filter("damaged").isEmpty()


def test_new_mart_is_backfilled_from_all_partitions(silver, folder):
    Gold(folder / "gold").refresh(silver)
    by_vendor = Mart(
        "by_vendor", ("vendor_id",), ("trip_count", "avg_tip"), preview_rows=3
    )
    by_vendor_and_day = replace(
        by_vendor, name="daily", keys=("trip_date", "vendor_id")
    )
    assert refreshed_days(
        Gold(folder / "gold", [by_vendor, by_vendor_and_day]), silver
    ) == [10, 15]


@pytest.mark.parametrize(
    "loads", [[[0, 1, 2, 3, 4]], [[0], [1, 2], [3, 4]], [[3, 4], [1], [2, 0]]]
)
def test_corrections_are_independent_of_batching_and_load_order(spark, folder, loads):
    ride_key = {"vendor_id": None, "route": (None, 2)}
    deliveries = [
        trip(tip_amount=1.0, ingested="2024-01-16", **ride_key),
        trip(tip_amount=2.0, ingested="2024-01-17", **ride_key),
        trip(tip_amount=3.0, ingested="2024-01-17", **ride_key),
        trip(tip_amount=1.0, ingested="2024-01-18", **ride_key),
        trip(tip_amount=4.0, ingested="2024-01-19", passenger_count=0, **ride_key),
    ]
    versions = RideVersions(folder)
    for load in loads:
        versions.upsert(
            make_bronze_df(spark, *(deliveries[index] for index in load)), [JANUARY]
        )
    assert bag(versions.current(), "tip_amount", "superseded") == {
        (2.0, 1): 1,
        (3.0, 1): 1,
    }
