"""End-to-end tests for full runs and incremental updates across all layers."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import (
    FEBRUARY,
    JANUARY,
    bag,
    make_source_df,
    trip,
    values,
    make_zones_df,
)
from tripmill.plans.all_layers import (
    StageFailedError,
    run_silver_stage,
    run_landing_stage,
    run_all_layers,
    run_stages,
    update_all_layers,
)
from tripmill.plans.lake import Lake
from tripmill.plans.quarantine import quarantine
from tripmill.plans.reissues import apply_reissue
from tripmill.schema import PICKUP, TRIP_COLUMNS, ZONE_NAME_COLUMNS, SchemaDriftError
from tripmill.sources.landing import Landing
from tripmill.sources.monthly import union_sources

FIRST_BATCH = [trip(), trip(), trip(None), trip("2024-01-16 08:00", fare_amount=-1.0)]
SECOND_BATCH = [trip("2024-01-03 08:00", _source_month="2024-02")]


def test_landing_reports_row_day_and_file_counts(spark, folder):
    assert run_landing_stage(
        make_source_df(spark, *FIRST_BATCH, *SECOND_BATCH), Landing(folder)
    ) == (5, 4, 4)


def test_incremental_landing_reads_and_reports_only_affected_partitions(spark, folder):
    landing = Landing(folder)
    run_landing_stage(
        make_source_df(spark, *FIRST_BATCH, trip("2024-01-03 08:00")), landing
    )
    # Deliberately corrupt a date partition that the next batch does not touch.
    (unaffected_file,) = Path(folder.path).glob("*/pickup_date=2024-01-16/*.parquet")
    unaffected_file.write_bytes(b"unreadable")
    assert run_landing_stage(
        make_source_df(spark, *SECOND_BATCH, trip(None, extra=5.0)), landing
    ) == (3, 2, 3)


def test_late_arriving_rows_reach_every_layer_exactly_once(spark, folder):
    late_batch = [
        trip(),
        trip(total_amount=5.0),
        trip(None, extra=2.0),
        trip("2024-01-16 09:00"),
    ]
    next_batch = [trip(total_amount=6.0), trip("2024-01-17 09:00")]
    zones = make_zones_df(spark)
    all_trips = make_source_df(spark, *FIRST_BATCH, *late_batch, *next_batch)
    full_lake = run_all_layers(all_trips, zones, folder / "full", [JANUARY])
    run_all_layers(
        make_source_df(spark, *FIRST_BATCH), zones, folder / "updated", [JANUARY]
    )

    for batch in (late_batch, next_batch, late_batch):
        source = make_source_df(spark, *batch)
        lake = update_all_layers(source, folder / "updated", retry_delay_seconds=0)

    assert bag(lake.bronze.read(), *TRIP_COLUMNS) == bag(all_trips, *TRIP_COLUMNS)
    assert list(map(bag, lake.gold.read().values())) == list(
        map(bag, full_lake.gold.read().values())
    )


def test_raw_values_are_quarantined_and_excluded_from_silver(spark, folder):
    run_all_layers(
        make_source_df(spark, *FIRST_BATCH), make_zones_df(spark), folder, [JANUARY]
    )
    # Inject a synthetic unparseable pickup timestamp.
    raw_pickup = F.when(F.col("extra") == 9, " N/A ").otherwise(
        F.col(PICKUP).cast("string")
    )
    legacy_df = make_source_df(spark, *SECOND_BATCH, trip(extra=9.0)).withColumn(
        PICKUP, raw_pickup
    )

    lake = update_all_layers(union_sources([legacy_df]), folder, retry_delay_seconds=0)
    quarantine(lake.bronze.read(), lake.quarantine, [JANUARY])

    rejected_df = lake.quarantine.read().filter("_has_unreadable")
    assert bag(rejected_df, PICKUP, "_raw_pickup") == {(None, " N/A "): 1}
    assert (
        "_raw_pickup" not in lake.silver.read().columns
        and lake.silver.read().count() == 2
    )


def test_incremental_update_matches_full_run(spark, folder):
    initial_rows = [*FIRST_BATCH, trip("2024-02-01 00:00")]
    new_rows = [
        *SECOND_BATCH,
        *(trip(day, _source_month="2024-02") for day in ("2024-02-01", "2024-02-02")),
    ]
    zones = make_zones_df(spark)
    months = [JANUARY, FEBRUARY]
    full_lake = run_all_layers(
        make_source_df(spark, *initial_rows, *new_rows), zones, folder / "full", months
    )
    initial_lake = run_all_layers(
        make_source_df(spark, *initial_rows), zones, folder / "updated", [JANUARY]
    )
    old_files = set(initial_lake.silver.read().inputFiles())

    for _ in range(2):
        lake = update_all_layers(
            make_source_df(spark, *new_rows),
            folder / "updated",
            [FEBRUARY],
            retry_delay_seconds=0,
        )

    columns = [*TRIP_COLUMNS, *ZONE_NAME_COLUMNS]
    assert bag(lake.silver.read(), *columns) == bag(full_lake.silver.read(), *columns)
    assert list(map(bag, lake.gold.read().values())) == list(
        map(bag, full_lake.gold.read().values())
    )
    assert old_files < set(lake.silver.read().inputFiles())


def test_update_with_new_column_rebuilds_silver(spark, folder):
    run_all_layers(
        make_source_df(spark, *FIRST_BATCH), make_zones_df(spark), folder, [JANUARY]
    )
    Lake.serve(folder, "evolving")
    evolved_df = make_source_df(spark, *SECOND_BATCH).withColumn(
        "access_fee", F.lit(0.75)
    )
    lake = update_all_layers(
        evolved_df, folder, evolve_schema=True, retry_delay_seconds=0
    )
    assert values(lake.silver.read(), "access_fee") == [None, 0.75]
    for name, df in {"raw": lake.bronze.read(), "clean": lake.silver.read()}.items():
        assert bag(spark.table(f"evolving.taxi_trips_{name}")) == bag(df)


def test_reissue_replaces_day_but_preserves_duplicates_from_other_files(spark, folder):
    original_rows = [trip(total_amount=amount) for amount in (1.0, 2.0, 3.0, 4.0)]
    other_rows = [
        trip("2024-01-16 08:00"),
        trip(total_amount=4.0, _source_month="2024-02"),
    ]
    root = folder / "o'clock"
    lake = run_all_layers(
        make_source_df(spark, *original_rows, *other_rows),
        make_zones_df(spark),
        root,
        [JANUARY],
    )

    def reissue(*amounts):
        apply_reissue(
            make_source_df(spark, *(trip(total_amount=amount) for amount in amounts)),
            lake,
        )
        return values(lake.silver.read(), "total_amount")

    assert reissue(1.0, 2.5) == [1.0, 2.5, 4.0, 13.0]
    assert reissue(1.0, 3.0) == [1.0, 3.0, 4.0, 13.0]
    assert values(lake.gold.read()["daily_summary"], "total_revenue") == [8.0, 13.0]
    assert (
        lake.silver.withdrawn_files.read().count(),
        lake.silver.built().withdrawn,
    ) == (2, [])
    run_silver_stage(lake, [JANUARY])
    assert values(lake.silver.read(), "total_amount") == [1.0, 3.0, 4.0, 13.0]


def test_task_retries_do_not_duplicate_rows(spark, folder):
    @F.udf("boolean")
    def fail_first_attempt(_row_value):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return True

    source = make_source_df(spark, *FIRST_BATCH, *SECOND_BATCH).filter(
        fail_first_attempt("vendor_id")
    )
    zones = make_zones_df(spark).filter(fail_first_attempt("locationid"))
    lake = run_all_layers(source, zones, folder, [JANUARY], retry_delay_seconds=0)
    assert {("bronze", 5, 5, 65.0), ("silver", 2, 2, 26.0)} <= set(bag(lake.totals()))


def test_run_all_layers_is_idempotent(spark, folder):
    source = make_source_df(spark, *FIRST_BATCH, *SECOND_BATCH)
    zones = make_zones_df(spark)
    first, second = (
        bag(
            run_all_layers(
                source, zones, folder, [JANUARY], load_months=[JANUARY]
            ).totals()
        )
        for _ in range(2)
    )
    assert first == second
    assert {("bronze", 4, 4, 52.0), ("silver", 1, 1, 13.0)} <= set(first)


def test_schema_evolution_propagates_new_column_to_silver(spark, folder):
    evolved_df = make_source_df(spark, *SECOND_BATCH).withColumn(
        "access_fee", F.lit(0.75)
    )
    for source in (make_source_df(spark, *FIRST_BATCH), evolved_df):
        lake = run_all_layers(
            source,
            make_zones_df(spark),
            folder,
            [JANUARY, FEBRUARY],
            None,
            True,
            retry_delay_seconds=0,
        )
    assert values(lake.silver.read(), "access_fee") == [None, 0.75]


@pytest.mark.parametrize("failures, expected", [(2, "abbbc"), (3, "abbb!")])
def test_stage_is_retried_twice_before_run_fails(failures, expected):
    calls = []

    def run_flaky_stage():
        calls.append("b")
        if calls.count("b") <= failures:
            raise OSError("storage is away")

    stages = {
        "a": lambda: calls.append("a"),
        "b": run_flaky_stage,
        "c": lambda: calls.append("c"),
    }
    try:
        run_stages(stages, delay_seconds=0)
    except StageFailedError:
        calls.append("!")
    assert "".join(calls) == expected


def test_non_transient_error_is_not_retried():
    calls = []

    def raise_schema_drift():
        calls.append("a")
        raise SchemaDriftError("a column is missing")

    with pytest.raises(StageFailedError, match="a column is missing"):
        run_stages(
            {"a": raise_schema_drift, "b": lambda: calls.append("b")}, delay_seconds=0
        )
    assert calls == ["a"]
