"""Tests for incremental bronze ingestion and schema tracking."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import bag, make_source_df, trip, make_trips_df, values
from tripmill.plans.lake import Lake
from tripmill.schema import TRIP_COLUMNS, SchemaDriftError
from tripmill.streaming.bronze import BronzeTable
from tripmill.streaming.files import CheckpointMismatchError

FIRST_BATCH = [trip(), trip(), trip(None), trip("2024-01-16 08:00", fare_amount=-1.0)]
SECOND_BATCH = [trip("2024-01-03 08:00", _source_month="2024-02")]


@pytest.fixture
def lake(spark, folder):
    seeded_lake = Lake.at(folder)
    seeded_lake.landing.write(make_source_df(spark, *FIRST_BATCH))
    seeded_lake.bronze.ingest()
    return seeded_lake


def test_ingests_all_rows_with_lineage_columns(spark, lake):
    bronze = lake.bronze.read()
    assert bag(bronze, *TRIP_COLUMNS) == bag(make_trips_df(spark, *FIRST_BATCH))
    assert bronze.columns == [*TRIP_COLUMNS, "_ingested_at", "_source_file"]
    assert None not in values(bronze, "_ingested_at")
    assert (
        "pickup_date=2024-01-16"
        in bronze.filter("fare_amount < 0").first()["_source_file"]
    )


def test_appends_only_new_files_regardless_of_modification_time(spark, lake):
    before = bag(lake.bronze.read())
    assert lake.bronze.ingest().row_count == len(FIRST_BATCH)

    lake.landing.write(make_source_df(spark, *SECOND_BATCH))
    for path in Path(lake.landing.folder.path).glob("source_month=2024-02/*/*.parquet"):
        os.utime(path, (86400, 86400))

    assert lake.bronze.ingest().row_count == len(FIRST_BATCH) + len(SECOND_BATCH)
    assert before < bag(lake.bronze.read())


@pytest.mark.parametrize(
    "evolve, change",
    [
        (False, lambda df: df.withColumn("access_fee", F.lit(1.0))),
        (False, lambda df: df.drop("extra")),
        (True, lambda df: df.withColumn("payment_type", F.lit(1))),
    ],
    ids=["added", "missing", "retyped"],
)
def test_schema_drift_fails_before_ingesting_any_rows(spark, lake, evolve, change):
    lake.landing.write(change(make_source_df(spark, *SECOND_BATCH)))
    for _ in range(2):
        with pytest.raises(SchemaDriftError):
            replace(lake.bronze, evolve_schema=evolve).ingest()
    assert lake.bronze.read().count() == len(FIRST_BATCH)


@pytest.mark.parametrize("written_by", ["spark", "another tool"])
def test_detects_missing_columns_per_file(spark, lake, written_by):
    valid_df = make_source_df(spark, *SECOND_BATCH)
    missing_column_df = make_source_df(spark, trip("2024-01-04")).drop("fare_amount")
    for name, df in {
        "a": valid_df,
        "b": missing_column_df,
        "c": valid_df.limit(0),
    }.items():
        if written_by == "spark":
            lake.landing.write(df)
        else:
            path = Path(lake.landing.folder.path, f"{name}.parquet")
            pq.write_table(df.drop("_source_month").toArrow(), path)

    with pytest.raises(SchemaDriftError, match="fare_amount missing"):
        lake.bronze.ingest()
    assert lake.bronze.read().count() == len(FIRST_BATCH)
    assert (
        replace(lake.bronze, evolve_schema=True).ingest().row_count
        == len(FIRST_BATCH) + 2
    )
    assert lake.bronze.ingest().row_count == len(FIRST_BATCH) + 2


def test_does_not_reread_ingested_files(spark, lake):
    for day in range(1, 3):
        # Deliberately corrupt every file that has already been ingested.
        for path in Path(lake.landing.folder.path).rglob("*.parquet"):
            path.write_bytes(b"unreadable")
        lake.landing.write(make_source_df(spark, trip(f"2024-01-0{day}")))
        assert lake.bronze.ingest().row_count == len(FIRST_BATCH) + day


def test_conflicting_schemas_in_new_files_raise_drift_error(spark, folder):
    lake = Lake.at(folder)
    lake.landing.write(make_source_df(spark, *FIRST_BATCH))
    lake.landing.write(
        make_source_df(spark, *SECOND_BATCH).withColumn("extra", F.lit("none"))
    )
    with pytest.raises(SchemaDriftError):
        lake.bronze.ingest()


@pytest.mark.parametrize("part", ["folder", "checkpoint"])
def test_rejects_mismatched_table_and_checkpoint(lake, folder, part):
    mismatched = replace(lake.bronze.table, **{part: folder / "fresh"})
    with pytest.raises(CheckpointMismatchError):
        replace(lake.bronze, table=mismatched).ingest()


def test_rejects_checkpoint_from_another_table_with_same_data(spark, lake, folder):
    other_lake = Lake.at(folder / "twin")
    other_lake.landing.write(make_source_df(spark, *FIRST_BATCH))
    other_lake.bronze.ingest()
    mismatched = replace(
        lake.bronze.table, checkpoint=other_lake.bronze.table.checkpoint
    )
    with pytest.raises(CheckpointMismatchError):
        replace(lake.bronze, table=mismatched).ingest()


def test_rejects_stale_checkpoint_restored_from_backup(spark, lake, folder):
    shutil.copytree(lake.bronze.table.checkpoint.path, (folder / "backup").path)
    lake.landing.write(make_source_df(spark, *SECOND_BATCH))
    lake.bronze.ingest()
    outdated = replace(lake.bronze.table, checkpoint=folder / "backup")
    with pytest.raises(CheckpointMismatchError):
        replace(lake.bronze, table=outdated).ingest()


def test_failed_batch_is_not_committed_and_succeeds_on_retry(spark, lake):
    class FailingBronze(BronzeTable):
        def arrivals(self, schema):
            return (
                super()
                .arrivals(schema)
                .filter(F.assert_true(F.col("extra") < 9).isNull())
            )

    new_rows = [*SECOND_BATCH, trip("2024-01-04 08:00", extra=9.0)]
    lake.landing.write(make_source_df(spark, *new_rows))
    with pytest.raises(Exception, match="is not true"):
        FailingBronze(lake.bronze.landing, lake.bronze.table).ingest()
    assert lake.bronze.read().count() == len(FIRST_BATCH)

    lake.bronze.ingest()

    assert bag(lake.bronze.read(), *TRIP_COLUMNS) == bag(
        make_trips_df(spark, *FIRST_BATCH, *new_rows)
    )
