"""Tests for table storage, journals and scratch directories."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import bag, make_df, values
from tripmill.schema import ADDED, SchemaDriftError
from tripmill.sources.folders import Journal
from tripmill.sources.scratch import materialize, scratch_folder
from tripmill.sources.tables import DailyTable, Table

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "day date, key int, amount double", *records)


def test_failed_replace_preserves_existing_rows(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )

    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)

    assert values(Table(folder).read(), "id") == [0, 1, 2]


def test_partitioned_write_uses_concurrent_writers_and_restores_config(
    spark, folder, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    table = DailyTable(folder, "day")
    day = F.expr("date_add(DATE '2024-01-01', int(id % 40))")
    unsorted_df = spark.range(400, numPartitions=1).withColumn("day", day)

    table.replace(unsorted_df)
    with pytest.raises(Exception, match="is not true"):
        table.replace(unsorted_df.filter(F.assert_true(F.col("id") < 9).isNull()))

    assert min(writer_limits) > 31 and spark.conf.get(conf_key) == "0"
    assert (
        bag(table.read()) == bag(unsorted_df) and len(table.read().inputFiles()) == 40
    )


def test_existing_reader_keeps_its_snapshot_after_replace(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    old_location = table.location()

    table.replace(snapshot_df.filter("id > 1"))

    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert table.superseded_folders() == [old_location]


@pytest.mark.parametrize(
    "columns", [["CAST(id AS INT) AS id"], ["id", "1 AS more"], ["1 AS other"]]
)
def test_writes_reject_schema_drift(spark, folder, columns):
    table = Table(folder)
    table.replace(spark.range(3))
    drifted_df = spark.range(5).selectExpr(*columns)
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(SchemaDriftError):
            write(drifted_df)
    assert table.read().count() == 3


def test_replace_persists_allowed_schema_change(spark, folder):
    table = Table(folder)
    table.replace(spark.range(3))
    table.replace(spark.range(1).selectExpr("id AS ID", "1 AS more"), allow=[ADDED])
    assert table.read().columns == ["ID", "more"]


def test_reading_missing_table_raises_file_not_found(folder):
    assert not Table(folder).exists()
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


@pytest.mark.parametrize("daily", [False, True])
def test_upsert_matches_null_keys_and_is_idempotent(folder, rows, daily):
    table = DailyTable(folder, "day") if daily else Table(folder)
    table.upsert(
        rows((FIRST, None, 1.0), (FIRST, 1, 1.0), (SECOND, 1, 1.0)), ["day", "key"]
    )
    for _ in range(2):
        table.upsert(rows((FIRST, None, 2.0), (THIRD, 1, 2.0)), ["day", "key"])
    expected = rows(
        (FIRST, None, 2.0), (FIRST, 1, 1.0), (SECOND, 1, 1.0), (THIRD, 1, 2.0)
    )
    assert bag(table.read()) == bag(expected)


def test_replace_days_overwrites_or_clears_only_target_partitions(folder, rows):
    table = DailyTable(folder, "day")
    table.replace(
        rows((FIRST, 1, 1.0), (FIRST, 2, 1.0), (SECOND, 1, 1.0), (THIRD, 1, 1.0))
    )
    untouched_partition = table.location() / f"day={THIRD}"
    original_files = untouched_partition.names()

    table.replace_days(
        table.read_days([FIRST, SECOND]).filter("key = 2"), [FIRST, SECOND]
    )

    assert sorted(bag(table.read(), "day", "key")) == [(FIRST, 2), (THIRD, 1)]
    assert untouched_partition.names() == original_files


def test_failed_replace_days_preserves_existing_partitions(folder, rows):
    table = DailyTable(folder, "day")
    table.replace(rows((FIRST, 1, 1.0), (SECOND, 2, 1.0)))
    failing_df = table.read().filter(F.assert_true(F.col("key") == 1).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace_days(failing_df, [FIRST, SECOND])
    assert values(table.read(), "key") == [1, 2]


def test_journal_preserves_record_order(folder):
    journal = Journal(folder)
    assert journal.latest() is None
    for number in range(11):
        journal.add({"number": number, "text": "港"})
    assert journal.latest() == {"number": 10, "text": "港"}
    assert [record["number"] for record in journal.records(after=9)] == [9, 10]


def test_create_text_does_not_overwrite_existing_file(folder):
    folder.create_text("record", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("record", "second")
    assert folder.read_text("record") == "first"


def test_materialized_rows_are_read_from_storage(spark):
    df = materialize(spark.range(5), "test")
    assert df.inputFiles() and values(df, "id") == [0, 1, 2, 3, 4]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (scratch_folder(spark, "work").path for _ in range(2))
    assert (
        first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
        and first_path != second_path
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")


def test_create_temporary_rejects_existing_folder(folder):
    folder.create_text("precious", "")
    with pytest.raises(FileExistsError):
        folder.create_temporary()
