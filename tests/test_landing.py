"""Test monthly file ingestion, zone lookup CSV parsing and the landing directory."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    FEBRUARY,
    JANUARY,
    bag,
    make_source_df,
    trip,
    make_trips_df,
    values,
    make_zones_df,
)
from tripmill.plans.zone_lookup import store_zones, zones_from_csv
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources import zone_csv
from tripmill.sources.landing import Landing
from tripmill.sources.monthly import read_monthly_files
from tripmill.sources.tables import Table

TRIPS = [
    trip(),
    trip(),
    trip("2024-01-16 00:00", fare_amount=-1.0),
    trip("2009-01-01 08:00"),
    trip(None),
    trip(total_amount=99.0, _source_month="2024-02"),
]


@pytest.fixture
def landing(spark, folder):
    landing_area = Landing(folder)
    landing_area.write(make_source_df(spark, *TRIPS))
    return landing_area


def test_landed_files_match_source_rows(spark, landing):
    landed_df = spark.read.option("recursiveFileLookup", True).parquet(
        landing.folder.path
    )
    assert landed_df.columns == list(TRIP_COLUMNS)
    assert bag(landed_df) == bag(make_trips_df(spark, *TRIPS))


def test_repeated_write_adds_only_new_partitions(spark, landing):
    paths_before = set(values(landing.files(), "path"))
    landing.write(make_source_df(spark, *TRIPS, trip("2024-01-20 08:00")))
    paths_after = set(values(landing.files(), "path"))
    assert paths_before < paths_after and len(paths_after - paths_before) == 1


@pytest.mark.parametrize(
    "deliveries, expected",
    [
        ([[1, 1, 2], [1, 1, 1, 2, 3], [1, 1, 2], [1, 1, 1, 2, 3]], [1, 1, 1, 2, 3]),
        ([[1, 2], [2], [3, 4], [2], [1, 2, 2, 3, 4]], [1, 2, 2, 3, 4]),
    ],
    ids=["a file that grows", "late rows, one of them a copy"],
)
def test_rows_land_exactly_once_across_overlapping_batches(
    spark, folder, deliveries, expected
):
    landing = Landing(folder)
    for amounts in deliveries:
        landing.write(
            make_source_df(
                spark, *(trip(None, total_amount=amount) for amount in amounts)
            )
        )
    assert values(landing.read(), "total_amount") == expected
    landing.write(make_source_df(spark, trip(None, total_amount=9.0)), replace=True)
    assert values(landing.read(), "total_amount") == [9.0]


def test_partition_overwrite_preserves_other_source_months(spark, landing):
    paths_before = set(values(landing.files(), "path"))
    landing.write(make_source_df(spark, trip(total_amount=1.0)), replace=True)
    assert values(landing.read_day(date(2024, 1, 15)), "total_amount") == [1.0, 99.0]
    assert len(paths_before - set(values(landing.files(), "path"))) == 1


def test_read_day_scans_only_matching_partitions(landing):
    files = landing.read_day(date(2024, 1, 15)).inputFiles()
    assert len(files) == 2 and all("pickup_date=2024-01-15" in path for path in files)
    assert landing.read_day(date(2024, 1, 2)).count() == 0


def test_inventory_reports_status_per_partition(spark, landing):
    invalid_months = ["2024-13", "007", "a/b =%", ""]
    landing.write(
        make_source_df(spark, *(trip(_source_month=month) for month in invalid_months))
    )
    inventory = landing.inventory().collect()

    existing_partitions = {row[:3] for row in inventory if row.status != "missing"}
    assert existing_partitions == {
        ("2024-01", "2024-01-15", "landed"),
        ("2024-01", "2024-01-16", "landed"),
        ("2024-01", "2009-01-01", "stray"),
        ("2024-01", None, "stray"),
        *((month, "2024-01-15", "stray") for month in ["2024-02", *invalid_months]),
    }
    assert len(inventory) - len(existing_partitions) == (31 - 2) + 29
    for row in inventory:
        assert row.file_count == (row.total_bytes > 0) == (row.status != "missing")


def test_read_monthly_files_handles_schema_drift(spark, folder):
    january_df = make_trips_df(spark, trip()).drop("airport_fee")
    january_df.withColumn("passenger_count", F.lit(2.0)).write.parquet(
        (folder / "2024-01").path
    )
    february_df = make_trips_df(spark, trip()).withColumnRenamed(
        "pulocationid", "PULocationID"
    )
    february_df.withColumn("access_fee", F.lit(0.75)).write.parquet(
        (folder / "2024-02").path
    )

    trips_df = read_monthly_files(
        spark, folder.path + "/{month}", [JANUARY, FEBRUARY, JANUARY]
    )

    actual = bag(
        trips_df, "_source_month", "passenger_count", "pulocationid", "access_fee"
    )
    assert actual == {("2024-01", 2, 1, None): 1, ("2024-02", 1, 1, 0.75): 1}


def test_lossy_casts_yield_null_and_are_logged(spark, folder, caplog):
    fractional_df = make_trips_df(spark, trip(), trip(passenger_count=2)).withColumn(
        "passenger_count", F.col("passenger_count") / 2
    )
    fractional_df.write.parquet((folder / "2024-01").path)

    trips_df = read_monthly_files(spark, folder.path + "/{month}", [JANUARY])

    assert values(trips_df, "passenger_count") == [None, 1]
    assert (
        "passenger_count retyped" in caplog.text and "1 rows of 2024-01" in caplog.text
    )


def test_zone_csv_parses_valid_lines_and_reports_rejects(spark, tmp_path):
    # The unescaped quote and the duplicate ID are synthetic test cases.
    text = '\N{BOM}1,North,"Al,pha",N/A\r\nid,a,b,c\r\n2,No"rth,b,c\r\n01,x,y,z\r\n'
    (tmp_path / "zones.csv").write_bytes(text.encode())
    lines_df = zone_csv.read_lines(spark, str(tmp_path / "zones.csv"))

    assert bag(zones_from_csv(lines_df)) == {(1, "North", "Al,pha", None): 1}
    rejected = bag(
        zone_csv.get_rejected_lines(zone_csv.parse_lines(lines_df)), "line_no", "reason"
    )
    assert sorted(rejected) == [(2, "malformed"), (3, "malformed"), (4, "repeated_id")]


def test_zone_csv_keeps_first_line_per_id_across_input_splits(
    spark, tmp_path, configure
):
    records = [f"{number % 7},North,Line {number},Outer" for number in range(700)]
    (tmp_path / "zones.csv").write_text(
        "\n".join(["LocationID,Borough,Zone,Area", *records])
    )
    configure("spark.sql.files.maxPartitionBytes", "4096")
    lines_df = zone_csv.read_lines(spark, str(tmp_path / "zones.csv"))

    assert values(zones_from_csv(lines_df), "zone") == [
        f"Line {number}" for number in range(7)
    ]
    reasons = bag(zone_csv.get_rejected_lines(zone_csv.parse_lines(lines_df)), "reason")
    assert reasons == {("header",): 1, ("repeated_id",): 693}


def test_store_zones_rejects_duplicate_location_ids(spark, folder):
    with pytest.raises(ValueError, match="location 1 more than once"):
        store_zones(make_zones_df(spark, (1, "a"), (1, "b")), Table(folder))
    assert not Table(folder).exists()
