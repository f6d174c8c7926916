"""End-to-end CLI tests, from source files on disk to stored tables and printed output."""

from pathlib import Path

import pytest

from tests.builders import at, bag, make_df, trip, make_trips_df, values
from tripmill.cli import main
from tripmill.plans.lake import Lake
from tripmill.sources.tables import Table

MONTHLY_FILES = {
    "2024-01": [
        trip(),
        trip(),
        trip("2024-01-16 08:00", total_amount=7.0),
        trip(minutes=0),
    ],
    "2024-02": [trip("2024-02-02 08:00", route=(2, 1), total_amount=5.0)],
}
ZONE_LOOKUP_CSV = (
    "LocationID,Borough,Zone,service_zone\n1,North,Alpha,Central\n2,North,Beta,N/A\n"
)


@pytest.fixture
def source(spark, tmp_path):
    for month, trips in MONTHLY_FILES.items():
        make_trips_df(spark, *trips).write.parquet(
            str(tmp_path / f"trips_{month}.parquet")
        )
    return ["--source", str(tmp_path / "trips_{month}.parquet")]


@pytest.fixture
def zones(tmp_path):
    (tmp_path / "zones.csv").write_text(ZONE_LOOKUP_CSV)
    return ["--zones", str(tmp_path / "zones.csv")]


@pytest.fixture
def run(folder):
    return lambda command, *options: main([command, "--root", folder.path, *options])


def test_run_and_update_refresh_views(spark, run, source, zones, capsys):
    common_options = [*source, "--retry-delay", "0"]

    run("serve", "--schema", "reports")
    run("run", *common_options, *zones, "--months", "2024-01")
    assert values(spark.table("reports.daily_summary"), "total_revenue") == [7.0, 13.0]
    run("update", *common_options, "--months", "2024-02")
    assert values(spark.table("reports.daily_summary"), "total_revenue") == [
        5.0,
        7.0,
        13.0,
    ]
    view_names = ("taxi_trips_raw", "taxi_zone_lookup", "taxi_trips_clean")
    assert [spark.table(f"reports.{name}").count() for name in view_names] == [5, 2, 3]

    run("dashboard")
    assert "North / Beta" in capsys.readouterr().out
    run("superseded")
    superseded_paths = capsys.readouterr().out.splitlines()
    active_file = spark.table("reports.daily_summary").inputFiles()[0]
    assert superseded_paths and all(
        Path(path).is_dir() and Path(path).name not in active_file
        for path in superseded_paths
    )


def test_stage_and_repair_commands_run_individually(
    spark, folder, run, source, zones, tmp_path
):
    lake = Lake.at(folder)
    updates_path = str(tmp_path / "updates")
    output_path = str(tmp_path / "result")
    columns = "update_id long, locationid long, borough string, zone string, service_zone string"
    zone_update = (1, 2, "South", "Gamma", None, at("2024-01-01"))
    make_df(spark, f"{columns}, effective_at timestamp_ntz", zone_update).write.parquet(
        updates_path
    )

    run("land", *source, "--months", "2024-01", "2024-02")
    run("bronze")
    run("silver", *zones, "--months", "2024-01", "--rule", "total=total_amount != 7")
    run("merge")
    run("backfill", "--months", "2024-02")
    run("update-zones", "--updates", updates_path)
    run("compact")
    run("quarantine")
    run("audit", "--repair")
    run("gold")

    statement = "SELECT pickup_zone, total_revenue FROM revenue_by_zone"
    run("sql", "--statement", statement, "--output", output_path)
    assert sorted(bag(spark.read.parquet(output_path))) == [
        ("Alpha", 13.0),
        ("Gamma", 5.0),
    ]
    assert values(lake.quarantine.read(), "reasons") == ["time_order", "total"]

    ingest_date = lake.bronze.read().selectExpr("to_date(_ingested_at)").first()[0]
    run("retract", "--ingest-date", str(ingest_date))
    run("gold", "--changed-days")
    assert all(df.isEmpty() for df in lake.gold.read().values())


def test_follow_streams_new_bronze_rows(folder, run, source, zones):
    run("land", *source, "--months", "2024-01")
    run("bronze")
    run("silver", *zones, "--months", "2024-01", "2024-02")
    run("land", *source, "--months", "2024-02")
    run("bronze")
    run("retract", "--where", "_source_file LIKE '%pickup_date=2024-01-16%'")

    run("follow")

    assert values(Table(folder / "live" / "zone_revenue").read(), "total_revenue") == [
        5.0,
        13.0,
    ]
    assert (
        sum(values(Table(folder / "live" / "delivery_quality").read(), "row_count"))
        == 5
    )


def test_named_query_accepts_month_only_if_supported(spark, small_tables, tmp_path):
    options = [
        "--data",
        small_tables,
        "--month",
        "2024-02",
        "--output",
        str(tmp_path / "days"),
    ]
    main(["query", "--name", "daily_summary", *options])
    days = values(spark.read.parquet(str(tmp_path / "days")), "trip_date")
    assert {day.month for day in days} == {2}
    with pytest.raises(SystemExit, match="takes no --month"):
        main(["query", "--name", "scan_months", *options])


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_summary ") for line in lines)
    assert all(line.endswith(".") for line in lines)
