"""Test that jobs report accurate row counts for overwritten tables without an extra scan."""

import pytest
from pyspark import TaskContext

from tests.builders import JANUARY, make_bronze_df, trip, make_zones_df
from tripmill.plans.lake import Lake
from tripmill.plans.silver import rebuild_silver
from tripmill.plans.zone_lookup import store_zones
from tripmill.reporting import write_and_count
from tripmill.sources.tables import Table

REJECTED = [trip(None), trip(minutes=None), trip(passenger_count=None)]
MIXED = [
    *REJECTED,
    trip("2024-01-10 09:00"),
    *[trip(route=(None, None), vendor_id=None)] * 2,
]


@pytest.mark.parametrize(
    "trips", [MIXED, REJECTED, []], ids=["mixed", "rejected", "empty"]
)
def test_overwrite_reports_row_count_without_rescan(spark, folder, monkeypatch, trips):
    lake = Lake.at(folder)
    bronze = make_bronze_df(spark, *trips)

    with monkeypatch.context() as patch:
        patch.setattr(
            type(bronze), "count", lambda _df: pytest.fail("counted by a scan")
        )
        reports = [
            store_zones(make_zones_df(spark), lake.zones),
            rebuild_silver(bronze, lake.zones.read(), lake.silver, [JANUARY]).table,
            *lake.gold.rebuild(lake.silver.read()),
        ]

    stored_dfs = [lake.zones.read(), lake.silver.read(), *lake.gold.read().values()]
    assert [report.row_count for report in reports] == [df.count() for df in stored_dfs]


def test_task_retry_does_not_double_count_rows(spark, folder):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("storage is away")

    df = spark.range(50_000, numPartitions=2)
    df = df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
    table = Table(folder)

    assert write_and_count(df, table.replace) == table.read().count() == 50_000
