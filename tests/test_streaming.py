"""Test that streaming results are independent of batching, arrival order and restarts."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import FEBRUARY, JANUARY, bag, make_bronze_df, trip, make_zones_df
from tests.comparison import assert_matches_sql
from tripmill.plans.silver import Silver, rebuild_silver
from tripmill.plans.silver_updates import compact_days, merge_new_rows, retract_delivery
from tripmill.queries import streams
from tripmill.queries.inputs import read_table
from tripmill.schema import TRIP_COLUMNS, ZONE_NAME_COLUMNS
from tripmill.streaming.arrivals import monitor_quality, route_late_rows
from tripmill.streaming.files import AppendOnlyTable, read_file_stream
from tripmill.streaming.live_tables import (
    follow_busy_spells,
    update_live_mart,
    follow_zone_demand,
)
from tripmill.streaming.silver import stream_into_silver


def delete_last_commits(root: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
    for commits_dir in root.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_results_are_unaffected_by_out_of_order_batches_and_crashes(
    spark, awkward, folder
):
    raw = pq.read_table(f"{awkward}/trips_raw.parquet")
    batch_indices = np.array_split(np.random.default_rng(0).permutation(len(raw)), 4)
    input_dir = folder / "inbox"
    silver = Silver(folder / "silver")
    on_time, late = (
        AppendOnlyTable(folder / name, folder / f"{name}-log") for name in "ab"
    )
    Path(input_dir.path).mkdir(parents=True)

    for run_index, batch_ids in enumerate([[0], [1, 2], [3]]):
        for batch_id in batch_ids:
            pq.write_table(
                raw.take(batch_indices[batch_id]),
                f"{input_dir.path}/{batch_id}.parquet",
            )
        if run_index == 2:
            delete_last_commits(Path(folder.path))
        bronze = read_file_stream(input_dir, files_per_batch=1)
        zones = read_table(spark, awkward, "zones")
        stream_into_silver(bronze, zones, silver, [JANUARY], folder / "silver-log")
        route_late_rows(bronze, on_time, late)
        results = {
            streams.STREAM_SILVER_SQL: silver.read().select(
                *TRIP_COLUMNS, *ZONE_NAME_COLUMNS
            ),
            streams.STREAM_REVENUE_BY_ZONE_SQL: update_live_mart(
                silver, folder / "revenue"
            ),
            streams.STREAM_ZONE_DEMAND_SQL: follow_zone_demand(
                silver, folder / "demand"
            ),
            streams.STREAM_ZONE_BUSY_SPELLS_SQL: follow_busy_spells(
                silver, folder / "spells"
            ),
            streams.STREAM_QUALITY_MONITOR_SQL: monitor_quality(
                bronze, folder / "quality"
            ),
            streams.STREAM_LATE_ROWS_SQL: late.read(),
        }

    for statement, df in results.items():
        assert_matches_sql(df, statement, awkward)
    routed = bag(on_time.read()) + bag(late.read().drop("closed_at"))
    assert routed == bag(read_table(spark, awkward, "trips_raw"))


def test_late_trip_merges_two_sessions_and_retraction_splits_them(spark, folder):
    initial_trips = [trip("2024-01-15 23:45"), trip("2024-01-16 00:15")]
    bronze = make_bronze_df(
        spark, *initial_trips, trip("2024-01-16 00:00", ingested="2024-01-28")
    )
    silver = Silver(folder / "silver")

    def get_session_sizes():
        return bag(follow_busy_spells(silver, folder / "spells"), "trip_count")

    rebuild_silver(make_bronze_df(spark, *initial_trips), None, silver, [JANUARY])
    assert get_session_sizes() == {(1,): 2}
    merge_new_rows(bronze, None, silver)
    assert get_session_sizes() == {(3,): 1}
    retract_delivery(bronze, None, silver, date(2024, 1, 28))
    assert get_session_sizes() == {(1,): 2}


@pytest.mark.parametrize("follow", [follow_zone_demand, follow_busy_spells])
def test_live_table_recomputes_only_affected_partitions_and_ignores_compaction(
    spark, folder, follow
):
    initial_trips = [trip("2024-01-05 08:00"), trip("2024-01-15 08:00")]
    silver = Silver(folder / "silver")
    live_dir = folder / "live"

    def refresh_and_list_files():
        follow(silver, live_dir)
        return set(Path(live_dir.path).rglob("*.parquet"))

    rebuild_silver(make_bronze_df(spark, *initial_trips), None, silver, [JANUARY])
    files_before = refresh_and_list_files()
    merge_new_rows(
        make_bronze_df(spark, trip("2024-01-15 08:05", ingested="2024-01-28")),
        None,
        silver,
    )
    files_after = refresh_and_list_files()

    assert (
        files_before & files_after
        == {path for path in files_before if "2024-01-05" in str(path)}
        != set()
    )
    assert compact_days(silver) and refresh_and_list_files() == files_after
    assert bag(follow(silver, live_dir)) == bag(follow(silver, folder / "afresh"))


def test_changing_session_gap_triggers_full_recompute(spark, folder):
    silver = Silver(folder / "silver")
    rebuild_silver(
        make_bronze_df(spark, trip(), trip("2024-01-15 08:20")), None, silver, [JANUARY]
    )
    session_counts = (
        follow_busy_spells(silver, folder / "spells", gap).count()
        for gap in (15, 20, 15)
    )
    assert list(session_counts) == [2, 1, 2]


def test_stream_rejects_months_that_differ_from_silver(spark, awkward, folder):
    silver = Silver(folder / "silver")
    rebuild_silver(
        make_bronze_df(spark, trip()), make_zones_df(spark), silver, [JANUARY]
    )
    bronze = streams.stream_table(spark, awkward, "trips_raw")
    with pytest.raises(ValueError, match="other months"):
        stream_into_silver(
            bronze, make_zones_df(spark), silver, [FEBRUARY], folder / "log"
        )
