"""Run all of a lake's streaming jobs downstream of bronze."""

from pyspark.sql import DataFrame

from tripmill.plans.lake import Lake
from tripmill.reporting import report_table
from tripmill.sources.folders import Folder
from tripmill.streaming.arrivals import monitor_quality, route_late_rows
from tripmill.streaming.files import AppendOnlyTable
from tripmill.streaming.live_tables import (
    follow_busy_spells,
    update_live_mart,
    follow_zone_demand,
)
from tripmill.streaming.silver import stream_into_silver


def stream_from_bronze(lake: Lake, live_root: Folder) -> dict[str, DataFrame]:
    """Stream new bronze rows into silver, then update and return the tables under `live_root`."""
    bronze = lake.bronze.table.read_stream()
    silver = lake.silver
    checkpoints = live_root / "checkpoints"
    on_time, late = (
        AppendOnlyTable(live_root / n, checkpoints / n) for n in ("on_time", "late")
    )
    route_late_rows(bronze, on_time, late)
    months = silver.built().months
    stream_into_silver(
        bronze, lake.zones.read(), silver, months, checkpoints / "silver"
    )
    tables = {
        "on_time": on_time.read(),
        "late": late.read(),
        "delivery_quality": monitor_quality(bronze, live_root / "delivery_quality"),
        "zone_revenue": update_live_mart(silver, live_root / "zone_revenue"),
        "zone_demand": follow_zone_demand(silver, live_root / "zone_demand"),
        "busy_spells": follow_busy_spells(silver, live_root / "busy_spells"),
    }
    for name, df in tables.items():
        report_table(name, df)
    return tables
