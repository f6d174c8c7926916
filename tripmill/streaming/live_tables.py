"""Tables updated incrementally from silver as trips arrive.

These streams read silver's load log to find which days have changed. Each batch re-aggregates those
days into an intermediate table of totals or time slots, and recomputes only the dependent results.
That table is the only state. It is partitioned by day, so no state accumulates in memory and late
trips are never dropped. Deletes are handled the same way as inserts, batches replayed after a
restart are not double-counted, and compaction triggers no work because it changes no days.
"""

import uuid
from collections.abc import Callable, Collection
from datetime import date, timedelta
from math import ceil, gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.clock import MINUTES_PER_DAY, local_time, minutes_interval
from tripmill.operators.joins import null_safe_join
from tripmill.operators.marts import REVENUE_BY_ZONE, Mart, daily_totals
from tripmill.operators.spells import pickup_slots, sessionize_slots, windows_from_slots
from tripmill.plans.silver import Silver
from tripmill.schema import ORIGIN
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.scratch import materialize
from tripmill.sources.tables import DailyTable, Table, distinct_days, repartition_by_day
from tripmill.streaming.files import for_each_batch


def update_live_mart(
    silver: Silver, folder: Folder, mart: Mart = REVENUE_BY_ZONE
) -> DataFrame:
    """Upsert the groups changed by new trips into a gold table and return the table."""
    table = Table(folder)

    def update(totals: DailyTable, _days: list[date]) -> None:
        rollup_df = materialize(mart.roll_up(totals.read()), mart.name)
        if null_safe_join(table.read(), rollup_df, mart.keys, "anti").isEmpty():
            table.upsert(rollup_df.subtract(table.read()), mart.keys)
        else:
            table.replace(rollup_df)

    _update_incrementally(
        silver,
        _state_folder(folder, *mart.keys, *mart.measures),
        summarize=lambda trips: daily_totals(trips, [mart]),
        create=lambda totals: table.replace(mart.roll_up(totals)),
        update=update,
    )
    return table.read()


def follow_zone_demand(
    silver: Silver, folder: Folder, window_minutes: int = 60, step_minutes: int = 15
) -> DataFrame:
    """Update and return the table of pickups and revenue per location and sliding window."""
    table = DailyTable(folder, "window_date")
    window_days = ceil(window_minutes / MINUTES_PER_DAY)

    def build_windows(slots: DataFrame) -> DataFrame:
        df = windows_from_slots(slots, window_minutes, step_minutes)
        return repartition_by_day(
            df.withColumn("window_date", F.to_date("window_start")), "window_date"
        )

    def update(slots: DailyTable, days: list[date]) -> None:
        start_dates = _expand_days(days, range(-window_days, 1))
        df = build_windows(
            slots.read_days(_expand_days(start_dates, range(window_days + 1)))
        )
        table.replace_days(
            df.filter(F.col("window_date").isin(start_dates)), start_dates
        )

    _update_incrementally(
        silver,
        _state_folder(folder, window_minutes, step_minutes),
        summarize=lambda trips: pickup_slots(trips, gcd(window_minutes, step_minutes)),
        create=lambda slots: table.replace(build_windows(slots)),
        update=update,
    )
    return table.read().drop("window_date")


def follow_busy_spells(
    silver: Silver, folder: Folder, gap_minutes: int = 15
) -> DataFrame:
    """Update and return the table of pickup sessions (busy spells) per location.

    A late trip can extend or merge adjacent sessions. Sessions within `gap_minutes` of the changed
    days are recomputed in full; all others are left unchanged.
    """
    table = DailyTable(folder, "last_date")
    first = F.col("first_pickup")
    last = F.col("last_pickup")

    def build_sessions(slots: DataFrame) -> DataFrame:
        return sessionize_slots(slots, gap_minutes).withColumn(
            "last_date", F.to_date(last)
        )

    def update(slots: DailyTable, days: list[date]) -> None:
        table.recover()
        start = local_time(days[0]) - minutes_interval(gap_minutes)
        end = local_time(days[-1]) + minutes_interval(MINUTES_PER_DAY + gap_minutes)
        is_affected = (
            (F.col("last_date") >= F.to_date(start)) & (last >= start) & (first <= end)
        )
        stale_df = table.read().filter(is_affected)
        bounds = stale_df.groupBy(ORIGIN).agg(F.min(first), F.max(last))
        bounds = bounds.toDF(ORIGIN, "since", "until")
        in_bounds = (last >= F.least("since", start)) & (
            first <= F.greatest("until", end)
        )
        recomputed_df = build_sessions(
            slots.read().join(bounds, ORIGIN, "left").filter(in_bounds)
        )
        recomputed_df = materialize(recomputed_df, "spells")
        affected_days = distinct_days(stale_df.unionByName(recomputed_df), "last_date")
        merged_df = (
            table.read_days(affected_days)
            .filter(~is_affected)
            .unionByName(recomputed_df)
        )
        table.replace_days(repartition_by_day(merged_df, "last_date"), affected_days)

    _update_incrementally(
        silver,
        _state_folder(folder, gap_minutes),
        summarize=lambda trips: pickup_slots(
            trips.dropna(subset=[ORIGIN]), gap_minutes
        ),
        create=lambda slots: table.replace(
            repartition_by_day(build_sessions(slots), "last_date")
        ),
        update=update,
    )
    return table.read().drop("last_date")


def _update_incrementally(
    silver: Silver,
    state_folder: Folder,
    summarize: Callable[[DataFrame], DataFrame],
    create: Callable[[DataFrame], None],
    update: Callable[[DailyTable, list[date]], None],
) -> None:
    """Maintain aggregates per `trip_date` and use them to create or update the output table."""
    aggregates = DailyTable(state_folder / "sums", "trip_date")

    def process_batch(loads: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            aggregates.replace(
                repartition_by_day(summarize(silver.read()), "trip_date")
            )
            create(aggregates.read())
        elif days := distinct_days(loads, F.explode("days")):
            trips = silver.table.read_days(days)
            aggregates.replace_days(
                repartition_by_day(summarize(trips), "trip_date"), days
            )
            update(aggregates, days)

    for_each_batch(silver.load_stream(), state_folder / "checkpoint", process_batch)


def _state_folder(folder: Folder, *settings: int | str) -> Folder:
    """Return the state folder, or a new one if changed settings invalidate the aggregates."""
    journal = Journal(folder / "_settings")
    if (journal.latest() or {}).get("settings") != list(settings):
        journal.add({"settings": settings, "state": f"_state-{uuid.uuid4().hex}"})
    return folder / journal.latest()["state"]


def _expand_days(days: Collection[date], offsets: range) -> list[date]:
    return sorted({day + timedelta(days=offset) for day in days for offset in offsets})
