"""End-to-end pipeline: load monthly source data through landing, bronze, silver and gold.

`run_all_layers` rebuilds silver and gold from all of bronze. `update_all_layers` produces the
same tables incrementally, reading only new rows and days.
"""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.months import Month
from tripmill.operators.cleaning import Rules
from tripmill.plans.lake import Lake
from tripmill.plans.silver import rebuild_silver
from tripmill.plans.silver_updates import backfill_month, merge_new_rows
from tripmill.plans.zone_lookup import store_zones
from tripmill.schema import (
    ADDED,
    SOURCE_MONTH,
    SchemaDriftError,
    business_columns,
    schema_changes,
)
from tripmill.sources.folders import Folder
from tripmill.sources.landing import Landing
from tripmill.streaming.files import CheckpointMismatchError

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_DELAY_SECONDS = 300
# These errors are not transient, so retrying cannot help.
_NON_RETRYABLE_ERRORS = (SchemaDriftError, CheckpointMismatchError)

Stages = Mapping[str, Callable[[], object]]


class StageFailedError(RuntimeError):
    """Raised when a stage fails permanently. Downstream stages are not started."""


class LandingReport(NamedTuple):
    """Row, day and file counts in the landing folder for the delivered days."""

    row_count: int
    day_count: int
    file_count: int


def run_all_layers(
    source: DataFrame,
    zones: DataFrame,
    root: Folder,
    target_months: Collection[Month],
    load_months: Collection[Month] | None = None,
    evolve_schema: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Lake:
    """Run every stage in order. Reruns after success or failure do not duplicate data.

    Args:
        source: Trip rows with `_source_month`, as returned by `read_monthly_files`.
        zones: The zone lookup.
        root: The root folder for all layers.
        target_months: The pickup months that silver and gold cover.
        load_months: The source months to land; defaults to all months in `source`.
        evolve_schema: Whether source files may add or omit columns.
        retry_delay_seconds: The delay before retrying a failed stage.
    """
    if load_months is not None:
        source = source.filter(
            F.col(SOURCE_MONTH).isin([str(month) for month in load_months])
        )
    lake = Lake.at(root, evolve_schema)
    run_stages(
        layer_stages(source, zones, lake, target_months),
        delay_seconds=retry_delay_seconds,
    )
    return lake


def update_all_layers(
    source: DataFrame,
    root: Folder,
    add_months: Collection[Month] = (),
    evolve_schema: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Lake:
    """Incrementally load a new batch into a lake built by `run_all_layers`.

    Silver keeps its existing months, rules and zone lookup, and is extended to cover `add_months`.
    """
    lake = Lake.at(root, evolve_schema)
    months = {*lake.silver.built().months, *add_months}
    stages = {
        "landing": lambda: run_landing_stage(source, lake.landing),
        "bronze": lake.bronze.ingest,
        "silver": lambda: _update_silver(lake, months),
        "gold": lambda: lake.gold.refresh(lake.silver),
    }
    run_stages(stages, delay_seconds=retry_delay_seconds)
    return lake


def layer_stages(
    source: DataFrame, zones: DataFrame, lake: Lake, months: Collection[Month]
) -> Stages:
    """Return the stages of a full run. Stages exchange data only through storage."""
    return {
        "landing": lambda: run_landing_stage(source, lake.landing),
        "bronze": lake.bronze.ingest,
        "zones": lambda: store_zones(zones, lake.zones),
        "silver": lambda: run_silver_stage(lake, months),
        "gold": lambda: lake.gold.refresh(lake.silver, everything=True),
    }


def run_stages(
    stages: Stages, retries: int = RETRIES, delay_seconds: float = RETRY_DELAY_SECONDS
) -> None:
    """Run stages sequentially with retries, stopping at the first permanent failure."""
    for name, stage in stages.items():
        for retries_left in range(retries, -1, -1):
            try:
                stage()
                break
            except _NON_RETRYABLE_ERRORS as error:
                raise StageFailedError(
                    f"Stage {name} cannot succeed: {error}"
                ) from error
            except Exception as error:
                if not retries_left:
                    raise StageFailedError(
                        f"Stage {name} failed {retries + 1} times"
                    ) from error
                log.warning("Stage %s failed and will be tried again: %s", name, error)
                time.sleep(delay_seconds)


def run_landing_stage(
    source: DataFrame, landing: Landing, replace: bool = False
) -> LandingReport:
    """Write source rows to landing and log the row and file counts for each affected day."""
    stats = landing.write(source, replace).day_sizes().collect()
    for day in sorted(stats, key=lambda day: (day.source_month, str(day.pickup_date))):
        log.info("Landed %s %s: %d rows in %d files", *day)
    report = LandingReport(
        sum(day.row_count for day in stats),
        len(stats),
        sum(day.file_count for day in stats),
    )
    log.info("landing holds %d rows of the %d delivered days, in %d files", *report)
    return report


def run_silver_stage(
    lake: Lake, months: Collection[Month], rules: Rules | None = None
) -> None:
    """Rebuild the lake's silver table from its bronze table and its stored zone lookup."""
    allowed_drift = [ADDED] if lake.bronze.evolve_schema else []
    rebuild_silver(
        lake.bronze.read(), lake.zones.read(), lake.silver, months, allowed_drift, rules
    )


def _update_silver(lake: Lake, months: Collection[Month]) -> None:
    bronze = lake.bronze.read()
    zones = lake.zones.read()
    silver = lake.silver
    silver.begin()
    changes = schema_changes(
        silver.read().schema, bronze.select(business_columns(bronze)).schema
    )
    # A new column changes every trip's deduplication key, so a full rebuild is required.
    if any(change.change == ADDED for change in changes):
        run_silver_stage(lake, months)
        return
    merge_new_rows(bronze, zones, silver)
    for month in sorted(set(months) - set(silver.built().months)):
        backfill_month(bronze, zones, silver, month)
