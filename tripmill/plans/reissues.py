"""Propagate reissued data for previously loaded days through all layers.

A reissue does not flag updated or deleted records, and bronze retains both versions. Silver must
contain only the new version, so the replaced files are added to its withdrawn files list.
"""

from pyspark.sql import DataFrame

from tripmill.plans.all_layers import run_landing_stage
from tripmill.plans.lake import Lake
from tripmill.plans.silver_updates import merge_new_rows, rebuild_days
from tripmill.schema import SOURCE_FILE


def apply_reissue(reissue: DataFrame, lake: Lake) -> None:
    """Update silver and gold as if the reissued data had been the original delivery for its days.

    A failed run is safe to retry: any files it landed are treated as an earlier version.
    """
    zones = lake.zones.read()
    silver = lake.silver
    partitions = lake.landing.days_of(reissue)
    # Finish any incomplete batch before its source files are replaced.
    lake.bronze.ingest()
    silver.withdrawn_files.upsert(partitions.files().select(SOURCE_FILE), [SOURCE_FILE])

    run_landing_stage(reissue, lake.landing, replace=True)
    lake.bronze.ingest()
    merge_new_rows(lake.bronze.read(), zones, silver)
    rebuild_days(lake.bronze.read(), zones, silver, {day for _, day in partitions.days})
    lake.gold.refresh(silver)
