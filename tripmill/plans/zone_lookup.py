"""Load and update the zone lookup table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.changes import with_change_action
from tripmill.operators.zones import latest_updates, require_unique_ids
from tripmill.reporting import TableReport, report_table, write_and_count
from tripmill.sources import zone_csv
from tripmill.sources.tables import Table

log = logging.getLogger(__name__)


def zones_from_csv(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate zones from numbered CSV lines, logging rejected lines by reason."""
    parsed = zone_csv.parse_lines(lines)
    rejected = (
        zone_csv.get_rejected_lines(parsed)
        .groupBy("reason")
        .agg(F.count("*"), F.min("line_no"))
    )
    for reason, count, first_line in rejected.collect():
        log.info(
            "Skipped %d lookup lines as %s, first line %d", count, reason, first_line
        )
    return zone_csv.deduplicate_records(parsed).drop("line_no")


def store_zones(zones: DataFrame, lookup: Table) -> TableReport:
    """Overwrite the lookup table, raising an error if `zones` has duplicate location IDs."""
    require_unique_ids(zones)
    row_count = write_and_count(zones, lookup.replace)
    return report_table(
        "zone lookup", lookup.read(), order=["locationid"], row_count=row_count
    )


def apply_zone_updates(updates: DataFrame, lookup: Table) -> DataFrame:
    """Upsert each location's latest update.

    Returns the new lookup with an `action` per location: inserted, updated or unchanged.
    """
    before = lookup.read()
    lookup.upsert(latest_updates(updates), ["locationid"])
    return with_change_action(lookup.read(), before, ["locationid"])
