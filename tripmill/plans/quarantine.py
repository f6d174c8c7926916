"""Quarantine rows that fail validation, so each can be traced to its source file."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmill.months import Month
from tripmill.operators.cleaning import TRIP_RULES, Rules, rejected_rows
from tripmill.schema import ADDED
from tripmill.sources.tables import Table

log = logging.getLogger(__name__)


class QuarantineReport(NamedTuple):
    """Counts of valid and quarantined bronze rows."""

    passing: int
    quarantined: int


def quarantine(
    bronze: DataFrame, table: Table, months: Iterable[Month], rules: Rules = TRIP_RULES
) -> QuarantineReport:
    """Overwrite `table` with all rejected rows, including their lineage and rejection reasons."""
    table.replace(rejected_rows(bronze, months, rules), allow=[ADDED])
    quarantined_count = table.read().count()
    report = QuarantineReport(bronze.count() - quarantined_count, quarantined_count)
    log.info("%d rows pass and %d are quarantined", *report)
    return report
