"""Row counts and previews that jobs report for their output tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class TableReport:
    """Row count and preview rows for a stored table."""

    name: str
    row_count: int
    preview: list[Row]


def preview(
    df: DataFrame, limit: int = PREVIEW_ROWS, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `limit` rows sorted by `order`, or arbitrary rows if no order is given."""
    return (df.orderBy(*order) if order else df).limit(limit)


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write `df` with `write_fn`, which must not transform it, and return the row count.

    The count is observed in the result stage. Unlike in shuffle map stages, Spark uses the metrics
    of only one attempt per task there, so retried tasks are not double-counted.
    """
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def report_table(
    name: str,
    df: DataFrame,
    limit: int = PREVIEW_ROWS,
    order: Sequence[Column | str] = (),
    row_count: int | None = None,
) -> TableReport:
    """Log and return the row count and a preview.

    Pass a DataFrame read back from storage to avoid recomputing the plan that produced it.
    Unless `row_count` is given, every file is opened to count the rows.
    """
    row_count = df.count() if row_count is None else row_count
    report = TableReport(name, row_count, preview(df, limit, order).collect())
    preview_text = "".join(f"\n  {row.asDict()}" for row in report.preview)
    log.info("%s holds %d rows%s", name, report.row_count, preview_text)
    return report
