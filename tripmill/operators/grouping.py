"""High-cardinality aggregation by trip, where there are nearly as many groups as rows."""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import is_small, union_all
from tripmill.schema import DROPOFF, PICKUP

# Aggregating this many trips uses about 300 MB of memory per task.
TASK_ROWS = 500_000
# Files of this size hold about `TASK_ROWS` trips, so counting their rows is unnecessary.
_UNCOUNTED_BYTES = 8 << 20
_SLOTS = 4096

# The row count of each non-empty `time_slot`.
SlotSizes = Mapping[int, int]


def time_slot() -> Column:
    """Hash the pickup and dropoff timestamps into one of a fixed number of slots (hash buckets)."""
    return F.pmod(F.xxhash64(PICKUP, DROPOFF), _SLOTS)


def count_slots(rows: DataFrame) -> SlotSizes:
    """Count rows per `time_slot`, scanning only the pickup and dropoff columns."""
    return dict(rows.groupBy(time_slot()).count().collect())


def estimate_hot_key_share(sizes: SlotSizes) -> float:
    """Estimate the hottest key's share of rows from the largest slot's excess over the mean."""
    return max(sizes.values()) / sum(sizes.values()) - 1 / _SLOTS if sizes else 0.0


def aggregate_per_trip(
    aggregate: Callable[[DataFrame], DataFrame],
    *tables: DataFrame,
    sizes: SlotSizes | None = None,
) -> DataFrame:
    """Apply `aggregate` to the union of `tables`. Its keys must include pickup and dropoff.

    By default, Spark partially aggregates each task's entire input before the shuffle. That uses
    over ten times the file size in memory and barely reduces the data, as most trips occur once.
    Rows are therefore repartitioned first, to at most about `TASK_ROWS` per partition.

    An initial scan counts rows per `time_slot` to detect skew. Rows in skewed slots are still
    aggregated map-side and partitioned by all keys, so they do not end up in a single task.
    The counts do not affect the result. If they are known, pass them as `sizes` to skip the scan.
    """
    rows = union_all(tables)
    if rows.isStreaming or all(is_small(table, _UNCOUNTED_BYTES) for table in tables):
        return aggregate(rows)
    sizes = count_slots(rows) if sizes is None else sizes
    total = sum(sizes.values())
    if total <= TASK_ROWS:
        return aggregate(rows)

    skewed_slots = [
        slot for slot, size in sizes.items() if size > total / _SLOTS + TASK_ROWS / 4
    ]
    is_skewed = time_slot().isin(skewed_slots)
    n_partitions = max(
        ceil(total / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    unskewed = aggregate(
        rows.filter(~is_skewed).repartition(n_partitions, PICKUP, DROPOFF)
    )
    return (
        unskewed.unionByName(aggregate(rows.filter(is_skewed)))
        if skewed_slots
        else unskewed
    )
