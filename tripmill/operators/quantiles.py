"""Exact quantiles and ranks computed without sorting an entire group in one task.

Values are first counted in narrow, order-preserving buckets. The number of buckets per group is
bounded regardless of row count, and the counts identify the bucket containing each target rank.
Only the distinct values in those buckets are then shuffled and sorted, independently per bucket.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.integers import ceil_div, floor_div
from tripmill.operators.joins import prefilter_by_key_hash
from tripmill.sources.scratch import materialize

# Maps a group's value count to a 1-based rank within that group.
Position = Callable[[Column], Column]

# Buckets are 0.4% wide, so fewer than 400,000 of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 256


def percentile(percent: int) -> Position:
    """Return the nearest-rank percentile position. `percentile(50)` selects the lower median."""
    return lambda count: ceil_div(count * percent, 100)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    positions: Mapping[str, Position],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's `value_count` and its value at each named position in ascending order.

    Null keys form groups. Null values are not ranked, and an all-null group gets null quantiles.
    Each expression in `sums` is summed over all rows of the group in the same pass.
    """
    sums = sums or {}
    # Materialize the few columns both passes read so the upstream plan runs only once.
    sum_inputs = (expr.alias(name) for name, expr in sums.items())
    df = materialize(
        df.select(*keys, value.alias("_value"), *sum_inputs), "ranked-values"
    )
    df = df.select("*", _value_bucket(F.col("_value")))
    group_key = F.struct(*keys).alias("_group")
    group_window = Window.partitionBy(*keys)
    buckets = (
        df.groupBy(*keys, "_band")
        .agg(
            F.count("_value").alias("_rows"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(
            group_key,
            "_band",
            "_rows",
            (F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(group_window).alias("value_count"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
    ranks = {
        name: fn(F.col("value_count")) - F.col("_before")
        for name, fn in positions.items()
    }
    contains_rank = (rank.between(1, F.col("_rows")) for rank in ranks.values())
    targets = buckets.filter(
        reduce(operator.or_, contains_rank, F.col("value_count") == 0)
    )
    targets = materialize(targets, "wanted-bands")

    bucket_hash = F.xxhash64("_group", "_band")
    values = prefilter_by_key_hash(
        df.select("*", group_key), targets, targets.count(), bucket_hash
    )
    values = values.groupBy(*keys, "_value").count()
    bucket_window = Window.partitionBy("_band", "_group").orderBy("_value")
    rank_reached = {name: F.col("_through") >= rank for name, rank in ranks.items()}
    return (
        values.select(group_key, _value_bucket(F.col("_value")), "_value", "count")
        .join(targets, ["_band", "_group"])
        .withColumn("_through", F.sum("count").over(bucket_window))
        .groupBy(*(F.col("_group")[key].alias(key) for key in keys))
        .agg(
            *(F.max(name).alias(name) for name in ("value_count", *sums)),
            *(
                F.min(F.when(rank_reached[name], F.col("_value"))).alias(name)
                for name in positions
            ),
        )
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `median` via `exact_quantiles`, averaging the middle two values for even counts."""
    midpoints = {
        "_lower": percentile(50),
        "_upper": lambda count: floor_div(count, 2) + 1,
    }
    quantiles = exact_quantiles(df, keys, value, midpoints, sums)
    return quantiles.withColumn("median", (F.col("_lower") + F.col("_upper")) / 2).drop(
        *midpoints
    )


def _value_bucket(value: Column) -> Column:
    """Return a non-null integer bucket ID that is monotonically non-decreasing in `value`."""
    scaled = (
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    return F.coalesce(F.floor(scaled), F.lit(2**62)).alias("_band")
