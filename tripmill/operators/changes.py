"""Change detection between two versions of a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import trip_date
from tripmill.operators.joins import broadcast_if_small, null_safe_join, union_all
from tripmill.schema import SOURCE_MONTH, business_columns
from tripmill.sources.scratch import materialize


def with_change_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Mark each row of `after` as `inserted`, `updated` or `unchanged` relative to `before`."""
    values = F.struct(*(name for name in after.columns if name not in keys))
    old_values = F.col("_before")
    action = F.when(old_values.isNull(), "inserted").when(
        old_values == values, "unchanged"
    )
    joined = null_safe_join(
        after, before.select(*keys, values.alias("_before")), keys, "left"
    )
    return joined.withColumn("action", action.otherwise("updated")).drop("_before")


def reissue_diff(original: DataFrame, reissue: DataFrame) -> DataFrame:
    """Return the trips whose row counts differ between versions, on the days the reissue covers.

    Trips have no ID, so a correction appears as two rows: one removed and one added.
    """
    join_keys = [SOURCE_MONTH, "trip_date"]
    reissued_days = reissue.select(SOURCE_MONTH, trip_date()).distinct()
    reissued_days = broadcast_if_small(materialize(reissued_days, "reissued-days"))
    old_rows = null_safe_join(
        original.select("*", trip_date()), reissued_days, join_keys, "semi"
    )
    rows = union_all(
        [
            old_rows.drop("trip_date").withColumn("_is_new", F.lit(False)),
            reissue.withColumn("_is_new", F.lit(True)),
        ]
    )
    is_new = F.col("_is_new")
    return (
        rows.groupBy(F.col(SOURCE_MONTH).alias("source_month"), *business_columns(rows))
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )
