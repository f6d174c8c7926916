"""Time series gap filling: represent periods with no activity as zero-valued rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame, keys: Sequence[str], period: str, periods: Column
) -> DataFrame:
    """Ensure each key has a row for every element of the `periods` array.

    `totals` must have at most one row per key and period, which bounds the rows collected per key.
    Its remaining columns must be numeric; missing or null values are filled with 0.
    """
    metrics = [name for name in totals.columns if name not in (*keys, period)]
    series = totals.groupBy(*keys).agg(
        F.collect_list(F.struct(period, *metrics)).alias("present")
    )

    def make_null_row(period_value: Column) -> Column:
        nulls = (
            F.lit(None).cast(totals.schema[name].dataType).alias(name)
            for name in metrics
        )
        return F.struct(period_value.alias(period), *nulls)

    missing_rows = F.transform(
        F.array_except(periods, F.col("present")[period]), make_null_row
    )
    return series.select(*keys, F.inline(F.concat("present", missing_rows))).fillna(
        0, metrics
    )
