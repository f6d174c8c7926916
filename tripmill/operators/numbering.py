"""Row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.trips import fingerprint

SALTS = 256


def number_by_content(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a unique ID as `output_col`, derived from row content and independent of partitioning.

    The upper 32 bits hold a hash of the row. The lower 32 bits number the few rows whose hashes
    collide, ordered by their column values. The rows should be distinct.
    """
    bucket = F.shiftrightunsigned(fingerprint(rows.columns), 33)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*rows.columns))
    return rows.withColumn(output_col, F.shiftleft(bucket, 32) + row_number)


def number_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    output_col: str,
    salts: int = SALTS,
    *,
    large: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, ordered by `salt_bucket`, then `id_col`.

    Each group is split into `salts` buckets by hashing the unique `id_col`. Each bucket is numbered
    independently and offset by the row count of the preceding buckets. The keys must not be null.

    This takes several shuffles. If `large` flags the groups that need salting, the others get the
    same numbers in a single shuffle. It must be true for all rows of a group or false for all.
    """
    if large is not None:
        group_window = Window.partitionBy(*keys).orderBy(
            salt_bucket(id_col, salts), id_col
        )
        small = rows.filter(~large).withColumn(
            output_col, F.row_number().over(group_window)
        )
        return small.unionByName(
            number_within_groups(rows.filter(large), keys, id_col, output_col, salts)
        )
    salted = rows.withColumn("_salt", salt_bucket(id_col, salts))
    salted_keys = [*keys, "_salt"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_salt")) - F.col(
        "count"
    )
    offsets = (
        salted.groupBy(salted_keys)
        .count()
        .select(*salted_keys, offset.alias("_before"))
    )
    number = F.col("_before") + F.row_number().over(
        Window.partitionBy(salted_keys).orderBy(id_col)
    )
    return salted.join(offsets, salted_keys).select(
        *rows.columns, number.alias(output_col)
    )


def salt_bucket(id_col: str, salts: int = SALTS) -> Column:
    """Return the salt bucket that `number_within_groups` assigns to a row."""
    return F.pmod(F.xxhash64(id_col), salts)
