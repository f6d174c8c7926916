"""Join and union helpers: size-checked broadcasts, salting for skewed keys and null-safe joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.sources.folders import Folder
from tripmill.sources.scratch import materialize

BROADCAST_BYTES = 4 << 20
_BROADCAST_FILES = 64
# Broadcasting this many hashes takes tens of megabytes.
_BROADCAST_HASHES = 2_000_000
# Salt buckets much smaller than a shuffle partition balance out when hashed to partitions.
_PARTS_PER_TASK = 8
# With this many slots per salt bucket, replicating the skewed slots adds little to a lookup.
_SLOTS_PER_PART = 8


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup's input files are small. It must not be larger than them.

    This avoids shuffling the trips, so key skew costs nothing, even when automatic broadcasts are
    disabled. A larger lookup is left to Spark, which shuffles and splits hot keys.
    """
    return F.broadcast(lookup) if is_small(lookup, max_bytes) else lookup


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
    key_share: float = 1.0,
) -> DataFrame:
    """Run an inner or left `null_safe_join`, salting skewed keys in `rows` to balance the tasks.

    A lookup that passes the size check of `broadcast_if_small` is broadcast. Otherwise the join
    keys are hashed into a fixed number of slots, and an initial scan counts the rows per slot.
    Rows in a skewed slot are spread across salt buckets, and that slot's lookup rows are replicated
    to each bucket. Only the list of skewed slots is broadcast, which has fewer than
    `_PARTS_PER_TASK` rows per shuffle partition.

    The counts do not affect the result. If `rows` is expensive to compute twice, pass a cheaper
    table with a similar key distribution as `counted`. If the hottest key's share of rows is known,
    pass it as `key_share`: counting and salting are skipped when that key fits in one bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can be salted")
    if is_small(lookup, BROADCAST_BYTES):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)

    n_buckets = _PARTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if key_share * n_buckets <= 1:
        return null_safe_join(rows, lookup, keys, how)

    # Equal values produce the same hash only if they have the same type.
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    slot = F.pmod(F.xxhash64(*cast_keys), n_buckets * _SLOTS_PER_PART)
    skewed = F.broadcast(
        _find_skewed_slots(rows if counted is None else counted, slot, n_buckets)
    )
    n_salts = F.coalesce("_parts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(skewed, slot == F.col("_slot"), "left")
        return joined.withColumn("_salt", salt).drop("_slot", "_parts")

    # Unlike a random salt, this hash is deterministic across task retries.
    salted = with_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), n_salts)
    )
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_key_hash(
    rows: DataFrame, wanted: DataFrame, wanted_count: int, key_hash: Column
) -> DataFrame:
    """Keep the rows whose key hash appears in `wanted`, to reduce a downstream shuffle.

    If `wanted` has too many hashes to broadcast, return `rows` unfiltered.
    """
    if wanted_count > _BROADCAST_HASHES:
        return rows
    hashes = F.broadcast(wanted.select(key_hash.alias("_wanted_hash")))
    return rows.join(hashes, key_hash == F.col("_wanted_hash"), "semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, treating nulls as equal."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union `tables` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def is_small(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether `rows` is read from a few input files totalling at most `max_bytes`."""
    files = [Folder(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()]
    return (
        0 < len(files) <= _BROADCAST_FILES
        and sum(map(Folder.size_bytes, files)) <= max_bytes
    )


def _find_skewed_slots(rows: DataFrame, slot: Column, n_buckets: int) -> DataFrame:
    """Return each `_slot` with over `1 / n_buckets` of the rows, and its salt count as `_parts`."""
    sizes = materialize(rows.groupBy(slot.alias("_slot")).count(), "key-slots")
    rows_per_bucket = (sizes.agg(F.sum("count")).first()[0] or 0) // n_buckets + 1
    salt_counts = sizes.select(
        "_slot", F.ceil(F.col("count") / rows_per_bucket).alias("_parts")
    )
    return salt_counts.filter(F.col("_parts") > 1)
