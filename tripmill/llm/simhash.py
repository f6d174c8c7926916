"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    to_python_objects,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
)
from tripmill.llm.batches import map_batches, make_text_udf
from tripmill.llm.components import assign_components, spanning_edges
from tripmill.llm.documents import KEY, join_results, document_key, utf8
from tripmill.llm.words import Words
from tripmill.operators.joins import salted_join, union_all
from tripmill.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BUCKET_KEY = ["mask", "masked"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    bucket_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` (16 hex digits) and `component_id` of every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the smallest non-null id in the connected component, or null
    if all its ids are null. Null, empty and blank texts have a zero fingerprint and are linked like
    any other. Other columns are ignored. `bucket_size` only sets the size above which a bucket is
    split further; there are no false negatives.
    """
    members = _assign_groups(
        docs, shingle_words, max_distance, bucket_size, id_col, text_col
    )
    return members.select(
        F.col("own.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    bucket_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, choosing one with the smallest id. Preserves all columns."""
    members = _assign_groups(
        docs, shingle_words, max_distance, bucket_size, id_col, text_col
    )
    duplicates = (
        members.filter("grouped")
        .groupBy(*(F.col(f"own.{key_col}").alias(key_col) for key_col in KEY))
        .agg(
            F.bool_or(F.col("own") == F.col("leader")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )
    duplicates = materialize(duplicates.drop("rows"), "near-duplicates")
    docs, result_col = join_results(docs, document_key(id_col, text_col), duplicates)
    deduped = docs.filter(F.col(result_col).isNull())
    if not duplicates.filter("leads").isEmpty():
        deduped = deduped.union(
            docs.filter(F.col(result_col)["leads"]).dropDuplicates([result_col])
        )
    return deduped.drop(result_col)


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Int64Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words (or all words of a shorter text),
    ASCII-lowercased and joined by single spaces. Repeated shingles count once per occurrence.
    """
    words = Words.of(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    text_starts = words.offsets[:-1]
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = offsets_to_row_indices(lengths_to_offsets(n_shingles))
    starts = expand_ranges(text_starts, text_starts + n_shingles)
    shingles = to_python_objects(
        words.joined(starts, starts + np.minimum(n_words, shingle_words)[text_idx])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks such that, for any `radius` bits outside `base_mask`, one excludes them all.

    Each free bit is assigned a nonzero binary vector of length `radius + 1`. Each such vector
    defines a mask of the bits whose vectors have an odd dot product with it. Any `radius` vectors
    are all orthogonal to some nonzero vector, so its mask excludes all their bits. See Pagh,
    "Locality-sensitive hashing without false negatives" (2016).
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vector_by_bit = {
        bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)
    }
    return [
        base_mask
        | sum(
            1 << bit
            for bit in free_bits
            if (vector_by_bit[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprint_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) forming a path between any two fingerprints within `radius` bits.

    The `fingerprint` column is deduplicated first. Buckets larger than `bucket_size` are split with
    covering masks over the bits in which their members can still differ. The number of such bits
    drops quickly, which bounds the bucket size at any scale.
    """
    if bucket_size < 1 << radius:
        raise ValueError(f"Buckets cannot be made smaller than {1 << radius}")
    distinct = materialize(
        fingerprint_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    pending, masks, finalized = distinct.withColumn("mask", _long_literal(0)), [0], []
    while masks:
        child_masks = F.map_from_arrays(
            F.array(*map(_long_literal, masks)),
            F.array(
                *(
                    F.array(*map(_long_literal, set(covering_masks(radius, mask))))
                    for mask in masks
                )
            ),
        )
        entries = pending.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        # Deduplicate, since two parent masks may produce the same child mask.
        entries = entries.distinct() if finalized else entries
        bucket_counts = entries.groupBy(_BUCKET_KEY).count()
        shared_buckets = materialize(
            bucket_counts.filter(F.col("count") > 1), "shared-buckets"
        )
        entries = materialize(
            salted_join(entries, shared_buckets, _BUCKET_KEY), "bucket-members"
        )
        is_oversized = F.col("count") > bucket_size
        finalized.append(entries.filter(~is_oversized))
        pending = entries.filter(is_oversized)
        masks_to_split = (
            shared_buckets.filter(is_oversized).agg(F.collect_set("mask")).first()[0]
        )
        masks = [mask % (1 << 64) for mask in masks_to_split]
    buckets = (
        union_all(finalized)
        .groupBy(_BUCKET_KEY)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return map_batches(
        buckets.select("members"),
        partial(_link_bucket_members, radius),
        "a long, b long",
    )


def _link_bucket_members(
    radius: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    buckets = Ragged.of_lists(batch["members"])
    values = buckets.values
    stops = np.repeat(buckets.offsets[1:], buckets.lengths)
    left = np.arange(len(values))
    edges = [np.zeros((2, 0), np.int64)]
    for offset in range(1, buckets.lengths.max()):
        left = left[left + offset < stops[left]]
        pairs = np.stack([values[left], values[left + offset]])
        edges.append(
            pairs[:, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= radius]
        )
    yield pa.record_batch(list(spanning_edges(*np.hstack(edges))), ["a", "b"])


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    bucket_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's `fingerprint`, key (`own`) and group representative's key (`leader`)."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words), "long"
    )
    key = document_key(id_col, text_col)
    row_key = F.struct(
        F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), *key
    )
    fingerprint_df = docs.select(
        row_key.alias("own"), fingerprint_udf(utf8(text_col)).alias("fingerprint")
    )
    fingerprint_df = materialize(fingerprint_df, "fingerprints")
    edges = link_fingerprints(fingerprint_df, radius, bucket_size)
    members = assign_components(
        fingerprint_df.withColumn("group", F.col("fingerprint")), "group", edges
    )
    members = materialize(members, "group-members")
    groups = members.groupBy("group").agg(
        F.min("own").alias("first"), F.count("*").alias("rows")
    )
    representatives = materialize(
        groups.filter(F.col("rows") > 1).drop("rows"), "group-leaders"
    )
    return salted_join(members, representatives, ["group"], "left").select(
        "own",
        "fingerprint",
        F.coalesce("first", "own").alias("leader"),
        F.col("first").isNotNull().alias("grouped"),
    )


def _long_literal(bits: int) -> Column:
    return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")
