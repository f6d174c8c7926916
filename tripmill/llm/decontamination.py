"""Detect documents that contain a benchmark item, even if its passages are reordered."""

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    Spans,
    gather,
    to_python_objects,
    lengths_to_offsets,
    row_indices_at,
    window_ranges,
)
from tripmill.llm.batches import map_batches, map_texts, make_text_udf
from tripmill.llm.documents import KEY, KEY_SCHEMA, join_results, document_key, utf8
from tripmill.llm.hashing import rolling_hashes, row_hashes
from tripmill.llm.tiling import greedy_tiles
from tripmill.operators.joins import salted_join
from tripmill.sources.scratch import materialize

# A saturated Bloom filter sends more false positives to the join but does not affect results.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_SEED = 256
_FILTER_SHIFTS = (0, 32)
# Seeds that occur more often than this in the benchmark are treated as question boilerplate.
_STOCK_SEED_PLACES = 16
# Separator between a document's excerpts; matches no token.
_GAP = 0


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id`, `coverage` and `n_tiles` of the worst leak.

    Tokens are lowercased alphanumeric runs. Greedy string tiling matches the longest runs of at
    least `min_match` tokens that an item shares with a document, in any order and without overlap.
    An item has leaked if the tiles cover at least `min_coverage` of its tokens. The worst leak has
    the highest coverage, with ties broken by smallest id; its three columns are null for a clean
    document. Null and empty texts are clean, and items shorter than `min_match` tokens never match.
    Benchmark rows are deduplicated, while duplicate documents are each flagged.

    A single scan with a Bloom filter of at most 16 MB reduces each document to the excerpts that
    may share a seed (an n-gram of `min_match` tokens) with the benchmark. Documents and items are
    then joined on seed, and only pairs whose shared seeds could reach `min_coverage` are tiled.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = _tokenize_items(benchmark, min_match, item_id_col, item_text_col)
    item_seeds = items.select(
        "item", "n_tokens", F.posexplode("seeds").alias("position", "seed")
    )
    key_cols = document_key(id_col, text_col)
    excerpts = map_texts(
        docs.select(*key_cols, utf8(text_col).alias("text")),
        partial(_extract_excerpts, _build_bloom_filter(item_seeds), min_match),
        f"{KEY_SCHEMA}, seeds array<long>, excerpt array<long>",
    )
    excerpts = materialize(excerpts.dropDuplicates(KEY), "excerpts")

    candidates = _find_candidate_pairs(excerpts, item_seeds, min_match, min_coverage)
    candidates = materialize(candidates, "leak-candidates")
    pairs = salted_join(
        candidates.join(excerpts.drop("seeds"), KEY),
        items.select("item", "item_id", "tokens"),
        ["item"],
        counted=candidates,
    ).select(*KEY, "item_id", "tokens", "excerpt")
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"{KEY_SCHEMA}, item_id {id_type}, coverage double, n_tiles long"
    worst = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "n_tiles")).alias(
        "worst"
    )
    leaks = (
        map_batches(pairs, partial(_tile_pairs, min_match), schema)
        .filter(F.col("coverage") >= min_coverage)
        .groupBy(KEY)
        .agg(F.count("*").alias("n_items"), worst)
    )
    docs, leak_col = join_results(docs, key_cols, materialize(leaks, "leaks"))
    leak = F.col(leak_col)
    columns = {
        "contaminated": leak.isNotNull(),
        "n_items": F.coalesce(leak["n_items"], F.lit(0)),
    }
    columns |= {
        name: leak["worst"][name] for name in ("item_id", "coverage", "n_tiles")
    }
    return docs.withColumns(columns).drop(leak_col)


def hash_tokens(texts: pa.Array) -> Ragged:
    """Split texts into lowercase alphanumeric tokens and return a 64-bit hash of each token."""
    lowered = [
        text.decode(errors="replace").lower() + " " for text in to_python_objects(texts)
    ]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    is_alnum = _alphanumeric_lookup()[code_points]
    is_start = is_alnum & ~np.roll(is_alnum, 1)
    chars = code_points[is_alnum]
    hashes = row_hashes(
        Ragged(chars, np.append(np.flatnonzero(is_start[is_alnum]), len(chars)))
    )
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, lowered), np.int64, len(lowered))
    )
    return Ragged(
        hashes.view(np.int64), np.searchsorted(np.flatnonzero(is_start), text_offsets)
    )


@cache
def _alphanumeric_lookup() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _tokenize_items(
    benchmark: DataFrame, min_match: int, id_col: str, text_col: str
) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.StructArray:
        tokens = hash_tokens(texts)
        hashes = rolling_hashes(tokens.values, min_match).view(np.int64)
        seeds = gather(hashes, *window_ranges(tokens.offsets, min_match))
        columns = [tokens.lengths, tokens.to_lists(), seeds.to_lists()]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "tokens", "seeds"])

    schema = "n_tokens long, tokens array<long>, seeds array<long>"
    tokenized = make_text_udf(benchmark.sparkSession, tokenize, schema)("text").alias(
        "tokenized"
    )
    items = (
        benchmark.select(F.col(id_col).alias("item_id"), utf8(text_col).alias("text"))
        .distinct()
        .select(F.xxhash64("item_id", "text").alias("item"), "item_id", tokenized)
    )
    return materialize(
        items.select("item", "item_id", "tokenized.*"), "benchmark-items"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter of all benchmark seeds, packed into 64-bit words."""
    target_bits = max(item_seeds.count(), 1) * _FILTER_BITS_PER_SEED
    n_bits = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
    bit_indices = (
        F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        item_seeds.select(F.explode(F.array(*bit_indices)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _extract_excerpts(
    seed_filter: Broadcast[np.ndarray], min_match: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract the seeds that pass the Bloom filter and the tokens they span.

    No other token can be part of a tile, so the rest are safe to drop.
    """
    tokens = hash_tokens(batch["text"])
    bitset = seed_filter.value
    hashes = rolling_hashes(tokens.values, min_match).view(np.int64)
    hits = np.arange(len(hashes))
    for shift in _FILTER_SHIFTS:
        bit_indices = (hashes[hits] >> shift) & (64 * len(bitset) - 1)
        hits = hits[(bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    matched = Spans(row_indices_at(tokens.offsets, hits), hits, hits + min_match)
    matched = matched[matched.stops <= tokens.offsets[matched.rows + 1]]
    seeds = Ragged.grouped(hashes[matched.starts], matched.rows, len(batch))

    merged_spans = matched.merged()
    segments = gather(
        np.append(tokens.values, _GAP), merged_spans.starts, merged_spans.stops + 1
    )
    segments.values[segments.offsets[1:] - 1] = _GAP
    first_segments = np.searchsorted(merged_spans.rows, np.arange(len(batch) + 1))
    excerpt = Ragged(segments.values, segments.offsets[first_segments])
    columns = {"seeds": seeds.to_lists(), "excerpt": excerpt.to_lists()}
    return pa.record_batch({name: batch[name] for name in KEY} | columns).filter(
        seeds.lengths > 0
    )


def _find_candidate_pairs(
    excerpts: DataFrame, item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the document-item pairs whose shared seeds could reach `min_coverage`.

    Joining on a frequent seed would pair every document containing it with every item that does.
    To avoid this fan-out, an item's frequent seeds are excluded from the join and assumed to match
    in all of its pairs, as long as the excluded seeds cannot reach `min_coverage` on their own.
    """
    frequent_seeds = (
        item_seeds.groupBy("seed").count().filter(F.col("count") > _STOCK_SEED_PLACES)
    )
    item_window = Window.partitionBy("item")
    max_covered = (
        F.row_number().over(item_window.orderBy(F.desc("count"), "position"))
        * min_match
    )
    is_excluded = F.col("count").isNotNull() & (
        max_covered / F.col("n_tokens") < min_coverage
    )
    selective_seeds = (
        item_seeds.join(frequent_seeds, "seed", "left")
        .withColumn("spared", is_excluded)
        .withColumn("credit", F.count_if("spared").over(item_window) * min_match)
        .filter(~F.col("spared"))
        .select("seed", "item", "n_tokens", "credit", "position")
    )
    starts = F.collect_set("position")
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + min_match - 1)
    )
    doc_seeds = excerpts.select(
        *KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    return (
        salted_join(
            doc_seeds, materialize(selective_seeds, "benchmark-seeds"), ["seed"]
        )
        .groupBy(*KEY, "item", "n_tokens", "credit")
        .agg(F.size(F.array_distinct(F.flatten(covered_positions))).alias("covered"))
        .filter(
            (F.col("covered") + F.col("credit")) / F.col("n_tokens") >= min_coverage
        )
        .select(*KEY, "item")
    )


def _tile_pairs(min_match: int, pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    items = Ragged.of_lists(pairs["tokens"])
    excerpts = Ragged.of_lists(pairs["excerpt"])
    tilings = [
        greedy_tiles(item, excerpt, min_match) for item, excerpt in zip(items, excerpts)
    ]
    n_covered = np.array([sum(tile.length for tile in tiles) for tiles in tilings])
    result = pairs.drop_columns(["tokens", "excerpt"])
    result = result.append_column("coverage", pa.array(n_covered / items.lengths))
    yield result.append_column("n_tiles", pa.array(map(len, tilings), pa.int64()))
