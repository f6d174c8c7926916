"""Spark pipeline for substring deduplication, shared by all text comparison methods.

A window is a fixed number of consecutive units (bytes or words) in one document. The job finds the
windows that occur exactly once. A unique window has only one location, so every step is an
aggregation that combines duplicates before the shuffle, and nothing is ever joined to the millions
of occurrences of a frequent passage.

1. Count anchors (`landmarks`), short substrings that equal windows are guaranteed to share, across
   the corpus. A window with an anchor that occurs once is unique. This step shuffles only hashes.
2. Shuffle the remaining windows as text segments (`stretches`), keyed so that equal windows get
   equal keys. Identical segments are counted, and the distinct ones are sorted by key and compared
   in buckets of bounded size.
3. Range partitioning spreads a hot key over as many buckets as needed. A bucket's first and last
   keys may therefore span other buckets, so their distinct windows are recounted by fingerprint.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    Spans,
    to_list_array,
    to_python_objects,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    run_ranges,
    window_ranges,
)
from tripmill.llm.batches import map_batches, map_texts, make_text_udf
from tripmill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_results,
    document_key,
    utf8,
    expand_struct,
)
from tripmill.sources.scratch import materialize

BUCKET_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STRETCHES_AT_ONCE = 20_000
_SLOT_WINDOWS = 1 << 19
_WINDOW_RECORD = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("key_id", "i8"),
        ("key_hash", "i8"),
        ("position", "i4"),
    ]
)
# Sentinel position for a window that is already known to be a duplicate.
_REPEATED = -1
# A span is packed into one long: start in the upper 32 bits, stop in the lower 32 bits.
_UNIQUE_SCHEMA = f"{KEY_SCHEMA}, unique array<long>"
_SPANS_TYPE = "array<struct<start long, stop long>>"


class WindowedTexts(ABC):
    """A sliding-window view of a batch of texts, implemented by each comparison method.

    Positions are unit offsets into the whole batch, `offsets` marks where each text starts, and a
    window of `width` units is identified by its start position.
    """

    offsets: np.ndarray
    width: int
    separator: bytes

    @abstractmethod
    def landmarks(self) -> tuple[np.ndarray, Spans]:
        """Return anchor hashes and the windows they cover. Equal windows have the same hashes."""

    @abstractmethod
    def stretches(self, candidates: Spans) -> tuple[np.ndarray, Spans]:
        """Return keys based only on window content, and the run of candidate windows for each."""

    @abstractmethod
    def window_classes(self) -> np.ndarray:
        """Label each window in a batch of segments so that labels match exactly when windows do."""

    @abstractmethod
    def content(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Return the text of each unit range. Texts are equal if and only if their units are."""

    @abstractmethod
    def in_bytes(self, spans: Spans) -> Spans:
        """Convert each span to the batch byte range from its first unit through its last."""


def remove_repeats(
    docs: DataFrame,
    read: partial[WindowedTexts],
    size_col: str,
    id_col: str,
    text_col: str,
    bucket_bytes: int,
    also: Sequence[partial[WindowedTexts]] = (),
) -> DataFrame:
    """Add `size_col`, `n_removed`, `removed_spans` and `kept`, all in the units of `read`.

    If the units are bytes, `also` can list more methods whose duplicates are removed too. Each runs
    on the full input, and `byte_spans` then holds the spans that `read` alone would remove.
    """
    join_key = document_key(id_col, text_col)
    texts = docs.select(*join_key, utf8(text_col).alias("text"))
    result_cols = []
    for method in (read, *also):
        unique = _find_unique_windows(texts, method, bucket_bytes)
        docs, name = join_results(docs, join_key, unique, may_be_small=False)
        result_cols.append(name)

    dedup_udf = make_text_udf(
        docs.sparkSession,
        partial(_remove_repeated_spans, read, also, size_col),
        f"{size_col} long, n_removed long, removed_spans {_SPANS_TYPE}, kept binary"
        + (f", byte_spans {_SPANS_TYPE}" if also else ""),
    )
    result = dedup_udf(utf8(text_col), *(F.col(name)["unique"] for name in result_cols))
    return expand_struct(docs, result).drop(*result_cols)


def _find_unique_windows(
    texts: DataFrame, read: partial[WindowedTexts], bucket_bytes: int
) -> DataFrame:
    with _shuffle_cleanup(texts.sparkSession):
        by_anchor = _aggregate_spans(_find_unique_anchors(texts, read))
        compared = _compare_segments(texts, by_anchor, read, bucket_bytes)
        by_comparison = compared.filter(F.col("fingerprints").isNull()).select(
            *KEY, _span_as_array()
        )
        by_fingerprint = _find_unique_fingerprints(
            compared.filter(F.col("fingerprints").isNotNull())
        )
        return _aggregate_spans(by_anchor.union(by_comparison).union(by_fingerprint))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its output is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _find_unique_anchors(texts: DataFrame, read: partial[WindowedTexts]) -> DataFrame:
    schema = f"{KEY_SCHEMA}, span long, landmark long, copies long"
    anchors = map_texts(texts, partial(_list_anchors, read), schema)
    anchor_counts = _count_occurrences(anchors, "landmark")
    return anchor_counts.filter(F.col("copies") == 1).select(*KEY, _span_as_array())


def _list_anchors(
    read: partial[WindowedTexts], batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = read(batch["text"])
    hashes, windows = texts.landmarks()
    distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    doc_spans = windows[first].moved(-texts.offsets)
    return _spans_to_batch(
        batch, doc_spans, landmark=distinct.view(np.int64), copies=counts
    )


def _compare_segments(
    texts: DataFrame, unique: DataFrame, read: partial[WindowedTexts], bucket_bytes: int
) -> DataFrame:
    """Return unique window spans, plus spans with `fingerprints` that need a cross-bucket check."""
    texts, result_col = join_results(
        texts, [F.col(name) for name in KEY], unique, may_be_small=False
    )
    segments = map_texts(
        texts.select(*KEY, "text", F.col(result_col)["unique"].alias("unique")),
        partial(_list_segments, read),
        f"{KEY_SCHEMA}, span long, shared long, text binary, copies long",
    )
    sorted_segments = (
        _count_occurrences(segments, "shared", "text")
        .repartitionByRange("shared", F.xxhash64("text"))
        .sortWithinPartitions("shared")
    )
    schema = f"{KEY_SCHEMA}, span long, repeated boolean, fingerprints binary"
    compared = map_texts(
        sorted_segments, partial(_compare_bucket, read), schema, bucket_bytes
    )
    return materialize(compared, "compared-windows")


def _list_segments(
    read: partial[WindowedTexts], batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = read(batch["text"])
    keys, windows = texts.stretches(_non_unique_windows(texts, batch["unique"]))
    # Long periodic text yields many overlapping segments; chunk to avoid materializing them all.
    chunks = np.array_split(np.arange(len(keys)), len(keys) // _STRETCHES_AT_ONCE + 1)
    return pa.concat_batches(
        [
            _distinct_segments(batch, texts, keys[chunk], windows[chunk])
            for chunk in chunks
        ]
    )


def _distinct_segments(
    batch: pa.RecordBatch, texts: WindowedTexts, keys: np.ndarray, windows: Spans
) -> pa.RecordBatch:
    contents = texts.content(
        windows.starts, windows.stops + texts.width - 1
    ).dictionary_encode()
    _, first, counts = np.unique(
        contents.indices.to_numpy(), return_index=True, return_counts=True
    )
    doc_spans = windows[first].moved(-texts.offsets)
    shuffle_keys = keys[first].view(np.int64)
    return _spans_to_batch(
        batch, doc_spans, shared=shuffle_keys, text=contents.dictionary, copies=counts
    )


def _compare_bucket(
    read: partial[WindowedTexts], bucket: pa.RecordBatch
) -> pa.RecordBatch:
    texts = read(bucket["text"])
    starts, stops = window_ranges(texts.offsets, texts.width)
    positions = expand_ranges(starts, stops)
    rows = offsets_to_row_indices(lengths_to_offsets(stops - starts))
    classes = texts.window_classes()
    is_repeated = (np.bincount(classes, bucket["copies"].to_numpy()[rows]) > 1)[classes]

    keys = bucket["shared"].to_numpy()
    is_boundary = (keys == keys[0]) | (keys == keys[-1])
    representatives = np.zeros(classes.max() + 1, np.int64)
    representatives[classes] = positions
    selected = np.flatnonzero(
        ~is_repeated | (is_boundary[rows] & (representatives[classes] == positions))
    )
    run_starts, run_stops = run_ranges(
        selected - np.arange(len(selected)), rows[selected], is_repeated[selected]
    )
    first = selected[run_starts]
    spans = Spans(
        rows[first], positions[first], positions[first] + run_stops - run_starts
    )

    fingerprints = [
        _fingerprint_windows(texts, start, stop) if needs_fingerprint else None
        for start, stop, needs_fingerprint in zip(
            spans.starts, spans.stops, is_boundary[spans.rows]
        )
    ]
    doc_spans = spans.moved((bucket["span"].to_numpy() >> 32) - starts)
    return _spans_to_batch(
        bucket,
        doc_spans,
        repeated=is_repeated[first],
        fingerprints=pa.array(fingerprints, pa.binary()),
    )


def _fingerprint_windows(texts: WindowedTexts, start: int, stop: int) -> bytes:
    starts = np.arange(start, stop)
    windows = to_python_objects(texts.content(starts, starts + texts.width))
    return b"".join(map(xxhash.xxh3_128_digest, windows))


def _find_unique_fingerprints(spans: DataFrame) -> DataFrame:
    """Find windows whose 128-bit fingerprint occurs once, using bounded hash partitions (slots)."""
    span_length = F.col("span").bitwiseAND(0xFFFFFFFF) - F.shiftright("span", 32)
    n_slots = (spans.agg(F.sum(span_length)).first()[0] or 0) // _SLOT_WINDOWS + 1
    partitioner = partial(_partition_windows, n_slots)
    slots = map_texts(
        spans, partitioner, "slot long, records binary", BUCKET_BYTES, "fingerprints"
    )
    return slots.groupBy("slot").applyInArrow(_find_unique_records, _UNIQUE_SCHEMA)


def _partition_windows(n_slots: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    spans = _unpack_spans(np.arange(len(batch)), batch["span"].to_numpy())
    rows = offsets_to_row_indices(lengths_to_offsets(spans.stops - spans.starts))
    records = np.empty(len(rows), _WINDOW_RECORD)
    hash_halves = Ragged.of_bytes(batch["fingerprints"]).values.view(np.uint64)
    records["high"], records["low"] = hash_halves[::2], hash_halves[1::2]
    for name in KEY:
        records[name] = batch[name].to_numpy()[rows]
    is_repeated = batch["repeated"].to_numpy(zero_copy_only=False)[rows]
    records["position"] = np.where(
        is_repeated, _REPEATED, expand_ranges(spans.starts, spans.stops)
    )

    slots = (records["high"] % np.uint64(n_slots)).astype(np.int64)
    order = np.argsort(slots, kind="stable")
    run_starts, _ = run_ranges(slots[order])
    partitions = Ragged(records[order], np.append(run_starts, len(order)))
    return pa.record_batch(
        {"slot": slots[order[run_starts]], "records": partitions.to_binary()}
    )


def _find_unique_records(slot: pa.Table) -> pa.Table:
    records = np.frombuffer(b"".join(slot["records"].to_pylist()), _WINDOW_RECORD)
    records = records[np.lexsort((records["low"], records["high"]))]
    run_starts, run_stops = run_ranges(records["high"], records["low"])
    singletons = records[run_starts[run_stops - run_starts == 1]]
    singletons = singletons[singletons["position"] != _REPEATED]

    singletons = singletons[np.lexsort((singletons["key_hash"], singletons["key_id"]))]
    run_starts, _ = run_ranges(singletons["key_id"], singletons["key_hash"])
    starts = singletons["position"].astype(np.int64)
    unique = Ragged(
        _pack_spans(starts, starts + 1), np.append(run_starts, len(singletons))
    )
    return pa.table(
        {name: singletons[name][run_starts] for name in KEY}
        | {"unique": unique.to_lists()}
    )


def _aggregate_spans(unique: DataFrame) -> DataFrame:
    """Merge each document's unique windows into as few spans as possible and materialize them."""
    by_document = unique.groupBy(KEY).agg(
        F.flatten(F.collect_list("unique")).alias("unique")
    )
    return materialize(
        map_batches(by_document, _merge_spans, _UNIQUE_SCHEMA), "unique-windows"
    )


def _merge_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    packed = Ragged.of_lists(batch["unique"])
    rows = offsets_to_row_indices(packed.offsets)
    order = np.argsort((rows << 32) | (packed.values >> 32))
    spans = _unpack_spans(rows, packed.values[order]).merged()
    unique = Ragged.grouped(
        _pack_spans(spans.starts, spans.stops), spans.rows, len(batch)
    )
    yield batch.select(KEY).append_column("unique", unique.to_lists())


def _remove_repeated_spans(
    read: partial[WindowedTexts],
    also: Sequence[partial[WindowedTexts]],
    size_col: str,
    text: pa.Array,
    unique: pa.ListArray,
    *also_unique: pa.ListArray,
) -> pa.StructArray:
    texts = read(text)
    removed = primary_removed = _repeated_units(texts, unique)
    for method, method_unique in zip(also, also_unique):
        method_texts = method(text)
        removed = removed.union(
            method_texts.in_bytes(_repeated_units(method_texts, method_unique))
        )
    retained = removed.gaps(texts.offsets[:-1], texts.offsets[1:])

    def group_by_text(values: pa.Array, rows: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values, lengths_to_offsets(np.bincount(rows, minlength=len(text)))
        )

    def to_span_lists(spans: Spans) -> pa.ListArray:
        spans = spans.moved(-texts.offsets)
        pairs = pa.StructArray.from_arrays(
            [spans.starts, spans.stops], ["start", "stop"]
        )
        return group_by_text(pairs, spans.rows)

    n_removed = np.bincount(removed.rows, removed.stops - removed.starts, len(text))
    parts = group_by_text(texts.content(retained.starts, retained.stops), retained.rows)
    columns = {
        size_col: np.diff(texts.offsets),
        "n_removed": n_removed.astype(np.int64),
        "removed_spans": to_span_lists(removed),
        "kept": pc.binary_join(parts, texts.separator),
    }
    if also:
        columns["byte_spans"] = to_span_lists(primary_removed)
    return pa.record_batch(columns).to_struct_array()


def _repeated_units(texts: WindowedTexts, unique: pa.ListArray) -> Spans:
    windows = _non_unique_windows(texts, unique)
    return Spans(windows.rows, windows.starts, windows.stops + texts.width - 1).merged()


def _non_unique_windows(texts: WindowedTexts, unique: pa.ListArray) -> Spans:
    """Return the windows of each text that are not covered by its `unique` spans."""
    packed = Ragged.of_lists(unique)
    spans = _unpack_spans(offsets_to_row_indices(packed.offsets), packed.values).moved(
        texts.offsets
    )
    return spans.gaps(*window_ranges(texts.offsets, texts.width))


def _count_occurrences(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `copies` per group. The document key and span are only valid when the total is 1."""
    location_aggs = [F.max(name).alias(name) for name in (*KEY, "span")]
    return rows.groupBy(*group_cols).agg(
        *location_aggs, F.sum("copies").alias("copies")
    )


def _spans_to_batch(batch: pa.RecordBatch, spans: Spans, **columns) -> pa.RecordBatch:
    """Build a batch with one row per span, including the document key of its source row."""
    key_columns = {name: batch[name].take(spans.rows) for name in KEY}
    return pa.record_batch(
        key_columns | {"span": _pack_spans(spans.starts, spans.stops)} | columns
    )


def _span_as_array() -> Column:
    return F.array("span").alias("unique")


def _pack_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return (starts << 32) | stops


def _unpack_spans(rows: np.ndarray, packed: np.ndarray) -> Spans:
    return Spans(rows, packed >> 32, packed & 0xFFFFFFFF)
