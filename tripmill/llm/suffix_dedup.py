"""Byte-level substring deduplication using suffix arrays built by prefix-free parsing."""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    Spans,
    gather,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    run_ranges,
    sliding_minimum,
    window_ranges,
)
from tripmill.llm.documents import utf8
from tripmill.llm.hashing import rolling_hashes
from tripmill.llm.prefix_free import Parse
from tripmill.llm.repeats import BUCKET_BYTES, WindowedTexts, remove_repeats
from tripmill.llm.substring_dedup import word_windows

# Shorter strings repeat by chance, so their counts are uninformative.
_DISCRIMINATING_BYTES = 24
_WINDOWS_PER_CHUNK = 1 << 12
_COMPARISON_BATCH_BYTES = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    min_words: int | None = None,
    trigger_bytes: int = 8,
    modulus: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap. All occurrences are removed, so
    duplicate texts and rows become empty unless they are shorter than `min_bytes`. Matches never
    span documents. A null text is treated as empty. Adds `n_bytes`, `n_removed`, `removed_spans`
    (maximal half-open UTF-8 byte ranges) and `kept`, the remaining bytes. Use
    `strip_removed_spans` to get the remainder as a string.

    A long passage of short words can fall below `min_bytes`. If `min_words` is set, the sequences
    that `remove_repeated_words` finds are also removed, from their first byte to their last. Both
    kinds of repeat are detected on the original input, and remaining whitespace is preserved. An
    extra column, `byte_spans`, holds the spans that would be removed without `min_words`.

    Texts are split into phrases roughly every `modulus` bytes. Phrases are first counted across the
    corpus, since a substring containing a unique phrase cannot repeat. The remaining suffixes are
    bucketed by a phrase in their first `min_bytes` bytes. Each bucket is sorted by combining the
    suffix arrays of the dictionary and the parse, which makes repeats adjacent.
    `trigger_bytes`, `modulus` and `bucket_bytes` affect performance only, not the result.
    """
    if min(min_bytes, trigger_bytes, modulus) < 1:
        raise ValueError("min_bytes, trigger_bytes and modulus must be positive")
    window_factory = partial(
        _ParsedTexts, width=min_bytes, trigger_bytes=trigger_bytes, modulus=modulus
    )
    extra_factories = [] if min_words is None else [word_windows(min_words)]
    return remove_repeats(
        docs, window_factory, "n_bytes", id_col, text_col, bucket_bytes, extra_factories
    )


def strip_removed_spans(text_col: str = "text") -> Column:
    """Return the text without its `removed_spans`, dropping any partially removed characters."""
    data = utf8(text_col)
    spans = F.col("removed_spans")

    def find_char_boundary(position: Column, step: int) -> Column:
        """Skip UTF-8 continuation bytes (at most three per character) in direction `step`."""
        boundary = position + 3 * step
        for distance in (2, 1, 0):
            byte = F.substring(data, position + distance * step + 1, 1)
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            boundary = F.when(is_continuation, boundary).otherwise(
                position + distance * step
            )
        return boundary

    def slice_text(start: Column, stop: Column) -> Column:
        return F.substring(data, start + 1, stop - start).cast("string")

    starts = F.transform(
        spans["stop"], lambda stop: find_char_boundary(stop.cast("int"), 1)
    )
    stops = F.transform(
        spans["start"], lambda start: find_char_boundary(start.cast("int"), -1)
    )
    parts = F.zip_with(
        F.array_prepend(starts, 0), F.array_append(stops, F.length(data)), slice_text
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(F.col(text_col))


class _ParsedTexts(WindowedTexts):
    """Byte-level windows over texts, using complete phrases as landmarks."""

    separator = b""

    def __init__(self, texts: pa.Array, width: int, trigger_bytes: int, modulus: int):
        data = Ragged.of_bytes(texts)
        self._data = data.values
        self.offsets = data.offsets
        self.width = width
        self._trigger_bytes = trigger_bytes
        self._modulus = modulus

    def landmarks(self) -> tuple[np.ndarray, Spans]:
        phrases = self._parse.phrases
        starts, stops = window_ranges(self.offsets, self.width)
        enclosing_windows = Spans(
            phrases.rows,
            np.maximum(phrases.stops - self.width, starts[phrases.rows]),
            np.minimum(phrases.starts + 1, stops[phrases.rows]),
        )
        is_discriminating = self._parse.whole & (
            phrases.stops - phrases.starts >= _DISCRIMINATING_BYTES
        )
        is_landmark = is_discriminating & (
            enclosing_windows.starts < enclosing_windows.stops
        )
        return self._parse.hashes[is_landmark], enclosing_windows[is_landmark]

    def stretches(self, candidates: Spans) -> tuple[np.ndarray, Spans]:
        positions = expand_ranges(candidates.starts, candidates.stops)
        keys = self._window_keys(candidates)
        span_idx = offsets_to_row_indices(
            lengths_to_offsets(candidates.stops - candidates.starts)
        )
        run_starts, run_stops = run_ranges(keys, span_idx)
        # Split runs into chunks, since periodic text has the same key for its entire length.
        n_chunks = -((run_starts - run_stops) // _WINDOWS_PER_CHUNK)
        chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        run_starts = np.repeat(run_starts, n_chunks) + chunk_idx * _WINDOWS_PER_CHUNK
        run_stops = np.minimum(
            run_starts + _WINDOWS_PER_CHUNK, np.repeat(run_stops, n_chunks)
        )
        starts = positions[run_starts]
        return keys[run_starts], Spans(
            candidates.rows[span_idx[run_starts]],
            starts,
            starts + run_stops - run_starts,
        )

    def window_classes(self) -> np.ndarray:
        positions = expand_ranges(*window_ranges(self.offsets, self.width))
        order = self._parse.suffix_order(positions)
        classes = np.zeros(len(order), np.int64)
        classes[order[1:]] = np.cumsum(~self._begins_like_previous(positions[order]))
        return classes

    def content(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        # Copy the slices, because Arrow never releases a memoryview that it converts.
        ranges = zip(starts.tolist(), stops.tolist())
        parts = [self._data[start:stop].tobytes() for start, stop in ranges]
        return pa.array(parts, pa.binary())

    def in_bytes(self, spans: Spans) -> Spans:
        return spans

    @cached_property
    def _parse(self) -> Parse:
        return Parse.of(
            Ragged(self._data, self.offsets), self._trigger_bytes, self._modulus
        )

    def _window_keys(self, windows: Spans) -> np.ndarray:
        """Return each window's minimum landmark hash, falling back to its minimum n-gram hash."""
        hashes, enclosing_windows = self.landmarks()
        # The set of landmarks only changes where one enters or leaves the sliding window.
        change_points = [
            windows.starts,
            windows.stops,
            enclosing_windows.starts,
            enclosing_windows.stops,
        ]
        breakpoints = np.sort(np.concatenate(change_points))
        starts, stops = breakpoints[:-1], breakpoints[1:]
        is_requested = (starts < stops) & np.less(
            *_find_covering_spans(windows, starts)
        )
        starts = starts[is_requested]
        stops = stops[is_requested]

        start_idx, stop_idx = _find_covering_spans(enclosing_windows, starts)
        bounds = np.column_stack([start_idx, stop_idx]).ravel()
        min_hashes = np.minimum.reduceat(np.append(hashes, np.uint64(0)), bounds)[::2]
        keys = np.repeat(min_hashes, stops - starts)
        needs_fallback = start_idx >= stop_idx
        keys[np.repeat(needs_fallback, stops - starts)] = self._least_strings(
            starts[needs_fallback], stops[needs_fallback]
        )
        return keys

    def _least_strings(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        ngram_bytes = min(_DISCRIMINATING_BYTES, self.width)
        texts = gather(self._data, starts, stops + self.width - 1)
        min_hashes = sliding_minimum(
            rolling_hashes(texts.values, ngram_bytes), self.width - ngram_bytes + 1
        )
        return min_hashes[expand_ranges(*window_ranges(texts.offsets, self.width))]

    def _begins_like_previous(self, suffix_array: np.ndarray) -> np.ndarray:
        """Check if each suffix after the first shares its predecessor's `width`-byte prefix."""
        windows = sliding_window_view(self._data, self.width).view(f"S{self.width}")[
            :, 0
        ]
        last_bytes = self._data[suffix_array + self.width - 1]
        is_match = last_bytes[1:] == last_bytes[:-1]
        candidates = np.flatnonzero(is_match)
        for pairs in np.array_split(
            candidates, len(candidates) * self.width // _COMPARISON_BATCH_BYTES + 1
        ):
            is_match[pairs] = (
                windows[suffix_array[pairs]] == windows[suffix_array[pairs + 1]]
            )
        return is_match


def _find_covering_spans(
    spans: Spans, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open index range of the spans that contain each position.

    Both the starts and the stops of `spans` must be sorted in ascending order.
    """
    return (
        np.searchsorted(spans.stops, positions, "right"),
        np.searchsorted(spans.starts, positions, "right"),
    )
