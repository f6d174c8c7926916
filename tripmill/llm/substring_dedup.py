"""Word-level substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns every window of words an anchor: its
n-gram with the minimum hash. Identical windows have the same anchor at the same offset, so a join
on anchors finds every repeat even though only a few positions become anchors.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    Spans,
    dense_labels,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    run_ranges,
    sliding_minimum,
    window_ranges,
)
from tripmill.llm.hashing import rolling_hashes
from tripmill.llm.repeats import BUCKET_BYTES, WindowedTexts, remove_repeats
from tripmill.llm.words import Words, is_whitespace

_ANCHOR_WORDS = 8
_POSITION_BITS = np.uint64(0xFFFFFFFF)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    *,
    anchor_words: int = _ANCHOR_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Occurrences may be in
    the same document and may overlap. All occurrences are removed, so duplicate texts and rows
    become empty unless they have fewer than `min_words` words. A null text has no words. Adds
    `n_words`, `n_removed`, `removed_spans` (maximal repeats as half-open word ranges) and `kept`,
    the remaining words joined by single spaces.

    Anchors that occur more than once are the seeds. Documents are sort-joined on them, along with
    the words around each anchor, and the matches are extended in both directions.
    `anchor_words` and `bucket_bytes` affect performance only, not the result.
    """
    window_factory = word_windows(min_words, anchor_words)
    result = remove_repeats(
        docs, window_factory, "n_words", id_col, text_col, bucket_bytes
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def word_windows(
    min_words: int, anchor_words: int = _ANCHOR_WORDS
) -> partial[WindowedTexts]:
    """Return the factory that `remove_repeats` uses to compare windows of `min_words` words."""
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be positive")
    return partial(
        _WinnowedTexts, width=min_words, anchor_words=min(anchor_words, min_words)
    )


class _WinnowedTexts(WindowedTexts):
    """Word-level windows over texts, using winnowing anchors as landmarks."""

    separator = b" "

    def __init__(self, texts: pa.Array, width: int, anchor_words: int):
        self._texts = texts
        self._words = Words.of(texts)
        self._anchor_words = anchor_words
        self.offsets = self._words.offsets
        self.width = width

    def landmarks(self) -> tuple[np.ndarray, Spans]:
        starts, stops = window_ranges(self.offsets, self.width)
        return self.stretches(Spans(np.arange(len(starts)), starts, stops))

    def stretches(self, candidates: Spans) -> tuple[np.ndarray, Spans]:
        positions = expand_ranges(candidates.starts, candidates.stops)
        span_idx = offsets_to_row_indices(
            lengths_to_offsets(candidates.stops - candidates.starts)
        )
        anchors = self._anchors[positions]
        run_starts, run_stops = run_ranges(anchors, span_idx)
        starts = positions[run_starts]
        windows = Spans(
            candidates.rows[span_idx[run_starts]],
            starts,
            starts + run_stops - run_starts,
        )
        return self._hashes[anchors[run_starts]], windows

    def window_classes(self) -> np.ndarray:
        starts, stops = window_ranges(self.offsets, self.width)
        seeds = self._anchors[starts]
        word_ids = self._words.numbers()
        seed_labels = dense_labels(self._hashes[seeds])
        left_labels = _extend_seed_matches(
            seed_labels, word_ids, seeds - 1, -1, self.width - self._anchor_words
        )
        right_labels = _extend_seed_matches(seed_labels, word_ids, seeds, 1, self.width)

        # Two seeds share a window if their match extends to both its first and last word.
        seed_idx = offsets_to_row_indices(lengths_to_offsets(stops - starts))
        seed_offsets = seeds[seed_idx] - expand_ranges(starts, stops)
        left = left_labels[seed_offsets, seed_idx]
        right = right_labels[self.width - seed_offsets, seed_idx]
        return dense_labels((seed_offsets * len(seeds) + left) * len(seeds) + right)

    def content(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        return self._words.joined(starts, stops)

    def in_bytes(self, spans: Spans) -> Spans:
        byte_positions = np.flatnonzero(
            ~is_whitespace(Ragged.of_bytes(self._texts).values)
        )
        word_offsets = self._words.letters.offsets
        first = word_offsets[spans.starts]
        last = word_offsets[spans.stops] - 1
        return Spans(spans.rows, byte_positions[first], byte_positions[last] + 1)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return rolling_hashes(self._words.hashes(), self._anchor_words)

    @cached_property
    def _anchors(self) -> np.ndarray:
        """The position of each window's anchor. Hash ties are broken by leftmost position."""
        sort_keys = (self._hashes & ~_POSITION_BITS) | np.arange(
            len(self._hashes), dtype=np.uint64
        )
        min_keys = sliding_minimum(sort_keys, self.width - self._anchor_words + 1)
        return (min_keys & _POSITION_BITS).view(np.int64)


def _extend_seed_matches(
    seed_labels: np.ndarray,
    word_ids: np.ndarray,
    starts: np.ndarray,
    step: int,
    n_steps: int,
) -> np.ndarray:
    """Extend all seeds word by word. Seeds that still match after n words share a label in row n.

    Groups split wherever the next word differs, which avoids pairwise comparisons. Words read
    beyond a seed's own text segment belong to none of its windows, so those labels are never used.
    """
    labels = [seed_labels]
    vocab_size = word_ids.max() + 1
    for distance in range(n_steps):
        next_word_ids = word_ids.take(starts + step * distance, mode="clip")
        labels.append(dense_labels(labels[-1] * vocab_size + next_word_ids))
    return np.stack(labels)
