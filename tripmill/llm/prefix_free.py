"""Suffix array construction using prefix-free parsing.

A rolling hash selects some short strings as triggers. A phrase runs from the start of one trigger
to the end of the next, so adjacent phrases overlap, and no phrase suffix longer than a trigger is
a prefix of another. Two suffixes of the text can therefore be ordered by their phrase suffixes,
with ties broken by the sequences of phrases that follow. Repetitive text has few distinct phrases,
so both the dictionary and the parse are much cheaper to sort than the text.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from dataclasses import dataclass

import numpy as np

from tripmill.llm.arrays import (
    Ragged,
    Spans,
    gather,
    dense_labels,
    row_indices_at,
    run_start_mask,
)
from tripmill.llm.hashing import rolling_hashes


@dataclass(frozen=True)
class Parse:
    """The phrases of a batch of texts. A text's first and last phrases extend to its boundaries."""

    texts: Ragged
    phrases: Spans
    # Whether a phrase has a trigger at both ends, so its bytes form a phrase wherever they occur.
    whole: np.ndarray
    # Content hash of each phrase. Only valid where `whole` is true.
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, trigger_bytes: int, modulus: int) -> "Parse":
        """Split at windows of `trigger_bytes` that hash to the lowest 1/`modulus` of the range."""
        padded_hashes = np.zeros(len(texts.values), np.uint64)
        hashes = rolling_hashes(texts.values, trigger_bytes)
        padded_hashes[: len(hashes)] = hashes
        candidates = np.flatnonzero(hashes <= np.iinfo(np.uint64).max // modulus)
        triggers = candidates[
            candidates + trigger_bytes
            <= texts.offsets[row_indices_at(texts.offsets, candidates) + 1]
        ]

        starts = np.sort(
            np.concatenate([texts.offsets[:-1][texts.lengths > 0], triggers])
        )
        starts = starts[run_start_mask(starts)]
        rows = row_indices_at(texts.offsets, starts)
        has_end_trigger = np.append(rows[1:], -1)[: len(rows)] == rows
        stops = np.where(
            has_end_trigger,
            np.roll(starts, -1) + trigger_bytes,
            texts.offsets[rows + 1],
        )
        has_start_trigger = np.zeros(len(starts), bool)
        has_start_trigger[np.searchsorted(starts, triggers)] = True
        return cls(
            texts,
            Spans(rows, starts, stops),
            has_start_trigger & has_end_trigger,
            np.add.reduceat(padded_hashes, starts),
        )

    def suffix_order(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that sort the suffixes at `positions`. Each ends with its own text."""
        phrases = self.phrases
        encoded = gather(self.texts.values, phrases.starts, phrases.stops).to_binary()
        encoded = encoded.dictionary_encode()
        dictionary = Ragged.of_bytes(encoded.dictionary)
        entry_starts = dictionary.offsets[encoded.indices.to_numpy()]
        dictionary_ranks = suffix_ranks(dictionary)

        phrase_ranks = dense_labels(dictionary_ranks[entry_starts])
        parse = Ragged.grouped(phrase_ranks, phrases.rows, len(self.texts))
        next_suffix_ranks = np.roll(suffix_ranks(parse), -1) + 1
        next_suffix_ranks[parse.offsets[1:][parse.lengths > 0] - 1] = 0

        strides = np.diff(phrases.starts, append=len(self.texts.values))
        phrase_indices = np.repeat(np.arange(len(strides), dtype=np.int32), strides)[
            positions
        ]
        sort_keys = dictionary_ranks[
            positions + (entry_starts - phrases.starts)[phrase_indices]
        ]
        sort_keys *= len(strides) + 1
        sort_keys += next_suffix_ranks[phrase_indices]
        return np.argsort(sort_keys)


def suffix_ranks(strings: Ragged) -> np.ndarray:
    """Compute the inverse suffix array of several strings: how many suffixes sort before each one.

    Uses prefix doubling. The first pass packs as many symbols as fit into one integer key, and
    each later pass sorts only the suffixes that are still tied.
    """
    size = len(strings.values)
    suffix_lengths = np.repeat(strings.offsets[1:].astype(np.int32), strings.lengths)
    suffix_lengths -= np.arange(size, dtype=np.int32)
    symbol_bits = (int(strings.values.max(initial=0)) + 1).bit_length()
    symbols = strings.values.astype(np.int32) + 1
    keys = np.zeros(size, np.int64)
    depth = min(63 // symbol_bits, size)
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:] * (
            suffix_lengths[: size - offset] > offset
        )

    ranks = np.zeros(size, np.int64)
    tied = slots = np.arange(size, dtype=np.int32)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_first = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_first)
        still_tied = ~(is_first & np.append(is_first[1:], True)) & (
            suffix_lengths[tied] >= depth
        )
        tied, slots = tied[still_tied], slots[still_tied]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            suffix_lengths[tied] > depth
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth *= 2
    return ranks
