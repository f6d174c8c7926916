"""Vectorized byte-level BPE encoding that splits words into fragments and merges each one."""

import heapq

import numpy as np

from tripmill.llm.arrays import Ragged, lengths_to_offsets

# Fragments up to this length use the vectorized path: one merge per fragment per iteration.
_SHORT_FRAGMENT = 48
_REMOVED = -1


def byte_symbols() -> list[str]:
    """Return each byte's symbol: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class Merges:
    """The BPE vocabulary and merge rules from a `tokenizer.json` `model` section, as arrays."""

    def __init__(self, model: dict):
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(
                f"The model must be a BPE without {', '.join(unsupported)}"
            )
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        if any(
            symbol + suffix not in vocab
            for symbol in symbols
            for suffix in ("", word_suffix)
        ):
            raise ValueError("The vocabulary must have a token for every byte")

        self._byte_of = np.zeros(max(map(ord, symbols)) + 1, np.uint8)
        self._byte_of[list(map(ord, symbols))] = range(256)
        self._inner_ids = np.array([vocab[symbol] for symbol in symbols])
        self._final_ids = np.array([vocab[symbol + word_suffix] for symbol in symbols])

        byte_level_tokens = filter(set(symbols).issuperset, vocab)
        tokens = self._bytes_of(
            [token.removesuffix(word_suffix) for token in byte_level_tokens]
        )
        has_next = ~_row_end_mask(tokens)[:-1]
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[tokens.values[:-1][has_next], tokens.values[1:][has_next]] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._never = len(pairs)
        pair_ranks = [
            *sorted(self._rank_of.items()),
            (np.iinfo(np.int64).max, self._never),
        ]
        self._sorted_pairs, self._sorted_ranks = map(np.array, zip(*pair_ranks))

    def encode(self, words: list[str]) -> Ragged:
        """Encode words written in byte symbols as token ids.

        If two bytes are never adjacent in any vocabulary token, no token can span them, so words
        are split there. Each fragment is merged independently and the results are concatenated.
        """
        data = self._bytes_of(words)
        is_word_end = _row_end_mask(data)
        ids = np.where(
            is_word_end, self._final_ids[data.values], self._inner_ids[data.values]
        )
        is_fragment_end = (
            is_word_end | ~self.joinable[data.values, np.roll(data.values, -1)]
        )

        fragments = Ragged(ids, np.append(0, np.flatnonzero(is_fragment_end) + 1))
        is_long = fragments.lengths > _SHORT_FRAGMENT
        for index in np.flatnonzero(is_long):
            fragments[index][:] = self._merge_by_heap(fragments[index].tolist())
        short_mask = np.repeat(~is_long, fragments.lengths)
        ids[short_mask] = self._merge_side_by_side(
            ids[short_mask], is_fragment_end[short_mask]
        )

        keep_mask = ids != _REMOVED
        return Ragged(
            ids[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[data.offsets]
        )

    def _merge_side_by_side(self, ids: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Merge the leftmost lowest-rank pair of every fragment at once, until no merges remain."""
        merged = np.full(len(ids), _REMOVED)
        positions = np.arange(len(ids))
        ranks = np.zeros(len(ids), np.int64)
        changed = np.ones(len(ids), bool)
        while len(ids):
            stale = np.flatnonzero(changed & ~is_end)
            ranks[stale], ranks[is_end] = (
                self._ranks(ids[stale], ids[stale + 1]),
                self._never,
            )
            offsets = np.append(0, np.flatnonzero(is_end) + 1)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < self._never
            active = np.repeat(can_merge, np.diff(offsets))
            merged[positions[~active]] = ids[~active]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left], is_end[left] = self._merged_ids[ranks[left]], is_end[left + 1]
            active[left + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[left] = changed[left - 1] = True
            ids = ids[active]
            is_end = is_end[active]
            positions = positions[active]
            ranks, changed = ranks[active], changed[active]
        return merged

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply merges to one long fragment in O(n log n), lowest rank first, then leftmost."""
        size = len(ids)
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))
        heap = []

        def get_rank(left: int) -> int | None:
            has_pair = left >= 0 and next_index[left] < size
            return (
                self._rank_of.get(ids[left] << 32 | ids[next_index[left]])
                if has_pair
                else None
            )

        def push_pair(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_index[left]
                ids[left], ids[right] = int(self._merged_ids[rank]), _REMOVED
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_pair(prev_index[left])
                push_pair(left)
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        index = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[index] == pairs, self._sorted_ranks[index], self._never
        )

    def _bytes_of(self, words: list[str]) -> Ragged:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return Ragged(self._byte_of[code_points], lengths_to_offsets(lengths))


def _row_end_mask(rows: Ragged) -> np.ndarray:
    """Return a boolean mask marking the last value of each row."""
    is_end = np.zeros(len(rows.values) + 1, bool)
    is_end[rows.offsets] = True
    return is_end[1:]
