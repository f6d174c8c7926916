"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) for a pair of sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import run_ranges, sliding_minimum
from tripmill.llm.hashing import rolling_hashes


class Tile(NamedTuple):
    """A run of tokens common to both sequences that overlaps no other tile in either."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest unmarked match (leftmost on ties) of at least `min_length`.

    The search length starts at the pattern length and is halved down to `min_length`. Each pass
    uses rolling hashes to find matches of at least that length and marks them longest first.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    n_unmarked = len(pattern)
    search_length = max(len(pattern), min_length)
    while n_unmarked >= min_length:
        queue = list(
            _find_maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        heapq.heapify(queue)
        while queue and n_unmarked >= search_length:
            neg_length, pattern_start, text_start = heapq.heappop(queue)
            pattern_slice = slice(pattern_start, pattern_start - neg_length)
            text_slice = slice(text_start, text_start - neg_length)
            can_mark = pattern_unmarked[pattern_slice] & text_unmarked[text_slice]
            # Guard against collisions: the first `search_length` tokens were only compared by hash.
            can_mark &= pattern[pattern_slice] == text[text_slice]
            if can_mark.all():
                pattern_unmarked[pattern_slice] = text_unmarked[text_slice] = False
                tiles.append(Tile(pattern_start, text_start, -neg_length))
                n_unmarked -= tiles[-1].length
            elif can_mark.any():
                # A longer tile overlaps this match, so requeue the remaining runs.
                for run_start, run_stop in np.column_stack(
                    run_ranges(can_mark)
                ).tolist():
                    if can_mark[run_start] and run_stop - run_start >= search_length:
                        heapq.heappush(
                            queue,
                            (
                                run_start - run_stop,
                                pattern_start + run_start,
                                text_start + run_start,
                            ),
                        )
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _find_maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern_start, text_start) per unmarked match of at least `search_length`."""
    pattern_hashes = rolling_hashes(pattern, search_length)
    text_hashes = rolling_hashes(text, search_length)
    starts_by_hash = defaultdict(list)
    for pattern_start in np.flatnonzero(
        sliding_minimum(pattern_unmarked, search_length)
    ).tolist():
        starts_by_hash[pattern_hashes[pattern_start]].append(pattern_start)
    hits = sliding_minimum(text_unmarked, search_length) & np.isin(
        text_hashes, pattern_hashes
    )

    def is_unmarked_match(pattern_idx: int, text_idx: int) -> bool:
        in_bounds = 0 <= pattern_idx < len(pattern) and 0 <= text_idx < len(text)
        return (
            in_bounds
            and pattern[pattern_idx] == text[text_idx]
            and pattern_unmarked[pattern_idx]
            and text_unmarked[text_idx]
        )

    for text_start in np.flatnonzero(hits).tolist():
        for pattern_start in starts_by_hash[text_hashes[text_start]]:
            if is_unmarked_match(pattern_start - 1, text_start - 1):
                continue
            length = search_length
            while is_unmarked_match(pattern_start + length, text_start + length):
                length += 1
            yield -length, pattern_start, text_start
