"""Vectorized Karp-Rabin hashing of windows and segments, using wrapping 64-bit arithmetic."""

import numpy as np

from tripmill.llm.arrays import Ragged

_MODULUS = 1 << 64
# Must be odd so that its powers are never zero modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values by repeatedly doubling the window size."""
    values = values.astype(np.uint64, copy=False)
    hashes, size = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, _MODULUS)) + hashes[size:]
        size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + values[size:]
            size += 1
    return mix_hashes(hashes)


def row_hashes(rows: Ragged) -> np.ndarray:
    """Hash each row. Rows must be non-empty."""
    if len(rows) == 0:
        return np.zeros(0, np.uint64)
    lengths = rows.lengths
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    positions = np.ones(len(rows.values), np.int64)
    positions[rows.offsets[:-1]] = np.append(0, 1 - lengths[:-1])
    terms = powers[np.cumsum(positions, out=positions)]
    terms *= rows.values
    return mix_hashes(
        np.add.reduceat(terms, rows.offsets[:-1]) + lengths.astype(np.uint64)
    )
