"""Vectorized array operations that avoid Python loops over bytes, words or tokens."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a byte view of an Arrow string or binary array, which must not contain nulls."""
        if len(strings) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        binary = strings.cast(pa.large_binary())
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Create a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def grouped(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Create a ragged array from values already sorted by row index."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return gather(
            self.values, self.offsets[row_indices], self.offsets[row_indices + 1]
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert each row's raw bytes to an Arrow binary value."""
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        buffers = [None, pa.py_buffer(self.offsets * self.values.itemsize), data_buffer]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        """Convert each row to an Arrow list."""
        return to_list_array(pa.array(self.values), self.offsets)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_objects(strings: pa.Array) -> list:
    """Convert Arrow strings or binaries to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each given position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of positions."""
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def gather(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Gather each half-open range of `values` into a row. Ranges may overlap."""
    return Ragged(
        values[expand_ranges(starts, stops)], lengths_to_offsets(stops - starts)
    )


def window_ranges(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's half-open range of valid start positions for a window of size `width`."""
    return offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - width + 1)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_ranges(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open ranges over which all columns are constant."""
    boundaries = np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))
    return boundaries[:-1], boundaries[1:]


def dense_labels(values: np.ndarray) -> np.ndarray:
    """Encode each value as its zero-based dense rank in ascending order."""
    return np.unique(values, return_inverse=True)[1]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum over `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Spans:
    """Half-open ranges of positions, each within one row, ordered by row and start."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def __getitem__(self, wanted: np.ndarray) -> "Spans":
        return Spans(self.rows[wanted], self.starts[wanted], self.stops[wanted])

    def moved(self, row_shifts: np.ndarray) -> "Spans":
        """Return the spans shifted by a per-row offset."""
        shift = row_shifts[self.rows]
        return Spans(self.rows, self.starts + shift, self.stops + shift)

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans within each row."""
        if len(self.rows) == 0:
            return self
        row_offsets = self.rows * (self.stops.max() + 1)
        max_stops = np.maximum.accumulate(self.stops + row_offsets)
        first = np.flatnonzero(
            np.append(True, (self.starts + row_offsets)[1:] > max_stops[:-1])
        )
        return Spans(
            self.rows[first], self.starts[first], np.maximum.reduceat(self.stops, first)
        )

    def union(self, other: "Spans") -> "Spans":
        """Return the union with `other`, merging overlapping or adjacent spans."""
        combined = Spans(
            np.append(self.rows, other.rows),
            np.append(self.starts, other.starts),
            np.append(self.stops, other.stops),
        )
        return combined[np.lexsort((combined.starts, combined.rows))].merged()

    def gaps(self, row_starts: np.ndarray, row_stops: np.ndarray) -> "Spans":
        """Return the complement of the spans within each row's range. Spans must not overlap."""
        row_indices = np.arange(len(row_starts))
        left_idx = np.searchsorted(self.rows, row_indices, "left")
        right_idx = np.searchsorted(self.rows, row_indices, "right")
        complement = Spans(
            np.insert(self.rows, left_idx, row_indices),
            np.insert(self.stops, left_idx, row_starts),
            np.insert(self.starts, right_idx, row_stops),
        )
        return complement[complement.starts < complement.stops]
