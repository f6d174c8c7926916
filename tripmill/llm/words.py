"""Split a batch of texts into words on ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import Ragged, to_list_array, lengths_to_offsets, expand_ranges
from tripmill.llm.hashing import row_hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The bytes of every word in a batch, with `offsets` indexing each text's first word."""

    letters: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into maximal runs of non-whitespace bytes."""
        text_bytes = Ragged.of_bytes(texts)
        is_space = is_whitespace(text_bytes.values)
        follows_boundary = np.append(True, is_space)
        follows_boundary[text_bytes.offsets] = True
        is_word_start = follows_boundary[:-1] & ~is_space
        is_word_byte = ~is_space
        word_bytes = text_bytes.values[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        text_offsets = np.searchsorted(
            np.flatnonzero(is_word_start), text_bytes.offsets
        )
        return cls(Ragged(word_bytes, word_offsets), text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return row_hashes(self.letters)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free integer ids."""
        return self._strings.dictionary_encode().indices.to_numpy().astype(np.int64)

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Join the words in each half-open range with single spaces."""
        selected = self._strings.take(expand_ranges(starts, stops))
        return pc.binary_join(
            to_list_array(selected, lengths_to_offsets(stops - starts)), b" "
        )

    @cached_property
    def _strings(self) -> pa.BinaryArray:
        return self.letters.to_binary()
