"""Tokenize text with a `tokenizer.json`, encoding each distinct word only once."""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmill.llm.arrays import Ragged, to_python_objects, lengths_to_offsets
from tripmill.llm.words import is_whitespace

# Larger batches contain more repeated words, so deduplication saves more work.
TOKENIZE_BATCH_BYTES = 1 << 22

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32
_CHUNKS_PER_CALL = 2_000
# Covers every kind of chunk boundary.
_PROBE_TEXT = "It's a test,  isn't it?\n\nOf the 12 cafés\tin (New York)-based b2b.\r\n x=y; end. "


def tokenizer_file(name: str) -> str:
    """Return the path of a file under the directory in the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_type(packed: bool) -> str:
    """Return the Spark data type of a token id column."""
    return "binary" if packed else "array<int>"


def ids_array(ids: Ragged, packed: bool) -> pa.Array:
    """Convert token ids to Arrow lists, or pack them as little-endian unsigned 32-bit integers."""
    int32_ids = Ragged(ids.values.astype("<i4", copy=False), ids.offsets)
    return int32_ids.to_binary() if packed else int32_ids.to_lists()


class Encoder(ABC):
    """Base class for encoding text without special tokens, truncation or padding.

    Only the tokenizer file's contents are broadcast, so executors need no access to the file. Each
    worker process builds the tokenizer once and keeps a bounded cache of token ids per chunk.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._remembered: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_remembered": {}}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The Hugging Face tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids. Invalid UTF-8 is decoded as replacement characters."""
        text_bytes = Ragged.of_bytes(texts)
        boundaries = (
            self._chunk_edges(text_bytes)
            if self._chunks_are_independent
            else text_bytes.offsets
        )
        chunks = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        encoded_chunks = self._packed_ids(to_python_objects(chunks.dictionary))
        packed = Ragged.of_bytes(
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices)
        )
        text_offsets = packed.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        return Ragged(packed.values.view(np.int32), text_offsets // 4)

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> Ragged:
        """Encode each chunk independently and return its 32-bit token ids."""

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._remembered
        packed = list(map(cache.get, chunks))
        misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = self.encode_chunks(
            [chunks[index].decode(errors="replace") for index in misses]
        )
        # Evict the newest entries first (LIFO), since frequent chunks tend to be cached early.
        while len(cache) > _MAX_CACHED_CHUNKS:
            cache.popitem()
        for index, ids in zip(misses, to_python_objects(encoded.to_binary())):
            packed[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunks[index]] = ids
        return packed

    def _chunk_edges(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[:-2] |= (data[:-1] == 0x20) & _is_ascii_graphic(data[1:])
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Mask of ASCII pairs that end a letter run or start whitespace, except in added tokens."""
        byte_values = np.arange(256)
        is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
        is_boundary = np.outer(is_letter, ~is_letter & (byte_values < 0x80))
        is_boundary |= np.outer(
            _is_ascii_graphic(byte_values), is_whitespace(byte_values)
        )
        for token in self.tokenizer.get_added_tokens_decoder().values():
            for pair in pairwise(token.content.encode()):
                is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _chunks_are_independent(self) -> bool:
        """Whether the tokenizer splits at every chunk boundary. If not, texts are not chunked."""
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if (
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
            ):
                return False
        probe = Ragged.of_bytes(pa.array([_PROBE_TEXT]))
        chunks = to_python_objects(
            Ragged(probe.values, self._chunk_edges(probe)).to_binary()
        )
        chunk_words = [
            word for chunk in chunks for word in self.words_of(chunk.decode())
        ]
        return chunk_words == self.words_of(_PROBE_TEXT)

    def words_of(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the words passed to the tokenizer's model."""
        normalizer, pre_tokenizer = self._preparation
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [text]
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

    @cached_property
    def _preparation(self) -> tuple:
        return self.tokenizer.normalizer, self.tokenizer.pre_tokenizer


class LibraryEncoder(Encoder):
    """Encoder that delegates chunk encoding to the `tokenizers` library."""

    def encode_chunks(self, chunks: list[str]) -> Ragged:
        ids, lengths = [], np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return Ragged(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _is_ascii_graphic(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)
