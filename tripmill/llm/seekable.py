"""Token shards in the Zstandard seekable format, with one frame per document.

    document frame ...   the document's token ids, little-endian, compressed independently
    directory frame      skippable: the bytes per token id, then each document's id
    seek table frame     skippable: compressed size, decompressed size and checksum of every
                         frame above, then a footer

Any Zstandard tool can decompress a shard to a flat token file. A reader that knows the layout can
locate a document from the last two frames and decompress only that document.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tripmill.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag defined by the seekable format specification.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
# Another magic number from the range reserved for skippable frames.
_DIRECTORY_MAGIC = 0x184D2A50

_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or a frame fails decompression or checksum validation."""


def write_shard(
    stream: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    id_bytes: int,
    level: int,
) -> None:
    """Write `(doc_id, tokens)` pairs to `stream` as one shard."""
    compressor = zstandard.ZstdCompressor(level)
    entries = []
    directory = []
    for doc_id, tokens in documents:
        data = tokens.astype(f"<u{id_bytes}").tobytes()
        entries.append(
            (stream.write(compressor.compress(data)), len(data), _checksum(data))
        )
        directory.append((doc_id or 0, doc_id is None))
    payload = bytes([id_bytes]) + np.array(directory, _DIRECTORY_ENTRY).tobytes()
    entries.append(
        (stream.write(_skippable_frame(_DIRECTORY_MAGIC, payload)), 0, _checksum(b""))
    )
    footer = _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    stream.write(
        _skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(entries, _SEEK_ENTRY).tobytes() + footer
        )
    )


class Shard:
    """A random-access shard reader that exposes `doc_ids` and their starting `token_offsets`."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0:
            raise CorruptShardError("The shard is too short for a seek table")
        n_frames, flags, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        table_bytes = n_frames * _SEEK_ENTRY.itemsize
        if (
            magic != _FOOTER_MAGIC
            or flags != _HAS_CHECKSUMS
            or table_bytes > footer_offset
        ):
            raise CorruptShardError("The shard does not end in a seek table")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        seek_table = file.read_at(table_bytes, footer_offset - table_bytes)
        self._entries = np.frombuffer(seek_table, _SEEK_ENTRY)
        self._frame_offsets = lengths_to_offsets(
            self._entries["stored"].astype(np.int64)
        )
        if self._frame_offsets[-1] + _FRAME_HEADER.size + table_bytes != footer_offset:
            raise CorruptShardError(
                "The seek table does not add up to the shard's size"
            )

        payload = self._frame(n_frames - 1)[_FRAME_HEADER.size :]
        directory = np.frombuffer(payload[1:], _DIRECTORY_ENTRY)
        self._id_bytes = payload[0]
        self.doc_ids = pa.array(
            directory["doc_id"].copy(), mask=directory["is_null"].copy()
        )
        decompressed_sizes = self._entries["plain"][:-1].astype(np.int64)
        self.token_offsets = lengths_to_offsets(decompressed_sizes // self._id_bytes)

    def tokens(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index`, after verifying its checksum."""
        try:
            data = self._decompressor.decompress(self._frame(doc_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"Frame {doc_index} cannot be decompressed"
            ) from error
        if _checksum(data) != self._entries["checksum"][doc_index]:
            raise CorruptShardError(f"Frame {doc_index} does not match its checksum")
        return np.frombuffer(data, f"<u{self._id_bytes}")

    def _frame(self, index: int) -> bytes:
        start, stop = self._frame_offsets[index : index + 2]
        return self._file.read_at(stop - start, start)


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
