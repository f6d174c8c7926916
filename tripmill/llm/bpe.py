"""Byte-pair encoding (using forced boundaries) and decoding for a byte-level `tokenizer.json`."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    Ragged,
    to_list_array,
    to_python_objects,
    lengths_to_offsets,
)
from tripmill.llm.batches import prepare_session, make_text_udf
from tripmill.llm.documents import utf8, expand_struct
from tripmill.llm.merges import Merges, byte_symbols
from tripmill.llm.tokenizing import Encoder, ids_array, ids_type

# BPE merging and decoding use a lot of memory per byte of text.
_CHUNK_BYTES = 1 << 20


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    packed: bool = False,
    decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens` and `token_ids`, plus the round-tripped `decoded` text if `decode` is set.

    The ids match the tokenizers library's output without added special tokens, truncation or
    padding; special tokens already in the text are mapped to their ids. With `packed`, the ids are
    stored as one binary value of little-endian 32-bit integers. Null and empty texts produce no
    tokens. Rows are encoded independently with no shuffle, so duplicate rows and ids are safe.
    """
    codec_bc = _broadcast_codec(docs, tokenizer_path)

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec_bc.value.encode(texts)
        columns = {"n_tokens": ids.lengths, "token_ids": ids_array(ids, packed)}
        if decode:
            columns["decoded"] = codec_bc.value.decode(ids)
        return pa.record_batch(columns).to_struct_array()

    schema = f"n_tokens long, token_ids {ids_type(packed)}" + (
        ", decoded string" if decode else ""
    )
    encode_udf = make_text_udf(docs.sparkSession, encode, schema, _CHUNK_BYTES)
    return expand_struct(docs, encode_udf(utf8(text_col)))


def decode_documents(
    docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode id arrays into `decoded`, keeping special tokens and dropping unknown and null ids."""
    codec_bc = _broadcast_codec(docs, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec_bc.value.decode(Ragged.of_lists(ids))

    prepare_session(docs.sparkSession)
    return docs.withColumn("decoded", decode(F.array_compact(ids_col)))


class BpeCodec(Encoder):
    """Byte-level codec that matches added tokens, pre-tokenizes the rest and applies BPE merges."""

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        config = json.loads(self.definition)
        decoder = config["decoder"] or {"type": "ByteLevel"}
        if (
            "ByteLevel" not in str(config["pre_tokenizer"])
            or decoder["type"] != "ByteLevel"
        ):
            raise ValueError("The tokenizer must work at the level of bytes")
        for token in config["added_tokens"]:
            normalized = token["normalized"] and config["normalizer"]
            if normalized or token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError(
                    f"{token['content']} must be matched just as it is written"
                )
        self.merges = Merges(config["model"])

    def __getstate__(self) -> dict:
        return super().__getstate__() | {"merges": self.merges}

    def encode_chunks(self, chunks: list[str]) -> Ragged:
        words = []
        added_positions = []
        added_ids = []
        chunk_offsets = [(0, 0)]
        for chunk in chunks:
            first, *rest = self._added_pattern.split(chunk)
            words += self.words_of(first)
            for token, text in zip(rest[::2], rest[1::2]):
                added_positions.append(len(words))
                added_ids.append(self.tokenizer.token_to_id(token))
                words += self.words_of(text)
            chunk_offsets.append((len(words), len(added_ids)))
        merged = self.merges.encode(words)
        word_offsets, added_offsets = np.array(chunk_offsets).T
        ids = np.insert(merged.values, merged.offsets[added_positions], added_ids)
        return Ragged(ids, merged.offsets[word_offsets] + added_offsets)

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of ids. If the tokenizer has no decoder, join the tokens with spaces."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._spellings))
        if not in_vocab.all():
            ids = Ragged(
                ids.values[in_vocab], lengths_to_offsets(in_vocab)[ids.offsets]
            )
        tokens = to_list_array(self._spellings.take(ids.values), ids.offsets)
        if self.tokenizer.decoder is None:
            return pc.binary_join(tokens, b" ").view(pa.string())
        texts = to_python_objects(pc.binary_join(tokens, b""))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        return re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Lookup table from token id to decoded bytes."""
        n_ids = max(self.tokenizer.get_vocab().values()) + 1
        tokens = [
            self.tokenizer.id_to_token(token_id) or "" for token_id in range(n_ids)
        ]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        has_decoder = self.tokenizer.decoder is not None

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = has_decoder and symbol_to_byte.keys() >= set(token)
            return (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )

        return pa.array(map(token_to_bytes, tokens), pa.binary())


def _broadcast_codec(docs: DataFrame, tokenizer_path: str) -> Broadcast[BpeCodec]:
    return docs.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))
