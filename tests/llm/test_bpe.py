"""Tests that fragment-based BPE encoding produces the same IDs as the `tokenizers` library."""

import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import queries
from tripmill.llm.bpe import BpeCodec, decode_documents, encode_documents
from tripmill.llm.tokenizing import LibraryEncoder, tokenizer_file

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    "the",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "é",
    "́",
    ".",
    "7",
    "<|endoftext|>",
    "Σ",
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@cache
def loaded(kind, name):
    return kind(tokenizer_file(name))


def reference_encode(name, text):
    return (
        loaded(Tokenizer.from_file, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def reference_decode(name, ids):
    return loaded(Tokenizer.from_file, name).decode(ids, skip_special_tokens=False)


def write_modified_tokenizer(tmp_path, name, modify_config):
    config = json.loads(loaded(LibraryEncoder, name).definition)
    modify_config(config)
    (tmp_path / name).write_text(json.dumps(config))
    return str(tmp_path / name)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("kind", [BpeCodec, LibraryEncoder])
@given(batch=st.lists(texts, min_size=1, max_size=4))
@settings(deadline=None, max_examples=150)
def test_token_ids_match_reference_for_arbitrary_text(kind, name, batch):
    encoded = loaded(kind, name).encode(pa.array(batch))
    assert [ids.tolist() for ids in encoded] == [
        reference_encode(name, text) for text in batch
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_document_encoding_and_decoding_match_reference(spark, name):
    long_word = random_text(20_000, 1).replace(" ", "")
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_word, random_text(100_000, 2)]
    docs = make_documents_df(spark, corpus, [None] * len(corpus)).withColumn(
        "n_tokens", F.lit("stale")
    )
    result = encode_documents(docs, tokenizer_file(name), decode=True).collect()
    assert len(result) == len(corpus)
    for row in result:
        expected_ids = reference_encode(name, row.text)
        assert (row.token_ids, row.n_tokens) == (expected_ids, len(expected_ids))
        assert row.decoded == reference_decode(name, expected_ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_skips_unknown_and_null_ids(spark, name):
    rows = [([127, 300, 99_999, None, -1, 5],), ([],), (None,)]
    tokens_df = spark.createDataFrame(rows, "token_ids array<int>")
    decoded = decode_documents(tokens_df, tokenizer_file(name)).collect()
    assert [row.decoded for row in decoded] == [
        reference_decode(name, [127, 300, 5]),
        "",
        "",
    ]


def test_byte_pairs_absent_from_all_tokens_are_not_joinable():
    joinable = loaded(BpeCodec, TOKENIZER_FILES[0]).merges.joinable
    assert joinable[ord("t"), ord("h")]
    assert not joinable[ord("q"), "é".encode()[0]]


def test_text_is_not_split_when_pre_tokenizer_regex_is_disabled(tmp_path):
    path = write_modified_tokenizer(
        tmp_path,
        TOKENIZER_FILES[1],
        lambda config: config["pre_tokenizer"].update(use_regex=False),
    )
    text = "He said 'tis so.\n\n x's"
    assert BpeCodec(path).encode(pa.array([text]))[0].tolist() == (
        Tokenizer.from_file(path).encode(text).ids
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, TOKENIZER_FILES[0], lambda config: config["model"].update(dropout=0.1)
    )
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(path)


def test_query_digests_match_reference(spark, small_tables):
    expected = set()
    for row in read_table_rows(small_tables, "documents"):
        ids = reference_encode(queries.TOKENIZER, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference_decode(queries.TOKENIZER, ids).encode(),
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, small_tables).collect()))
        == expected
    )
