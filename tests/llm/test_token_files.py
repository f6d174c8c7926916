"""Tests for token shard round trips and flat-file token counts across block boundaries."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import queries
from tripmill.llm.seekable import CorruptShardError, Shard, write_shard
from tripmill.llm.token_counts import count_tokens, list_token_files
from tripmill.llm.token_shards import read_token_shards, write_token_shards
from tripmill.llm.tokenizing import tokenizer_file
from tripmill.sources.task_files import create_file

EOS_TOKEN_ID = 49407


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def write(docs, folder, end_id=EOS_TOKEN_ID, **options):
    write_token_shards(
        docs, folder, tokenizer_file(queries.TOKENIZER), end_id, **options
    )
    return sorted(Path(folder.path, "shards").glob("*.zst"))


@pytest.mark.parametrize("end_id, id_type", [(EOS_TOKEN_ID, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_order(
    spark, configure, folder, encode, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "same id",
        "no id",
        random_text(400_000, 1),
    ]
    ids = [*range(50, 50 - len(EDGE_CASE_TEXTS), -1), 7, 7, 7, None, -3]
    docs = make_documents_df(spark, texts, ids).withColumns(
        {"origin": F.lit(1), "start": F.lit(2)}
    )
    files = write(docs, folder, end_id, shard_documents=2)

    stored = read_token_shards(folder).orderBy("start").collect()

    assert [row.doc_id for row in stored] == [-3, 7, 7, 7, *range(41, 51), None]
    assert Counter((row.doc_id, *row.token_ids) for row in stored) == Counter(
        (doc_id, *encode(text), end_id) for doc_id, text in zip(ids, texts)
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == [
        i for row in stored for i in row.token_ids
    ]


def test_reads_only_requested_frames(spark, folder, encode):
    texts = [random_text(50, seed) for seed in range(9)]
    docs = make_documents_df(spark, texts, [0, 1, 2, 3, 3, 5, 6, 7, 8])
    first_shard, *_ = write(docs, folder, shard_documents=4)
    # Deliberately corrupt the frame of document 0.
    corrupted = bytearray(first_shard.read_bytes())
    corrupted[40] ^= 1
    first_shard.write_bytes(corrupted)
    requested_df = spark.createDataFrame(
        [(1,), (1,), (3,), (4,), (8,), (99,), (None,)], "id long"
    )

    actual = read_token_shards(folder, requested_df).collect()

    assert sorted((row.doc_id, row.token_ids) for row in actual) == sorted(
        (doc_id, [*encode(texts[i]), EOS_TOKEN_ID])
        for doc_id, i in [(1, 1), (3, 3), (3, 4), (8, 8)]
    )
    with pytest.raises(PythonException, match="CorruptShardError"):
        read_token_shards(folder).collect()


def test_rejects_truncated_shard():
    stream = pa.BufferOutputStream()
    write_shard(stream, [(1, np.arange(99))], id_bytes=2, level=3)
    shard_bytes = stream.getvalue().to_pybytes()
    for truncated in (shard_bytes[:-1], shard_bytes[1:], b""):
        with pytest.raises(CorruptShardError):
            Shard(pa.BufferReader(truncated))


def test_shard_write_rejects_non_empty_directory(spark, folder):
    folder.create_text("precious", "")
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, ["text"]), folder)


def test_create_file_commits_only_on_success(tmp_path):
    target = tmp_path / "tokens.bin"
    with pytest.raises(ConnectionError), create_file(target.as_uri()) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for _ in range(2):
        with create_file(target.as_uri()) as stream:
            stream.write(b"whole")
    assert target.read_bytes() == b"whole"


def test_shard_query_matches_reference_tokenizer(spark, small_tables, encode):
    expected, start = set(), 0
    for row in sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        expected.add((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        set(map(tuple, queries.seekable_token_shards(spark, small_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1 << 22)]
)
def test_counts_tokens_across_block_boundaries(spark, folder, id_type, block_tokens):
    rng = random.Random(block_tokens)
    lengths_by_file = {
        "many.bin": [rng.choice([0, 0, 1, 6, 7, 8, 30]) for _ in range(25)],
        "50% open.bin": [3, 0, 20],
        "empty.bin": [],
    }
    Path(folder.path).mkdir()
    expected = []
    for name, lengths in lengths_by_file.items():
        ids = [
            token
            for length in lengths
            for token in [*rng.choices([0, 1, 256], k=length), EOS_TOKEN_ID]
        ]
        is_truncated = "open" in name
        content = np.array(ids[: len(ids) - is_truncated], id_type).tobytes()
        Path(folder.path, name).write_bytes(content + b"\xff" * is_truncated)
        for index, length in enumerate(lengths):
            has_eos = not is_truncated or index < len(lengths) - 1
            expected.append(
                (name, index, sum(lengths[:index]) + index, length, has_eos)
            )
    files = list_token_files(folder)
    files = files.union(files).union(
        spark.createDataFrame([(None, 4)], "path string, length long")
    )
    files = files.withColumn("size", F.lit(0))

    counts = count_tokens(
        files, EOS_TOKEN_ID, id_type=id_type, block_tokens=block_tokens
    )

    actual = counts.withColumn("path", F.url_decode(F.substring_index("path", "/", -1)))
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_count_tokens_returns_no_rows_for_empty_directory(folder):
    Path(folder.path).mkdir()
    assert count_tokens(list_token_files(folder), EOS_TOKEN_ID).collect() == []
