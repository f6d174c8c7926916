"""Tests for byte- and word-level substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import queries, repeats
from tripmill.llm.arrays import Ragged
from tripmill.llm.prefix_free import Parse, suffix_ranks
from tripmill.llm.substring_dedup import remove_repeated_words
from tripmill.llm.suffix_dedup import strip_removed_spans, remove_repeated_bytes

small_alphabet_sequences = st.lists(
    st.text("ab\x00", max_size=60).map(str.encode), max_size=5
)


def reference_remove_repeats(sequences, width, separator):
    """Yield (length, removed unit count, removed spans, remaining bytes) for each sequence."""
    windows = [
        [units[pos : pos + width] for pos in range(len(units) - width + 1)]
        for units in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    for units, seq_windows in zip(sequences, windows):
        removed = [False] * len(units)
        for pos, window in enumerate(seq_windows):
            if counts[window] > 1:
                removed[pos : pos + width] = [True] * width
        runs = groupby(range(len(units)), removed.__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        kept = [unit for unit, is_removed in zip(units, removed) if not is_removed]
        yield len(units), sum(removed), spans, (
            separator.join(kept) if separator else bytes(kept)
        )


def check_bytes(spark, texts, width, ids=None, **options):
    result = remove_repeated_bytes(
        make_documents_df(spark, texts, ids), width, **options
    ).collect()
    actual = [
        (
            row.text,
            (
                row.n_bytes,
                row.n_removed,
                tuple(map(tuple, row.removed_spans)),
                row.kept,
            ),
        )
        for row in result
    ]
    expected = reference_remove_repeats(
        [(text or "").encode() for text in texts], width, b""
    )
    assert Counter(actual) == Counter(zip(texts, expected))


def check_words(spark, texts, width, ids=None, **options):
    result = remove_repeated_words(
        make_documents_df(spark, texts, ids), width, **options
    ).collect()
    actual = [
        (
            r.text,
            (
                r.n_words,
                r.n_removed,
                tuple(map(tuple, r.removed_spans)),
                r.kept.encode(),
            ),
        )
        for r in result
    ]
    expected = reference_remove_repeats(
        [tuple((text or "").encode().split()) for text in texts], width, b" "
    )
    assert Counter(actual) == Counter(zip(texts, expected))


def make_overlapping_texts(seed, n_texts=60):
    """Build texts from fragments of a few sources to get overlapping repeats of varying length."""
    rng = random.Random(seed)
    sources = [random_text(150, source) for source in range(4)] + [
        "na " * 300,
        "the cat sat " * 80,
    ]

    def sample_fragment():
        source = rng.choice([*sources, random_text(150, rng.random())])
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([5, 60, 200, 399, 400, 401, 600])]

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(n_texts)
    ]


@given(small_alphabet_sequences)
@settings(deadline=None)
def test_suffix_ranks_count_smaller_suffixes(strings):
    suffixes = [string[pos:] for string in strings for pos in range(len(string))]
    ranks = suffix_ranks(Ragged.of_bytes(pa.array(strings, pa.binary())))
    assert ranks.tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


@given(small_alphabet_sequences, st.integers(1, 4), st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_prefix_free_parse_produces_suffix_array(strings, trigger_bytes, modulus):
    suffixes = [string[pos:] for string in strings for pos in range(len(string))]
    parse = Parse.of(
        Ragged.of_bytes(pa.array(strings, pa.binary())), trigger_bytes, modulus
    )
    order = parse.suffix_order(np.arange(len(suffixes)))
    assert [suffixes[position] for position in order] == sorted(suffixes)


@pytest.mark.parametrize(
    "width, options",
    [
        (400, {}),
        (60, {"trigger_bytes": 3, "modulus": 12, "bucket_bytes": 2000}),
        (5, {}),
    ],
)
def test_byte_dedup_matches_reference(spark, width, options):
    check_bytes(
        spark, make_overlapping_texts(width) + EDGE_CASE_TEXTS, width, **options
    )


@pytest.mark.parametrize(
    "width, options", [(35, {}), (8, {"anchor_words": 1, "bucket_bytes": 500}), (1, {})]
)
def test_word_dedup_matches_reference(spark, width, options):
    check_words(
        spark, make_overlapping_texts(width) + EDGE_CASE_TEXTS, width, **options
    )


@pytest.mark.parametrize("min_bytes, min_words", [(400, 50), (60, 8)])
def test_combined_byte_and_word_dedup_matches_reference(spark, min_bytes, min_words):
    texts = make_overlapping_texts(min_words) + EDGE_CASE_TEXTS
    encoded = [(text or "").encode() for text in texts]
    byte_refs = reference_remove_repeats(encoded, min_bytes, b"")
    word_refs = reference_remove_repeats(
        [tuple(doc.split()) for doc in encoded], min_words, b" "
    )
    result = remove_repeated_bytes(
        make_documents_df(spark, texts), min_bytes, min_words=min_words
    )
    rows = result.orderBy("doc_id").collect()
    for row, doc, byte_ref, word_ref in zip(
        rows, encoded, byte_refs, word_refs, strict=True
    ):
        words = list(re.finditer(rb"\S+", doc))
        spans = [
            *byte_ref[2],
            *((words[a].start(), words[b - 1].end()) for a, b in word_ref[2]),
        ]
        removed = {pos for span in spans for pos in range(*span)}
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert len(row.removed_spans) == sum(pos - 1 not in removed for pos in removed)
        assert row.n_removed == len(removed)
        assert tuple(map(tuple, row.byte_spans)) == byte_ref[2]
        assert row.kept == bytes(
            byte for pos, byte in enumerate(doc) if pos not in removed
        )


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared, short, split_text = (
        random_text(99, seed).replace("é", "e")[:400] for seed in range(3)
    )
    texts = [f"1{shared}2", f"3{shared}4", f"5{short[1:]}6", f"7{short[1:]}8"]
    texts += [split_text, split_text[:200], split_text[200:], "x" * 400, "y" * 401]
    result = remove_repeated_bytes(
        make_documents_df(spark, texts, partitions=1)
    ).orderBy("doc_id")
    assert [row.n_removed for row in result.collect()] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
    ]


def test_word_dedup_ignores_whitespace_but_is_case_sensitive(spark):
    shared = random_text(35, 1)
    short = random_text(34, 2)
    texts = [
        f"a {shared} b",
        "c\n" + shared.replace(" ", " \t"),
        shared.upper(),
        short,
        short,
    ]
    result = (
        remove_repeated_words(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in result] == ["a b", "c", shared.upper(), short, short]


@pytest.mark.parametrize("check, width", [(check_bytes, 400), (check_words, 35)])
def test_dedup_is_exact_when_hot_key_is_split_across_buckets(
    spark, monkeypatch, check, width
):
    monkeypatch.setattr(repeats, "_SLOT_WINDOWS", 500)
    shared = random_text(80, "hot")
    texts = [
        f"{random_text(40, n % 140)} {shared} {random_text(40, -n % 130 + 0.5)}"
        for n in range(150)
    ]
    check(spark, texts, width, bucket_bytes=5000)


@pytest.mark.parametrize("check, width", [(check_bytes, 400), (check_words, 35)])
def test_null_and_duplicate_ids_are_treated_as_separate_documents(spark, check, width):
    duplicate = random_text(90, 1)
    unique_texts = [random_text(90, seed) for seed in range(2, 7)]
    check(
        spark,
        [duplicate, duplicate, *unique_texts],
        width,
        ids=[7, 7, 7, None, None, 0, 0],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_long_texts_and_column_name_collisions(spark, remove):
    unique = random_text(300_000, 1)
    docs = make_documents_df(spark, [unique, "again " * 300_000])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("key_id", "unique", "n_removed")}
    )
    first, second = remove(docs).orderBy("doc_id").collect()
    assert (first.n_removed, len(second.kept), first.key_id, first.unique) == (
        0,
        0,
        "mine",
        "mine",
    )
    assert first.kept in (unique, unique.encode())


def test_strip_removed_spans_drops_partial_utf8_characters(spark):
    texts = ["aé0123456789éb", "cĩ0123456789èd", "untouché", None]
    result = remove_repeated_bytes(make_documents_df(spark, texts), 10).orderBy(
        "doc_id"
    )
    assert [row[0] for row in result.select(strip_removed_spans()).collect()] == [
        "ab",
        "cd",
        *texts[2:],
    ]


def test_suffix_array_query_matches_reference(spark, small_tables):
    rows = read_table_rows(small_tables, "documents")
    expected = reference_remove_repeats(
        [row["text"].encode() for row in rows], 400, b""
    )
    assert set(
        map(tuple, queries.suffix_array_dedup(spark, small_tables).collect())
    ) == {
        (row["doc_id"], size, n_removed, len(spans), hashlib.sha256(kept).hexdigest())
        for row, (size, n_removed, spans, kept) in zip(rows, expected)
    }


def test_substring_query_matches_reference_sql(spark, medium_tables):
    result = queries.substring_dedup(spark, medium_tables)
    assert_matches_sql(result, queries.SUBSTRING_DEDUP_SQL, medium_tables)
