"""Tests that greedy tiling matches a reference and the seed join misses no contaminated pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import decontamination, queries
from tripmill.llm.decontamination import flag_contamination
from tripmill.llm.tiling import greedy_tiles

tokens = st.lists(st.integers(1, 3), max_size=30)


def reference_greedy_tiling(pattern, text, min_length):
    pattern = [*pattern, None]
    text = [*text, ()]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for pattern_pos in range(len(pattern)):
            for text_pos in range(len(text)):
                length = 0
                while pattern[pattern_pos + length] == text[text_pos + length]:
                    length += 1
                longest_match = (
                    (pattern_pos, text_pos, length)
                    if length > longest_match[2]
                    else longest_match
                )
        pattern_pos, text_pos, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = [None] * length, [()] * length


def items(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@given(tokens, tokens, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiling_selects_longest_match_first(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == reference_greedy_tiling(pattern, text, min_length)


def test_flags_reordered_and_reformatted_passages(spark):
    parts = [random_text(6, seed) for seed in range(4)]
    filler = random_text(200, "filler")
    texts = [
        f"{filler} {' '.join(parts)}",
        f" {filler} ".join(reversed(parts)),
        ", ".join(" ".join(parts).upper().split()),
        f"{parts[0]} {filler} {parts[2]}",
        f" {filler} ".join([parts[0]] * 4),
        " ".join(sorted(" ".join(parts).split())),
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, texts), items(spark, [" ".join(parts)], [7])
    )
    result_df = flagged_df.orderBy("doc_id").select(
        "contaminated", "item_id", "coverage", "n_tiles"
    )
    expected_leaks = [
        (True, 7, 1.0, 1),
        (True, 7, 1.0, 4),
        (True, 7, 1.0, 1),
        (True, 7, 0.5, 2),
    ]
    assert (
        list(map(tuple, result_df.collect()))
        == expected_leaks + [(False, None, None, None)] * 2
    )


@pytest.mark.parametrize("filter_bits", [64, 1 << 27])
def test_flags_match_brute_force_tiling(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(filter_bits)
    boilerplate = "which of the following".split()

    def random_words(max_words):
        return rng.choices("abcde", k=rng.randint(0, max_words))

    benchmark = [boilerplate + random_words(14) for _ in range(20)]
    corpus = [
        random_words(8) + boilerplate * (i % 2) + random_words(8) for i in range(60)
    ]
    flagged_df = flag_contamination(
        make_documents_df(spark, list(map(" ".join, corpus))),
        items(spark, list(map(" ".join, benchmark))),
        min_match=3,
        min_coverage=0.6,
    )

    for row in flagged_df.collect():
        tilings = [
            reference_greedy_tiling(item, corpus[row.doc_id], 3) for item in benchmark
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item)
            for tiles, item in zip(tilings, benchmark)
        ]
        assert row.n_items == sum(coverage >= 0.6 for coverage in coverages)
        if row.contaminated:
            assert (row.coverage, row.item_id) == (
                max(coverages),
                coverages.index(max(coverages)),
            )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = random_text(20, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        leaked_text,
        leaked_text,
        "clean",
        f"{random_text(300_000, 2)} {leaked_text}",
    ]
    docs = make_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 1, 1, None, None]
    )
    docs = docs.withColumns({"seed": F.lit("mine"), "coverage": F.lit("stale")})
    benchmark_df = items(
        spark, [None, "", "one", leaked_text, leaked_text], [1, 2, 3, None, None]
    )

    flagged_rows = flag_contamination(docs, benchmark_df).collect()

    assert len(flagged_rows) == len(texts)
    for row in flagged_rows:
        has_leak = leaked_text in (row.text or "")
        assert (row.contaminated, row.n_items, row.seed) == (
            has_leak,
            int(has_leak),
            "mine",
        )
    assert (
        flag_contamination(docs, benchmark_df.limit(0)).filter("contaminated").isEmpty()
    )


def test_query_flags_verbatim_benchmark_matches(spark, medium_tables):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    benchmark_texts = list(
        map(normalize_text, read_table_rows(medium_tables, "benchmark"))
    )
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(medium_tables, "documents")
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, medium_tables)
        .filter("contaminated")
        .collect()
    )
    assert verbatim_ids
    assert {
        row.doc_id for row in flagged_rows if (row.coverage, row.n_tiles) == (1, 1)
    } == verbatim_ids
