"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force references."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import queries
from tripmill.llm.components import assign_components
from tripmill.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprints,
    link_fingerprints,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(values, radius):
    groups = {value: frozenset([value]) for value in values}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and a not in groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def groups_from_edges(nodes, edges):
    labeled_df = assign_components(
        nodes.select(nodes[0], nodes[0].alias("group")), "group", edges
    )
    groups = labeled_df.groupBy("group").agg(F.collect_set(nodes.columns[0])).collect()
    return {frozenset(members) for _, members in groups}


def test_fingerprints_match_reference():
    texts = [*EDGE_CASE_TEXTS[1:], "Two WORDS", "a b c d", "É é", random_text(5_000, 1)]
    actual = fingerprints(3, pa.array(texts)).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "radius, agreed", [(0, 0), (1, 0), (2, 0), (3, 0), (2, 2**59 - 1)]
)
def test_masks_cover_all_bit_flips_within_hamming_radius(radius, agreed):
    masks = covering_masks(radius, agreed)
    assert all(mask & agreed == agreed and mask != agreed for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not agreed >> bit & 1], radius
    ):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("radius, bucket_size", [(2, 256), (2, 4), (3, 16)])
def test_fingerprint_components_match_brute_force(spark, radius, bucket_size):
    rng, values = random.Random(radius), []
    for size in (400, 60, 9, 9, 3, 2):
        centre = rng.getrandbits(64)
        for _ in range(size):
            flipped = rng.sample(range(64), rng.randint(2, 4))
            values.append((centre ^ sum(1 << bit for bit in flipped)) - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, radius, bucket_size)
    assert groups_from_edges(fingerprints_df, edges) == brute_force_groups(
        values, radius
    )


def test_long_chain_forms_one_connected_component(spark):
    edges = spark.range(300).filter("id != 200").selectExpr("id AS a", "id + 1 AS b")
    expected = {frozenset(range(201)), frozenset(range(201, 301)), frozenset([301])}
    assert groups_from_edges(spark.range(302), edges) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(200_000, 1)
    rows = [
        (5, None),
        (4, ""),
        (6, " "),
        (9, long_text),
        (8, long_text + " more"),
        (None, long_text),
    ]
    rows += [
        (1, "said twice"),
        (1, "said twice"),
        (1, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    ids, texts = zip(*rows)
    docs = make_documents_df(spark, texts, ids).withColumns(
        {"group": F.lit(1), "fingerprint": F.lit(2)}
    )

    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    deduplicated = drop_near_duplicates(docs).collect()

    expected = zip(ids, [4, 4, 4, 8, 8, 8, 1, 1, 1, None, None])
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        [(*rows[i], 1, 2) for i in (1, 4, 6, 8, 9)], key=str
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents")
    simhash_by_id = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    expected = set()
    for group in brute_force_groups(simhash_by_id.values(), 2):
        members = [doc_id for doc_id, value in simhash_by_id.items() if value in group]
        expected |= {
            (doc_id, f"{simhash_by_id[doc_id]:016x}", min(members))
            for doc_id in members
        }
    assert (
        set(map(tuple, queries.simhash_near_dedup(spark, small_tables).collect()))
        == expected
    )
