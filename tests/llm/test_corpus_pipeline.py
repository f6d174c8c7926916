"""Tests that each stage removes its injected bad data and handles edge cases and empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tripmill.llm import queries
from tripmill.operators import joins
from tripmill.queries.inputs import read_table
from tripmill.sources.scratch import materialize

QUERIES = [
    queries.suffix_array_dedup,
    queries.seekable_token_shards,
    queries.html_main_text,
    queries.simhash_near_dedup,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.substring_dedup,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        name = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(Path(small_tables, name)).empty_table(), output_dir / name
        )
    return str(output_dir)


def test_each_stage_removes_injected_bad_data(spark, medium_tables):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(medium_tables, "labels")
        if row["quality"]
    }
    rows = read_table_rows(medium_tables, "documents")
    source_texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    ]
    # Reverse the words of high-quality documents so the synthetic ones don't duplicate the corpus.
    clean, duplicate, first, second, leak_prefix, passage_source = (
        " ".join(t.split(" ")[::-1]) for t in source_texts[:6]
    )
    item = read_table_rows(medium_tables, "benchmark")[0]["text"]
    passage = passage_source[:600].strip()
    texts = [
        clean,
        "SPAM!! " * 200,
        duplicate,
        duplicate,
        f"{first}1{passage}",
        f"{second}2{passage}",
    ]
    injected_df = make_documents_df(
        spark, [*texts, f"{leak_prefix} {item}"], range(-7, 0)
    )
    docs = read_table(spark, medium_tables, "documents")
    docs = docs.unionByName(injected_df.withColumn("n_chars", F.length("text")), True)

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, medium_tables), name)
        assert result_df.dtypes == docs.dtypes
        stage_outputs.append(
            dict(result_df.filter("doc_id < 0").select("doc_id", "text").collect())
        )
        docs = result_df

    assert [set(range(-7, 0)) - output.keys() for output in stage_outputs] == [
        {-6},
        {-6, -4},
        {-6, -4},
        {-6, -4, -1},
    ]
    assert stage_outputs[-1] == {
        -7: clean,
        -5: duplicate,
        -3: f"{first}1",
        -2: f"{second}2",
    }
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_removes_duplicate_spans_of_short_words(spark, small_tables):
    # Synthetic passages: 53 and 49 words, both well under 400 bytes, and a single 400-byte word.
    long_passage, short_passage = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in (("é", 53), ("b", 49))
    )
    long_word = random_text(99, 1).replace("é", "e").replace(" ", "-")[:400]
    expected_by_input = {
        f"one\n\n{long_passage}\ttwo": "one\n\n\ttwo",
        long_passage.replace(" ", "\n") + " three": " three",
        f"four {long_passage} {long_word}": "four",
        f"five {long_passage} {long_word}": "five",
        f"six{long_word}": "six",
        f"seven {short_passage}": f"seven {short_passage}",
        f"eight {short_passage}": f"eight {short_passage}",
    }
    docs = make_documents_df(spark, list(expected_by_input)).withColumn(
        "n_chars", F.length("text")
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, docs, small_tables
    ).orderBy("doc_id")
    assert deduped_df.collect() == [
        (n, text, len(text)) for n, text in enumerate(expected_by_input.values())
    ]


def test_span_dedup_does_not_mask_benchmark_contamination(spark, tmp_path):
    # A synthetic benchmark item and passage, each 55 words and under 400 bytes.
    item, passage = (" ".join(f"{letter}{n}" for n in range(55)) for letter in "qp")
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = make_documents_df(
        spark, [f"one {item}", f"two {item}", f"three {passage}", f"four {passage}"]
    )
    docs = docs.withColumn("n_chars", F.length("text"))
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.drop_benchmark_leaks,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), stage.__name__)
    assert dict(docs.select("doc_id", "text").collect()) == {2: "three ", 3: "four "}


def test_no_duplicate_spans_remain_in_contaminated_documents(spark, tmp_path):
    # Synthetic benchmark items and a passage, each 55 words and under 400 bytes, and a 400-byte word.
    frequent_item, rare_item, embedded_item, passage = (
        " ".join(f"{c}{n}" for n in range(55)) for c in "abcd"
    )
    long_word = random_text(99, 1).replace("é", "e").replace(" ", "-")[:400]
    items = list(enumerate([frequent_item, rare_item, embedded_item]))
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [
        f"one {frequent_item}",
        f"two {frequent_item}",
        f"three {passage} and{long_word} {embedded_item}",
        f"four{long_word} {embedded_item}",
        f"five {passage}",
        f"six {rare_item}",
    ]
    docs = make_documents_df(spark, texts, [1, 2, None, None, 1, 2]).withColumn(
        "n_chars", F.length("text")
    )

    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)), "cut"
    )
    assert sorted(row.text for row in deduped_df.collect()) == [
        "five ",
        "four",
        f"six {rare_item}",
    ]
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, str(tmp_path))
    assert bag(clean_df, "doc_id", "text") == {(1, "five "): 1, (None, "four"): 1}


def test_run_returns_tokenized_documents(spark, small_tables):
    result = corpus_pipeline.run(spark, small_tables).collect()
    assert 0.5 < len(result) / len(read_table_rows(small_tables, "documents")) < 1
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split()) for row in result
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, small_tables, name, stage
):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1), "twice", "twice"]
    edge_case_df = make_documents_df(spark, texts, [None] * (len(texts) - 2) + [1, 1])
    extra_cols = (
        "score",
        "document",
        "kept",
        "n_removed",
        "contaminated",
        "key_id",
        "token_ids",
    )
    docs = read_table(spark, small_tables, "documents").unionByName(edge_case_df, True)
    docs = docs.withColumns({column: F.lit("mine") for column in extra_cols})

    result_df = materialize(stage(spark, docs, small_tables), name)

    if stage is corpus_pipeline.tokenize:
        assert result_df.count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert result_df.select(*extra_cols).distinct().collect() == [
            ("mine",) * len(extra_cols)
        ]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.html_main_text,
        queries.simhash_near_dedup,
        queries.benchmark_contamination,
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, medium_tables, configure, monkeypatch, query
):
    expected = bag(query(spark, medium_tables))
    monkeypatch.setattr(joins, "_BROADCAST_FILES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert bag(query(spark, medium_tables)) == expected
