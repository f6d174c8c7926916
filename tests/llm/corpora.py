"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

# Edge cases for normalisers, word splitters and byte-level vocabularies.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's THEIR'S'll  we've, don't!'s 1234567 a1b2",
    "café café ΟΔΟΣ İstanbul ǅ ẞ ﬁn Å",
    "tab\tnew\nline no-break em\u0085next\x1cfile​zero  \n\n end ",
    "日本語のテキスト 😀👍🏽 \U0001fae8 \x00 �",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "ab" * 300 + " " + "z" * 1000 + " " + "!?" * 200,
]


def random_text(n_words: int, seed: int) -> str:
    """Generate space-separated random words with very few duplicates."""
    rng = random.Random(seed)
    words = (rng.choices("etaoinshrdlué", k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_documents_df(spark, texts, ids=None, partitions=3):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
