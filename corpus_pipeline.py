"""Pipeline that filters, deduplicates, decontaminates and tokenizes documents for training.

Each stage takes a SparkSession, the output of the previous stage, and the table directory described
in `tripmill.llm.queries`. Every stage except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.bpe import encode_documents
from tripmill.llm.decontamination import flag_contamination
from tripmill.llm.documents import join_results, document_key
from tripmill.llm.queries import MIN_QUALITY, TOKENIZER, with_quality_score
from tripmill.llm.simhash import drop_near_duplicates
from tripmill.llm.suffix_dedup import strip_removed_spans, remove_repeated_bytes
from tripmill.llm.tokenizing import tokenizer_file
from tripmill.queries.inputs import read_table
from tripmill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table."""
    scored_df = with_quality_score(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 400 bytes or 50 words, keeping documents left empty.

    A document is dropped only if it is contaminated and has a duplicate span under 400 bytes. That
    span is often the benchmark quote, and without it `drop_benchmark_leaks` would keep the rest.
    """
    docs = _wrap_in_struct(docs)
    join_key = document_key("doc_id", "text")
    flagged_df = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    leak_keys_df = materialize(
        flagged_df.filter("contaminated").select(join_key).distinct(), "leaks"
    )
    deduped_df, leak_match = join_results(
        remove_repeated_bytes(docs, min_bytes=400, min_words=50), join_key, leak_keys_df
    )
    should_keep = F.isnull(leak_match) | (F.col("removed_spans") == F.col("byte_spans"))
    deduped_df = deduped_df.filter(should_keep).withColumn(
        "text", strip_removed_spans()
    )
    n_chars = F.when(F.size("removed_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    flagged_df = flag_contamination(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token count, token IDs and decoded text for each document."""
    encoded_df = encode_documents(docs, tokenizer_file(TOKENIZER), decode=True)
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a `document` struct so operator outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", "n_chars", F.struct("*").alias("document"))
