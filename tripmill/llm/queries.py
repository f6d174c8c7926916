"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`.
- `labels`: `doc_id` and a `quality` label of 0 or 1, for a subset of the documents.
- `benchmark`: `item_id` and `text` of the test items that must be excluded from training.
- `pages`: `page_id`, `url`, `html`.
- `embeddings`: `vec_id` and an `embedding` array of floats.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.bpe import encode_documents
from tripmill.llm.decontamination import flag_contamination
from tripmill.llm.quality import fit_quality_model, score_quality
from tripmill.llm.simhash import near_duplicate_groups
from tripmill.llm.site_style import extract_main_text
from tripmill.llm.substring_dedup import remove_repeated_words
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.token_shards import read_token_shards, write_token_shards
from tripmill.llm.tokenizing import tokenizer_file
from tripmill.llm.vector_search import quantize, top_k_by_inner_product
from tripmill.queries.inputs import read_table
from tripmill.sources.scratch import scratch_folder

TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY = 0.3


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return per-document counts and a hash of the remaining text."""
    result = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def seekable_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    shard_dir = scratch_folder(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, shard_dir, tokenizer_file(TOKENIZER), end_id=1)
    tokens = read_token_shards(shard_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    result = extract_main_text(read_table(spark, data_dir, "pages"))
    return result.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking pairs within Hamming distance 2."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_distance=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file(TOKENIZER), packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_score(docs, labels).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `score` column from a model trained on the labels outside the 20% holdout set."""
    model = fit_quality_model(
        docs, labels.filter(~_is_holdout()), "quality", ["n_chars"]
    )
    return score_quality(docs, model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", "n_tiles"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words; return per-document counts and a hash of the remaining text."""
    result = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) END AS content
    FROM words
), judged AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def _is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
