"""Helpers for building document keys and joining results back to documents."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small

# Ids may be null or duplicated, so documents use a composite key of id and content hash.
# Rows with the same key are duplicates and get the same results.
KEY = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def document_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build the non-null `KEY` columns. Ids must be integers."""
    doc_id = F.col(id_col).cast("long")
    content_hash = F.xxhash64(doc_id.isNull(), *map(utf8, content_cols))
    return [
        F.coalesce(doc_id, F.lit(0)).alias("key_id"),
        content_hash.alias("key_hash"),
    ]


def join_results(
    docs: DataFrame,
    key_cols: list[Column],
    results: DataFrame,
    may_be_small: bool = True,
) -> tuple[DataFrame, str]:
    """Left join the documents to a materialized table with at most one row per `KEY`.

    Returns the joined DataFrame and the unique name of its added column, which holds the matching
    row as a struct, or null if there is none. If `may_be_small` is set and `results` is small
    enough, it is broadcast to avoid shuffling the texts. Otherwise the documents are shuffled on
    their evenly distributed join key.
    """
    result_col = temp_column_name()
    lookup = broadcast_if_small(results) if may_be_small else results.hint("merge")
    lookup = lookup.select(F.struct("*").alias(result_col))
    condition = [
        key_col == F.col(result_col)[name] for key_col, name in zip(key_cols, KEY)
    ]
    return docs.join(lookup, condition, "left"), result_col


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to the documents as a top-level column."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct_col)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
