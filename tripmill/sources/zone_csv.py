"""Parse the zone lookup CSV file.

Spark's CSV reader silently repairs stray and unclosed quotes and does not preserve line order, so
the file is read as numbered lines and each is matched against a strict record pattern.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import ZONE_ATTRIBUTES

# Strings parsed as null, matching the default NA values of the pandas CSV reader.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_ID_FIELD = r'("\d{1,18}"|\d{1,18})'
# Possessive quantifiers prevent a stack overflow on very long names.
_TEXT_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_ID_FIELD},{_TEXT_FIELD},{_TEXT_FIELD},{_TEXT_FIELD}\z"
_HEADER_PATTERN = r'(?i)\A"?locationid"?,'
# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
_ROWS_PER_TASK = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single lookup file as `line_text` with an increasing `line_no`.

    Line numbers start at 1 and have gaps only if the file is large enough to be read in splits.
    """
    index_in_block = F.monotonically_increasing_id() % _ROWS_PER_TASK
    line_no = F.col("_metadata.file_block_start") + index_in_block + 1
    return spark.read.text(path).select(
        line_no.alias("line_no"), F.col("value").alias("line_text")
    )


def parse_lines(
    lines: DataFrame, null_tokens: Collection[str] = NULL_TOKENS
) -> DataFrame:
    """Add the four typed fields to each line; `locationid` is null if it is not a valid record."""
    fields = {
        name: _extract_field(index)
        for index, name in enumerate(ZONE_ATTRIBUTES, start=2)
    }
    return lines.withColumn(
        "locationid", _extract_field(1).try_cast("long")
    ).withColumns(
        {
            name: F.when(~value.isin(list(null_tokens)), value)
            for name, value in fields.items()
        }
    )


def deduplicate_records(parsed_df: DataFrame) -> DataFrame:
    """Return the first record for each location ID, along with its `line_no`."""
    return (
        parsed_df.where(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(F.min_by(F.struct(*ZONE_ATTRIBUTES, "line_no"), "line_no").alias("first"))
        .select("locationid", "first.*")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with a `reason` of `header`, `malformed` or `repeated_id`."""
    reason = (
        F.when(F.col("line_text").rlike(_HEADER_PATTERN), "header")
        .when(F.col("locationid").isNull(), "malformed")
        .otherwise("repeated_id")
    )
    rejected = parsed_df.join(
        deduplicate_records(parsed_df).select("line_no"), "line_no", "anti"
    )
    return rejected.select("line_no", "line_text", reason.alias("reason"))


def _extract_field(index: int) -> Column:
    raw = F.regexp_extract("line_text", _RECORD_PATTERN, index)
    return F.replace(F.regexp_replace(raw, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
