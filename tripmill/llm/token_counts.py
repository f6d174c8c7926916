"""Per-document token counts for flat, separator-delimited token files that have no index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.batches import map_batches
from tripmill.sources.folders import Folder
from tripmill.sources.scratch import materialize
from tripmill.sources.task_files import open_file

_BLOCK_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "n_ends": pa.int64(),
        "last_end": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.int64(),
    }
)


def list_token_files(folder: Folder, pattern: str = "*") -> DataFrame:
    """Recursively list the `path` and `length` in bytes of files whose names match `pattern`."""
    reader = folder.spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    files = reader.option("recursiveFileLookup", True).load(folder.path)
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def count_tokens(
    files: DataFrame, end_id: int, *, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document with `path`, `document`, `start`, `n_tokens` and `terminated`.

    `files` gives each file's URI (`path`) and size in bytes (`length`). Files contain only token
    ids of NumPy dtype `id_type`, with `end_id` after each document. `document` and `start` are
    relative to the start of the file. `n_tokens` excludes the separator, so it is 0 for an empty
    document. Tokens after the last separator form a document with `terminated` set to false. Empty
    files, rows with nulls and a truncated final id are ignored; a file listed twice counts once.

    Blocks of `block_tokens` tokens are scanned independently, regardless of file or document size.
    A prefix scan over each block's document count and last end offset then gives the number of
    documents that end before the block and the start of the document that continues into it.
    """
    id_bytes = np.dtype(id_type).itemsize
    file_sizes = (
        files.select("path", F.expr(f"length div {id_bytes}").alias("size"))
        .dropna()
        .distinct()
    )
    block_start = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    ).alias("block")
    blocks = materialize(
        file_sizes.where(F.col("size") > 0).select("*", block_start), "token-blocks"
    )
    # Block rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    n_partitions = max(
        blocks.count() // 16, files.sparkSession.sparkContext.defaultParallelism
    )
    scan_blocks = partial(_find_document_ends, end_id, np.dtype(id_type), block_tokens)
    schema = from_arrow_schema(_BLOCK_SCAN_SCHEMA).toDDL()
    scanned_blocks = materialize(
        map_batches(blocks.repartition(n_partitions), scan_blocks, schema), "separators"
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "path",
        "block",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "first_document"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    bounds = F.posexplode(
        F.arrays_zip(previous_ends.alias("before"), F.col("ends").alias("end"))
    )
    return (
        scanned_blocks.join(block_offsets, ["path", "block"])
        .select("path", "first_document", "open_end", bounds.alias("number", "bounds"))
        .select(
            "path",
            (F.col("first_document") + F.col("number")).alias("document"),
            (F.col("bounds.before") + 1).alias("start"),
            (F.col("bounds.end") - F.col("bounds.before") - 1).alias("n_tokens"),
            (~F.col("bounds.end").eqNullSafe(F.col("open_end"))).alias("terminated"),
        )
    )


def _find_document_ends(
    end_id: int, id_type: np.dtype, block_tokens: int, blocks: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets: separators, plus EOF if the file is unterminated."""
    for row in blocks.to_pylist():
        start = row["block"]
        stop = min(row["block"] + block_tokens, row["size"])
        with open_file(row["path"]) as file:
            content = file.read_at(
                (stop - start) * id_type.itemsize, start * id_type.itemsize
            )
        token_ids = np.frombuffer(content, id_type, stop - start)
        ends = start + np.flatnonzero(token_ids == end_id)
        if stop == row["size"] and token_ids[-1] != end_id:
            ends, row["open_end"] = np.append(ends, stop), stop
        if len(ends):
            row |= {"n_ends": len(ends), "last_end": ends[-1], "ends": ends}
            yield pa.RecordBatch.from_pylist([row], _BLOCK_SCAN_SCHEMA)
