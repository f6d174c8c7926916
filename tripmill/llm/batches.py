"""Helpers for running vectorized functions on Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.shipping import ship_package

# Vectorized code uses tens of bytes per byte of text, and is fastest when data fits in CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    Each task holds several off-heap copies of a batch, in the JVM and in Python. Text batches reach
    the default limit of 64 MB, so the copies exceed a typical executor's memory overhead.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `chunk_bytes` of text, not counting each slice's last row."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)]))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch and return the batches it yields as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    prepare_session(df.sparkSession)
    return df.mapInArrow(_copy_function_name(map_partition, func), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Split each batch into chunks by the byte size of `text_col` and apply `func` to each."""

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[chunk]) for chunk in iter_chunks(batch[text_col], chunk_bytes)
        )

    return map_batches(df, _copy_function_name(map_batch, func), schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks sized by its first (text) input column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(columns[0], chunk_bytes):
                yield func(*(column[chunk] for column in columns))
            pa.default_memory_pool().release_unused()

    prepare_session(spark)
    return F.arrow_udf(_copy_function_name(apply, func), return_type)


def _copy_function_name(wrapper: Callable, func: Callable) -> Callable:
    """Copy the name of `func` to `wrapper` so that it appears in query plans."""
    wrapper.__name__ = getattr(func, "func", func).__name__
    return wrapper
