"""Write a corpus as seekable shards of token ids, and read back all or selected documents.

<folder>/shards/*.zst   documents sorted by ascending id; see `seekable`
<folder>/manifest       one Parquet row per shard, committed once all shards are complete
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import Ragged, gather, lengths_to_offsets, run_ranges
from tripmill.llm.batches import map_batches, iter_chunks, prepare_session
from tripmill.llm.documents import utf8
from tripmill.llm.seekable import Shard, write_shard
from tripmill.llm.tokenizing import (
    TOKENIZE_BATCH_BYTES,
    Encoder,
    LibraryEncoder,
    ids_array,
    ids_type,
)
from tripmill.sources.folders import Folder
from tripmill.sources.task_files import create_file, open_file

_MANIFEST_SCHEMA = (
    "shard string, first_id long, last_id long, n_documents long, n_tokens long"
)
_BATCH_TOKENS = 1 << 20


def write_token_shards(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_documents: int = 1 << 18,
    level: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each text with the tokenizers library, append `end_id`, and write it to a new folder.

    Every row is written, sorted by id with nulls last and ties broken by text hash. A null or empty
    text is stored as just `end_id`, and other columns are ignored. Each task encodes one id range
    and streams it into shards of at most `shard_documents` documents. Shard names are
    deterministic, so task retries reuse them.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    encoder = LibraryEncoder(tokenizer_path)
    id_bytes = (
        2 if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16 else 4
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    root = _shards_uri(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, broadcast_encoder.value, end_id)
        for shard_idx, first_doc in enumerate(documents):
            shard_name = f"{TaskContext.get().partitionId():07d}-{shard_idx:06d}.zst"
            with create_file(f"{root}/{shard_name}") as stream:
                docs_in_shard = chain(
                    [first_doc], islice(documents, shard_documents - 1)
                )
                write_shard(stream, docs_in_shard, id_bytes, level)
            yield _build_manifest_entry(root, shard_name)

    prepare_session(docs.sparkSession)
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")
        )
        # Salt with the source partition id so heavily duplicated rows can span several partitions.
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet((folder / "manifest").path)
    )


def read_token_shards(
    folder: Folder, requested_ids: DataFrame | None = None, *, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    If `requested_ids` is given, only the frames for the ids in its first column are read, once
    each; null and unknown ids produce no row. A frame checksum mismatch fails the job. With
    `packed`, `token_ids` is a single binary value of little-endian 32-bit integers.
    """
    manifest = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / "manifest").path
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.select("shard", start.alias("start"))
    if requested_ids is not None:
        shards = shards.join(_build_shard_requests(manifest, requested_ids), "shard")
    # Shard rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    n_partitions = max(manifest.count(), 1)
    return map_batches(
        shards.repartition(n_partitions),
        partial(_read_shards, _shards_uri(folder), packed),
        f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}",
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], TOKENIZE_BATCH_BYTES):
            doc_ids = batch["doc_id"][chunk].to_pylist()
            texts = batch["text"][chunk]
            for doc_id, tokens in zip(doc_ids, encoder.encode(texts)):
                yield doc_id, np.append(tokens, end_id)


def _build_manifest_entry(root: str, shard_name: str) -> pa.RecordBatch:
    with open_file(f"{root}/{shard_name}") as file:
        shard = Shard(file)
    return pa.record_batch(
        {
            "shard": [shard_name],
            "first_id": pa.array([pc.min(shard.doc_ids)]),
            "last_id": pa.array([pc.max(shard.doc_ids)]),
            "n_documents": [len(shard.doc_ids)],
            "n_tokens": shard.token_offsets[-1:],
        }
    )


def _build_shard_requests(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Group the requested ids by shard id range, in lists no longer than an Arrow batch."""
    # Safe to collect on the driver: one small row per file, like Spark's own file listing.
    ranges = manifest.filter(F.col("first_id").isNotNull()).toArrow().sort_by("shard")
    first_ids = ranges["first_id"].to_numpy()
    last_ids = ranges["last_id"].to_numpy()
    shard_names = ranges["shard"].combine_chunks()

    def route_to_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["doc_id"].to_numpy()
        starts = np.searchsorted(ids, first_ids)
        stops = np.searchsorted(ids, last_ids, "right")
        has_requests = starts < stops
        id_lists = gather(ids, starts[has_requests], stops[has_requests]).to_lists()
        yield pa.record_batch(
            {"shard": shard_names.filter(has_requests), "wanted": id_lists}
        )

    ids = (
        requested_ids.select(requested_ids[0].cast("long").alias("doc_id"))
        .dropna()
        .distinct()
        .sort("doc_id")
    )
    return map_batches(ids, route_to_shards, "shard string, wanted array<long>")


def _read_shards(
    root: str, packed: bool, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for request in batch.to_struct_array():
        with open_file(f"{root}/{request['shard']}") as file:
            shard = Shard(file)
            doc_indices = np.arange(len(shard.doc_ids))
            if "wanted" in request:
                doc_indices = np.flatnonzero(
                    pc.is_in(shard.doc_ids, request["wanted"].values)
                )
            lengths = np.diff(shard.token_offsets)
            for batch_start, batch_stop in zip(
                *run_ranges(shard.token_offsets[doc_indices] // _BATCH_TOKENS)
            ):
                batch_indices = doc_indices[batch_start:batch_stop]
                tokens = np.concatenate(
                    [shard.tokens(doc_idx) for doc_idx in batch_indices]
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids.take(batch_indices),
                        "start": request["start"].as_py()
                        + shard.token_offsets[batch_indices],
                        "n_tokens": lengths[batch_indices],
                        "token_ids": ids_array(
                            Ragged(tokens, lengths_to_offsets(lengths[batch_indices])),
                            packed,
                        ),
                    }
                )


def _shards_uri(folder: Folder) -> str:
    return (folder / "shards").escaped_uri()
