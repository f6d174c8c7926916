"""Exact top-k maximum inner product search, using one KD-tree per shard of vectors."""

import io
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.arrays import Ragged
from tripmill.llm.batches import prepare_session
from tripmill.llm.kd_tree import LOWEST, KdTree, TopKCandidates
from tripmill.sources.scratch import materialize


def quantize(vector_col: str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    vector = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 11,
    leaf_size: int = 128,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, candidate id and `score`.

    Vectors hold integers and scores are exact, saturating at the limits of a 64-bit long. Ties go
    to the smaller id, and candidates with the query's own id are excluded. Rows with a null id,
    vector or component are dropped. Vectors of different lengths are zero-padded. Neither queries
    nor candidates are deduplicated. Other columns are ignored.

    Within each partition, candidates are indexed in trees of `shard_rows` rows and queries are
    grouped into blocks of `block_rows` rows. Each block first searches the largest shard. The kth
    scores become thresholds for searching all shards and tighten from shard to shard within a
    task, so later trees can be pruned starting at the root.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_session(queries.sparkSession)

    def pack_and_materialize(
        df: DataFrame, size: int, pack: partial[bytes], name: str
    ) -> DataFrame:
        vector = F.col(vector_col).cast("array<long>")
        valid_df = df.filter(F.col(id_col).isNotNull() & F.forall(vector, F.isnotnull))
        valid_df = valid_df.select(F.col(id_col).cast("long"), vector)
        packed = valid_df.mapInArrow(
            partial(_pack_in_groups, size, pack), f"{name} binary, size long"
        )
        return materialize(
            packed.withColumn(f"{name}_id", F.monotonically_increasing_id()), name
        )

    trees = pack_and_materialize(
        candidates, shard_rows, partial(_pack_tree, leaf_size), "tree"
    )
    blocks = pack_and_materialize(
        queries, block_rows, partial(_pack_block, floors=LOWEST), "block"
    ).drop("size")
    largest_tree_id = trees.agg(F.max_by("tree_id", "size")).first()[0]
    initial_pairs = _grid_cross_join(
        blocks, trees.filter(F.col("tree_id") == largest_tree_id)
    )
    blocks = initial_pairs.mapInArrow(
        partial(_update_score_thresholds, k), "block binary, block_id long"
    )
    matches = _grid_cross_join(materialize(blocks, "block"), trees).mapInArrow(
        partial(_emit_top_k, k),
        "block_id long, query long, query_id long, id long, score long",
    )
    rank_window = Window.partitionBy("block_id", "query").orderBy(F.desc("score"), "id")
    return (
        matches.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _grid_cross_join(blocks: DataFrame, trees: DataFrame) -> DataFrame:
    """Cross join on a task grid, replicating each block along a row and each tree down a column."""
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(blocks.count(), 1)
    n_trees = max(trees.count(), 1)
    n_rows = min(n_blocks, max(isqrt(n_partitions), n_partitions // n_trees))
    n_columns = min(n_trees, n_partitions // n_rows)

    def hash_bucket(n_buckets: int, id_col: str) -> Column:
        return F.pmod(F.hash(id_col), n_buckets)

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def partition_by_cell(df: DataFrame, row: Column, column: Column) -> DataFrame:
        keyed_df = df.select("*", row.alias("row"), column.alias("column"))
        return keyed_df.repartition(n_rows * n_columns, "row", "column")

    blocks = partition_by_cell(
        blocks, hash_bucket(n_rows, "block_id"), explode_buckets(n_columns)
    )
    trees = partition_by_cell(
        trees, explode_buckets(n_rows), hash_bucket(n_columns, "tree_id")
    )
    # A sort-merge join can spill a cell's trees to disk and keeps each block's pairs contiguous.
    return blocks.join(trees.hint("merge"), ["row", "column"]).select(
        "block_id", "block", "tree"
    )


def _pack_in_groups(
    size: int, pack: partial[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_group(rows: pa.RecordBatch) -> pa.RecordBatch:
        content = pack(rows[0].to_numpy(), _to_padded_matrix(Ragged.of_lists(rows[1])))
        return pa.record_batch({"content": [content], "size": [len(rows)]})

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        while len(rows) >= size:
            yield pack_group(rows[:size])
            rows = rows[size:]
        pending = [rows] if len(rows) else []
    yield from map(pack_group, pending)


def _to_padded_matrix(vectors: Ragged) -> np.ndarray:
    """Zero-pad the vectors into a matrix with the smallest signed dtype that fits their values."""
    lower_bound = min(vectors.values.min(initial=0), ~vectors.values.max(initial=0))
    matrix = np.zeros(
        (len(vectors), max(vectors.lengths.max(), 1)), np.min_scalar_type(lower_bound)
    )
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _search(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, dict, TopKCandidates]]:
    pairs = chain.from_iterable(batch.to_struct_array() for batch in batches)
    for block_id, block_pairs in groupby(pairs, lambda pair: pair["block_id"].as_py()):
        first_pair = next(block_pairs)
        block = _unpack(first_pair["block"])
        top_k = TopKCandidates(block["floors"], k)
        for pair in chain([first_pair], block_pairs):
            KdTree(**_unpack(pair["tree"])).search(
                block["ids"], block["vectors"], top_k
            )
        yield block_id, block, top_k


def _update_score_thresholds(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block, top_k in _search(k, batches):
        updated_block = _pack_block(block["ids"], block["vectors"], top_k.scores[:, -1])
        yield pa.record_batch({"block": [updated_block], "block_id": [block_id]})


def _emit_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block, top_k in _search(k, batches):
        query_indices, _ = filled_indices = np.nonzero(top_k.filled)
        yield pa.record_batch(
            {
                "block_id": np.full(len(query_indices), block_id),
                "query": query_indices,
                "query_id": block["ids"][query_indices],
                "id": top_k.ids[filled_indices],
                "score": top_k.scores[filled_indices],
            }
        )


def _pack_tree(leaf_size: int, ids: np.ndarray, vectors: np.ndarray) -> bytes:
    return _pack(**vars(KdTree.build(ids, vectors, leaf_size)))


def _pack_block(
    ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray | int
) -> bytes:
    return _pack(ids=ids, vectors=vectors, floors=np.broadcast_to(floors, len(ids)))


def _pack(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _unpack(content: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content.as_py())))
