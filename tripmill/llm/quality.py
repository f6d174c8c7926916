"""Document quality scoring with a factorization machine.

A document's features are its hashed words, structural statistics, and any metadata columns.
The model learns a weight per feature plus low-rank pairwise interactions, so that, for example,
a high uppercase ratio can matter more in a long text than in a short one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripmill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    run_start_mask,
    run_ranges,
)
from tripmill.llm.batches import make_text_udf
from tripmill.llm.documents import utf8
from tripmill.llm.factorization import FactorizationMachine, SparseRows
from tripmill.llm.words import Words

# Byte classes whose ratios are used as features. Symbols and control bytes form one extra class.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_N_STATISTICS = _N_BYTE_CLASSES + 6
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the preprocessing parameters used to train it."""

    machine: FactorizationMachine
    means: np.ndarray
    deviations: np.ndarray
    n_buckets: int
    metadata_cols: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata_cols: Sequence[str] = (),
    *,
    sample_rows: int = 8_000,
    n_buckets: int = 1 << 13,
    rank: int = 8,
    steps: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a binary classifier on at most `sample_rows` documents labelled 0 or 1.

    Rows are sampled by id hash, so the sample does not depend on partitioning. Features are
    collected to the driver instead of text, with at most `n_buckets` word features per row. Null
    ids and null labels are ignored. Multiple labels for an id are averaged, and documents are
    deduplicated by id. With no labelled documents, the model scores everything 0.5.
    """
    doc_id = F.col(id_col).alias("id")
    sampled_labels = (
        labels.select(doc_id, F.col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(sample_rows)
    )
    metadata = _hash_metadata(docs, metadata_cols)
    inputs = F.struct(utf8(text_col).alias("text"), metadata.alias("metadata"))
    features_udf = make_text_udf(
        docs.sparkSession,
        partial(_feature_lists, n_buckets),
        "features array<int>, values array<float>",
    )
    sample = (
        docs.select(doc_id, inputs.alias("inputs"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select(
            "id", "label", features_udf("inputs.text", "inputs.metadata").alias("row")
        )
        .select("id", "label", "row.*")
        .toArrow()
        .sort_by("id")
    )
    arrays = (
        Ragged.of_lists(sample[name].combine_chunks())
        for name in ("features", "values")
    )
    rows = SparseRows(*arrays)
    statistics = (
        rows.values.values[_statistic_indices(rows)]
        if len(sample)
        else np.zeros((1, 1))
    )
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), 0.02)
    rows = _standardize(rows, means, stddevs)
    classifier = FactorizationMachine.fit(
        rows, sample["label"].to_numpy(), _N_STATISTICS + 2 * n_buckets, rank, steps
    )
    return QualityModel(classifier, means, stddevs, n_buckets, tuple(metadata_cols))


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability that the full text has label 1.

    The score depends only on the text and the model's metadata columns, so duplicate rows get the
    same score. Null text is treated as empty, and null metadata as an ordinary category. Runtime
    is linear in the text length, the model size is fixed, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        local_model = broadcast_model.value
        rows = _extract_features(local_model.n_buckets, texts, metadata)
        rows = _standardize(rows, local_model.means, local_model.deviations)
        return pa.array(local_model.machine.probabilities(rows))

    score_udf = make_text_udf(docs.sparkSession, score_batch, "double")
    return docs.withColumn(
        "score", score_udf(utf8(text_col), _hash_metadata(docs, model.metadata_cols))
    )


def _hash_metadata(docs: DataFrame, names: Sequence[str]) -> Column:
    """Hash each column's value, binning numbers by sign and base-2 order of magnitude first."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        return F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))

    return F.array(
        *(F.xxhash64(F.lit(name), to_category(name)) for name in names)
    ).cast("array<long>")


def _feature_lists(
    n_buckets: int, texts: pa.Array, metadata: pa.ListArray
) -> pa.StructArray:
    rows = _extract_features(n_buckets, texts, metadata)
    arrays = [rows.features.to_lists(), rows.values.to_lists()]
    return pa.StructArray.from_arrays(arrays, ["features", "values"])


def _extract_features(
    n_buckets: int, texts: pa.Array, metadata: pa.ListArray
) -> SparseRows:
    """Build sparse feature rows: statistics, then metadata, then square-root term frequencies."""
    words = Words.of(texts)
    hashes = words.hashes()
    word_rows = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)
    flat_indices = np.sort(
        word_rows * n_buckets + (hashes % np.uint64(n_buckets)).view(np.int64)
    )
    run_starts, run_stops = run_ranges(flat_indices)
    rows, buckets = np.divmod(flat_indices[run_starts], n_buckets)
    term_frequencies = (run_stops - run_starts) / n_words[rows]

    metadata_buckets = metadata.flatten().to_numpy().reshape(len(texts), -1) % n_buckets
    n_fixed = _N_STATISTICS + metadata_buckets.shape[1]
    offsets = lengths_to_offsets(n_fixed + np.bincount(rows, minlength=len(texts)))
    features = np.zeros(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    fixed_indices = offsets[:-1, None] + np.arange(n_fixed)
    stat_indices, metadata_indices = np.hsplit(fixed_indices, [_N_STATISTICS])
    word_indices = expand_ranges(offsets[:-1] + n_fixed, offsets[1:])
    features[stat_indices] = np.arange(_N_STATISTICS)
    features[metadata_indices] = _N_STATISTICS + metadata_buckets
    features[word_indices] = _N_STATISTICS + n_buckets + buckets
    values[stat_indices] = np.hstack(
        [_byte_class_ratios(texts), _word_statistics(words, hashes)]
    )
    values[word_indices] = np.sqrt(term_frequencies)
    return SparseRows(Ragged(features, offsets), Ragged(values, offsets))


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    data = Ragged.of_bytes(texts)
    bins = (
        np.repeat(np.arange(len(data)) * _N_BYTE_CLASSES, data.lengths)
        + byte_to_class[data.values]
    )
    counts = np.bincount(bins, minlength=len(data) * _N_BYTE_CLASSES).reshape(
        -1, _N_BYTE_CLASSES
    )
    return counts / np.maximum(data.lengths, 1)[:, None]


def _word_statistics(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute word count, word length and repetition statistics for each text."""
    word_rows = offsets_to_row_indices(words.offsets)
    n_words = np.diff(words.offsets)
    lengths = words.letters.lengths

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, word_values, len(n_words)) / np.maximum(
            n_words, 1
        )

    def duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        return mean_per_text(
            ~run_start_mask(np.sort(word_rows << 40 | (keys >> 24).view(np.int64)))
        )

    prev_hashes = np.roll(hashes, 1) * ~run_start_mask(word_rows)
    columns = (
        np.log1p(n_words),
        mean_per_text(np.log(lengths)),
        mean_per_text(lengths == 1),
        mean_per_text(hashes == prev_hashes),
        duplicate_ratio(hashes),
        duplicate_ratio(hashes * np.uint64(3) + prev_hashes),
    )
    return np.column_stack(columns)


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.values.offsets[:-1, None] + np.arange(_N_STATISTICS)


def _standardize(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    """Return the rows with their statistics converted to clipped z-scores."""
    values = rows.values.values.copy()
    stat_indices = _statistic_indices(rows)
    z_scores = (values[stat_indices] - means) / stddevs
    values[stat_indices] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return SparseRows(rows.features, Ragged(values, rows.values.offsets))
