"""Tests for factorisation machine correctness and quality classifier accuracy on held-out data."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tripmill.llm import queries
from tripmill.llm.arrays import Ragged
from tripmill.llm.factorization import FactorizationMachine, SparseRows
from tripmill.llm.quality import fit_quality_model, score_quality
from tripmill.queries.inputs import read_table

FEATURES = [[0, 2, 3, 4], [1], [4, 1]]
VALUES = [[1.0, -2.0, 0.5, 0.3], [3.0], [0.2, 0.7]]
ROWS = SparseRows(
    Ragged.of_lists(pa.array(FEATURES)), Ragged.of_lists(pa.array(VALUES))
)


def make_random_model():
    rng = np.random.default_rng(1)
    return FactorizationMachine(
        *(rng.normal(0, 0.4, shape) for shape in (1, 5, (3, 5)))
    )


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    model = make_random_model()
    for features, values, actual in zip(FEATURES, VALUES, model.probabilities(ROWS)):
        margin = model.bias[0] + model.weights[features] @ values
        for (i, x), (j, y) in combinations(zip(features, values), 2):
            margin += model.factors[:, i] @ model.factors[:, j] * x * y
        assert actual == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradients_match_finite_differences():
    model = make_random_model()
    labels = np.array([1.0, 0.0, 1.0])

    def log_loss():
        return -np.log(1 - np.abs(model.probabilities(ROWS) - labels)).mean()

    for parameter, gradient in zip(vars(model).values(), model.gradients(ROWS, labels)):
        for index in np.ndindex(parameter.shape):
            base_loss = log_loss()
            parameter[index] += 1e-7
            assert (log_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_interaction_between_word_and_genre(spark):
    rows = [
        (n, ["dense", "light"][n % 2], ["cake", "prose"][n // 2 % 2])
        for n in range(200)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, genre string")
    label_col = ((F.col("text") == "dense") == (F.col("genre") == "prose")).cast("int")
    labels_df = docs.select("doc_id", label_col.alias("quality"))
    model = fit_quality_model(docs, labels_df, metadata_cols=["genre"])
    assert (
        score_quality(docs, model)
        .filter(F.abs(F.col("score") - label_col) > 0.2)
        .isEmpty()
    )


def test_held_out_accuracy_meets_threshold_for_each_class(spark, medium_tables):
    scores_df = queries.quality_scores(spark, medium_tables)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    accuracy_by_label = (
        held_out_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(accuracy_by_label) == 2
    assert all(accuracy >= 0.9 for _, accuracy in accuracy_by_label)


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, small_tables
):
    docs, labels_df = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    modified_df = docs.withColumns(
        {"lang": F.lit("xx"), "source": F.lit(None)}
    ).repartition(5)

    def collect_scores(docs, labels_df):
        return dict(
            queries.with_quality_score(docs, labels_df)
            .select("doc_id", "score")
            .collect()
        )

    expected = collect_scores(docs, labels_df)
    assert collect_scores(
        modified_df, labels_df.withColumn("quality", flipped_label)
    ) == pytest.approx(expected)


def test_scores_all_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(300_000, 1), "twice", "twice"]
    docs = make_documents_df(spark, texts, [*range(len(texts) - 3), None, 1, 1])
    size_col = F.array(*map(F.lit, [None, float("nan"), float("-inf"), 5.0]))[
        F.col("doc_id") % 4
    ]
    docs = docs.withColumns(
        {"size": size_col, "score": F.lit("stale"), "label": F.lit("mine")}
    )
    rows = [(0, 0), (1, 0), (1, 1), (3, None), (None, 1), (4, 1), (99, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")

    model = fit_quality_model(
        docs, labels_df, metadata_cols=["size"], sample_rows=2, steps=20
    )
    scored_rows = score_quality(docs, model).collect()

    assert len(scored_rows) == len(texts)
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)
    untrained_scores_df = score_quality(
        docs, fit_quality_model(docs, labels_df.limit(0))
    )
    assert {row.score for row in untrained_scores_df.collect()} == {0.5}
