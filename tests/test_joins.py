"""Test that salted joins match unsalted joins and mitigate key skew without AQE."""

import pytest
from pyspark.sql import functions as F

from tests.builders import bag
from tripmill.operators import joins
from tripmill.operators.joins import null_safe_join, salted_join
from tripmill.queries import revenue, silver

N_ROWS = 30_000


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_FILES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_for_null_duplicate_and_mixed_type_keys(
    spark, nothing_is_small, how
):
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key"
    df = spark.range(900, numPartitions=4).selectExpr("id % 50 AS value", key_expr)
    lookup_rows = [(7, "a"), (7, "a"), (7, "b"), (None, "c"), (10, "d"), (2**40, "e")]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, name string")

    salted_df, unsalted_df = (
        join(df, lookup_df, ["key"], how) for join in (salted_join, null_safe_join)
    )

    assert salted_df.dtypes == unsalted_df.dtypes
    assert bag(salted_df) == bag(unsalted_df)


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_salted_join_spreads_skewed_key_across_partitions(
    spark, nothing_is_small, configure, value
):
    configure("spark.sql.shuffle.partitions", "32")
    df = spark.range(N_ROWS, numPartitions=32)
    df = df.selectExpr("if(id % 3 = 0, 0, id) AS key", f"{value} AS value")
    lookup_df = spark.range(N_ROWS).toDF("key")

    assert max_partition_size(null_safe_join(df, lookup_df, ["key"])) >= N_ROWS / 3
    assert max_partition_size(salted_join(df, lookup_df, ["key"])) < N_ROWS / 10


def test_salted_join_handles_empty_inputs(spark, nothing_is_small):
    df = spark.range(5).toDF("key")
    empty_df = df.limit(0)
    assert salted_join(empty_df, df, ["key"]).count() == 0
    assert salted_join(df, empty_df, ["key"], "left").count() == 5
    assert salted_join(df, df, ["key"], counted=empty_df).count() == 5


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    "query",
    [
        revenue.match_fare_reversals,
        revenue.net_revenue_by_day,
        silver.silver_apply_corrections,
    ],
)
def test_query_results_are_unchanged_with_broadcast_disabled(
    spark, small_tables, request, query
):
    expected = bag(query(spark, small_tables))
    request.getfixturevalue("nothing_is_small")
    assert expected and bag(query(spark, small_tables)) == expected
