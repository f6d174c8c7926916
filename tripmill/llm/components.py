"""Distributed connected components for graphs that are too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import salted_join
from tripmill.sources.scratch import materialize


def assign_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Replace each node with its component's representative. `edges` has columns `a` and `b`.

    Uses randomized contraction. Each iteration draws a new random order and maps every node to its
    hub, the first in that order among the node and its neighbours. Nodes sharing a hub are merged,
    so even a long chain shrinks by a constant factor. Hubs are selected by aggregation, so no task
    needs to hold a whole component. The mappings are then composed in reverse order, so that `df`
    is joined only once.
    """
    hub_mappings = []
    while not (edges := _distinct_edges(edges)).isEmpty():
        hubs = materialize(_select_hubs(edges, seed=len(hub_mappings)), "hubs")
        hub_mappings.append(hubs)
        edges = _replace_with_hubs(
            _replace_with_hubs(edges, "a", hubs), "b", hubs, counted=edges
        )
    if not hub_mappings:
        return df
    final_hubs = hub_mappings.pop()
    for hubs in reversed(hub_mappings):
        final_hubs = materialize(
            _replace_with_hubs(hubs, "hub", final_hubs), "final-hubs"
        )
    return _replace_with_hubs(df, node_col, final_hubs)


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _distinct_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return materialize(pairs.filter(F.col("a") != F.col("b")).distinct(), "links")


def _select_hubs(edges: DataFrame, seed: int) -> DataFrame:
    order_a, order_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(order_a < order_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(order_a, order_b).alias("order"),
    )
    return candidates.groupBy("node").agg(F.min_by("first", "order").alias("hub"))


def _replace_with_hubs(
    df: DataFrame, node_col: str, hubs: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Replace each node with its hub, leaving unmatched nodes unchanged."""
    joined = salted_join(
        df, hubs.toDF(node_col, "_hub"), [node_col], "left", counted=counted
    )
    return joined.withColumn(node_col, F.coalesce("_hub", node_col)).drop("_hub")
