"""PageRank, shortest paths and chains as iterative joins. Edges have `src`, `dst` and `weight`."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small, union_all
from tripmill.sources.scratch import materialize

_CONVERGENCE_CHECK_INTERVAL = 8


def node_weights(edges: DataFrame) -> DataFrame:
    """Return each `node` with its weighted out-degree and in-degree."""
    ends = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, out, incoming)"
    )
    return ends.groupBy("node").agg(
        F.sum("out").alias("weight_out"), F.sum("incoming").alias("weight_in")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `node_weights` with each node's PageRank `score`, to an L1 error below `tolerance`.

    Teleportation is uniform, including from dangling nodes. The teleported mass therefore only
    scales the result, so each iteration can add 1 to every node and avoid a global aggregation.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(node_weights(edges), "nodes")
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = edges.join(nodes, F.col("src") == F.col("node")).select(
        "src", "dst", (damping * F.col("weight") / F.col("weight_out")).alias("share")
    )
    # A zero-weight self-loop keeps each node in the result and carries its previous score forward.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    links = materialize(transitions.union(self_loops), "links")

    update_aggs = [
        F.expr("1 + sum(score * share) AS score"),
        F.expr("max(if(src = dst, score, NULL)) AS previous"),
        F.expr("max(if(src = dst, is_dead_end, NULL)) AS is_dead_end"),
    ]
    scores = nodes.selectExpr(
        "node AS src", f"{1 / (1 - damping)}D AS score", "weight_out = 0 AS is_dead_end"
    )
    while True:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            scores = (
                scores.join(links, "src")
                .groupBy(F.expr("dst AS src"))
                .agg(*update_aggs)
            )
        scores = materialize(scores, "scores")
        total, non_dangling_total, residual = scores.selectExpr(
            "sum(score)", "sum(if(is_dead_end, 0, score))", "sum(abs(score - previous))"
        ).first()
        if 2 * residual / total * damping <= tolerance * (1 - damping):
            normalized = scores.selectExpr("src AS node", f"score / {total}D AS score")
            return nodes.join(normalized, "node")
        # Rescale so that the mass lost to teleportation equals the mass added per iteration.
        scale = node_count / (total - damping * non_dangling_total)
        scores = scores.withColumn("score", F.col("score") * scale)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` for each connected node pair. Weights must be non-negative.

    `hops` is the fewest edges that achieve that distance, and `direct` is the weight of the pair's
    direct edge, if any. Each iteration extends only the frontier (the pairs improved by the last
    one) and materializes only its own improvements. The search ends when the frontier is empty.
    """
    edges = materialize(edges.filter(F.col("src") != F.col("dst")), "edges")
    next_edges = broadcast_if_small(edges).selectExpr(
        "src AS dst", "dst AS next", "weight"
    )
    paths = frontier = edges.selectExpr("src", "dst", "weight AS distance", "1 AS hops")
    while not frontier.isEmpty():
        candidates = (
            frontier.join(next_edges, "dst")
            .filter(F.col("src") != F.col("next"))
            .groupBy("src", F.col("next").alias("dst"))
            .agg(
                F.expr("min(distance + weight) AS distance"),
                F.expr("max(hops) + 1 AS hops"),
            )
        )
        known_paths = broadcast_if_small(paths).toDF(
            "origin", "target", "earlier", "earlier_hops"
        )
        not_shorter = F.expr("src = origin AND dst = target AND distance >= earlier")
        frontier = materialize(
            candidates.join(known_paths, not_shorter, "anti"), "paths"
        )
        paths = paths.union(frontier)
    return paths.groupBy("src", "dst").agg(
        F.min("distance").alias("distance"),
        F.max("hops").alias("hops"),
        F.min(F.when(F.col("hops") == 1, F.col("distance"))).alias("direct"),
    )


def follow_chains(links: DataFrame, length_col: str | None = None) -> DataFrame:
    """Return each `node` with the `head` of its chain and its distance from it in `steps`.

    `links` maps each node to its `previous` node (null for a head) and must be acyclic. Pointer
    jumping doubles the hops covered per iteration, so a chain of a thousand nodes takes ten joins.
    A resolved node is materialized once and afterwards used only for lookups.

    Each link counts as one step, or as the value of `length_col` if given.
    """
    is_head = F.col("previous").isNull()
    chains = links.select(
        "node",
        F.coalesce("previous", "node").alias("head"),
        F.when(is_head, 0)
        .otherwise(F.col(length_col) if length_col else 1)
        .alias("steps"),
        F.when(is_head, 0).otherwise(1).alias("hops"),
    )
    resolved = []
    for iteration in count():
        chains = materialize(chains, "chains")
        is_unresolved = F.col("hops") == 2**iteration
        all_nodes = union_all([*resolved, chains])
        unresolved = chains.filter(is_unresolved)
        if unresolved.isEmpty():
            return all_nodes.drop("hops")
        resolved.append(chains.filter(~is_unresolved))
        ancestors = all_nodes.toDF("head", "further", "more_steps", "more_hops")
        chains = unresolved.join(ancestors, "head").selectExpr(
            "node",
            "further AS head",
            "steps + more_steps AS steps",
            "hops + more_hops AS hops",
        )
