"""Modularity-based community detection in an undirected weighted graph.

Implements the local search of the Louvain method (Blondel et al. 2008) with joins and aggregations.
Nodes move to the neighbouring community with the highest modularity gain; once node moves stop
helping, whole communities are merged. Simultaneous moves can conflict, so a step is accepted only
if modularity increases, and is otherwise retried with fewer moves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize


class _MoveProposal(NamedTuple):
    """The best move per unit (node or community), with current modularity and expected gains."""

    moves: DataFrame
    modularity: float
    total_gain: float
    upward_gain: float
    best_unit: int


def find_communities(
    edges: DataFrame, baseline: DataFrame | None = None, tolerance: float = 0.002
) -> DataFrame:
    """Return each `node` with its `community` (the smallest node ID in it) and weighted `degree`.

    Args:
        edges: `src`, `dst` and `weight`; direction is ignored and self-loops are dropped.
        baseline: A known assignment (`node`, `label`) whose modularity the result must match or
            exceed. Nodes missing from it are treated as having a null label.
        tolerance: Convergence threshold. Any remaining node move or community merge improves
            modularity by less than this.
    """
    links = materialize(_symmetric_links(edges), "links")
    nodes = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    total_degree = links.agg(F.sum("weight")).first()[0]
    members = nodes.withColumn("community", F.col("node"))
    if not total_degree:
        return members

    search = _CommunitySearch(links, total_degree, tolerance)
    members, modularity = search.climb(materialize(members, "members"))
    if baseline is not None:
        labelled = nodes.join(baseline, "node", "left")
        baseline_members = materialize(
            _label_by_min_node(labelled, F.struct("label")), "members"
        )
        if search.propose(baseline_members, "node").modularity > modularity:
            members, _ = search.climb(baseline_members)
    return _label_by_min_node(members, F.col("community"))


class _CommunitySearch(NamedTuple):
    links: DataFrame
    total_degree: int
    tolerance: float

    def climb(self, members: DataFrame) -> tuple[DataFrame, float]:
        """Move nodes and merge communities until the modularity gain falls below the tolerance."""
        by_node = self.propose(members, "node")
        while True:
            # Read the current assignment from the materialized node moves to truncate lineage.
            members = by_node.moves.selectExpr(
                "unit AS node", "degree", "home AS community"
            )
            unit = "node" if by_node.total_gain >= self.tolerance else "community"
            proposal = by_node if unit == "node" else self.propose(members, unit)
            if proposal.total_gain < self.tolerance:
                return members, by_node.modularity
            for mask in _move_backoff_filters(proposal):
                by_node = self.propose(
                    _apply_moves(members, unit, proposal.moves, mask), "node"
                )
                if by_node.modularity > proposal.modularity + 1e-12:
                    break

    def propose(self, members: DataFrame, unit: str) -> _MoveProposal:
        """Find the best move for each node or each community, depending on `unit`."""
        sizes = members.groupBy("community").agg(F.sum("degree").alias("size"))
        with_size = broadcast_if_small(members.join(sizes, "community"))
        source = with_size.select(
            "node", unit, "community", "degree" if unit == "node" else "size"
        )
        source = source.toDF("src", "unit", "home", "degree")
        target = with_size.selectExpr("node AS dst", "community", "size")
        candidates = (
            self.links.join(source, "src")
            .join(target, "dst")
            .groupBy("unit", "home", "degree", "community", "size")
            .agg(F.sum("weight").alias("weight"))
        )
        is_current = F.col("community") == F.col("home")
        weight, degree, size = (
            F.col(n) / self.total_degree for n in ("weight", "degree", "size")
        )
        # A community keeps its internal edges when it moves, so there is no cost to leaving.
        current_score = (
            weight - degree * (size - degree) if unit == "node" else F.lit(0.0)
        )
        score = F.when(is_current, current_score).otherwise(weight - degree * size)
        candidate = F.struct(
            score.alias("pull"), F.struct("size", "community").alias("rank")
        )
        best = F.max(candidate)
        current = F.max(F.when(is_current, candidate))
        moves = materialize(
            candidates.groupBy("unit", "home", "degree").agg(
                best["rank"]["community"].alias("target"),
                (2 * (best["pull"] - current["pull"])).alias("gain"),
                (best["rank"] > current["rank"]).alias("upward"),
                F.max(F.when(is_current, weight - degree * size)).alias("modularity"),
            ),
            "moves",
        )
        summary = moves.selectExpr(
            "sum(modularity)",
            "sum(gain)",
            "sum(if(upward, gain, 0))",
            "max(struct(gain, unit)).unit",
        )
        return _MoveProposal(moves, *summary.first())


def _symmetric_links(edges: DataFrame) -> DataFrame:
    """Symmetrize edges and add zero-weight self-loops so a node's own community is a candidate."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .selectExpr(
            "stack(4, src, dst, weight, dst, src, weight, src, src, 0L, dst, dst, 0L)"
            " AS (src, dst, weight)"
        )
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _move_backoff_filters(proposal: _MoveProposal) -> list[Column]:
    """Return increasingly selective move filters, ending with the single best move.

    That last move is guaranteed to improve modularity. In each step, units move either only to
    larger or only to smaller communities, which prevents swaps.
    """
    upward = 2 * proposal.upward_gain >= proposal.total_gain
    eligible = (F.col("gain") > 0) & (F.col("upward") == upward)
    sampled = [
        eligible & (F.pmod(F.xxhash64("unit", "target"), step) == 0)
        for step in (2, 8, 64)
    ]
    return [eligible, *sampled, F.col("unit") == proposal.best_unit]


def _apply_moves(
    members: DataFrame, unit: str, moves: DataFrame, mask: Column
) -> DataFrame:
    community = (
        F.when(mask, F.col("target")).otherwise(F.col("home")).alias("community")
    )
    if unit == "node":
        return moves.select(F.col("unit").alias("node"), "degree", community)
    by_unit = members.withColumnRenamed("community", "unit")
    return by_unit.join(moves.select("unit", community), "unit").drop("unit")


def _label_by_min_node(members: DataFrame, group_key: Column) -> DataFrame:
    grouped = members.select("node", "degree", group_key.alias("group"))
    labels = grouped.groupBy("group").agg(F.min("node").alias("community"))
    return grouped.join(labels, "group").drop("group")
