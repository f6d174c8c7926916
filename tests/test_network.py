"""Test the graph algorithms against dense-matrix reference implementations."""

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparison import connect
from tripmill.operators.communities import find_communities
from tripmill.operators.graphs import follow_chains, page_rank, shortest_paths
from tripmill.queries import network, sql

TRIP_COUNTS_SQL = f"""
SELECT pulocationid, dolocationid, count(*) FROM {sql.CLEAN_TRIPS} WHERE {sql.HAS_ROUTE} GROUP BY ALL"""
LEG_TIMES_SQL = f"""
SELECT pulocationid, dolocationid, {sql.nearest_rank(f"({sql.DURATION_MICROS} + 999999) // 1000000", 50)}
FROM {sql.CLEAN_TRIPS} WHERE pulocationid <> dolocationid GROUP BY ALL HAVING count(*) >= 3"""
parametrize_tables = pytest.mark.parametrize("tables", ["small_tables", "awkward"])


def make_edges_df(spark, *edges):
    return make_df(spark, "src bigint, dst bigint, weight bigint", *edges)


def to_adjacency_matrix(edges, fill_value=0.0):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix


def reference_pagerank(weights):
    n_nodes = len(weights)
    out_degrees = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / n_nodes
    )
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )


@parametrize_tables
def test_flow_rank_matches_reference_page_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes, weights = to_adjacency_matrix(
        connect(data_dir).sql(TRIP_COUNTS_SQL).fetchall()
    )
    ids, scores, out_degrees, in_degrees = zip(
        *sorted(network.zone_flow_rank(spark, data_dir).collect())
    )
    assert list(ids) == nodes
    assert (out_degrees, in_degrees) == (
        tuple(weights.sum(axis=1)),
        tuple(weights.sum(axis=0)),
    )
    assert np.abs(scores - reference_pagerank(weights)).sum() < 1e-10


def test_page_rank_converges_with_cycles_dangling_nodes_and_disconnected_components(
    spark,
):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 4, 1), (7, 7, 2)]
    actual = (
        page_rank(make_edges_df(spark, *edges), tolerance=1e-6)
        .orderBy("node")
        .collect()
    )
    expected = reference_pagerank(to_adjacency_matrix(edges)[1])
    assert np.abs([row.score for row in actual] - expected).sum() < 1e-6


@parametrize_tables
def test_fastest_paths_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    legs = connect(data_dir).sql(LEG_TIMES_SQL).fetchall()
    nodes, costs = to_adjacency_matrix(
        [(a, b, seconds * 1000 + 1) for a, b, seconds in legs], np.inf
    )
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    direct_seconds = {leg[:2]: leg[2] for leg in legs}
    expected = [
        (
            nodes[a],
            nodes[b],
            *divmod(int(costs[a, b]), 1000),
            direct_seconds.get((nodes[a], nodes[b])),
        )
        for a, b in np.argwhere(np.isfinite(costs))
        if a != b
    ]
    assert (
        sorted(map(tuple, network.zone_fastest_paths(spark, data_dir).collect()))
        == expected
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges_df = make_edges_df(
        spark, (1, 2, 1), (2, 3, 1), (3, 4, 1), (1, 3, 2), (1, 4, 9), (4, 4, 1)
    )
    actual = {(row.src, row.dst): row[2:] for row in shortest_paths(edges_df).collect()}
    assert (actual[1, 3], actual[1, 4], actual[2, 4]) == (
        (2, 1, 2),
        (3, 2, 9),
        (2, 2, None),
    )
    assert len(actual) == 6


def test_shortest_paths_cover_all_pairs_in_long_path_graph(spark):
    edges_df = make_edges_df(spark, *((node, node + 1, 2) for node in range(9)))
    expected = {
        (a, b): (2 * (b - a), b - a) for a in range(10) for b in range(a + 1, 10)
    }
    assert {row[:2]: row[2:4] for row in shortest_paths(edges_df).collect()} == expected


def test_follow_chains_resolves_head_and_depth_of_every_node(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 9))]
    links_df = make_df(
        spark, "node bigint, previous bigint", *chain, (20, None), (30, 31), (31, None)
    )
    expected = [
        *((node, 0, node) for node in range(9)),
        (20, 20, 0),
        (30, 31, 1),
        (31, 31, 0),
    ]
    assert sorted(map(tuple, follow_chains(links_df).collect())) == expected


def test_follow_chains_accumulates_link_lengths(spark):
    chain = [(0, None, None), (1, 0, 2), (2, 1, 0), (3, 2, 5), (4, 3, 1), (5, 4, 8)]
    links_df = make_df(spark, "node bigint, previous bigint, length int", *chain)
    expected = [
        (node, 0, distance) for node, distance in enumerate([0, 2, 2, 7, 8, 16])
    ]
    assert sorted(map(tuple, follow_chains(links_df, "length").collect())) == expected


@parametrize_tables
def test_community_modularity_is_locally_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    connection = connect(data_dir)
    nodes, weights = to_adjacency_matrix(
        [e for e in connection.sql(TRIP_COUNTS_SQL).fetchall() if e[0] != e[1]]
    )
    weights += weights.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()
    boroughs = dict(connection.sql("SELECT locationid, borough FROM zones").fetchall())

    def one_hot_encode(labels):
        return np.array(
            [[node_label == label for label in set(labels)] for node_label in labels],
            dtype=float,
        )

    ids, labels, link_trips = zip(
        *sorted(network.zone_communities(spark, data_dir).collect())
    )

    assert (list(ids), link_trips) == (nodes, tuple(degrees))
    assert all(label == ids[labels.index(label)] for label in labels)
    membership = one_hot_encode(labels)
    borough_membership = one_hot_encode([boroughs.get(node) for node in nodes])
    community_modularity = membership.T @ modularity_matrix @ membership
    assert (
        community_modularity.trace()
        >= (borough_membership.T @ modularity_matrix @ borough_membership).trace()
        - 1e-12
    )
    assert (
        2 * (community_modularity - np.diag(community_modularity.diagonal())).max()
        < 0.002
    )
    affinity = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ membership
    assert (
        2 * (affinity - (affinity * membership).sum(axis=1, keepdims=True)).max()
        < 0.002
    )


@pytest.mark.parametrize(
    "tolerance", [0.002, 10], ids=["found", "taken from the known grouping"]
)
def test_bridged_triangles_form_two_communities(spark, tolerance):
    edges = [
        (1, 2, 5),
        (2, 3, 5),
        (3, 1, 5),
        (4, 5, 5),
        (5, 6, 5),
        (6, 4, 5),
        (3, 4, 1),
    ]
    known_labels_df = make_df(
        spark, "node bigint, label string", (1, "a"), (2, "a"), (3, "a"), (4, None)
    )
    communities_df = find_communities(
        make_edges_df(spark, *edges), known_labels_df, tolerance
    ).orderBy("node")
    assert [row.community for row in communities_df.collect()] == [1, 1, 1, 4, 4, 4]
