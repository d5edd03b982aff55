import random
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from hammerlot.operators import graphs, networks
from hammerlot.plans.safety import trading_communities
from tests.support import create_inferred_df, run_duckdb_query, collect_sorted_rows


def create_undirected_edges(spark, edges):
    return graphs.to_undirected(create_inferred_df(spark, "node neighbour", edges))


def collect_components(node_labels):
    components = {}
    for node, label in node_labels:
        components.setdefault(label, set()).add(node)
    return sorted(components.values(), key=min)


def test_connected_components_on_long_chain_and_star(spark):
    chain, star = range(300), range(1000, 1200)
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), (5000, 5001)]
    labels = graphs.connected_components(create_undirected_edges(spark, edges))
    assert collect_components(collect_sorted_rows(labels)) == [
        set(chain),
        set(star),
        {5000, 5001},
    ]


def test_shortest_paths_break_ties_by_smallest_source_id(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_LAYERS_PER_PLAN", 2)
    edges_df = create_undirected_edges(
        spark, [*pairwise([9, 1, 2, 3, 4, 5, 8]), (20, 21)]
    )
    distances = graphs.shortest_path_lengths(
        create_inferred_df(spark, "node", [(9,), (8,), (30,)]), edges_df
    )
    assert collect_sorted_rows(distances) == [
        *[(1, 1, 9), (2, 2, 9), (3, 3, 8), (4, 2, 8), (5, 1, 8)],
        *[(8, 0, 8), (9, 0, 9), (30, 0, 30)],
    ]


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 2), (4, 3, 1)]
    adjacency = np.zeros((5, 5))
    for node, neighbour, weight in edges:
        adjacency[node, neighbour] = weight
    adjacency[3] = 1
    expected_scores = np.full(5, 0.2)
    for _ in range(7):
        expected_scores = 0.03 + 0.85 * expected_scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    result = graphs.pagerank(
        create_inferred_df(spark, "node neighbour weight", edges), iterations=7
    )
    assert [
        score for _, score in collect_sorted_rows(result, "node", "score")
    ] == pytest.approx(expected_scores)


def test_directed_triangles_match_brute_force(spark):
    edges = set(random.Random(0).sample(list(permutations(range(25), 2)), 120))
    edges |= {edge for node in range(1, 25) for edge in [(0, node), (node, 0)]}
    edges_df = create_inferred_df(
        spark, "node neighbour leg", [(*edge, 0) for edge in edges]
    )

    triangles = [
        min(tuple(nodes[offset:] + nodes[:offset]) for offset in range(3))
        for (nodes,) in collect_sorted_rows(
            graphs.find_directed_triangles(edges_df), "nodes"
        )
    ]
    assert sorted(triangles) == [
        (a, b, c)
        for a, b, c in permutations(range(25), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]


def test_hub_seller_does_not_merge_communities(spark):
    cliques = [set(range(start, start + 10)) for start in (10, 20, 30, 40)]
    sales = [pair for clique in cliques for pair in combinations(clique, 2)]
    sales += [(1, buyer) for buyer in range(10, 50)]
    orders = create_inferred_df(
        spark, "seller_id buyer_id price", [(*sale, 1) for sale in sales]
    )
    communities = networks.detect_trading_communities(orders).filter("user_id != 1")
    assert (
        collect_components(collect_sorted_rows(communities, "user_id", "community_id"))
        == cliques
    )


def test_sample_communities_have_high_internal_trade_share_and_modularity(
    spark, sample_dir
):
    metrics_sql = """
        SELECT sum(inside) / sum(total) AS inside_share,
               inside_share - sum(total ** 2) / sum(total) ** 2 AS modularity
        FROM (SELECT sum(n_orders) AS total, sum(n_orders_inside) AS inside
              FROM result GROUP BY community_id)
    """
    result = trading_communities(spark, sample_dir).toArrow()
    [metrics] = run_duckdb_query(sample_dir, metrics_sql, result=result).to_pylist()
    assert metrics["inside_share"] > 0.6
    assert metrics["modularity"] > 0.55
