"""Graph algorithms implemented with DataFrame joins and aggregations.

A graph is an edge list from ``node`` to ``neighbour``; undirected graphs store each edge in both
directions. Neighbours are never collected into one row, so high-degree nodes need no special
handling. Each iteration is materialized before the next, so losing an executor costs at most one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.joins import lookup, union_by_name
from hammerlot.session import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

DAMPING = 0.85
PAGERANK_ITERATIONS = 20

MAX_LAYERS_PER_PLAN = 32


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        *(name for name in edges.columns if name not in ("node", "neighbour")),
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``label``."""
    for endpoint in ("node", "neighbour"):
        labelled = lookup(
            edges, labels.selectExpr(f"node AS {endpoint}", "label"), endpoint
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose the per-level mappings to resolve each first-level node to its final ``label``."""
    labels = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        joined = lookup(level, labels.toDF("label", "final"), "label", "left")
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``label`` identifying its connected component.

    Uses randomized contraction: each node merges into the minimum of itself and its neighbours
    under a new random order per iteration. This removes a constant fraction of the nodes, so even a
    long path takes few iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    levels = []
    for iteration in count():
        node_key, neighbour_key = (
            f"struct(xxhash64({iteration}, {endpoint}) AS draw, {endpoint} AS id)"
            for endpoint in ("node", "neighbour")
        )
        labels = edges.groupBy("node").agg(
            *alias_columns(label=f"min(least({node_key}, {neighbour_key})).id")
        )
        levels.append(materialize(labels))
        contracted, n_edges = materialize_with_count(
            relabel_edges(edges, levels[-1]).filter("node != neighbour").distinct()
        )
        if iteration:
            discard(edges)
        edges = contracted
        if n_edges == 0:
            discard(edges)
            return compose_labels(levels)


def shortest_path_lengths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``hops`` from each reachable ``node`` to its ``nearest`` source.

    Uses multi-source breadth-first search, breaking ties by smallest source id. The graph is
    undirected, so a layer's neighbours are in the same or an adjacent layer, and only the last two
    frontiers need to be checked for visited nodes.
    """
    frontier, frontier_size = materialize_with_count(
        sources.selectExpr("node", "0 AS hops", "node AS nearest")
    )
    layers = [frontier]
    previous_frontier = frontier.limit(0)
    while frontier_size:
        neighbours = edges.join(frontier, "node").selectExpr(
            "neighbour AS node", "hops + 1 AS hops", "nearest"
        )
        candidates = neighbours.groupBy("node").agg(
            *alias_columns(hops="min(hops)", nearest="min(nearest)")
        )
        unvisited = candidates.join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_with_count(unvisited)
        layers.append(frontier)
        if len(layers) > MAX_LAYERS_PER_PLAN:
            layers, old_layers = [materialize(union_by_name(layers))], layers
            discard(*old_layers[:-2])
    return union_by_name(layers)


def pagerank(
    edges: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank ``score`` and ``in_degree`` per ``node`` from distinct weighted edges.

    A score is the node's damped inflow plus a uniform base score. Scores sum to 1, so the base
    redistributes all rank not propagated along an edge, which also accounts for dangling nodes.
    """
    endpoints = edges.selectExpr("stack(2, node, 0, neighbour, 1) AS (node, is_head)")
    nodes, n_nodes = materialize_with_count(
        endpoints.groupBy("node").agg(*alias_columns(in_degree="sum(is_head)"))
    )
    out_weights = edges.groupBy("node").agg(*alias_columns(out_weight="sum(weight)"))
    transitions = materialize(
        lookup(edges, out_weights, "node").selectExpr(
            "node", "neighbour", f"{damping}D * weight / out_weight AS share"
        )
    )

    inflows, total_inflow = nodes.selectExpr("node", "0D AS inflow").limit(0), 0.0

    def build_score_expr() -> str:
        return f"({(1 - total_inflow) / max(n_nodes, 1)!r}D + coalesce(inflow, 0))"

    for _ in range(iterations):
        previous_inflows = inflows
        inflows, metrics = materialize_with_metrics(
            transitions.join(inflows, "node", "left")
            .groupBy(*alias_columns(node="neighbour"))
            .agg(*alias_columns(inflow=f"sum(share * {build_score_expr()})")),
            flowed=expr("coalesce(sum(inflow), 0)"),
        )
        total_inflow = metrics["flowed"]
        discard(previous_inflows)
    discard(transitions)
    return nodes.join(inflows, "node", "left").select(
        "node", *alias_columns(score=build_score_expr()), "in_degree"
    )


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each directed 3-cycle once, as arrays of its ``nodes`` and its edges' ``legs``.

    ``leg`` is an arbitrary edge attribute. Each cycle is found from its lowest-degree node, which
    is joined only to higher-degree neighbours. High-degree nodes have very few of those, which
    avoids a quadratic join over their neighbours.
    """
    degrees = (
        to_undirected(edges).groupBy("node").agg(*alias_columns(degree="count(*)"))
    )
    with_degrees = lookup(
        lookup(edges, degrees, "node"), degrees.toDF("neighbour", "other"), "neighbour"
    )
    oriented = materialize(
        with_degrees.selectExpr(
            *edges.columns,
            "degree < other OR (degree = other AND node < neighbour) AS ascends",
        )
    )
    outgoing = oriented.filter("ascends").selectExpr(
        "node AS a", "neighbour AS b", "leg AS ab"
    )
    incoming = oriented.filter("NOT ascends").selectExpr(
        "node AS c", "neighbour AS a", "leg AS ca"
    )
    closing = oriented.selectExpr("node AS b", "neighbour AS c", "leg AS bc")
    return (
        outgoing.join(incoming, "a")
        .join(closing, ["b", "c"])
        .selectExpr("array(a, b, c) AS nodes", "array(ab, bc, ca) AS legs")
    )
