"""Modularity-based community detection using a parallel variant of the Louvain method.

Modularity only rewards edge weight in excess of what the members' degrees predict by chance. This
prevents a large seller from merging the whole graph into one community, as label propagation would.
Each level assigns nodes to communities and contracts them into the next level's nodes (Blondel et
al., "Fast unfolding of communities in large networks", 2008).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.graphs import compose_labels, relabel_edges
from hammerlot.operators.joins import lookup
from hammerlot.session import discard, materialize, materialize_with_metrics

# Each level merges a fraction of the nodes, so reaching this limit indicates a convergence failure.
MAX_LEVELS = 200

# Two nodes that join each other's community simultaneously just swap labels. Each level therefore
# first moves nodes toward higher-volume communities, then re-evaluates a random 80% of the nodes.
MERGE_DIRECTION_CONDITION = "best.volume > volume OR (best.volume = volume AND best.draw > xxhash64(level, label))"
NODE_SAMPLE_CONDITION = "pmod(xxhash64(node, level), 5) > 0"


def _reassign_nodes(
    edges: DataFrame, assignments: DataFrame, total_weight: float, move_condition: str
) -> DataFrame:
    """Move nodes matching ``move_condition`` to the adjacent community that maximizes modularity."""
    volumes = assignments.groupBy("label").agg(*alias_columns(volume="sum(degree)"))
    nodes_with_volume = lookup(assignments, volumes, "label")
    community_weights = (
        lookup(
            edges,
            nodes_with_volume.selectExpr("node AS neighbour", "label", "volume"),
            "neighbour",
        )
        .groupBy("node", *alias_columns(option="label", option_volume="volume"))
        .agg(*alias_columns(tie="sum(weight)"))
    )
    move_gain = f"tie - degree * (option_volume / {total_weight})"
    stay_gain = f"own_tie - degree * ((volume - degree) / {total_weight})"
    candidate_fields = f"{move_gain} AS gain, xxhash64(level, option) AS draw, option, option_volume AS volume"
    return (
        lookup(community_weights, nodes_with_volume, "node")
        .groupBy("node", "degree", "level", "label", "volume")
        .agg(
            *alias_columns(
                own_tie="coalesce(sum(tie) FILTER (WHERE option = label), 0)",
                best=f"max(struct({candidate_fields})) FILTER (WHERE option != label)",
            )
        )
        .withColumn("would_gain", expr(f"(best.gain > {stay_gain}) IS TRUE"))
        .withColumn(
            "label", expr(f"if(would_gain AND ({move_condition}), best.option, label)")
        )
        .select("node", "degree", "level", "label", "would_gain")
    )


def detect_communities(edges: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected graph with edge ``weight``.

    Runs until no move improves modularity. Raises `RuntimeError` if it does not converge within
    ``max_levels``.
    """
    nodes, graph_metrics = materialize_with_metrics(
        edges.groupBy("node").agg(*alias_columns(degree="sum(weight)")),
        weight=expr("coalesce(sum(degree), 1)"),
    )
    levels = []
    for level in range(max_levels):
        singletons = nodes.selectExpr("*", f"{level} AS level", "node AS label")
        assignments, level_metrics = materialize_with_metrics(
            _reassign_nodes(
                edges, singletons, graph_metrics["weight"], MERGE_DIRECTION_CONDITION
            ),
            is_settled=expr("count_if(would_gain) = 0"),
        )
        if level_metrics["is_settled"]:
            return compose_labels([*levels, assignments])
        levels.append(
            materialize(
                _reassign_nodes(
                    edges, assignments, graph_metrics["weight"], NODE_SAMPLE_CONDITION
                )
            )
        )
        nodes = (
            levels[-1]
            .groupBy(*alias_columns(node="label"))
            .agg(*alias_columns(degree="sum(degree)"))
        )
        inter_community_edges = relabel_edges(edges, levels[-1]).filter(
            "node != neighbour"
        )
        superseded = [assignments, edges] if level else [assignments]
        edges = materialize(
            inter_community_edges.groupBy("node", "neighbour").agg(
                *alias_columns(weight="sum(weight)")
            )
        )
        discard(*superseded)
    raise RuntimeError(f"The communities did not settle within {max_levels} levels.")
