"""Trust scoring and collusion detection on the trading and feedback graphs."""

from pyspark.sql import DataFrame

from hammerlot.functions.money import MONEY_TOTAL_TYPE
from hammerlot.functions.rules import alias_columns
from hammerlot.operators import graphs
from hammerlot.operators.communities import detect_communities
from hammerlot.operators.intake import HIGHEST_RATING
from hammerlot.operators.joins import lookup
from hammerlot.session import materialize

MIN_TOP_RATED_ORDERS = 2
MIN_RING_SIZE = 3
MIN_ENDORSEMENT_RATING = 4


def _build_sales_edges(orders: DataFrame) -> DataFrame:
    return orders.selectExpr("seller_id AS node", "buyer_id AS neighbour", "price")


def _build_trading_graph(orders: DataFrame) -> DataFrame:
    """Build the undirected graph of trading partners, with edges weighted by order count."""
    grouped_edges = graphs.to_undirected(_build_sales_edges(orders)).groupBy(
        "node", "neighbour"
    )
    return materialize(grouped_edges.agg(*alias_columns(weight="count(*)")))


def find_feedback_rings(
    feedback: DataFrame, min_size: int = MIN_RING_SIZE
) -> DataFrame:
    """Find the members of groups connected by repeated, mutual top ratings."""
    top_rating_edges = (
        feedback.filter(f"rating = {HIGHEST_RATING} AND author_id != target_id")
        .groupBy(*alias_columns(node="author_id", neighbour="target_id"))
        .agg(*alias_columns(n_orders="count(DISTINCT order_id)"))
        .filter(f"n_orders >= {MIN_TOP_RATED_ORDERS}")
    )
    mutual_pairs = (
        graphs.to_undirected(top_rating_edges)
        .groupBy("node", "neighbour")
        .count()
        .filter("count = 2")
    )
    edges = materialize(mutual_pairs.drop("count"))
    members = materialize(
        edges.groupBy("node")
        .agg(*alias_columns(n_links="count(*)"))
        .join(graphs.connected_components(edges), "node")
    )
    rings = (
        members.groupBy("label")
        .agg(
            *alias_columns(
                ring_id="min(node)",
                ring_size="count(*)",
                ring_links="sum(n_links) DIV 2",
            )
        )
        .filter(f"ring_size >= {min_size}")
    )
    return lookup(members, rings, "label").selectExpr(
        "node AS user_id", "ring_id", "ring_size", "ring_links", "n_links"
    )


def compute_trust_rank(
    feedback: DataFrame, iterations: int = graphs.PAGERANK_ITERATIONS
) -> DataFrame:
    """Run PageRank over high ratings, so endorsements from trusted users carry more weight."""
    endorsements = (
        feedback.filter(
            f"rating >= {MIN_ENDORSEMENT_RATING} AND author_id != target_id"
        )
        .groupBy(*alias_columns(node="author_id", neighbour="target_id"))
        .agg(*alias_columns(weight="count(*)"))
    )
    return graphs.pagerank(materialize(endorsements), iterations).selectExpr(
        "node AS user_id", "score AS trust", "in_degree AS n_endorsers"
    )


def compute_hops_from_flagged(flagged_users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each reachable user's hop count to the nearest flagged user in the trading graph."""
    distances = graphs.shortest_path_lengths(
        flagged_users.toDF("node"), _build_trading_graph(orders)
    )
    return distances.selectExpr(
        "node AS user_id", "hops", "nearest AS nearest_flagged_id"
    )


def find_circular_trades(orders: DataFrame) -> DataFrame:
    """Find three-user cycles in the sales graph, each listed starting from its smallest user id.

    ``round_trip`` is the amount that flowed around the full cycle: the smallest of its edge totals.
    """
    edges = _build_sales_edges(orders).groupBy("node", "neighbour")
    edges = edges.agg(
        *alias_columns(leg="struct(count(*) AS n_orders, sum(price) AS paid)")
    )
    rotated_ids_sql = (
        "slice(concat(nodes, nodes), int(array_position(nodes, array_min(nodes))), 3)"
    )
    cycles = graphs.find_directed_triangles(materialize(edges)).select(
        *alias_columns(ids=rotated_ids_sql), "legs"
    )
    return cycles.selectExpr(
        "ids[0] AS first_id",
        "ids[1] AS second_id",
        "ids[2] AS third_id",
        "legs[0].n_orders + legs[1].n_orders + legs[2].n_orders AS n_orders",
        f"CAST(legs[0].paid + legs[1].paid + legs[2].paid AS {MONEY_TOTAL_TYPE}) AS total_price",
        f"CAST(array_min(legs.paid) AS {MONEY_TOTAL_TYPE}) AS round_trip",
    )


def detect_trading_communities(orders: DataFrame) -> DataFrame:
    """Assign each buyer and seller to the community they mostly trade in.

    A community is identified by its smallest user id. ``n_orders_inside`` counts the user's orders
    with other members, and ``community_inside_share`` is the share of such orders over all members.
    """
    edges = _build_trading_graph(orders)
    labels = materialize(detect_communities(edges))
    labeled_edges = lookup(edges, labels.toDF("neighbour", "other"), "neighbour")
    labeled_edges = lookup(labeled_edges, labels, "node")
    members = materialize(
        labeled_edges.groupBy("node", "label").agg(
            *alias_columns(
                n_orders="sum(weight)",
                n_orders_inside="sum(if(label = other, weight, 0))",
            )
        )
    )
    communities = members.groupBy("label").agg(
        *alias_columns(
            community_id="min(node)",
            community_size="count(*)",
            community_inside_share="sum(n_orders_inside) / sum(n_orders)",
        )
    )
    return lookup(members, communities, "label").selectExpr(
        "node AS user_id",
        "community_id",
        "community_size",
        "n_orders",
        "n_orders_inside",
        "community_inside_share",
    )
