"""Recommend open auctions to each bidder.

Auctions end within weeks, so preferences are learned over longer-lived *facets*. Every item has
three: its category, its seller and the whole site. A user's score for an item is the maximum, over
these facets, of the probability that their next bid is in the facet times the item's share of the
facet's demand.

A user's top items are therefore among the top-ranked items of the facets they have bid in, after
skipping excluded items. Scoring only these candidates gives the exact top k without a cross join
of users and items.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.joins import lookup, repartition_for_fanout
from hammerlot.operators.ordered import count_aggregate, scan, top_k_per_key
from hammerlot.session import materialize

N_RECOMMENDATIONS = 10

# Subtracted from each user's item count per facet, since a single interaction is mostly noise.
DISCOUNT = 0.75
# The probability that a bid is unrelated to the bidder's history.
EXPLORATION = 0.1

RANKS_PER_BLOCK = 1000

_FACET_KEYS = ["shelf_kind", "shelf_id"]


def _explode_facets(df: DataFrame, *columns: str) -> DataFrame:
    facets_expr = "stack(3, 'category', category_id, 'seller', seller_id, 'site', 0L)"
    return df.selectExpr(*columns, f"{facets_expr} AS (shelf_kind, shelf_id)")


def rank_items_by_facet(history: DataFrame, open_items: DataFrame) -> DataFrame:
    """Rank open items per facet by popularity (``appeal``), with a zero-based rank in ``place``."""
    bidder_counts = history.groupBy("item_id").agg(*alias_columns(n_bidders="count(*)"))
    scored_items = open_items.join(bidder_counts, "item_id", "left").withColumn(
        "appeal", expr("1 + log1p(coalesce(n_bidders, 0))")
    )
    item_facets = _explode_facets(
        scored_items, "item_id", "appeal", "-appeal AS descending"
    )
    ranked = scan(
        item_facets, _FACET_KEYS, ["descending", "item_id"], place=count_aggregate()
    )
    return ranked.drop("descending").fillna({"place": 0})


def compute_user_affinities(history: DataFrame) -> DataFrame:
    """Estimate the next-bid probability (``affinity``) for each user and facet they have bid in."""
    user_totals = history.groupBy("user_id").agg(*alias_columns(n_items="count(*)"))
    facet_counts = (
        _explode_facets(history, "user_id").groupBy("user_id", *_FACET_KEYS).count()
    )
    affinity = (
        f"if(shelf_kind = 'site', {EXPLORATION}D, (count - {DISCOUNT}D) / n_items)"
    )
    return lookup(facet_counts, user_totals, "user_id").select(
        "user_id", *_FACET_KEYS, *alias_columns(affinity=affinity)
    )


def _explode_ranks(user_facets: DataFrame) -> DataFrame:
    """Explode to one row per rank below ``depth``, in blocks, as large sellers need many ranks."""
    blocks = user_facets.selectExpr(
        "*", f"explode(sequence(0L, depth - 1, {RANKS_PER_BLOCK})) AS top"
    )
    ranks_expr = (
        f"explode(sequence(top, least(top + {RANKS_PER_BLOCK}, depth) - 1)) AS place"
    )
    return repartition_for_fanout(blocks).selectExpr("*", ranks_expr)


def recommend_items(
    bids: DataFrame, open_items: DataFrame, k: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``k`` open items per bidder, excluding items they listed or already bid on.

    ``bids`` is the training data and must include each item's ``category_id`` and ``seller_id``.
    """
    history = materialize(
        bids.selectExpr(
            "bidder_id AS user_id", "item_id", "category_id", "seller_id"
        ).distinct()
    )
    ranked_items = materialize(rank_items_by_facet(history, open_items))
    facet_totals = ranked_items.groupBy(*_FACET_KEYS).agg(
        *alias_columns(n_stocked="count(*)", shelf_appeal="sum(appeal)")
    )
    exclusions = materialize(
        history.join(open_items, "item_id", "left_semi").unionByName(
            open_items.selectExpr(
                "seller_id AS user_id", "item_id", "category_id", "seller_id"
            )
        )
    )
    exclusion_counts = (
        _explode_facets(exclusions, "user_id")
        .groupBy("user_id", *_FACET_KEYS)
        .agg(*alias_columns(n_barred="count(*)"))
    )

    user_facets = (
        lookup(compute_user_affinities(history), facet_totals, _FACET_KEYS)
        .join(exclusion_counts, ["user_id", *_FACET_KEYS], "left")
        .withColumn("depth", expr(f"least({k} + coalesce(n_barred, 0), n_stocked)"))
    )
    scores = (
        _explode_ranks(user_facets)
        .join(ranked_items, [*_FACET_KEYS, "place"])
        .groupBy("user_id", "item_id")
        .agg(*alias_columns(score="max(affinity * appeal / shelf_appeal)"))
        .join(exclusions, ["user_id", "item_id"], "left_anti")
    )
    top_items = top_k_per_key(scores, ["user_id"], [desc("score"), "item_id"], k)
    return top_items.select("user_id", "position", "item_id", "score")
