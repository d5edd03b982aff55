"""Association rules between the categories that the same users bid in."""

from pyspark.sql import DataFrame

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.joins import lookup, repartition_for_fanout
from hammerlot.session import materialize

MIN_SUPPORT_PERCENT = 1
MIN_CONFIDENCE = 0.5


def _count_category_itemsets(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each itemset of up to three categories, ``low < middle < high``.

    Smaller itemsets leave ``low``, or both ``low`` and ``middle``, null.
    """
    return (
        baskets.selectExpr("*", "posexplode(basket) AS (i, high)")
        .selectExpr("*", "explode(sequence(-1, i - 1)) AS j")
        .selectExpr("*", "explode(sequence(-1, greatest(j - 1, -1))) AS k")
        .groupBy(*alias_columns(low="get(basket, k)", middle="get(basket, j)"), "high")
        .agg(*alias_columns(n_bidders="sum(n_bidders)"))
    )


def category_affinity(
    bids: DataFrame,
    listings: DataFrame,
    min_support_percent: float = MIN_SUPPORT_PERCENT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules with one or two antecedent categories and one consequent category.

    Categories below minimum support are pruned first, so basket size is bounded by the number of
    frequent categories regardless of bidder activity. Identical baskets are aggregated.
    """
    bidder_categories = materialize(
        bids.filter("bidder_id IS NOT NULL")
        .join(listings, "item_id")
        .select("bidder_id", "category_id")
        .distinct()
    )
    n_baskets = bidder_categories.select("bidder_id").distinct().count()
    has_min_support = f"100 * n_bidders >= {min_support_percent} * {n_baskets}L"
    frequent_categories = (
        bidder_categories.groupBy("category_id")
        .agg(*alias_columns(n_bidders="count(*)"))
        .filter(has_min_support)
    )
    baskets = (
        lookup(bidder_categories, frequent_categories, "category_id", "left_semi")
        .groupBy("bidder_id")
        .agg(*alias_columns(basket="sort_array(collect_list(category_id))"))
        .groupBy("basket")
        .agg(*alias_columns(n_bidders="count(*)"))
    )
    itemsets = materialize(
        _count_category_itemsets(repartition_for_fanout(baskets)).filter(
            has_min_support
        )
    )
    itemsets = itemsets.selectExpr(
        "array_compact(array(low, middle, high)) AS members", "n_bidders"
    )
    rules = (
        itemsets.filter("size(members) > 1")
        .selectExpr("*", "explode(members) AS then_category_id")
        .selectExpr(
            "array_remove(members, then_category_id) AS given",
            "array(then_category_id) AS outcome",
            "then_category_id",
            "n_bidders",
        )
    )
    return (
        rules.join(itemsets.toDF("given", "n_given"), "given")
        .join(itemsets.toDF("outcome", "n_outcome"), "outcome")
        .filter(f"n_bidders >= {min_confidence} * n_given")
        .selectExpr(
            "array_join(given, ',') AS given_ids",
            "then_category_id",
            "n_bidders",
            "n_bidders / n_given AS confidence",
            f"(n_bidders / n_given) / (n_outcome / {n_baskets}) AS lift",
        )
    )
