"""Resolve a batch of mixed lookup calls using one join per lookup type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hammerlot.functions.rules import alias_columns
from hammerlot.operators import catalog, fulfillment, ratings
from hammerlot.operators.joins import filter_by_keys, lookup, union_by_name
from hammerlot.session import materialize

_LOOKUP_KEY_COLUMNS = ["lookup", "argument"]


def resolve_lookup_calls(
    calls: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    categories: DataFrame,
    wishlist: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """Return the result rows for each distinct call, with the number of identical calls.

    A call has a ``lookup`` type and a string ``argument``: a category name for ``category``, or a
    user id for ``wishlist``, ``buyer_orders``, ``seller_orders``, ``seller_rating`` and
    ``bidder_rating``. Unknown, malformed or unmatched calls return one row with null results.
    """
    distinct_calls = materialize(
        calls.groupBy(_LOOKUP_KEY_COLUMNS).agg(*alias_columns(n_calls="count(*)"))
    )
    user_id = col("argument").try_cast("long")

    def get_user_ids(lookup_type: str) -> DataFrame:
        return distinct_calls.filter(col("lookup") == lookup_type).select(user_id)

    def format_result(
        lookup_type: str, df: DataFrame, key_col: str, **value_exprs: str
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                lookup=lit(lookup_type), key=f"string({key_col})", **value_exprs
            )
        )

    category_names = distinct_calls.filter("lookup = 'category'").select("argument")
    category_items = catalog.items_by_category(items, categories, category_names)
    wishlist_items = catalog.user_wishlists(wishlist, items, get_user_ids("wishlist"))
    results = [
        format_result(
            "category",
            category_items,
            "category_name",
            item_id="item_id",
            amount="max_bid",
        ),
        format_result(
            "wishlist", wishlist_items, "user_id", item_id="item_id", amount="max_bid"
        ),
    ]
    for role in fulfillment.OPPOSITE_ROLE:
        lookup_type, user_col = f"{role}_orders", f"{role}_id"
        role_orders = filter_by_keys(orders, user_col, get_user_ids(lookup_type))
        results.append(
            format_result(
                lookup_type, role_orders, user_col, item_id="order_id", amount="price"
            )
        )
    for lookup_type, role in {
        "seller_rating": "seller",
        "bidder_rating": "buyer",
    }.items():
        user_ratings = ratings.lookup_ratings(feedback, get_user_ids(lookup_type), role)
        results.append(
            format_result(lookup_type, user_ratings, "user_id", avg_rating="avg_rating")
        )

    join_key = when(col("lookup") == "category", col("argument")).otherwise(
        user_id.cast("string")
    )
    keyed_calls = distinct_calls.withColumn("key", join_key)
    all_results = materialize(union_by_name(results))
    # Spark can split skewed results in an inner join, but not on the right side of a left join.
    matched = lookup(all_results, keyed_calls, ["lookup", "key"])
    unmatched = lookup(
        keyed_calls,
        all_results.select("lookup", "key").distinct(),
        ["lookup", "key"],
        "left_anti",
    )
    return union_by_name([matched, unmatched]).select(
        *_LOOKUP_KEY_COLUMNS, "item_id", "amount", "avg_rating", "n_calls"
    )
