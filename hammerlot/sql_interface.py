"""Spark SQL views and lookup functions over the auction site's tables.

After calling `register_site`::

    SELECT * FROM seller_ratings ORDER BY avg_rating DESC;
    SELECT * FROM user_wishlist(42);
    SELECT * FROM user_orders(42, side => 'seller');
    SELECT user_id, seller_rating(user_id) FROM bidder_ratings;

All views and functions are temporary and session-scoped. The functions are SQL UDFs, so Spark
inlines them and plans per-row calls as joins. No view exposes a credential digest.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hammerlot.operators import catalog, fulfillment, ratings

REQUIRED_TABLES = [
    "users",
    "categories",
    "items",
    "wishlist",
    "auction_orders",
    "feedback",
]

FUNCTIONS = [
    """user_wishlist(owner_id BIGINT) RETURNS TABLE
    RETURN SELECT * FROM wishlist_items WHERE user_id = owner_id""",
    """items_by_category(wanted_name STRING) RETURNS TABLE
    RETURN SELECT * FROM category_items WHERE category_name = wanted_name""",
    """user_orders(party_id BIGINT, side STRING DEFAULT 'buyer') RETURNS TABLE
    RETURN SELECT * FROM orders_by_party WHERE user_id = party_id AND role = side""",
    """seller_rating(rated_id BIGINT) RETURNS DOUBLE
    RETURN SELECT avg(rating) FROM site_feedback
    WHERE target_id = rated_id AND target_role = 'seller'""",
    """bidder_rating(rated_id BIGINT) RETURNS DOUBLE
    RETURN SELECT avg(rating) FROM site_feedback
    WHERE target_id = rated_id AND target_role = 'buyer'""",
    """login_is_valid(typed_name STRING, typed_digest STRING) RETURNS INT
    RETURN SELECT if(count(*) > 0, 1, 0) FROM site_logins
    WHERE username = typed_name AND digest_hash = sha2(typed_digest, 256)""",
    """login_message(typed_name STRING, typed_digest STRING) RETURNS STRING
    RETURN if(login_is_valid(typed_name, typed_digest) = 1, 'login_ok', 'login_failed')""",
]


def register_site(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register `REQUIRED_TABLES` as ``site_<table>``, plus the derived views and functions."""
    users, categories, items, wishlist, orders, feedback = (
        tables[t] for t in REQUIRED_TABLES
    )
    user_ids = users.select("user_id")
    category_names = categories.select("category_name")
    views = {f"site_{table}": tables[table] for table in REQUIRED_TABLES} | {
        "site_users": users.drop("credential_digest"),
        "site_logins": users.selectExpr(
            "username", "sha2(credential_digest, 256) AS digest_hash"
        ),
        "seller_ratings": ratings.get_rated_users(feedback, users, "seller"),
        "bidder_ratings": ratings.get_rated_users(feedback, users, "buyer"),
        "available_items": catalog.available_items(items),
        "items_count_by_category": catalog.items_count_by_category(items, categories),
        "wishlist_items": catalog.user_wishlists(wishlist, items, user_ids),
        "category_items": catalog.items_by_category(items, categories, category_names),
        "orders_by_party": fulfillment.get_orders_in_both_roles(
            orders, items, user_ids
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
