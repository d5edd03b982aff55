"""The site's views and lookups.

A lookup returns results for a single key if one is given, otherwise for the keys in the first column
of the Parquet table at ``keys``. With neither, it covers all users or categories.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hammerlot.operators import auctions, catalog, fulfillment, logins, ratings
from hammerlot.operators.calls import resolve_lookup_calls
from hammerlot.plans.cycles import state_folder
from hammerlot.plans.site import DEFAULT_AS_OF, STATE_STORE, Site
from hammerlot.session import materialize
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import Store, parse_time_label
from hammerlot.sql_interface import register_site

USER_PROFILES_SQL = """
    WITH watching AS (
        SELECT user_id, count(*) AS n_wishlist FROM wishlist_items GROUP BY user_id
    ), trading AS (
        SELECT user_id,
               count_if(role = 'buyer') AS n_bought,
               count_if(role = 'seller') AS n_sold,
               count_if(status != 'finalized') AS n_unfinished
        FROM orders_by_party GROUP BY user_id
    ), selling AS (
        SELECT seller_id AS user_id, count(*) AS n_available FROM available_items GROUP BY seller_id
    )
    SELECT user_id,
           site_users.username,
           created_at AS registered_at,
           seller_ratings.avg_rating AS seller_rating,
           bidder_ratings.avg_rating AS buyer_rating,
           coalesce(n_wishlist, 0) AS n_wishlist,
           coalesce(n_bought, 0) AS n_bought,
           coalesce(n_sold, 0) AS n_sold,
           coalesce(n_unfinished, 0) AS n_unfinished,
           coalesce(n_available, 0) AS n_available
    FROM site_users
    LEFT JOIN seller_ratings USING (user_id)
    LEFT JOIN bidder_ratings USING (user_id)
    LEFT JOIN watching USING (user_id)
    LEFT JOIN trading USING (user_id)
    LEFT JOIN selling USING (user_id)
"""


def _resolve_lookup_keys(
    all_keys: DataFrame, key: int | str | None, keys: str | None
) -> DataFrame:
    """Return a single-column DataFrame of the keys to look up."""
    if key is not None:
        return all_keys.sparkSession.range(1).select(
            lit(key).cast(all_keys.schema[0].dataType)
        )
    if keys is not None:
        keys_df = all_keys.sparkSession.read.parquet(keys)
        return keys_df.select(keys_df[0])
    return all_keys


def bidder_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all buyers who received feedback, with their average rating."""
    site = Site(spark, input_dir)
    return ratings.get_rated_users(site["feedback"], site["users"], "buyer")


def seller_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all sellers who received feedback, with their average rating."""
    site = Site(spark, input_dir)
    return ratings.get_rated_users(site["feedback"], site["users"], "seller")


def seller_rating_lookup(
    spark: SparkSession,
    input_dir: str,
    user_id: int | None = None,
    keys: str | None = None,
) -> DataFrame:
    """Calculate seller ratings, by default for all users who have listed an item."""
    site = Site(spark, input_dir)
    seller_ids = _resolve_lookup_keys(
        site["listings"].select("seller_id"), user_id, keys
    )
    return ratings.lookup_ratings(site["feedback"], seller_ids, "seller")


def bidder_rating_lookup(
    spark: SparkSession,
    input_dir: str,
    user_id: int | None = None,
    keys: str | None = None,
) -> DataFrame:
    """Calculate buyer ratings, by default for all users who have placed a bid."""
    site = Site(spark, input_dir)
    bidder_ids = _resolve_lookup_keys(site["bids"].select("bidder_id"), user_id, keys)
    return ratings.lookup_ratings(site["feedback"], bidder_ids, "buyer")


def available_items(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the items still open for bidding, with their current highest bid."""
    items = Site(spark, input_dir, as_of).available_items
    return items.select(*SCHEMAS["listings"].names, "max_bid", "leader_id")


def items_count_by_category(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each category with its number of available items."""
    site = Site(spark, input_dir, as_of)
    return catalog.items_count_by_category(site.available_items, site["categories"])


def items_by_category(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    category: str | None = None,
    keys: str | None = None,
) -> DataFrame:
    """List the available items by category name, by default for all categories."""
    site = Site(spark, input_dir, as_of)
    category_names = _resolve_lookup_keys(
        site["categories"].select("category_name"), category, keys
    )
    return catalog.items_by_category(
        site.available_items, site["categories"], category_names
    )


def user_wishlists(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    user_id: int | None = None,
    keys: str | None = None,
) -> DataFrame:
    """List the items on users' wishlists, each with its current state."""
    site = Site(spark, input_dir, as_of)
    user_ids = _resolve_lookup_keys(site["users"].select("user_id"), user_id, keys)
    return catalog.user_wishlists(site["wishlist"], site.items, user_ids)


def user_orders(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    user_id: int | None = None,
    keys: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """List users' orders in the role of buyer or seller, by default in both."""
    site = Site(spark, input_dir, as_of)
    user_ids = _resolve_lookup_keys(site["users"].select("user_id"), user_id, keys)
    if role is not None:
        return fulfillment.user_orders(
            site.fulfilled_orders, site["listings"], user_ids, role
        )
    orders = materialize(site.fulfilled_orders)
    return fulfillment.get_orders_in_both_roles(orders, site["listings"], user_ids)


def resolve_lookups_from_state(
    calls: DataFrame, state_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve ``calls`` against the latest state that `run_site_cycle` stored in ``state_dir``.

    This does not run auction settlement. The results are published, then read back and returned.
    """
    spark = calls.sparkSession
    as_of = parse_time_label(Store(spark, state_dir, STATE_STORE).latest_version())
    site = Site(spark, state_folder(state_dir), as_of)
    store = Store(spark, output_dir, "answers")
    version = store.next_run()
    lookup_tables = site.tables(["categories", "wishlist", "feedback"])
    results = resolve_lookup_calls(
        calls, site.items, site.fulfilled_orders, **lookup_tables
    )
    store.publish(version, lookup_answers=results)
    return store.read("lookup_answers", version)


def answer_call_table(
    spark: SparkSession, input_dir: str, calls: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve a mixed table of wishlist, category, order and rating lookups from the stored state.

    ``input_dir`` is the output directory of `run_site_cycle`, and ``calls`` is the path to a Parquet
    table with the string columns ``lookup`` and ``argument``.
    """
    return resolve_lookups_from_state(spark.read.parquet(calls), input_dir, output_dir)


def login_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the user-facing message for each login attempt, without storing anything."""
    site = Site(spark, input_dir)
    audit = logins.audit_logins(site.once("login_attempts"), site["users"])
    return audit.select("attempt_id", "message")


def user_profiles(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register the site's views and lookups for SQL, and build every user's profile from them."""
    site = Site(spark, input_dir, as_of)
    items = materialize(site.items)
    orders = fulfillment.fulfill_orders(
        auctions.create_orders(items), site["order_events"], as_of
    )
    inputs = site.tables(["users", "categories", "wishlist", "feedback"])
    register_site(
        spark, inputs | {"items": items, "auction_orders": materialize(orders)}
    )
    return spark.sql(USER_PROFILES_SQL)
