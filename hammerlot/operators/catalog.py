"""Catalog queries for available items, categories and wishlists."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators.bidding import get_participating_bids
from hammerlot.operators.joins import filter_by_keys, lookup
from hammerlot.operators.ordered import top_k_per_key

CURRENT_PRICE = "coalesce(max_bid, starting_price) AS current_price"
OFFER_COLUMNS = [
    "title",
    "seller_id",
    "starting_price",
    "buy_now_price",
    "closed_at",
    "max_bid",
]

FRONT_PAGE_SIZE = 10
REMINDER_LEAD_TIME = timedelta(hours=48)


def available_items(items: DataFrame) -> DataFrame:
    """Return the items that are still open for bidding."""
    return items.filter("availability = 1")


def items_count_by_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Count available items per category, including categories with none."""
    counts = (
        available_items(items)
        .groupBy("category_id")
        .agg(*alias_columns(n_items="count(*)"))
    )
    return categories.join(counts, "category_id", "left").fillna({"n_items": 0})


def items_by_category(
    items: DataFrame, categories: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the available items whose category name exactly matches a value in ``keys``."""
    selected_categories = filter_by_keys(categories, "category_name", keys)
    return lookup(available_items(items), selected_categories, "category_id").select(
        "item_id", "category_name", "category_id", *OFFER_COLUMNS
    )


def _get_wishlist_entries(
    wishlist: DataFrame, items: DataFrame, keys: DataFrame
) -> DataFrame:
    """Deduplicate the wishlist entries of the users in ``keys`` and join them to ``items``."""
    return lookup(
        filter_by_keys(wishlist, "user_id", keys).distinct(), items, "item_id"
    )


def user_wishlists(wishlist: DataFrame, items: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the wishlist items of the users in ``keys``, including ended auctions."""
    return _get_wishlist_entries(wishlist, items, keys).select(
        "user_id", "item_id", *OFFER_COLUMNS, "availability", "state"
    )


def build_category_front_pages(
    items: DataFrame,
    categories: DataFrame,
    wishlist: DataFrame,
    bids: DataFrame,
    users: DataFrame,
    as_of: datetime,
    page_size: int = FRONT_PAGE_SIZE,
) -> DataFrame:
    """Return the top available items per category, ranked by bidder count, then watcher count."""
    candidates = available_items(items).join(categories, "category_id", "left_semi")
    bidder_counts = (
        get_participating_bids(bids, candidates, users, as_of)
        .groupBy("item_id")
        .agg(*alias_columns(n_bidders="count(DISTINCT bidder_id)"))
    )
    watcher_counts = wishlist.groupBy("item_id").agg(
        *alias_columns(n_watchers="count(DISTINCT user_id)")
    )
    item_demand = (
        candidates.join(bidder_counts, "item_id", "left")
        .join(watcher_counts, "item_id", "left")
        .fillna({"n_bidders": 0, "n_watchers": 0})
    )
    order_by = [desc("n_bidders"), desc("n_watchers"), "closed_at", "item_id"]
    return top_k_per_key(item_demand, ["category_id"], order_by, page_size).selectExpr(
        "category_id",
        "position",
        "item_id",
        "n_bidders",
        "n_watchers",
        CURRENT_PRICE,
        "closed_at",
    )


def _best_bid_per_user(
    bids: DataFrame, items: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    return (
        get_participating_bids(bids, items, users, as_of)
        .groupBy(col("bidder_id").alias("user_id"), "item_id")
        .agg(*alias_columns(own_best_bid="max(amount)"))
    )


def wishlist_ending_soon(
    wishlist: DataFrame,
    items: DataFrame,
    bids: DataFrame,
    users: DataFrame,
    as_of: datetime,
    lead_time: timedelta = REMINDER_LEAD_TIME,
) -> DataFrame:
    """Return wishlist items closing within ``lead_time``, unless the user is seller or leader."""
    closing_items = available_items(items).filter(
        col("closed_at") <= timestamp_literal(as_of + lead_time)
    )
    return (
        _get_wishlist_entries(wishlist, closing_items, users.select("user_id"))
        .filter("user_id != seller_id AND user_id IS DISTINCT FROM leader_id")
        .join(
            _best_bid_per_user(bids, closing_items, users, as_of),
            ["user_id", "item_id"],
            "left",
        )
        .selectExpr("user_id", "item_id", "closed_at", CURRENT_PRICE, "own_best_bid")
    )


def wishlist_conversion(
    wishlist: DataFrame,
    items: DataFrame,
    bids: DataFrame,
    users: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute wishlist-to-bid and bid-to-purchase conversion per category for ended auctions."""
    ended_items = items.filter("availability = 0")
    return (
        _get_wishlist_entries(wishlist, ended_items, users.select("user_id"))
        .join(
            _best_bid_per_user(bids, ended_items, users, as_of),
            ["user_id", "item_id"],
            "left",
        )
        .groupBy("category_id")
        .agg(
            *alias_columns(
                n_watches="count(*)",
                n_watchers="count(DISTINCT user_id)",
                n_bid="count(own_best_bid)",
                n_won="count_if(user_id = leader_id)",
            )
        )
        .selectExpr(
            "*", "n_bid / n_watches AS bid_rate", "try_divide(n_won, n_bid) AS win_rate"
        )
    )
