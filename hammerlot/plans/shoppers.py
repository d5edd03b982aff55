"""Shopper-facing jobs: front pages, related items, price histories and reminders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hammerlot.operators import bid_history, catalog, ratings, related_items
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize


def category_front_pages(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten most popular available items in each category."""
    site = Site(spark, input_dir, as_of)
    items = materialize(site.available_items.drop("title"))
    return catalog.build_category_front_pages(
        items,
        site["categories"],
        site["wishlist"],
        site.recent_bids,
        site["users"],
        as_of,
    )


def also_watched(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each item, find the five items that most often co-occur with it on wishlists."""
    site = Site(spark, input_dir)
    return related_items.also_watched(site["wishlist"], site["listings"])


def item_price_history(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the history of each item's highest bid, with a validity interval per version."""
    return bid_history.item_price_history(
        Site(spark, input_dir, as_of).bid_outcomes, as_of
    )


def outbid_notices(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each time a bidder was outbid, by whom, and whether they regained the lead."""
    return bid_history.outbid_notices(Site(spark, input_dir, as_of).bid_outcomes)


def wishlist_ending_soon(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find wishlist items that close within two days and that the user is not winning."""
    site = Site(spark, input_dir, as_of)
    items = materialize(site.available_items.drop("title"))
    return catalog.wishlist_ending_soon(
        site["wishlist"], items, site.recent_bids, site["users"], as_of
    )


def feedback_due(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the buyers and sellers of completed orders who have not yet rated the other party."""
    site = Site(spark, input_dir, as_of)
    return ratings.get_pending_feedback(site.fulfilled_orders, site["feedback"], as_of)
