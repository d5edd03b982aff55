"""Business reports on sales, sellers and bidding."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hammerlot.functions.times import as_utc
from hammerlot.operators import (
    affinity,
    auctions,
    bid_history,
    bidding,
    catalog,
    ratings,
    relisting,
    sales,
)
from hammerlot.plans.site import DEFAULT_AS_OF, Site


def seller_scorecards(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score every seller on listings, sales, repeat buyers, fulfillment and rating."""
    site = Site(spark, input_dir, as_of)
    return sales.seller_scorecards(
        site.stored_items, site.fulfilled_orders, site["feedback"]
    )


def monthly_statements(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build monthly statements of purchases, sales and running balance for users with orders."""
    return sales.monthly_statements(Site(spark, input_dir, as_of).fulfilled_orders)


def revenue_by_category_month(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report sales by category and month, with subtotals for each and a grand total."""
    return sales.revenue_by_category_month(Site(spark, input_dir, as_of).stored_items)


def daily_open_auctions(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_date: date | None = None,
) -> DataFrame:
    """Backfill open auctions and standing bids per category and day, year to date by default."""
    site = Site(spark, input_dir, as_of)
    last_date = as_utc(as_of).date()
    return bid_history.daily_open_auctions(
        bidding.eligible_bids(*site.bidding_inputs),
        site["listings"],
        site["categories"],
        first_date or date(last_date.year, 1, 1),
        last_date,
    )


def auction_funnel(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report drop-off for ended auctions across listing, bidding, sale, shipping and rating."""
    site = Site(spark, input_dir, as_of)
    items = site.stored_items
    orders = site.fulfilled_orders
    return sales.auction_funnel(
        items, orders, site["bids"], site["users"], site["feedback"], as_of
    )


def bid_timing(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report when bids are placed during an auction and how often last-minute bids win."""
    return bid_history.bid_timing(Site(spark, input_dir, as_of).bid_outcomes, as_of)


def rating_at_sale(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each order with its seller's and buyer's ratings as of the time of sale."""
    site = Site(spark, input_dir, as_of)
    return ratings.rating_at_sale(auctions.create_orders(site.items), site["feedback"])


def registration_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report retention by monthly registration cohort, based on bidding and listing activity."""
    site = Site(spark, input_dir)
    return sales.registration_cohorts(**site.tables(["users", "bids", "listings"]))


def wishlist_conversion(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure conversion from wishlist entry to bid and purchase for each category."""
    site = Site(spark, input_dir, as_of)
    items = site.stored_items
    return catalog.wishlist_conversion(
        site["wishlist"], items, site["bids"], site["users"], as_of
    )


def relisted_items(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report items relisted after ending unsold, with the price change and outcome of each."""
    return relisting.relisted_items(Site(spark, input_dir, as_of).items)


def category_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine association rules between the categories that users bid in."""
    site = Site(spark, input_dir)
    return affinity.category_affinity(site["bids"], site["listings"])
