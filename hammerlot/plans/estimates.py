"""Approximate aggregations over the full log, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from hammerlot.operators import sketches
from hammerlot.plans.site import Site
from hammerlot.sources.store import Store


def approx_active_bidders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active bidders from one stored sketch per day."""
    store = Store(spark, output_dir, "bidder_activity")
    version = store.next_run()
    bids = Site(spark, input_dir)["bids"]
    store.publish(version, daily_bidder_sketches=sketches.daily_bidder_sketches(bids))
    return sketches.estimate_active_bidders(
        store.read("daily_bidder_sketches", version)
    )


def approx_bid_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate bid amount quantiles per category for use as a price guide."""
    site = Site(spark, input_dir)
    return sketches.estimate_bid_quantiles(site["bids"], site["listings"])


def approx_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the heavy hitters in raw bid traffic, such as popular items and bidding bots."""
    return sketches.estimate_heavy_hitters(Site(spark, input_dir)["bids"])


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of wishlist users shared by each pair of categories."""
    site = Site(spark, input_dir)
    return sketches.estimate_audience_overlap(site["wishlist"], site["listings"])
