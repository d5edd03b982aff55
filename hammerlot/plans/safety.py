"""Trust and safety jobs that detect fraud, abuse and account attacks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hammerlot.operators import auctions, logins, moderation, networks, ratings
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize


def shill_bidding_suspects(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag bidders who mostly bid up one seller's prices and rarely win."""
    return moderation.find_shill_bidding_suspects(
        Site(spark, input_dir, as_of).bid_outcomes, as_of
    )


def retaliatory_feedback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find low ratings left in response to a low rating, and their impact on the recipient."""
    return ratings.retaliatory_feedback(Site(spark, input_dir)["feedback"])


def moderation_queue(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank reported users, including their reporters, rating and open auctions."""
    site = Site(spark, input_dir, as_of)
    return moderation.moderation_queue(
        site.reports, site.orders, site.stored_items, site["feedback"], as_of
    )


def account_takeover_suspects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find successful logins that follow consecutive failures, and the bids placed right after."""
    site = Site(spark, input_dir)
    audit = materialize(logins.audit_logins(site.once("login_attempts"), site["users"]))
    return logins.takeover_suspects(audit, site["bids"])


def password_spraying(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect a credential tried against many accounts in one day, without exposing it."""
    site = Site(spark, input_dir)
    return logins.password_spraying(site.once("login_attempts"), site["users"])


def lookalike_usernames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose username imitates an older one but passes sign-up validation."""
    return moderation.find_lookalike_usernames(Site(spark, input_dir)["users"])


def feedback_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly give each other top ratings."""
    return networks.find_feedback_rings(Site(spark, input_dir)["feedback"])


def trust_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute reputation scores, giving more weight to positive feedback from trusted users."""
    return networks.compute_trust_rank(Site(spark, input_dir)["feedback"])


def hops_from_reported(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each trader's distance in the order graph to a user with multiple reporters."""
    site = Site(spark, input_dir, as_of)
    orders = auctions.create_orders(site.items)
    return networks.compute_hops_from_flagged(
        moderation.get_flagged_users(site.reports, as_of), orders
    )


def circular_trades(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find cycles of three accounts that sell to each other, a sign of wash trading."""
    return networks.find_circular_trades(
        auctions.create_orders(Site(spark, input_dir, as_of).items)
    )


def trading_communities(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster buyers and sellers into communities that mostly trade among themselves."""
    return networks.detect_trading_communities(
        auctions.create_orders(Site(spark, input_dir, as_of).items)
    )
