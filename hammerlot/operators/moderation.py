"""Moderation signals: reported users, shill bidders and lookalike usernames."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.text import normalize_name
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators.bidding import TOOK_LEAD
from hammerlot.operators.catalog import available_items
from hammerlot.operators.fulfillment import explode_order_parties
from hammerlot.operators.joins import lookup
from hammerlot.operators.ordered import count_aggregate, global_prefix_scan
from hammerlot.session import materialize

MIN_REPORTERS = 3

# A shill bidder takes the lead on several of one seller's items and few others, but rarely wins.
SHILL_MIN_ITEMS = 3
SHILL_MIN_FOCUS = 0.5
SHILL_MAX_WIN_SHARE = 0.5


def count_reports_by_reporter(reports: DataFrame, as_of: datetime) -> DataFrame:
    """Count reports up to ``as_of`` per reported ``user_id`` and reporter, excluding self-reports."""
    return (
        reports.filter("reported_user_id != reporter_id")
        .filter(col("created_at") <= timestamp_literal(as_of))
        .groupBy(col("reported_user_id").alias("user_id"), "reporter_id")
        .agg(*alias_columns(n_reports="count(*)", last_reported_at="max(created_at)"))
    )


def get_flagged_users(
    reports: DataFrame, as_of: datetime, min_reporters: int = MIN_REPORTERS
) -> DataFrame:
    """Return the ids of users reported by at least ``min_reporters`` other users."""
    reporter_counts = (
        count_reports_by_reporter(reports, as_of).groupBy("user_id").count()
    )
    return reporter_counts.filter(col("count") >= min_reporters).select("user_id")


def moderation_queue(
    reports: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    feedback: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Rank all reported users for review, prioritizing those reported by trading partners."""
    partners = explode_order_parties(orders).selectExpr(
        "user_id", "other_user_id AS reporter_id", "true AS is_partner"
    )
    reported_users = (
        count_reports_by_reporter(reports, as_of)
        .join(partners.distinct(), ["user_id", "reporter_id"], "left")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                n_reports="sum(n_reports)",
                n_reporters="count(*)",
                n_partner_reporters="count(is_partner)",
                last_reported_at="max(last_reported_at)",
            )
        )
        .withColumn(
            "priority", expr("struct(-n_partner_reporters, -n_reporters, user_id)")
        )
    )
    avg_ratings = (
        feedback.filter(col("created_at") <= timestamp_literal(as_of))
        .groupBy(col("target_id").alias("user_id"))
        .agg(*alias_columns(avg_rating="avg(rating)"))
    )
    available_counts = (
        available_items(items)
        .groupBy(col("seller_id").alias("user_id"))
        .agg(*alias_columns(n_available="count(*)"))
    )
    return (
        global_prefix_scan(reported_users, ["priority"], n_ahead=count_aggregate())
        .join(avg_ratings, "user_id", "left")
        .join(available_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(n_ahead, 0) + 1 AS position",
            "n_reports",
            "n_reporters",
            "n_partner_reporters",
            "last_reported_at",
            "avg_rating",
            "coalesce(n_available, 0) AS n_available",
        )
    )


def find_shill_bidding_suspects(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Find seller-bidder pairs where the bidder mostly bids up that seller's items but rarely wins."""
    is_closed = (col("outcome") == "buy_now") | (
        col("closed_at") < timestamp_literal(as_of)
    )
    leading_bids = materialize(
        outcomes.filter(TOOK_LEAD)
        .groupBy("item_id", "seller_id", "bidder_id")
        .agg(*alias_columns(best="max(amount)", is_over=bool_or(is_closed)))
    )
    closed_auctions = (
        leading_bids.groupBy("item_id")
        .agg(
            *alias_columns(
                leader_id="max_by(bidder_id, best)", has_ended="any(is_over)"
            )
        )
        .filter("has_ended")
    )
    pair_stats = materialize(
        lookup(leading_bids, closed_auctions, "item_id")
        .groupBy("seller_id", "bidder_id")
        .agg(*alias_columns(n_led="count(*)", n_won="count_if(bidder_id = leader_id)"))
    )
    bidder_totals = pair_stats.groupBy("bidder_id").agg(
        *alias_columns(n_led_anywhere="sum(n_led)")
    )
    candidate_pairs = pair_stats.filter(
        f"n_led >= {SHILL_MIN_ITEMS} AND n_won <= {SHILL_MAX_WIN_SHARE} * n_led"
    )
    return (
        lookup(candidate_pairs, bidder_totals, "bidder_id")
        .filter(f"n_led >= {SHILL_MIN_FOCUS} * n_led_anywhere")
        .selectExpr(
            *pair_stats.columns, "n_led_anywhere", "n_led / n_led_anywhere AS focus"
        )
    )


def find_lookalike_usernames(users: DataFrame) -> DataFrame:
    """Find accounts with the same normalized name as an older one, paired with the oldest match."""
    normalized_name = normalize_name(col("username")).alias("plain")
    normalized_users = materialize(
        users.select("user_id", "username", "created_at", normalized_name)
    )
    duplicate_names = (
        normalized_users.groupBy("plain")
        .agg(
            *alias_columns(
                original="min(struct(created_at, user_id, username))",
                group_size="count(*)",
            )
        )
        .filter("group_size > 1 AND plain != ''")
    )
    return (
        lookup(normalized_users, duplicate_names, "plain")
        .filter("user_id != original.user_id")
        .selectExpr(
            "user_id",
            "username",
            "original.user_id AS original_id",
            "original.username AS original_username",
            "group_size",
        )
    )
