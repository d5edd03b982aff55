"""Buyer and seller ratings. Each user has a separate, unrounded average rating per role."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import timestamp_literal, to_micros, micros_between
from hammerlot.operators.fulfillment import explode_order_parties
from hammerlot.operators.joins import lookup
from hammerlot.operators.ordered import (
    count_aggregate,
    aggregate_as_of,
    largest,
    sum_aggregate,
)
from hammerlot.session import materialize

RATING_KEY_COLUMNS = ["user_id", "target_role"]

LOW_RATING = 2
RETALIATION_WINDOW = timedelta(hours=168)


def aggregate_ratings(feedback: DataFrame) -> DataFrame:
    """Compute the rating count, sum and average per user and role."""
    return feedback.groupBy(col("target_id").alias("user_id"), "target_role").agg(
        *alias_columns(
            n_ratings="count(*)", rating_sum="sum(rating)", avg_rating="avg(rating)"
        )
    )


def aggregate_ratings_for_role(feedback: DataFrame, role: str) -> DataFrame:
    """Compute the rating count and average per user for ``role``, including unknown user ids."""
    return (
        feedback.filter(col("target_role") == role)
        .groupBy(col("target_id").alias("user_id"))
        .agg(*alias_columns(n_ratings="count(*)", avg_rating="avg(rating)"))
    )


def get_rated_users(feedback: DataFrame, users: DataFrame, role: str) -> DataFrame:
    """Return the users rated as ``role``, with their username, rating count and average."""
    return users.select("user_id", "username").join(
        aggregate_ratings_for_role(feedback, role), "user_id"
    )


def lookup_ratings(feedback: DataFrame, user_ids: DataFrame, role: str) -> DataFrame:
    """Look up the ``role`` rating for each of ``user_ids``. Unrated users have a null average."""
    distinct_ids = user_ids.toDF("user_id").dropna().distinct()
    return distinct_ids.join(
        aggregate_ratings_for_role(feedback, role), "user_id", "left"
    ).fillna({"n_ratings": 0})


def merge_ratings(stored_ratings: DataFrame, new_feedback: DataFrame) -> DataFrame:
    """Merge new feedback into stored `aggregate_ratings` output and return the affected rows."""
    previous_totals = stored_ratings.selectExpr(
        *RATING_KEY_COLUMNS, "n_ratings AS n_before", "rating_sum AS sum_before"
    )
    return (
        aggregate_ratings(new_feedback)
        .join(previous_totals, RATING_KEY_COLUMNS, "left")
        .fillna({"n_before": 0, "sum_before": 0})
        .selectExpr(
            *RATING_KEY_COLUMNS,
            "n_before + n_ratings AS n_ratings",
            "sum_before + rating_sum AS rating_sum",
        )
        .withColumn("avg_rating", expr("rating_sum / n_ratings"))
    )


def get_rating_changes(merged_ratings: DataFrame, new_feedback: DataFrame) -> DataFrame:
    """Return the affected ratings before and after ``new_feedback`` was merged in."""
    deltas = aggregate_ratings(new_feedback).selectExpr(
        *RATING_KEY_COLUMNS, "n_ratings n_new", "rating_sum sum_new"
    )
    return merged_ratings.join(deltas, RATING_KEY_COLUMNS).select(
        *RATING_KEY_COLUMNS,
        *alias_columns(
            n_before="n_ratings - n_new",
            avg_before="try_divide(rating_sum - sum_new, n_ratings - n_new)",
            n_after="n_ratings",
            avg_after="avg_rating",
        ),
    )


def rating_at_sale(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return each order with its seller's and buyer's ratings as of just before the sale."""
    order_columns = ["order_id", "seller_id", "buyer_id", "price"]
    sales = explode_order_parties(orders).selectExpr(
        *order_columns, "user_id", "role", "created_at AS at"
    )
    ratings = feedback.selectExpr(
        "target_id AS user_id", "target_role AS role", "created_at AS at", "rating"
    )
    ratings_as_of = aggregate_as_of(
        sales,
        ratings,
        ["user_id", "role"],
        n=count_aggregate(),
        stars=sum_aggregate("rating"),
    )
    return ratings_as_of.groupBy(*order_columns).agg(
        *alias_columns(
            seller_n_ratings="coalesce(max(n) FILTER (WHERE role = 'seller'), 0)",
            seller_avg_rating="max(stars / n) FILTER (WHERE role = 'seller')",
            buyer_n_ratings="coalesce(max(n) FILTER (WHERE role = 'buyer'), 0)",
            buyer_avg_rating="max(stars / n) FILTER (WHERE role = 'buyer')",
        )
    )


def with_rating_flags(
    orders: DataFrame, feedback: DataFrame, as_of: datetime, roles: Sequence[str]
) -> DataFrame:
    """Add a ``<role>_has_rated`` flag per role, true if that party left a rating by ``as_of``."""
    feedback_as_of = feedback.filter(col("created_at") <= timestamp_literal(as_of))
    authors = feedback_as_of.select("order_id", "author_id").distinct()
    for role in roles:
        flag_column = f"{role}_has_rated"
        rated_orders = authors.selectExpr(
            "order_id", f"author_id AS {role}_id", f"true AS {flag_column}"
        )
        orders = orders.join(rated_orders, ["order_id", f"{role}_id"], "left").fillna(
            {flag_column: False}
        )
    return orders


def get_pending_feedback(
    orders: DataFrame, feedback: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the parties to finalized orders who have not yet rated their counterparty."""
    finalized_orders = orders.filter("status = 'finalized'")
    flagged_orders = with_rating_flags(
        finalized_orders, feedback, as_of, roles=["buyer", "seller"]
    )
    return (
        explode_order_parties(flagged_orders)
        .filter("NOT if(role = 'buyer', buyer_has_rated, seller_has_rated)")
        .withColumn("waited", micros_between("finalized_at", timestamp_literal(as_of)))
        .selectExpr(
            "order_id",
            "user_id AS author_id",
            "other_user_id AS target_id",
            "if(role = 'buyer', 'seller', 'buyer') AS target_role",
            f"int(waited DIV {to_micros(timedelta(days=1))}) AS days_waiting",
            "buyer_has_rated OR seller_has_rated AS other_has_rated",
        )
    )


def retaliatory_feedback(
    feedback: DataFrame, max_delay: timedelta = RETALIATION_WINDOW
) -> DataFrame:
    """Find low ratings left within ``max_delay`` of receiving a low rating on the same order.

    ``avg_with`` and ``avg_without`` are the target's average rating including and excluding all
    retaliatory ratings.
    """
    low_ratings = feedback.filter(f"rating <= {LOW_RATING}").withColumnRenamed(
        "created_at", "at"
    )
    received_ratings = low_ratings.selectExpr(
        "order_id",
        "target_id AS author_id",
        "author_id AS target_id",
        "at",
        "feedback_id",
    )
    candidates = aggregate_as_of(
        low_ratings,
        received_ratings,
        ["order_id", "author_id", "target_id"],
        provocation=largest(struct("at", "feedback_id")),
    )
    is_within_window = micros_between("provocation.at", "at") <= to_micros(max_delay)
    retaliations = materialize(candidates.filter(is_within_window))

    target_keys = ["target_id", "target_role"]
    retaliation_totals = retaliations.groupBy(*target_keys).agg(
        *alias_columns(n_unfair="count(*)", unfair="sum(rating)")
    )
    avg_ratings = (
        feedback.groupBy(*target_keys)
        .agg(*alias_columns(n="count(*)", stars="sum(rating)"))
        .join(retaliation_totals, target_keys)
        .selectExpr(
            *target_keys,
            "stars / n AS avg_with",
            "try_divide(stars - unfair, n - n_unfair) AS avg_without",
        )
    )
    return lookup(retaliations, avg_ratings, target_keys).selectExpr(
        "feedback_id",
        "order_id",
        "author_id",
        "target_id",
        "rating",
        "provocation.feedback_id AS provoked_by",
        "avg_with",
        "avg_without",
    )
