"""Batch validation of sign-ups, new listings, ratings and reports.

Each ``validate_*`` function takes one row per ``request_id`` and returns it with a ``status``:
``accepted``, or the first rejection reason that applies. An invalid request never fails the job.
The ``request_id`` of an accepted request becomes the id of the new row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerlot.functions.rules import first_match, alias_columns
from hammerlot.functions.text import is_blank_sql
from hammerlot.operators.joins import flag_earliest_valid, flag_key_exists, lookup

ACCEPTED_CONDITION = "status = 'accepted'"
MAX_USERNAME_LENGTH = 64
LOWEST_RATING, HIGHEST_RATING = 1, 5

USER_RULES = {
    "already_stored": "is_stored",
    "missing_field": f"{is_blank_sql('username')} OR {is_blank_sql('credential_digest')}",
    "too_long": f"char_length(username) > {MAX_USERNAME_LENGTH}",
    "username_taken": "is_taken",
}

ITEM_RULES = {
    "already_stored": "is_stored",
    "unknown_seller": "NOT seller_known",
    "unknown_category": "NOT category_known",
    "missing_field": is_blank_sql("title"),
    "bad_price": "(starting_price > 0) IS NOT TRUE OR buy_now_price <= starting_price",
    "bad_deadline": "(closed_at > requested_at) IS NOT TRUE",
}

FEEDBACK_RULES = {
    "already_stored": "is_stored",
    "unknown_order": "buyer_id IS NULL",
    "not_a_party": "(author_id IN (buyer_id, seller_id)) IS NOT TRUE",
    "not_completed": "(finalized_at <= requested_at) IS NOT TRUE",
    "bad_rating": f"(rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}) IS NOT TRUE",
    "duplicate": "has_rated",
}

REPORT_RULES = {
    "unknown_reporter": "NOT reporter_known",
    "unknown_target": "reported_user_id IS NOT NULL AND NOT target_known",
    "missing_field": is_blank_sql("reason"),
}


def _null_unless_accepted(**exprs: str) -> dict[str, Column]:
    return {
        name: F.expr(f"if({ACCEPTED_CONDITION}, {expr}, NULL)")
        for name, expr in exprs.items()
    }


def _accept_earliest_valid(
    requests: DataFrame, rules: Mapping[str, str], dedup_keys: Sequence[str]
) -> DataFrame:
    """Accept the earliest request that passes ``rules`` for each value of ``dedup_keys``.

    Rejected requests are excluded from deduplication, so they cannot block a corrected retry.
    """
    checked = requests.withColumn("fault", first_match(rules))
    status = F.expr("coalesce(fault, if(is_first, 'accepted', 'duplicate'))")
    flagged = flag_earliest_valid(checked, dedup_keys, "requested_at", "request_id")
    return flagged.withColumn("status", status)


def validate_user_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate sign-ups. Username matching is sensitive to case, whitespace and Unicode form."""
    flagged = flag_key_exists(requests, "request_id", users, "user_id", "is_stored")
    usernames = users.select("username").distinct()
    flagged = flag_key_exists(flagged, "username", usernames, "username", "is_taken")
    validated = _accept_earliest_valid(flagged, USER_RULES, ["username"]).select(
        *requests.columns, "status"
    )
    return validated.withColumns(
        _null_unless_accepted(user_id="request_id", registered_at="requested_at")
    )


def new_users(judged: DataFrame) -> DataFrame:
    """Build user rows from accepted sign-up requests."""
    return judged.filter(ACCEPTED_CONDITION).selectExpr(
        "user_id", "username", "credential_digest", "registered_at AS created_at"
    )


def registrations(users: DataFrame) -> DataFrame:
    """Return one registration row per user."""
    return users.selectExpr("user_id", "created_at AS registered_at")


def validate_item_requests(
    requests: DataFrame, listings: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Validate each request for a new auction independently of the others."""
    flagged = flag_key_exists(requests, "request_id", listings, "item_id", "is_stored")
    flagged = flag_key_exists(flagged, "seller_id", users, "user_id", "seller_known")
    flagged = flag_key_exists(
        flagged, "category_id", categories, "category_id", "category_known"
    )
    validated = flagged.select(
        *requests.columns, first_match(ITEM_RULES, "accepted").alias("status")
    )
    return validated.withColumns(
        _null_unless_accepted(item_id="request_id", listed_at="requested_at")
    )


def new_listings(judged: DataFrame) -> DataFrame:
    """Build listing rows from accepted item requests."""
    return judged.filter(ACCEPTED_CONDITION).drop(
        "request_id", "requested_at", "status"
    )


def validate_feedback_requests(
    requests: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Validate ratings: each party may rate the other once, after the order has been finalized."""
    parties = orders.select("order_id", "buyer_id", "seller_id", "finalized_at")
    existing_ratings = feedback.selectExpr(
        "order_id", "author_id", "true AS has_rated"
    ).distinct()
    flagged = flag_key_exists(
        requests, "request_id", feedback, "feedback_id", "is_stored"
    )
    flagged = lookup(flagged, parties, "order_id", "left")
    flagged = lookup(flagged, existing_ratings, ["order_id", "author_id"], "left")
    target_columns = _null_unless_accepted(
        target_id="if(author_id = buyer_id, seller_id, buyer_id)",
        target_role="if(author_id = buyer_id, 'seller', 'buyer')",
    )
    validated = _accept_earliest_valid(
        flagged, FEEDBACK_RULES, ["order_id", "author_id"]
    )
    return validated.select(
        *requests.columns, "status", *alias_columns(**target_columns)
    )


def new_feedback(judged: DataFrame) -> DataFrame:
    """Build feedback rows from accepted feedback requests."""
    column_mapping = {"request_id": "feedback_id", "requested_at": "created_at"}
    return (
        judged.filter(ACCEPTED_CONDITION)
        .drop("status")
        .withColumnsRenamed(column_mapping)
    )


def validate_report_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validate reports. Reports with no target, self-reports and repeat reports are allowed."""
    flagged = flag_key_exists(
        requests, "reporter_id", users, "user_id", "reporter_known"
    )
    flagged = flag_key_exists(
        flagged, "reported_user_id", users, "user_id", "target_known"
    )
    status = first_match(REPORT_RULES, "accepted").alias("status")
    validated = flagged.select(*requests.columns, status)
    return validated.withColumns(_null_unless_accepted(report_id="request_id"))


def new_reports(judged: DataFrame) -> DataFrame:
    """Build report rows from accepted report requests."""
    return judged.filter(ACCEPTED_CONDITION).selectExpr(
        "report_id",
        "reporter_id",
        "reported_user_id",
        "reason",
        "requested_at AS created_at",
    )
