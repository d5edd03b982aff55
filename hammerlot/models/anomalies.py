"""Anomaly detection for user accounts.

The score is the Mahalanobis distance of an account's signals from the mean over all accounts. It
is high for extreme values, and also for unusual combinations of ordinary values, such as many
ratings with few sales.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hammerlot.functions.rules import alias_columns
from hammerlot.models.scaling import standardize
from hammerlot.operators.bidding import validate_bids
from hammerlot.operators.joins import lookup
from hammerlot.operators.logins import audit_logins
from hammerlot.operators.ordered import count_aggregate, global_prefix_scan
from hammerlot.operators.ratings import LOW_RATING
from hammerlot.session import materialize

# Counts are log-transformed. Ratios have smoothed denominators, so one event cannot make an outlier.
SIGNALS = {
    "bid_volume": "log1p(n_bids)",
    "sellers_bid_with": "log1p(n_sellers_bid_with)",
    "focus_on_one_seller": "n_items_of_top_seller / (n_items_bid_on + 5)",
    "invalid_bids": "n_invalid_bids / (n_bids + 10)",
    "bids_on_own_items": "log1p(n_self_bids)",
    "listing_volume": "log1p(n_listings)",
    "ratings_received": "log1p(n_ratings_received)",
    "low_ratings_received": "n_low_received / (n_ratings_received + 5)",
    "repeated_raters": "(n_ratings_received - n_raters) / (n_ratings_received + 5)",
    "low_ratings_given": "n_low_given / (n_ratings_given + 5)",
    "login_volume": "log1p(n_logins)",
    "failed_logins": "n_failed_logins / (n_logins + 5)",
    "reporters": "log1p(n_reporters)",
    "reports_made": "log1p(n_reports_made)",
}

# Added to the covariance diagonal so that nearly collinear signals cannot dominate the score.
RIDGE = 0.05


def _aggregate_bids(
    bids: DataFrame, listings: DataFrame, users: DataFrame
) -> DataFrame:
    return (
        validate_bids(bids, listings, users)
        .groupBy(*alias_columns(user_id="bidder_id"), "seller_id")
        .agg(
            *alias_columns(
                n="count(*)",
                n_items="count(DISTINCT item_id)",
                n_invalid="count_if(screening != 'eligible')",
            )
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                n_bids="sum(n)",
                n_invalid_bids="sum(n_invalid)",
                n_self_bids="sum(if(seller_id = user_id, n, 0))",
                n_items_bid_on="sum(n_items)",
                n_sellers_bid_with="count(seller_id)",
                n_items_of_top_seller="max(if(seller_id != user_id, n_items, 0))",
            )
        )
    )


def account_activity(
    users: DataFrame,
    bids: DataFrame,
    listings: DataFrame,
    feedback: DataFrame,
    attempts: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Aggregate the per-account counts used by `SIGNALS`. Inputs must already be deduplicated."""

    def aggregate_by_user(
        df: DataFrame, user_col: str, **aggregations: str
    ) -> DataFrame:
        return df.groupBy(*alias_columns(user_id=user_col)).agg(
            *alias_columns(**aggregations)
        )

    low_rating_count = f"count_if(rating <= {LOW_RATING})"
    login_counts = (
        audit_logins(attempts, users)
        .groupBy("username")
        .agg(
            *alias_columns(
                n_logins="count(*)", n_failed_logins="count_if(is_valid = 0)"
            )
        )
    )
    accounts = lookup(
        users.select("user_id", "username"), login_counts, "username", "left"
    )
    for counts in (
        _aggregate_bids(bids, listings, users),
        aggregate_by_user(listings, "seller_id", n_listings="count(*)"),
        aggregate_by_user(
            feedback,
            "target_id",
            n_ratings_received="count(*)",
            n_raters="count(DISTINCT author_id)",
            n_low_received=low_rating_count,
        ),
        aggregate_by_user(
            feedback,
            "author_id",
            n_ratings_given="count(*)",
            n_low_given=low_rating_count,
        ),
        aggregate_by_user(
            reports, "reported_user_id", n_reporters="count(DISTINCT reporter_id)"
        ),
        aggregate_by_user(reports, "reporter_id", n_reports_made="count(*)"),
    ):
        accounts = accounts.join(counts, "user_id", "left")
    return accounts.drop("username").fillna(0)


def _precision_matrix(standardized: DataFrame) -> np.ndarray:
    """Compute the regularized inverse covariance of the standardized signals ``z``."""
    n_signals = len(SIGNALS)
    mean_products = ", ".join(f"avg(value * z[{j}])" for j in range(n_signals))
    by_signal = standardized.selectExpr(
        "z", "posexplode(z) AS (signal, value)"
    ).groupBy("signal")
    covariance = RIDGE * np.eye(n_signals)
    for signal, row in by_signal.agg(expr(f"array({mean_products})")).collect():
        covariance[signal] += row
    return np.linalg.inv(covariance)


def anomaly_scores(activity: DataFrame) -> DataFrame:
    """Return each account's anomaly score, rank (highest first) and top contributing signal."""
    activity = materialize(activity)
    standardized = activity.withColumn(
        "z", standardize(activity, list(SIGNALS.values()))
    )
    contributions = (
        f"z[{i}] * ({' + '.join(f'{weight!r}D * z[{j}]' for j, weight in enumerate(weights))})"
        for i, weights in enumerate(_precision_matrix(standardized).tolist())
    )
    distance = "sqrt(greatest(aggregate(parts, 0D, (total, x) -> total + x), 0))"
    main_signal = lit(list(SIGNALS))[
        expr("int(array_position(parts, array_max(parts))) - 1")
    ]
    scored = standardized.withColumn(
        "parts", expr(f"array({', '.join(contributions)})")
    ).select(
        *activity.columns,
        *alias_columns(main_signal=main_signal, descending=f"-{distance}"),
    )
    return global_prefix_scan(
        scored, ["descending", "user_id"], n_ahead=count_aggregate()
    ).selectExpr(
        "user_id",
        "-descending AS anomaly_score",
        "coalesce(n_ahead, 0) + 1 AS anomaly_rank",
        "main_signal",
        *activity.drop("user_id").columns,
    )
