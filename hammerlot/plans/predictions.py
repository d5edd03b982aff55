"""Machine learning jobs trained on the site's history.

Forecasting jobs train only on outcomes from before a ``cutoff`` and score later records, alongside
the actual outcome where known. Each model is versioned by its cutoff and reused by later runs with
the same cutoff.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hammerlot.functions.text import is_blank_sql
from hammerlot.functions.times import timestamp_literal
from hammerlot.models import (
    anomalies,
    categories,
    lapses,
    listing_outcomes,
    recommendations,
    segments,
    topics,
)
from hammerlot.models.training import load_or_train_model
from hammerlot.operators import bidding, catalog
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize
from hammerlot.sources.store import Store, time_label

HOLDOUT_PERIOD = timedelta(days=30)


def _split_items(site: Site, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split items into training (ended before ``cutoff``) and holdout (listed at or after it)."""
    items = materialize(site.items)
    cutoff_ts = timestamp_literal(cutoff)
    return items.filter(col("ended_at") < cutoff_ts), items.filter(
        col("listed_at") >= cutoff_ts
    )


def predict_final_price(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Predict the final price of newly listed items from past sales."""
    cutoff = cutoff or as_of - HOLDOUT_PERIOD
    train_items, holdout_items = _split_items(Site(spark, input_dir, as_of), cutoff)
    model = load_or_train_model(
        Store(spark, output_dir, "price_model"),
        time_label(cutoff),
        listing_outcomes.price_pipeline(train_items.count()),
        listing_outcomes.price_examples(train_items),
    )
    return listing_outcomes.predict_prices(model, holdout_items)


def predict_sale(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Predict the probability that a new auction ends in a sale."""
    cutoff = cutoff or as_of - HOLDOUT_PERIOD
    train_items, holdout_items = _split_items(Site(spark, input_dir, as_of), cutoff)
    model = load_or_train_model(
        Store(spark, output_dir, "sale_model"),
        time_label(cutoff),
        listing_outcomes.sale_pipeline(train_items.count()),
        listing_outcomes.sale_examples(train_items),
    )
    return listing_outcomes.predict_sales(model, holdout_items, as_of)


def predict_unconfirmed_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Predict which winning bidders will never confirm, so sellers can be warned immediately."""
    cutoff = cutoff or as_of - HOLDOUT_PERIOD
    site = Site(spark, input_dir, as_of)
    orders = materialize(site.fulfilled_orders)
    features = materialize(lapses.order_features(orders, site["feedback"]))
    model = load_or_train_model(
        Store(spark, output_dir, "lapse_model"),
        time_label(cutoff),
        lapses.lapse_pipeline(),
        lapses.lapse_examples(features, cutoff),
    )
    holdout_features = features.filter(col("created_at") >= timestamp_literal(cutoff))
    return lapses.predict_lapses(model, holdout_features, as_of)


def suggest_category(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a title classifier on existing listings, and suggest a category for new items."""
    site = Site(spark, input_dir)
    store = Store(spark, output_dir, "category_model")
    version = store.next_run()
    store.publish(
        version,
        category_words=categories.word_counts(site["listings"], site["categories"]),
    )
    model = store.read("category_words", version)
    requests = (
        site["item_requests"]
        .filter(f"NOT {is_blank_sql('title')}")
        .selectExpr("request_id", "category_id AS given_category_id", "title")
        .distinct()
    )
    return categories.suggest_categories(model, requests, "request_id").drop("title")


def recommend_items(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = DEFAULT_AS_OF - timedelta(weeks=1),
) -> DataFrame:
    """Recommend ten open auctions to each bidder, based on bid history.

    The default ``as_of`` holds out a week of later bids for evaluating the recommendations.
    """
    site = Site(spark, input_dir, as_of)
    bids = bidding.get_participating_bids(
        site["bids"], site.stored_items, site["users"], as_of
    )
    return recommendations.recommend_items(
        bids, catalog.available_items(site.stored_items)
    )


def segment_bidders(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster bidders into five segments by bid volume, bid size, timing and success rate."""
    return segments.segment_bidders(Site(spark, input_dir, as_of).bid_outcomes)


def report_topics(
    spark: SparkSession, input_dir: str, n_topics: int = topics.N_TOPICS
) -> DataFrame:
    """Fit a topic model on the accepted reports, and assign each report to a topic."""
    return topics.route_reports(materialize(Site(spark, input_dir).reports), n_topics)


def account_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each account's anomaly score from its bidding, selling, rating and login activity."""
    site = Site(spark, input_dir)
    activity = anomalies.account_activity(
        **site.tables(["users", "listings", "feedback"]),
        bids=site.once("bids"),
        attempts=site.once("login_attempts"),
        reports=site.reports,
    )
    return anomalies.anomaly_scores(activity)
