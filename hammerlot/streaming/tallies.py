"""Running aggregates that are independent of arrival order, so no row is dropped as late."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.auctions import IS_SOLD
from hammerlot.session import materialize
from hammerlot.sources.store import StagedVersion, Store
from hammerlot.streaming.feeds import without_heartbeats
from hammerlot.streaming.sinks import publish_batches


def user_ratings_writer(feedback: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each batch's changed buyer and seller ratings into ``user_ratings``.

    The input stream must not contain duplicate ratings.
    """
    ratings = (
        feedback.filter("target_role IN ('seller', 'buyer')")
        .groupBy(*alias_columns(user_id="target_id"), "target_role")
        .agg(
            *alias_columns(
                n_ratings="count(*)",
                avg_rating="avg(rating)",
                last_rating="max_by(rating, struct(created_at, feedback_id))",
                last_rated_at="max(created_at)",
            )
        )
    )

    def write_batch(changed_df: DataFrame, staged: StagedVersion) -> None:
        staged.write("user_ratings", changed_df)

    return publish_batches(ratings, store, write_batch).outputMode("update")


def category_counts_writer(
    listings: DataFrame, endings: DataFrame, categories: DataFrame, store: Store
) -> DataStreamWriter:
    """Publish ``category_counts`` after each batch: items listed, sold, unsold and available.

    Neither input stream may contain duplicate items.
    """
    opened_df = without_heartbeats(listings, "listings").selectExpr(
        "category_id", "'open' AS state"
    )
    ended_df = without_heartbeats(endings, "endings").select("category_id", "state")
    counts = (
        opened_df.union(ended_df)
        .groupBy("category_id")
        .agg(
            *alias_columns(
                n_listed="count_if(state = 'open')",
                n_sold=f"count_if({IS_SOLD})",
                n_unsold="count_if(state = 'unsold')",
            )
        )
    )

    def write_batch(totals: DataFrame, staged: StagedVersion) -> None:
        # Materialize first so the totals are fully computed even if the join needs only some.
        joined_df = categories.join(materialize(totals), "category_id", "left").fillna(
            0
        )
        available_expr = "n_listed - n_sold - n_unsold AS n_available"
        staged.write("category_counts", joined_df.selectExpr("*", available_expr))

    return publish_batches(counts, store, write_batch).outputMode("complete")
