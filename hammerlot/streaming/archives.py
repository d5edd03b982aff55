"""Archive streaming rows exactly once, no matter how far apart duplicates arrive.

A watermark cannot bound this deduplication state, so seen IDs are stored in a table by day.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hammerlot.functions.times import is_late, utc_date
from hammerlot.operators.bidding import validate_bids
from hammerlot.operators.intake import registrations
from hammerlot.operators.joins import bloom_filter_by_keys
from hammerlot.sources.store import StagedVersion, Store
from hammerlot.streaming.carried import DeduplicationState, deduplicate_against_seen
from hammerlot.streaming.feeds import FEEDS, without_heartbeats
from hammerlot.streaming.sinks import publish_batches


def _deduplicating_writer(
    stream: DataFrame,
    table: str,
    store: Store,
    write_new_rows: Callable[[DataFrame, DataFrame, StagedVersion], DataFrame],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's previously unseen rows to ``write_new_rows``.

    The callback also receives the full batch and the staged version, and returns the key and event
    time of the rows it wrote. The batch is read from the feed's files, so only retained rows are
    written.
    """
    feed = FEEDS[table]

    def write_batch(batch_df: DataFrame, staged: StagedVersion) -> None:
        state = DeduplicationState(store, staged, "seen_ids")
        seen_ids = state.on_days_of(
            batch_df.withColumn("day", utc_date(feed.happened_at))
        )
        new_rows = deduplicate_against_seen(
            batch_df, seen_ids.withColumnRenamed("id", feed.key), feed.key
        )
        written = write_new_rows(new_rows, batch_df, staged).toDF("id", "happened_at")
        state.write(written.select("id", utc_date("happened_at").alias("day")))

    return publish_batches(without_heartbeats(stream, table), store, write_batch)


def registrations_writer(users: DataFrame, store: Store) -> DataStreamWriter:
    """Append one row to ``registration_info`` for each account not already recorded."""

    def write_new_rows(
        new_users: DataFrame, _batch_df: DataFrame, staged: StagedVersion
    ) -> DataFrame:
        return staged.write("registration_info", registrations(new_users))

    return _deduplicating_writer(users, "users", store, write_new_rows)


def bid_log_writer(
    bids: DataFrame, listings: DataFrame, users: DataFrame, store: Store
) -> DataStreamWriter:
    """Append every bid to ``screened_bid_log`` with its ingestion-time validation results."""

    def write_new_rows(
        new_bids: DataFrame, batch_df: DataFrame, staged: StagedVersion
    ) -> DataFrame:
        batch_listings = bloom_filter_by_keys(
            listings, "item_id", batch_df.select("item_id")
        )
        bidders = bloom_filter_by_keys(users, "user_id", batch_df.select("bidder_id"))
        screened_bids = validate_bids(new_bids, batch_listings, bidders).withColumns(
            {"is_late": is_late("placed_at"), "placed_date": utc_date("placed_at")}
        )
        return staged.write("screened_bid_log", screened_bids).select(
            "bid_id", "placed_at"
        )

    return _deduplicating_writer(bids, "bids", store, write_new_rows)
