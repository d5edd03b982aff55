"""Incremental updates to stored tables from batches of bids and confirmations.

Each batch is published as one version containing only the changed rows, with a checkpoint of the
checksums of all months applied so far. An interrupted job resumes at the first unfinished month, and
later runs process only the months that gained rows, either from new data or from a later ``as_of``.
"""

from collections.abc import Iterable, Iterator
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, min_by

from hammerlot.functions.money import total
from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import (
    as_utc,
    in_month,
    timestamp_literal,
    utc_date,
    utc_month,
)
from hammerlot.operators import auctions, bidding, copies, fulfillment
from hammerlot.operators.joins import filter_by_keys
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize, short_lived_tables
from hammerlot.sources.store import StagedVersion, Store, time_label

BID_STORE = "bids"


class Delivery(NamedTuple):
    """A batch of log rows with its batch month and checksum."""

    rows: DataFrame
    month: date
    checksum: str


def split_into_monthly_deliveries(log: DataFrame) -> list[Delivery]:
    """Split a log into one batch per UTC month of ``received_at``, oldest first."""
    monthly_checksums = log.groupBy(utc_month("received_at")).agg(
        copies.checksum(log.columns[:1])
    )
    return [
        Delivery(log.filter(in_month("received_at", month)), month, checksum)
        for month, checksum in sorted(monthly_checksums.collect())
    ]


def _read_progress(store: Store, as_of: datetime) -> dict:
    """Read the store's checkpoint, raising ``ValueError`` if it is already past ``as_of``."""
    checkpoint = store.latest_note()
    if checkpoint.get("as_of", "") > time_label(as_of):
        raise ValueError(f"{store.root.path} is already at {checkpoint['as_of']}.")
    return checkpoint


def _iter_pending_deliveries(
    store: Store, log: DataFrame, event_time_col: str, as_of: datetime
) -> Iterator[tuple[Delivery, dict]]:
    """Yield each new or changed batch up to ``as_of``, with the checkpoint to write for it."""
    checkpoint = _read_progress(store, as_of) | {"as_of": time_label(as_of)}
    for delivery in split_into_monthly_deliveries(
        log.filter(col(event_time_col) <= timestamp_literal(as_of))
    ):
        if checkpoint.get(str(delivery.month)) != delivery.checksum:
            checkpoint = checkpoint | {str(delivery.month): delivery.checksum}
            yield delivery, checkpoint


def _read_monthly_changelog(
    store: Store, table: str, key: str, old_value_cols: set[str]
) -> DataFrame:
    """Read a changelog as one row per month and ``key``, even if a month spans several runs."""
    changelog = store.read_history(table)
    agg_exprs = (
        (min_by if name in old_value_cols else max_by)(name, "version").alias(name)
        for name in changelog.columns
        if name not in ("batch_month", key, "version")
    )
    return changelog.groupBy("batch_month", key).agg(*agg_exprs)


def append_bids(
    spark: SparkSession, deliveries: Iterable[DataFrame], output_dir: str | None = None
) -> DataFrame:
    """Append batches to the permanent bid log, each bid exactly once, and return a daily summary.

    Invalid and late bids are retained. The log is partitioned by the UTC date of ``placed_at``, and
    a late-arriving bid adds a file to its partition without rewriting existing files.
    """
    store = Store(spark, output_dir, BID_STORE)
    for bids in deliveries:
        bids_with_date = bids.withColumn("placed_date", utc_date("placed_at"))
        store.append_new(store.next_run(), "bid_log", bids_with_date, "bid_id")
    return (
        store.read_appended("bid_log")
        .groupBy("placed_date")
        .agg(
            *alias_columns(
                n_bids="count(*)",
                n_items="count(DISTINCT item_id)",
                total_amount=total("amount"),
                n_received_later=count_if(utc_date("received_at") > col("placed_date")),
            )
        )
    )


def append_bid_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the input directory's bids to the permanent bid log, and summarize the log by day."""
    return append_bids(spark, [Site(spark, input_dir)["bids"]], output_dir)


def _merge_bids(
    store: Store, staged: StagedVersion, site: Site, delivery: Delivery
) -> None:
    """Write the highest bids changed by one batch, along with their changelog.

    The batch is compared only with the stored highest bids for its items. This also covers late
    bids, which can win a tie on amount or lower the highest bid by having reached buy-now first.
    """
    candidates = materialize(
        bidding.highest_bids(delivery.rows, site["listings"], site["users"], site.as_of)
    )
    existing = store.read_upserted("highest_bids", ["item_id"], only=candidates)
    best_bids = bidding.select_best_offers(existing.unionByName(candidates))
    updated = staged.write(
        "highest_bids", best_bids.join(existing, ["item_id", "bid_id"], "left_anti")
    )
    changes = bidding.highest_bid_changes(existing, updated)
    staged.write(
        "highest_bid_changes", changes.withColumn("batch_month", lit(delivery.month))
    )


def merge_highest_bids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert each item's highest bid in monthly batches, and return the changelog."""
    site = Site(spark, input_dir, as_of)
    store = Store(spark, output_dir, "highest_bids")
    for delivery, checkpoint in _iter_pending_deliveries(
        store, site["bids"], "placed_at", as_of
    ):
        with short_lived_tables(), store.publishing(store.next_run()) as staged:
            _merge_bids(store, staged, site, delivery)
            staged.write_note(checkpoint)
    return _read_monthly_changelog(
        store, "highest_bid_changes", "item_id", {"action", "old_max_bid"}
    )


def _apply_order_events(
    store: Store,
    staged: StagedVersion,
    orders: DataFrame,
    events: DataFrame,
    month: date,
    as_of: datetime,
) -> None:
    """Apply ``events`` and any deferred events to ``orders``, and write the results and changelog.

    An event is deferred if its order does not exist yet, or if it is a shipping confirmation with
    no earlier order confirmation.
    """
    existing = materialize(orders)
    deferred_events = filter_by_keys(
        store.read_appended("waiting_events"), "order_id", existing.select("order_id")
    )
    fulfilled = fulfillment.fulfill_orders(
        existing, deferred_events.unionByName(events), as_of
    )
    updated = staged.write("auction_orders", fulfilled)
    changes = fulfillment.get_status_changes(existing, updated)
    unmatched_events = events.filter("order_id IS NOT NULL").join(
        updated, "order_id", "left_anti"
    )
    premature_events = fulfillment.find_premature_shipping_events(
        updated, events, as_of
    )
    staged.write_all(
        shipping_details=fulfillment.shipping_details(changes),
        waiting_events=unmatched_events.unionByName(premature_events),
        order_status_changes=changes.withColumn("batch_month", lit(month)),
    )


def merge_order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply confirmations to the stored orders in monthly batches, and return the changelog.

    The first run for each ``as_of`` begins by inserting any orders missing from the store.
    """
    site = Site(spark, input_dir, as_of)
    store = Store(spark, output_dir, "order_status")
    events = site["order_events"]
    checkpoint = _read_progress(store, as_of)
    if checkpoint.get("as_of") != time_label(as_of):
        with short_lived_tables(), store.publishing(store.next_run()) as staged:
            new_orders = store.unseen(
                "auction_orders", auctions.create_orders(site.items), "order_id"
            )
            month = as_utc(as_of).date().replace(day=1)
            _apply_order_events(
                store, staged, new_orders, events.limit(0), month, as_of
            )
            staged.write_note(checkpoint | {"as_of": time_label(as_of)})
    for delivery, checkpoint in _iter_pending_deliveries(
        store, events, "event_at", as_of
    ):
        with short_lived_tables(), store.publishing(store.next_run()) as staged:
            affected_orders = store.read_upserted(
                "auction_orders", ["order_id"], only=delivery.rows
            )
            _apply_order_events(
                store, staged, affected_orders, delivery.rows, delivery.month, as_of
            )
            staged.write_note(checkpoint)
    return _read_monthly_changelog(
        store, "order_status_changes", "order_id", {"old_status"}
    )
