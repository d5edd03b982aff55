"""Settlement jobs that derive items and orders from the raw bid log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hammerlot.functions.times import is_late
from hammerlot.operators import auctions, bidding
from hammerlot.operators.joins import filter_by_keys, upsert
from hammerlot.plans.site import DEFAULT_AS_OF, SETTLEMENT_STORE, Site
from hammerlot.session import materialize
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import Store, time_label

SALE_COLUMNS = ["order_id", "item_id", "buyer_id", "seller_id", "price", "created_at"]


def classify_bids(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each bid as leading, buy-now, too low or invalid (with the reason)."""
    return Site(spark, input_dir, as_of).bid_outcomes.select(
        *SCHEMAS["bid_outcomes"].names
    )


def highest_bids(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the highest valid bid and leading bidder for each item."""
    return bidding.highest_bids(*Site(spark, input_dir, as_of).bidding_inputs).drop(
        "price"
    )


def buy_now_sales(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find auctions ended by a bid at or above the buy-now price."""
    return bidding.buy_now_sales(*Site(spark, input_dir, as_of).bidding_inputs)


def close_auctions(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Derive each auction's highest bid, availability, state and end time."""
    return Site(spark, input_dir, as_of).items.select(
        "item_id",
        "seller_id",
        "category_id",
        "listed_at",
        "closed_at",
        "max_bid",
        "leader_id",
        "availability",
        "state",
        "ended_at",
    )


def create_orders(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the orders that settlement would create, without storing anything."""
    return auctions.create_orders(Site(spark, input_dir, as_of).items).select(
        *SALE_COLUMNS
    )


def settle_auctions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Classify all bids, close the auctions and publish one order per sold item.

    Publishes ``bid_outcomes``, ``items`` and ``auction_orders`` as a single version for ``as_of``
    and returns the orders read back from the store. Reruns for the same ``as_of`` are idempotent.
    """
    store = Store(spark, output_dir, SETTLEMENT_STORE)
    version = time_label(as_of)
    if not store.has(version):
        site = Site(spark, input_dir, as_of)
        with store.publishing(version) as draft:
            leading_bids = bidding.get_leading_bids(
                draft.write("bid_outcomes", site.bid_outcomes)
            )
            items = draft.write(
                "items", auctions.close_auctions(site["listings"], leading_bids, as_of)
            )
            draft.write("auction_orders", auctions.create_orders(items))
    return store.read("auction_orders", version).select(*SALE_COLUMNS)


def publish_items(store: Store, input_dir: str, as_of: datetime) -> DataFrame:
    """Publish the items snapshot for ``as_of`` if that version is missing, and read it back."""
    version = time_label(as_of)
    if not store.has(version):
        store.publish(version, items=Site(store.spark, input_dir, as_of).items)
    return store.read("items", version)


def publish_item_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    since: datetime | None = None,
) -> DataFrame:
    """Publish the items snapshot for ``as_of`` and return the changes since an earlier snapshot.

    The earlier snapshot is taken at ``since`` (one week before ``as_of`` by default) and is also
    published if it is missing.
    """
    store = Store(spark, output_dir, "item_versions")
    previous_items = publish_items(
        store, input_dir, since or as_of - timedelta(weeks=1)
    )
    return auctions.item_changes(previous_items, publish_items(store, input_dir, as_of))


def restate_late_bids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Restate orders to account for late-arriving bids, and return the corrections.

    The provisional version reflects only the bids available to live settlement. The restated
    version applies the late bids to it incrementally, so only affected auctions are resettled.
    """
    store = Store(spark, output_dir, "restatement")
    provisional, restated = (
        f"{time_label(as_of)}-{stage}" for stage in ("provisional", "restated")
    )
    bids, listings, users, _ = Site(spark, input_dir, as_of).bidding_inputs

    if not store.has(provisional):
        with store.publishing(provisional) as draft:
            on_time_bids = bids.filter(~is_late("placed_at"))
            items = draft.write(
                "items", auctions.derive_items(on_time_bids, listings, users, as_of)
            )
            draft.write("auction_orders", auctions.create_orders(items))

    if not store.has(restated):
        orders = store.read("auction_orders", provisional)
        late_bids = bids.filter(is_late("placed_at"))
        affected_items = filter_by_keys(
            store.read("items", provisional), "item_id", late_bids.select("item_id")
        )
        resettled_orders = auctions.create_orders(
            auctions.advance_auctions(affected_items, late_bids, users, as_of)
        )
        corrections = materialize(auctions.order_corrections(orders, resettled_orders))
        store.publish(
            restated,
            order_corrections=corrections,
            auction_orders=upsert(orders, corrections, "order_id"),
        )
    return store.read("order_corrections", restated)
