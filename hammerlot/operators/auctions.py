"""Auction lifecycle: an auction goes from open to sold or unsold, and a sale creates an order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hammerlot.functions.rules import first_match
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators.bidding import select_best_offers, highest_bids
from hammerlot.sources.schemas import SCHEMAS

IS_SOLD = "state IN ('sold_buy_now', 'sold_at_deadline')"

# The sale price is capped at the buy-now price, even if the winning bid is higher.
SALE_PRICE = f"if({IS_SOLD}, least(max_bid, buy_now_price), NULL)"

# An auction that closes exactly at `as_of` is still open. One that matches no rule is unsold.
STATE_RULES = {
    "sold_buy_now": "max_bid >= buy_now_price",
    "open": "NOT deadline_passed",
    "sold_at_deadline": "leader_id IS NOT NULL",
}

ITEM_CHANGE_RULES = {
    "listed": "old_state IS NULL",
    "ended": "state != old_state",
    "raised": "NOT (max_bid <=> old_max_bid AND leader_id <=> old_leader_id)",
}

ORDER_CHANGE_RULES = {
    "new_order": "old_buyer_id IS NULL",
    "new_buyer": "buyer_id != old_buyer_id",
    "new_price": "price != old_price",
    "new_time": "created_at != old_created_at",
}


def with_state(listings: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``state``, ``availability`` and ``ended_at`` to listings joined to their leading bids."""
    ended_at = "CASE state WHEN 'sold_buy_now' THEN leading_since WHEN 'open' THEN NULL"
    # An auction cannot end before it opens, even if its deadline is earlier.
    deadline_passed = (col("closed_at") < timestamp_literal(as_of)) & (
        col("listed_at") <= timestamp_literal(as_of)
    )
    return (
        listings.withColumn("deadline_passed", deadline_passed)
        .withColumn("state", first_match(STATE_RULES, "unsold"))
        .selectExpr(
            "* EXCEPT (deadline_passed)",
            "if(state = 'open', 1, 0) AS availability",
            f"{ended_at} ELSE closed_at END AS ended_at",
        )
    )


def close_auctions(
    listings: DataFrame, leading_bids: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the items table: every listing opened by ``as_of``, with its leading bid and state."""
    leaders = leading_bids.selectExpr(
        "item_id",
        "max_bid",
        "leader_id",
        "bid_id AS leading_bid_id",
        "placed_at AS leading_since",
    )
    opened = listings.filter(col("listed_at") <= timestamp_literal(as_of))
    return with_state(opened.join(leaders, "item_id", "left"), as_of)


def derive_items(
    bids: DataFrame, listings: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the items table at ``as_of`` from the full bid log."""
    return close_auctions(listings, highest_bids(bids, listings, users, as_of), as_of)


def get_leading_bids(items: DataFrame) -> DataFrame:
    """Return the leading bids of ``items``, with the same schema as `highest_bids`."""
    return items.filter("leader_id IS NOT NULL").selectExpr(
        "item_id",
        "max_bid",
        "leader_id",
        "leading_bid_id AS bid_id",
        "leading_since AS placed_at",
        "least(max_bid, buy_now_price) AS price",
    )


def advance_auctions(
    items: DataFrame, new_bids: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Incrementally update ``items`` to ``as_of`` using only the unprocessed bids.

    Bids may arrive late or out of order, and reprocessing a bid is idempotent.
    """
    listings = items.select(*SCHEMAS["listings"].names)
    new_highest_bids = highest_bids(new_bids, listings, users, as_of)
    leading_bids = select_best_offers(
        get_leading_bids(items).unionByName(new_highest_bids)
    )
    return close_auctions(listings, leading_bids, as_of)


def create_orders(items: DataFrame) -> DataFrame:
    """Create one order per sold item, using ``item_id`` as the ``order_id``."""
    return items.filter(IS_SOLD).selectExpr(
        "item_id AS order_id",
        "item_id",
        "leader_id AS buyer_id",
        "seller_id",
        f"{SALE_PRICE} AS price",
        "ended_at AS created_at",
        "'created' AS status",
        "CAST(NULL AS timestamp) AS confirmed_at",
        "CAST(NULL AS timestamp) AS finalized_at",
    )


def item_changes(old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Return the items that were listed, ended or got a new leading bid between two snapshots."""
    old = old_items.selectExpr(
        "item_id",
        "state AS old_state",
        "max_bid AS old_max_bid",
        "leader_id AS old_leader_id",
    )
    return (
        new_items.join(old, "item_id", "left")
        .withColumn("change", first_match(ITEM_CHANGE_RULES))
        .filter("change IS NOT NULL")
        .select(
            "item_id",
            "change",
            "old_state",
            "old_max_bid",
            "state",
            "max_bid",
            "leader_id",
        )
    )


def order_corrections(
    provisional_orders: DataFrame, final_orders: DataFrame
) -> DataFrame:
    """Return the new or changed final orders, with their ``change`` type and provisional values."""
    old = provisional_orders.selectExpr(
        "order_id",
        "buyer_id AS old_buyer_id",
        "price AS old_price",
        "created_at AS old_created_at",
    )
    return (
        final_orders.join(old, "order_id", "left")
        .withColumn("change", first_match(ORDER_CHANGE_RULES))
        .filter("change IS NOT NULL")
    )
