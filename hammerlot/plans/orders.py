"""Jobs for order confirmation and shipping."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hammerlot.operators import fulfillment
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize
from hammerlot.sources.store import Store, time_label


def fulfill_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Create a shipment for each confirmed order, and finalize the order once shipping is confirmed.

    ``auction_orders`` and ``shipping_details`` are published together, versioned by ``as_of``.
    """
    store = Store(spark, output_dir, "fulfillment")
    version = time_label(as_of)
    if not store.has(version):
        with store.publishing(version) as staged:
            orders = staged.write(
                "auction_orders", Site(spark, input_dir, as_of).fulfilled_orders
            )
            staged.write("shipping_details", fulfillment.shipping_details(orders))
    return store.read("auction_orders", version).drop("item_id")


def create_shipments(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the shipment created by each order's first valid confirmation."""
    site = Site(spark, input_dir, as_of)
    confirmed = fulfillment.confirm_orders(site.orders, site["order_events"], as_of)
    return fulfillment.shipping_details(confirmed).select("orderid", "created_at")


def finalize_orders(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the orders finalized by a shipping confirmation and therefore eligible for feedback."""
    finalized = Site(spark, input_dir, as_of).fulfilled_orders.filter(
        "status = 'finalized'"
    )
    return finalized.select(
        "order_id", "buyer_id", "seller_id", "price", "finalized_at"
    )


def classify_order_events(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each confirmation by whether it advanced the order status, with a reason if not."""
    site = Site(spark, input_dir, as_of)
    return fulfillment.classify_events(
        site.fulfilled_orders, site.once("order_events"), as_of
    )


def orders_with_shipping(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join orders to their shipping details on the shared order key."""
    orders = materialize(Site(spark, input_dir, as_of).fulfilled_orders)
    return fulfillment.join_shipping_details(
        orders, fulfillment.shipping_details(orders)
    )


def fulfillment_times(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how long each seller's orders take to be confirmed and shipped."""
    return fulfillment.fulfillment_times(Site(spark, input_dir, as_of).fulfilled_orders)


def overdue_orders(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find orders stalled for over a week, with the blocking party and the runner-up bidder."""
    site = Site(spark, input_dir, as_of)
    overdue = materialize(fulfillment.overdue_orders(site.fulfilled_orders, as_of))
    return fulfillment.with_runners_up(
        overdue, site.stored_items, site["bids"], site["users"], as_of
    )
