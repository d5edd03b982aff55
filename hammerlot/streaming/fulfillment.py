"""Streaming shipment creation and order finalization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from hammerlot.operators.fulfillment import fulfill_orders
from hammerlot.session import materialize
from hammerlot.sources.store import StagedVersion, Store
from hammerlot.streaming.carried import OpenRowState
from hammerlot.streaming.sinks import MicroBatch, publish_steps


def _extract_new_steps(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        "buyer_id",
        "seller_id",
        "stack(2, 'shipment_created', if(had_shipment, NULL, confirmed_at),"
        " 'order_finalized', finalized_at) AS (step, step_at)",
    ).filter("step_at IS NOT NULL")


def fulfillment_writer(
    orders: DataFrame, events: DataFrame, store: Store
) -> DataStreamWriter:
    """Append each step an order reaches to ``fulfillment_steps`` exactly once, with no retractions.

    Confirmations are applied in event-time order, so one may arrive before its order or the
    preceding step. Late rows go to ``late_events`` and ``late_orders``. Each batch processes only
    orders that are new or have a confirmation, and finalized orders are evicted from state.
    """

    def process_batch(batch: MicroBatch, staged: StagedVersion) -> None:
        due_events, waiting_events, late_events = batch.release(
            "order_events", batch.carried("waiting_events")
        )
        new_orders, late_orders = batch.admit("auction_orders")
        state = OpenRowState(store, staged, "unfinished_orders", "order_id")
        affected_orders = state.touched(new_orders, due_events.select("order_id"))
        current_orders = materialize(
            affected_orders.withColumn("had_shipment", isnotnull("confirmed_at"))
        )
        updated_orders = state.write(
            fulfill_orders(current_orders, due_events, batch.horizon),
            "status = 'finalized'",
        )
        staged.write_all(
            fulfillment_steps=_extract_new_steps(updated_orders),
            waiting_events=waiting_events,
            late_events=late_events,
            late_orders=late_orders,
        )

    return publish_steps(
        {"auction_orders": orders, "order_events": events}, store, process_batch
    )
