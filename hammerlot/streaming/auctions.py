"""Stateful stream processing of auctions.

A bid is applied only once no earlier bid can still arrive on time, so emitted events are never
retracted. Late rows go to ``late_bids`` and ``late_listings`` for the batch jobs to reconcile.
Each micro-batch processes only auctions that are new, received bids or reached their deadline.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamWriter

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import auctions, bidding
from hammerlot.operators.joins import bloom_filter_by_keys
from hammerlot.operators.ordered import HotKeySlicing, count_aggregate
from hammerlot.session import materialize, run_concurrently
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import StagedVersion, Store
from hammerlot.streaming.carried import OpenRowState
from hammerlot.streaming.feeds import heartbeats
from hammerlot.streaming.sinks import MicroBatch, publish_steps

# Maps an auction's leading-bid columns to the corresponding bid columns.
_LEADING_BID_COLUMN_MAP = {
    "max_bid": "amount",
    "leader_id": "bidder_id",
    "leading_bid_id": "bid_id",
    "leading_since": "placed_at",
}


def _find_new_leading_bids(
    open_auctions: DataFrame, bids: HotKeySlicing, users: DataFrame
) -> DataFrame:
    """Return bids that take the lead, with a running count of lead changes per item in ``seq``.

    An item's current highest bid, if any, is treated as its starting price.
    """
    terms = open_auctions.withColumn(
        "starting_price", coalesce("max_bid", "starting_price")
    )
    terms = terms.select("item_id", *bidding.LISTING_TERM_COLUMNS, "n_leads")
    leading_bids = bidding.classify_sliced_bids(bids, terms, users).filter(
        bidding.TOOK_LEAD
    )
    seq_expr = "n_leads + coalesce(n_earlier, 0) + int(outcome = 'lead') AS seq"
    return bids.scan(leading_bids, n_earlier=count_aggregate()).selectExpr(
        *bidding.BID_COLUMNS, "outcome", seq_expr
    )


def _advance(
    open_auctions: DataFrame, leading_bids: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply new leading bids and return each item's state and lead change count at ``as_of``."""
    column_map = _LEADING_BID_COLUMN_MAP | {"n_leads": "seq"}
    top_bids = leading_bids.groupBy("item_id").agg(
        *alias_columns(last=f"max(struct({', '.join(column_map.values())}))")
    )
    update_exprs = (
        f"coalesce(last.{source}, {target}) AS {target}"
        for target, source in column_map.items()
    )
    updated = open_auctions.join(top_bids, "item_id", "left").selectExpr(
        "item_id", *bidding.LISTING_TERM_COLUMNS, *update_exprs
    )
    return auctions.with_state(updated, as_of)


def _build_lead_events(leading_bids: DataFrame) -> DataFrame:
    return leading_bids.filter("outcome = 'lead'").selectExpr(
        "item_id",
        "seq",
        "outcome AS kind",
        "bidder_id AS user_id",
        "amount AS price",
        "placed_at AS event_at",
    )


def _build_ending_events(items: DataFrame) -> DataFrame:
    return items.filter("availability = 0").selectExpr(
        "item_id",
        "n_leads + 1 AS seq",
        "state AS kind",
        "leader_id AS user_id",
        f"{auctions.SALE_PRICE} AS price",
        "ended_at AS event_at",
    )


def auctions_writer(
    listings: DataFrame, bids: DataFrame, users: DataFrame, store: Store
) -> DataStreamWriter:
    """Append lead changes and endings to ``auction_events``, and sales to ``auction_orders``."""

    def settle_auctions(
        new_listings: DataFrame,
        ready_bids: DataFrame,
        as_of: datetime,
        staged: StagedVersion,
    ) -> None:
        state = OpenRowState(store, staged, "running_auctions", "item_id")
        affected = state.touched(
            new_listings,
            ready_bids.select("item_id"),
            col("closed_at") < timestamp_literal(as_of),
        )
        materialize_task = partial(materialize, affected.fillna({"n_leads": 0}))
        slice_task = partial(bidding.slice_bids, ready_bids, as_of)
        open_auctions, sliced_bids = run_concurrently(
            store.spark, [materialize_task, slice_task]
        )
        bidders = bloom_filter_by_keys(users, "user_id", ready_bids.select("bidder_id"))
        leading_bids = materialize(
            _find_new_leading_bids(open_auctions, sliced_bids, bidders)
        )
        items = state.write(
            _advance(open_auctions, leading_bids, as_of), is_over="availability = 0"
        )
        staged.write_all(
            auction_events=_build_lead_events(leading_bids).union(
                _build_ending_events(items)
            ),
            auction_orders=auctions.create_orders(items),
        )

    def process_batch(batch: MicroBatch, staged: StagedVersion) -> None:
        ready_bids, waiting_bids, late_bids = batch.release(
            "bids", batch.carried("waiting_bids")
        )
        new_listings, late_listings = batch.admit("listings")
        # Auctions closing exactly at the watermark are still open, so orders are complete only before it.
        orders_watermark = batch.horizon - timedelta(microseconds=1)
        write_side_outputs = partial(
            staged.write_all,
            order_heartbeats=heartbeats(
                store.spark, "auction_orders", [orders_watermark]
            ),
            waiting_bids=waiting_bids,
            late_bids=late_bids,
            late_listings=late_listings,
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    settle_auctions, new_listings, ready_bids, batch.horizon, staged
                ),
                write_side_outputs,
            ],
        )

    return publish_steps({"listings": listings, "bids": bids}, store, process_batch)


def read_order_feed(store: Store) -> DataFrame:
    """Stream the orders and heartbeats that `auctions_writer` publishes to ``store``."""
    reader = store.spark.readStream.schema(SCHEMAS["auction_orders"])
    return reader.parquet(store.path("{auction_orders,order_heartbeats}", "*"))
