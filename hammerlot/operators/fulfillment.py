"""Order lifecycle: created, confirmed (which creates the shipment), then finalized.

Each step uses the first matching event at or after the previous step. Updates only ever move a
timestamp earlier, so both steps can be applied to new orders with the full log, or incrementally.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from hammerlot.functions.rules import first_match, alias_columns
from hammerlot.functions.times import timestamp_literal, to_micros, micros_between
from hammerlot.operators.bidding import get_participating_bids
from hammerlot.operators.joins import (
    flag_earliest_valid,
    filter_by_keys,
    lookup,
    union_by_name,
)
from hammerlot.operators.ordered import compute_rank_ranges

ORDER_CONFIRMED = "order_confirmed"
SHIPPING_CONFIRMED = "shipping_confirmed"

STATUS_RULES = {
    "finalized": "finalized_at IS NOT NULL",
    "confirmed": "confirmed_at IS NOT NULL",
}

# Reasons a confirmation is ignored, other than repeating one that was already applied.
IGNORED_EVENT_RULES = {
    "unknown_kind": f"(kind IN ('{ORDER_CONFIRMED}', '{SHIPPING_CONFIRMED}')) IS NOT TRUE",
    "no_order": "created_at IS NULL",
    "before_sale": "event_at < created_at",
    "before_confirmation": "(event_at >= confirmed_at) IS NOT TRUE",
}

OPPOSITE_ROLE = {"buyer": "seller", "seller": "buyer"}

OVERDUE_AFTER = timedelta(hours=168)
SLOW_SHIPPING_THRESHOLD = timedelta(hours=72)


def _filter_events_by_kind(events: DataFrame, kind: str, as_of: datetime) -> DataFrame:
    return events.filter(f"kind = '{kind}'").filter(
        col("event_at") <= timestamp_literal(as_of)
    )


def _apply_fulfillment_step(
    orders: DataFrame, events: DataFrame, since: str, step: str
) -> DataFrame:
    """Set column ``step`` to the first event time at or after ``since``, unless already earlier."""
    first_events = (
        lookup(events, orders.select("order_id", since), "order_id")
        .filter(f"event_at >= {since}")
        .groupBy("order_id")
        .agg(*alias_columns(first_at="min(event_at)"))
    )
    return (
        orders.join(first_events, "order_id", "left")
        .withColumn(step, least(step, "first_at"))
        .withColumn("status", first_match(STATUS_RULES, "created"))
        .drop("first_at")
    )


def confirm_orders(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the order confirmations up to ``as_of``, ignoring those dated before the sale."""
    confirmations = _filter_events_by_kind(events, ORDER_CONFIRMED, as_of)
    return _apply_fulfillment_step(
        orders, confirmations, since="created_at", step="confirmed_at"
    )


def finalize_orders(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the shipping confirmations up to ``as_of`` to orders confirmed by the event time."""
    confirmations = _filter_events_by_kind(events, SHIPPING_CONFIRMED, as_of)
    return _apply_fulfillment_step(
        orders, confirmations, since="confirmed_at", step="finalized_at"
    )


def fulfill_orders(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the order and shipping confirmations up to ``as_of``."""
    return finalize_orders(confirm_orders(orders, events, as_of), events, as_of)


def classify_events(orders: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Assign an ``outcome`` to each event up to ``as_of``, based on the fulfilled ``orders``.

    ``events`` must be deduplicated. Exactly one event is marked ``applied`` for each step an order
    has reached.
    """
    events_as_of = events.filter(col("event_at") <= timestamp_literal(as_of))
    order_timestamps = orders.select("order_id", "created_at", "confirmed_at")
    validated = lookup(events_as_of, order_timestamps, "order_id", "left").select(
        "event_id",
        "order_id",
        "kind",
        "event_at",
        first_match(IGNORED_EVENT_RULES).alias("fault"),
    )
    flagged = flag_earliest_valid(
        validated, ["order_id", "kind"], "event_at", "event_id"
    )
    outcome = "coalesce(fault, if(is_first, 'applied', 'repeat')) AS outcome"
    return flagged.selectExpr("event_id", "order_id", "kind", "event_at", outcome)


def find_premature_shipping_events(
    orders: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return shipping confirmations that a late-arriving order confirmation could make valid."""
    shipping_events = _filter_events_by_kind(events, SHIPPING_CONFIRMED, as_of)
    return (
        lookup(
            shipping_events,
            orders.select("order_id", "created_at", "confirmed_at"),
            "order_id",
        )
        .filter(
            "event_at >= created_at AND (confirmed_at IS NULL OR event_at < confirmed_at)"
        )
        .select(*events.columns)
    )


def get_status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders in ``after`` whose step timestamps changed, with their ``old_status``."""
    previous = before.selectExpr(
        "order_id",
        "status AS old_status",
        "confirmed_at AS old_confirmed_at",
        "finalized_at AS old_finalized_at",
    )
    return (
        after.join(previous, "order_id")
        .filter(
            "NOT (confirmed_at <=> old_confirmed_at AND finalized_at <=> old_finalized_at)"
        )
        .drop("old_confirmed_at", "old_finalized_at")
    )


def shipping_details(orders: DataFrame) -> DataFrame:
    """Return one shipment per confirmed order, keyed by the order's id as ``orderid``."""
    return orders.filter("confirmed_at IS NOT NULL").selectExpr(
        "order_id AS orderid",
        "confirmed_at AS created_at",
        "finalized_at AS confirmed_at",
    )


def join_shipping_details(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """Left join orders to their shipping details."""
    shipments = shipping.selectExpr(
        "orderid",
        "created_at AS shipping_created_at",
        "confirmed_at AS shipping_confirmed_at",
    )
    return orders.selectExpr(
        "order_id",
        "buyer_id",
        "seller_id",
        "price",
        "status",
        "created_at AS order_created_at",
    ).join(shipments, expr("order_id = orderid"), "left")


def explode_order_parties(orders: DataFrame) -> DataFrame:
    """Emit a buyer and a seller row per order, with ``role``, ``user_id`` and ``other_user_id``."""
    return orders.selectExpr(
        "*",
        "stack(2, 'buyer', buyer_id, seller_id, 'seller', seller_id, buyer_id)"
        " AS (role, user_id, other_user_id)",
    )


def user_orders(
    orders: DataFrame, listings: DataFrame, user_ids: DataFrame, role: str = "buyer"
) -> DataFrame:
    """Return the orders in which a user in ``user_ids`` has the given ``role``, buyer or seller."""
    if role not in OPPOSITE_ROLE:
        raise ValueError(f"The role must be buyer or seller, not {role!r}.")
    return (
        filter_by_keys(orders, f"{role}_id", user_ids)
        .join(listings.select("item_id", "title"), "item_id")
        .selectExpr(
            "order_id",
            f"'{role}' AS role",
            f"{role}_id AS user_id",
            f"{OPPOSITE_ROLE[role]}_id AS other_user_id",
            "title",
            "price",
            "created_at",
            "status",
            "finalized_at",
        )
    )


def get_orders_in_both_roles(
    orders: DataFrame, listings: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Return the union of the buyer and seller `user_orders` for ``user_ids``."""
    return union_by_name(
        user_orders(orders, listings, user_ids, role) for role in OPPOSITE_ROLE
    )


def fulfillment_times(
    orders: DataFrame, slow_threshold: timedelta = SLOW_SHIPPING_THRESHOLD
) -> DataFrame:
    """Compute exact per-seller quantiles of the hours finalized orders took to confirm and ship."""
    durations = (
        orders.filter("status = 'finalized'")
        .select(
            "seller_id",
            micros_between("created_at", "confirmed_at").alias("confirm"),
            micros_between("confirmed_at", "finalized_at").alias("ship"),
        )
        .unpivot("seller_id", ["confirm", "ship"], "step", "duration")
    )

    def quantile_hours(step: str, quantile: float) -> str:
        rank = f"(1 + {quantile} * (n_values - 1))"
        lower, upper = (
            f"max(duration) FILTER (WHERE step = '{step}'"
            f" AND {round_fn}({rank}) BETWEEN first_rank AND last_rank)"
            for round_fn in ("floor", "ceil")
        )
        weight = f"max(double({rank} - floor({rank}))) FILTER (WHERE step = '{step}')"
        return f"({lower} + ({upper} - {lower}) * {weight}) / {to_micros(timedelta(hours=1))}"

    slow_condition = f"step = 'ship' AND duration > {to_micros(slow_threshold)}"
    return (
        compute_rank_ranges(durations, ["seller_id", "step"], "duration")
        .groupBy("seller_id")
        .agg(
            *alias_columns(
                n_orders="max(n_values)",
                median_confirm_hours=quantile_hours("confirm", 0.5),
                median_ship_hours=quantile_hours("ship", 0.5),
                p90_ship_hours=quantile_hours("ship", 0.9),
                n_slow=f"sum(if({slow_condition}, last_rank - first_rank + 1, 0))",
            )
        )
    )


def overdue_orders(
    orders: DataFrame, as_of: datetime, overdue_after: timedelta = OVERDUE_AFTER
) -> DataFrame:
    """Return orders pending in one status for more than ``overdue_after``, and who must act."""
    pending_orders = orders.filter("status != 'finalized'").selectExpr(
        "order_id",
        "status",
        "price",
        "if(status = 'created', created_at, confirmed_at) AS waiting_since",
        "if(status = 'created', buyer_id, seller_id) AS waiting_for_id",
    )
    return pending_orders.filter(
        col("waiting_since") < timestamp_literal(as_of - overdue_after)
    )


def with_runners_up(
    orders: DataFrame,
    items: DataFrame,
    bids: DataFrame,
    users: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Add the runner-up bidder to each unconfirmed order, for a possible second-chance offer."""
    unconfirmed = orders.filter("status = 'created'").selectExpr("order_id AS item_id")
    runners_up = (
        get_participating_bids(
            bids, items.join(unconfirmed, "item_id", "left_semi"), users, as_of
        )
        .filter("amount > starting_price AND bidder_id != leader_id")
        .groupBy(col("item_id").alias("order_id"))
        .agg(
            *alias_columns(
                runner_up_id="min_by(bidder_id, struct(-amount, placed_at, bid_id))",
                runner_up_amount="max(amount)",
            )
        )
    )
    return orders.join(runners_up, "order_id", "left")
