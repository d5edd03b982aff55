"""Bidding rules: validate bids, classify their outcomes and determine the leader.

The bid log contains every submitted bid, and an item's highest amount is often invalid, so always
apply these rules when reading the log. Bids are ordered by ``(placed_at, bid_id)``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from hammerlot.functions.rules import first_match, alias_columns
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators.joins import flag_key_exists, lookup
from hammerlot.operators.ordered import (
    IS_DUPLICATE_COLUMN,
    HotKeySlicing,
    largest,
    materialize_and_slice,
)

BID_COLUMNS = ["bid_id", "item_id", "bidder_id", "amount", "placed_at"]
BID_ORDER = ["placed_at", "bid_id"]
LISTING_TERM_COLUMNS = [
    "seller_id",
    "category_id",
    "starting_price",
    "buy_now_price",
    "listed_at",
    "closed_at",
]

# Rejection reasons that do not depend on other bids. The first matching reason is reported.
INVALID_BID_RULES = {
    "unknown_item": "listed_at IS NULL",
    "unknown_bidder": "NOT bidder_known",
    "bad_amount": "amount IS NULL OR amount <= 0",
    "self_bid": "bidder_id = seller_id",
    "before_open": "placed_at < listed_at",
    "after_deadline": "placed_at > closed_at",
}

# Outcomes of an eligible bid, given the highest earlier eligible bid. The default is `lead`.
BID_OUTCOME_RULES = {
    "after_buy_now": "prior_max >= buy_now_price",
    "too_low": "amount <= greatest(starting_price, prior_max)",
    "buy_now": "amount >= buy_now_price",
}

# SQL conditions on the outcome of a classified bid.
TOOK_LEAD = "outcome IN ('lead', 'buy_now')"
TOOK_PART = "outcome IN ('too_low', 'lead', 'buy_now')"


def _filter_bids_as_of(bids: DataFrame, as_of: datetime) -> DataFrame:
    return bids.filter(col("placed_at") <= timestamp_literal(as_of)).selectExpr(
        *BID_COLUMNS
    )


def _flag_known_bidders(bids: DataFrame, users: DataFrame) -> DataFrame:
    return flag_key_exists(bids, "bidder_id", users, "user_id", "bidder_known")


def validate_bids(bids: DataFrame, listings: DataFrame, users: DataFrame) -> DataFrame:
    """Add listing terms and a ``screening`` column with the rejection reason or ``eligible``."""
    listing_terms = listings.selectExpr("item_id", *LISTING_TERM_COLUMNS)
    joined = _flag_known_bidders(bids, users).join(listing_terms, "item_id", "left")
    return joined.withColumn("screening", first_match(INVALID_BID_RULES, "eligible"))


def _filter_known_bidders(bids: DataFrame, users: DataFrame) -> DataFrame:
    """Return the bids whose ``bidder_id`` exists in ``users``."""
    return bids.join(users.selectExpr("user_id AS bidder_id"), "bidder_id", "left_semi")


def bids_within_terms(
    bids: DataFrame, listings: DataFrame, as_of: datetime
) -> DataFrame:
    """Join bids placed by ``as_of`` to listings and apply all checks except bidder existence."""
    return lookup(_filter_bids_as_of(bids, as_of), listings, "item_id").filter(
        "amount > 0 AND bidder_id != seller_id AND placed_at BETWEEN listed_at AND closed_at"
    )


def eligible_bids(
    bids: DataFrame, listings: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return valid bids placed by ``as_of`` with all listing columns, without deduplicating.

    Bidders are checked first so that the result is already partitioned by item.
    """
    return bids_within_terms(_filter_known_bidders(bids, users), listings, as_of)


def get_participating_bids(
    bids: DataFrame, items: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return participating bids on ``items`` with all item columns, without deduplicating.

    These are the bids with a `TOOK_PART` outcome. The items already record when bidding stopped, so
    unlike `classify_bids` this needs no sort. ``items`` is usually a small subset of all items, so
    the log is filtered by item before bidders are checked.
    """
    bids_before_close = bids_within_terms(bids, items, as_of).filter(
        "state != 'sold_buy_now' OR placed_at < leading_since"
        " OR (placed_at = leading_since AND bid_id <= leading_bid_id)"
    )
    # Spark would push a semi join below the item join. Unique ids make an inner join equivalent.
    return bids_before_close.join(users.selectExpr("user_id AS bidder_id"), "bidder_id")


def slice_bids(bids: DataFrame, as_of: datetime) -> HotKeySlicing:
    """Return the bids placed by ``as_of``, with hot items split into slices to reduce skew.

    Bids are deduplicated only if one has enough duplicates to overload a single task.
    """
    placed_bids = _filter_bids_as_of(bids, as_of)
    slicing = HotKeySlicing(placed_bids, ["item_id"], BID_ORDER)
    if slicing.has_hot_ties:
        return materialize_and_slice(placed_bids.distinct(), ["item_id"], BID_ORDER)
    return slicing


def classify_sliced_bids(
    slicing: HotKeySlicing, listing_terms: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate sliced bids and add ``prior_max``, ``outcome`` and all ``listing_terms`` columns.

    A single running maximum replaces sequential processing: a bid that is too low never raises the
    maximum, and once the maximum reaches the buy-now price it never falls below it. Duplicates are
    adjacent in bid order and are dropped in the same pass.
    """
    joined = slicing.join(
        _flag_known_bidders(slicing.rows, users), listing_terms, "left"
    )
    scanned = slicing.scan(
        joined.withColumn("fault", first_match(INVALID_BID_RULES)),
        costly=True,
        prior_max=largest(
            expr("if(fault IS NULL AND amount > starting_price, amount, NULL)")
        ),
    )
    outcome = coalesce("fault", first_match(BID_OUTCOME_RULES, "lead"))
    return scanned.filter(f"NOT {IS_DUPLICATE_COLUMN}").withColumn("outcome", outcome)


def classify_bids(
    bids: DataFrame, listings: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return deduplicated bids placed by ``as_of`` with their ``outcome`` and listing terms.

    ``prior_max`` is the amount the bid had to beat.
    """
    listing_terms = listings.filter(
        col("listed_at") <= timestamp_literal(as_of)
    ).selectExpr("item_id", *LISTING_TERM_COLUMNS)
    return classify_sliced_bids(
        slice_bids(bids, as_of), listing_terms, users
    ).selectExpr(
        *BID_COLUMNS,
        f"if({TOOK_PART}, prior_max, NULL) AS prior_max",
        "outcome",
        *LISTING_TERM_COLUMNS,
    )


def get_leading_bids(outcomes: DataFrame) -> DataFrame:
    """Return each item's leading bid from classified bids; leading amounts strictly increase."""
    top_bid_expr = (
        "max(struct(amount AS max_bid, bidder_id AS leader_id, bid_id, placed_at))"
    )
    leading_bids = outcomes.filter(TOOK_LEAD)
    return (
        leading_bids.groupBy("item_id")
        .agg(*alias_columns(top=top_bid_expr))
        .select("item_id", "top.*")
    )


def select_best_offers(offers: DataFrame) -> DataFrame:
    """Select each item's highest-priced offer, breaking ties by earliest bid.

    ``offers`` has the schema of `highest_bids`. All offers at or above the buy-now price have the
    same ``price``, so the earliest one wins.
    """
    best_offer_expr = (
        "min(struct(-price AS rebate, placed_at, bid_id, leader_id, max_bid))"
    )
    return (
        offers.groupBy("item_id")
        .agg(*alias_columns(best=best_offer_expr))
        .selectExpr(
            "item_id",
            "best.max_bid",
            "best.leader_id",
            "best.bid_id",
            "best.placed_at",
            "-best.rebate AS price",
        )
    )


def _bids_to_offers(valid_bids: DataFrame) -> DataFrame:
    return valid_bids.filter("amount > starting_price").selectExpr(
        "item_id",
        "amount AS max_bid",
        "bidder_id AS leader_id",
        "bid_id",
        "placed_at",
        "least(amount, buy_now_price) AS price",
    )


def highest_bids(
    bids: DataFrame, listings: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each item's leading bid at ``as_of``, with the ``price`` its bidder would pay.

    This is a plain aggregation: duplicates do not affect it, hot items are reduced map-side,
    and results over subsets of the log can be merged with `select_best_offers`.
    """
    return select_best_offers(
        _bids_to_offers(eligible_bids(bids, listings, users, as_of))
    )


def buy_now_sales(
    bids: DataFrame, listings: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the auctions ended by an offer at or above the buy-now price, up to ``as_of``."""
    buy_now_bids = eligible_bids(bids, listings, users, as_of).filter(
        "amount >= buy_now_price"
    )
    return select_best_offers(_bids_to_offers(buy_now_bids)).selectExpr(
        "item_id",
        "bid_id",
        "leader_id AS buyer_id",
        "max_bid AS offer",
        "price",
        "placed_at AS ended_at",
    )


def highest_bid_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `highest_bids` snapshots, returning items with a new or changed amount or leader."""
    previous = before.selectExpr(
        "item_id", "max_bid AS old_max_bid", "leader_id AS old_leader_id"
    )
    return (
        after.join(previous, "item_id", "left")
        .filter("NOT (max_bid <=> old_max_bid AND leader_id <=> old_leader_id)")
        .withColumn("action", first_match({"insert": "old_max_bid IS NULL"}, "update"))
        .select("item_id", "action", "max_bid", "leader_id", "old_max_bid")
    )
