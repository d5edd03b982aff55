import random
from datetime import timedelta

import pytest

from hammerlot.operators import auctions, bidding
from hammerlot.plans import expiry
from hammerlot.sources.schemas import SCHEMAS
from tests import small_site
from tests.support import (
    TICK,
    day,
    create_table_df,
    collect_sorted_rows,
    write_input_tables,
)


def validate_bids_sequentially(bids, listings, user_ids):
    """Apply the bidding rules one bid at a time, as a reference implementation."""
    listings_by_id = {item_id: fields for item_id, *fields in listings}
    highest_bids = {}
    buy_now_sold_ids = set()
    outcomes = {}
    for bid_id, item_id, bidder_id, amount, placed_at, _ in sorted(
        set(bids), key=lambda b: (b[4], b[0])
    ):
        if item_id not in listings_by_id:
            outcomes[bid_id] = "unknown_item"
            continue
        seller_id, _, _, start_price, buy_now_price, opens_at, closes_at = (
            listings_by_id[item_id]
        )
        if bidder_id not in user_ids:
            outcome = "unknown_bidder"
        elif amount is None or amount <= 0:
            outcome = "bad_amount"
        elif bidder_id == seller_id:
            outcome = "self_bid"
        elif not opens_at <= placed_at <= closes_at:
            outcome = "before_open" if placed_at < opens_at else "after_deadline"
        elif item_id in buy_now_sold_ids:
            outcome = "after_buy_now"
        elif amount <= highest_bids.get(item_id, (start_price,))[0]:
            outcome = "too_low"
        else:
            highest_bids[item_id], outcome = (amount, bidder_id), "lead"
            if buy_now_price is not None and amount >= buy_now_price:
                buy_now_sold_ids.add(item_id)
                outcome = "buy_now"
        outcomes[bid_id] = outcome
    return sorted(outcomes.items()), sorted(
        (item_id, *bid) for item_id, bid in highest_bids.items()
    )


def test_each_bid_is_classified_exactly_once(site):
    expected = [
        (bid_id, bid[-1])
        for bid_id, bid in enumerate(small_site.BIDS_WITH_STATUS, start=1)
    ]
    assert collect_sorted_rows(site.bid_outcomes, "bid_id", "outcome") == expected


def test_auctions_end_by_buy_now_or_deadline(site):
    assert collect_sorted_rows(
        site.items, "item_id", "state", "max_bid", "leader_id", "ended_at"
    ) == [
        (1, "sold_buy_now", 50, 3, day(3)),
        (2, "sold_at_deadline", 15, 2, day(10)),
        (3, "unsold", None, None, day(10)),
        (4, "open", 12, 2, None),
        (5, "sold_buy_now", 70, 2, day(2)),
        (6, "unsold", None, None, day(10)),
    ]


def test_order_price_is_capped_at_buy_now_price(site):
    assert collect_sorted_rows(site.orders, "order_id", "buyer_id", "price") == [
        (1, 3, 50),
        (2, 2, 15),
        (5, 2, 50),
    ]


@pytest.mark.parametrize(("seed", "copies_of_one_bid"), [(1, 0), (2, 0), (3, 400)])
def test_set_based_rules_match_sequential_reference(
    slicing_spark, seed, copies_of_one_bid
):
    rng = random.Random(seed)
    bids = []
    for bid_id in rng.sample(range(10_000), 800):
        bid_day = rng.randint(0, 11)
        amount = rng.choice([None, 0, *range(5 * bid_day, 5 * bid_day + 12)])
        item_id = rng.choice([2, 2, 2, 1, 3, 4, 9, None])
        bidder_id = rng.choice([1, 2, 2, 3, 3, 8, None])
        bids.append((bid_id, item_id, bidder_id, amount, day(bid_day), day(bid_day)))
    bids += bids[:50] + bids[:1] * copies_of_one_bid
    inputs = (
        create_table_df(slicing_spark, "bids", bids),
        create_table_df(slicing_spark, "listings", small_site.LISTINGS),
        create_table_df(slicing_spark, "users", small_site.USERS),
        small_site.AS_OF,
    )

    outcomes, leaders = validate_bids_sequentially(bids, small_site.LISTINGS, {1, 2, 3})
    assert (
        collect_sorted_rows(bidding.classify_bids(*inputs), "bid_id", "outcome")
        == outcomes
    )
    assert (
        collect_sorted_rows(
            bidding.highest_bids(*inputs), "item_id", "max_bid", "leader_id"
        )
        == leaders
    )


def test_late_arriving_bids_can_win_tie_or_lower_highest_bid(spark, site):
    late_rows = [
        (90, 2, 3, 15, day(9), day(15)),
        (91, 5, 3, 55, day(2) - TICK, day(15)),
    ]
    late_bids = create_table_df(spark, "bids", late_rows)
    items = auctions.advance_auctions(site.items, late_bids, site["users"], day(20))
    changes = auctions.item_changes(site.items, items)
    assert collect_sorted_rows(changes, "item_id", "max_bid", "leader_id") == [
        (2, 15, 3),
        (5, 55, 3),
    ]


def test_incremental_expiry_matches_full_settlement(spark, site, small_dir, tmp_path):
    columns, expired = SCHEMAS["items"].names, {}
    for run_at in [day(0), day(2), day(10), day(10) + TICK, day(21)]:
        expired[run_at] = collect_sorted_rows(
            expiry.run_expiry(spark, small_dir, tmp_path, run_at), "item_id"
        )
        settled = auctions.derive_items(
            site["bids"], site["listings"], site["users"], run_at
        )
        assert collect_sorted_rows(
            expiry.stored_items(spark, tmp_path), *columns
        ) == collect_sorted_rows(settled, *columns)

    assert list(expired.values()) == [[], [], [], [(2,), (3,), (6,)], [(4,)]]
    orders = expiry.stored_orders(spark, tmp_path)
    assert collect_sorted_rows(orders) == collect_sorted_rows(
        auctions.create_orders(settled)
    )
    with pytest.raises(ValueError, match="Cannot add"):
        expiry.run_expiry(spark, small_dir, tmp_path, day(5))


def test_expiry_processes_late_arriving_bid(spark, small_dir, tmp_path):
    late_bid = (90, 6, 2, 11, day(4), day(4) + timedelta(days=3))
    input_dir = write_input_tables(
        tmp_path / "in", **small_site.TABLES | {"bids": [late_bid]}
    )
    expiry.run_expiry(spark, small_dir, tmp_path, day(5))
    expired = expiry.run_expiry(spark, input_dir, tmp_path, day(11)).filter(
        "item_id = 6"
    )
    assert collect_sorted_rows(expired, "state", "buyer_id", "price") == [
        ("sold_at_deadline", 2, 11)
    ]
