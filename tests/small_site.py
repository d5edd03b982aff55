"""Six test auctions with hand-computed results for every boundary case. User 1 is the seller."""

from tests.support import day

AS_OF = day(20)

# The credential digests are dummy test values.
USERS = [
    (1, "ada", "digest-1", day(1)),
    (2, "bo", "digest-2", day(1)),
    (3, "cy", None, day(1)),
]
CATEGORIES = [(1, "Books"), (2, "Toys"), (3, "books")]
LISTINGS = [
    (1, 1, 1, "Atlas", 10, 50, day(1), day(10)),
    (2, 1, 1, "Novel", 10, None, day(1), day(10)),
    (3, 1, 2, "Kite", 10, 50, day(1), day(10)),
    (4, 1, 1, "Diary", 10, 50, day(1), day(20)),
    (5, 1, 2, "Robot", 10, 50, day(1), day(10)),
    (6, 1, 2, "Puzzle", 10, None, day(1), day(10)),
]
WISHLIST = [(2, 4), (2, 4), (2, 1), (3, 9), (3, 4)]

# Item, bidder, amount, day and the expected outcome.
BIDS_WITH_STATUS = [
    (1, 2, 20, 2, "lead"),
    (1, 3, 20, 2, "too_low"),
    (1, 3, 50, 3, "buy_now"),
    (1, 2, 90, 4, "after_buy_now"),
    (2, 1, 99, 2, "self_bid"),
    (2, 2, 15, 10, "lead"),
    (2, 3, 40, 11, "after_deadline"),
    (3, 2, 10, 2, "too_low"),
    (4, 2, 12, 2, "lead"),
    (5, 2, 70, 2, "buy_now"),
    (9, 2, 20, 2, "unknown_item"),
    (None, 2, 20, 2, "unknown_item"),
    (4, 8, 30, 2, "unknown_bidder"),
    (4, None, 30, 2, "unknown_bidder"),
    (4, 3, None, 2, "bad_amount"),
    (4, 3, 0, 2, "bad_amount"),
    (4, 3, 45, 0, "before_open"),
]
BIDS = [
    (bid_id, item_id, bidder_id, amount, day(bid_day), day(bid_day))
    for bid_id, (item_id, bidder_id, amount, bid_day, _) in enumerate(
        BIDS_WITH_STATUS, start=1
    )
]

ORDER_EVENTS = [
    (1, 1, "order_confirmed", day(4), day(4)),
    (2, 1, "order_confirmed", day(5), day(5)),
    (3, 1, "shipping_confirmed", day(6), day(6)),
    (4, 2, "shipping_confirmed", day(11), day(11)),
    (5, 2, "order_confirmed", day(12), day(12)),
    (6, 3, "order_confirmed", day(12), day(12)),
    (7, 5, "shipping_confirmed", day(3), day(3)),
    (8, 5, "order_confirmed", day(3), day(3)),
    (9, 2, "SHIPPING_CONFIRMED", day(13), day(13)),
]
FEEDBACK = [
    (1, 1, 3, 1, "seller", 5, day(7)),
    (2, 1, 1, 3, "buyer", 3, day(7)),
    (3, 5, 2, 1, "seller", 4, day(5)),
]

TABLES = {
    "users": USERS,
    "categories": CATEGORIES,
    "listings": LISTINGS,
    "wishlist": WISHLIST,
    "bids": BIDS + BIDS[:3],
    "order_events": ORDER_EVENTS + ORDER_EVENTS[:1],
    "feedback": FEEDBACK,
}
