"""Random site data with frequent ties, boundary values, nulls, duplicates and hot keys.

Timestamps and amounts are drawn from coarse grids, with timestamps a microsecond either side of
every job's thresholds. All names, credentials and texts are synthetic.
"""

import random
from datetime import timedelta

from hammerlot.plans.site import DEFAULT_AS_OF
from tests.support import HOUR, MINUTE, TICK

USER_IDS = [-7, 0, *range(1, 26), 2**62]
ITEM_IDS = [-1, *range(100, 260)]
HOT_ITEM, HOT_USER = 100, 1

DURATIONS = [0 * MINUTE, MINUTE, 10 * MINUTE, 15 * MINUTE, 30 * MINUTE, HOUR]
LONG_DURATIONS = [0 * HOUR, 24 * HOUR, 48 * HOUR, 72 * HOUR, 168 * HOUR]
DELAYS = [
    *[0 * MINUTE] * 8,
    -MINUTE,
    -72 * HOUR,
    10 * MINUTE,
    10 * MINUTE + TICK,
    900 * HOUR,
]
BLANKS = [None, "", " \t\r\n"]
TITLES = ["Lamp", " lamp ", "LAMP", "lamp\t", "Émail", "émail", 'a "b",\nc\\', " "]
DIGESTS = ["digest-a", "digest-b", "DIGEST-A", ""]
NAMES = [*(f"user{i}" for i in range(16)), "User1", "user1 ", "ｕser1", ""]


class EdgeCaseSite:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.users = [
            (
                user_id,
                NAMES[i % len(NAMES)],
                self.pick([*DIGESTS, None]),
                self.midnight(),
            )
            for i, user_id in enumerate(USER_IDS)
        ]
        self.listings = [self.listing(item_id) for item_id in ITEM_IDS]

    def nudged(self, timestamp):
        return timestamp + self.pick([0, 0, 0, 1, -1]) * TICK

    def midnight(self):
        days_ago = self.pick(
            [-1, 0, 1, 2, 4, 5, 7, 8, 14, 14, 21, 30, 30, 37, 61, 113, 182, 190]
        )
        return self.nudged(DEFAULT_AS_OF - timedelta(days=days_ago))

    def user(self):
        return self.pick(
            [HOT_USER, self.pick(USER_IDS[:6]), self.pick([*USER_IDS, 999])]
        )

    def sometimes_null(self, value):
        return None if self.random.random() < 0.04 else value

    def with_copies(self, rows):
        rows = list(rows)
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def listing(self, item_id):
        if item_id == HOT_ITEM:
            opens_at = DEFAULT_AS_OF - 999 * HOUR
            return item_id, 25, 1, "Hot", 1, None, opens_at, opens_at + 799 * HOUR
        opens_at = self.midnight()
        closes_at = self.nudged(
            opens_at + self.pick([*LONG_DURATIONS, 168 * HOUR, 720 * HOUR, -HOUR])
        )
        prices = self.pick([0, 2, 5, 5, 30]), self.pick([None, None, None, 2, 11, 12])
        seller_id = self.user()
        category_id = self.pick([1, 1, 2, 3, 10, 99])
        return (
            item_id,
            seller_id,
            category_id,
            self.pick(TITLES),
            *prices,
            opens_at,
            closes_at,
        )

    def bid(self, bid_id):
        hot_listing = self.listings[ITEM_IDS.index(HOT_ITEM)]
        item_id, *_, opens_at, closes_at = self.pick(
            [hot_listing, *self.random.sample(self.listings, 2)]
        )
        offset = self.pick(DURATIONS + LONG_DURATIONS[:2])
        placed_at = self.nudged(self.pick([opens_at + offset, closes_at - offset]))
        amount = self.random.randint(-1, 12)
        if item_id == HOT_ITEM:
            amount += (placed_at - opens_at) // MINUTE
        fields = map(
            self.sometimes_null, (self.pick([item_id] * 30 + [9]), self.user(), amount)
        )
        return bid_id, *fields, placed_at, placed_at + self.pick(DELAYS)

    def order_event(self, event_id):
        item_id, *_, closes_at = self.pick(self.listings)
        event_type = self.pick(
            ["order_confirmed", "shipping_confirmed"] * 6 + ["Order_confirmed", None]
        )
        event_time = self.nudged(closes_at + self.pick(LONG_DURATIONS))
        return (
            event_id,
            self.sometimes_null(item_id),
            event_type,
            event_time,
            event_time + self.pick(DELAYS),
        )

    def feedback(self, feedback_id):
        item_id, seller_id, *_, closes_at = self.pick(
            self.pick([self.listings, self.listings[:12]])
        )
        user_ids = self.random.sample([seller_id, self.user()], 2)
        role = self.pick(["seller", "buyer"] * 4 + ["Seller", ""])
        rating = self.pick([5, 5, 5, 5, 4, 3, 2, 1, 0, 7])
        created_at = self.nudged(closes_at + self.pick(LONG_DURATIONS))
        return feedback_id, item_id, *user_ids, role, rating, created_at

    def login_attempt(self, attempt_id):
        hot_user = self.users[USER_IDS.index(HOT_USER)]
        unknown_user = (None, "nobody", "x", None)
        _, name, digest, _ = self.pick([hot_user, self.pick(self.users), unknown_user])
        credentials = map(self.sometimes_null, (name, self.pick([digest, *DIGESTS])))
        base_time = DEFAULT_AS_OF - self.pick([168, 336, 720]) * HOUR
        return (
            attempt_id,
            *credentials,
            self.nudged(base_time + self.pick([1, -1]) * self.pick(DURATIONS)),
        )

    def user_request(self, request_id):
        name = self.pick(
            [*BLANKS, "user1", "new", "new", "New", "new ", "😀" * 64, "x" * 65, "\f"]
        )
        return (
            request_id,
            name,
            self.pick([*DIGESTS, *DIGESTS, *BLANKS]),
            self.midnight(),
        )

    def item_request(self, request_id):
        _, *fields, opens_at, closes_at = self.listing(None)
        fields[2] = self.pick(TITLES + BLANKS)
        return request_id, *map(self.sometimes_null, [*fields, closes_at]), opens_at

    def feedback_request(self, request_id):
        _, item_id, author_id, _, _, rating, created_at = self.feedback(request_id)
        return (
            request_id,
            *map(self.sometimes_null, (item_id, author_id, rating)),
            created_at,
        )

    def report_request(self, request_id):
        user_ids = self.sometimes_null(self.user()), self.sometimes_null(self.user())
        return request_id, *user_ids, self.pick(TITLES + BLANKS), self.midnight()

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "users": self.users,
            "categories": [
                (1, "Books"),
                (2, "Books"),
                (3, "books"),
                (4, "Unused"),
                (10, ""),
            ],
            "listings": self.listings,
            "wishlist": [(self.user(), self.pick([*ITEM_IDS, 9])) for _ in range(700)],
            "feedback": [self.feedback(feedback_id) for feedback_id in range(300)],
            "bids": self.with_copies(map(self.bid, range(1200))),
            "order_events": self.with_copies(map(self.order_event, range(700))),
            "login_attempts": self.with_copies(map(self.login_attempt, range(900))),
            "user_requests": self.with_copies(
                map(self.user_request, [*range(20, 90), 999])
            ),
            "item_requests": self.with_copies(
                map(self.item_request, [9, *range(250, 340)])
            ),
            "feedback_requests": self.with_copies(
                map(self.feedback_request, range(290, 800))
            ),
            "report_requests": self.with_copies(map(self.report_request, range(50))),
        }
