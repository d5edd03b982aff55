"""Test reports against hand-computed results, including boundary cases. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from hammerlot.cli import get_all_jobs
from hammerlot.models.anomalies import account_activity
from tests.small_site import (
    AS_OF,
    BIDS,
    FEEDBACK,
    LISTINGS,
    ORDER_EVENTS,
    TABLES,
    USERS,
)
from tests.support import (
    HOUR,
    MINUTE,
    TICK,
    day,
    create_table_df,
    collect_sorted_rows,
    get_selected_test_params,
    write_input_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
AS_OF_OPTIONS = {"as_of": AS_OF}


class ReportCase(NamedTuple):
    """Expected ``rows`` for a job run on ``small_site`` with ``options`` and ``tables`` overrides."""

    rows: list[tuple]
    options: dict = {}
    tables: dict = {}


def with_extra_bids(*extra_bids):
    """Return a table override adding (item, bidder, amount, timestamp) bids to ``BIDS``."""
    return {
        "bids": [*BIDS, *((90 + i, *bid, bid[-1]) for i, bid in enumerate(extra_bids))]
    }


def lamp(item_id, title, starting_price, listed_day, closed_day, seller=1):
    return (
        item_id,
        seller,
        1,
        title,
        starting_price,
        None,
        day(listed_day),
        day(closed_day),
    )


def create_failed_logins(first_id, username, timestamps):
    return [
        (first_id + i, username, "guess", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]


CASES = {
    # The buy-now price and the deadline are both inclusive bounds.
    "buy_now_sales": ReportCase(
        [
            (1, 3, 3, 50, 50, day(3)),
            (3, 90, 3, 60, 50, day(10)),
            (5, 10, 2, 70, 50, day(2)),
        ],
        AS_OF_OPTIONS,
        with_extra_bids((3, 3, 60, day(10)), (3, 2, 99, day(10))),
    ),
    "user_profiles": ReportCase(
        [
            (1, "ada", day(1), 4.5, None, 0, 0, 3, 1, 1),
            (2, "bo", day(1), None, None, 2, 2, 0, 1, 0),
            (3, "cy", day(1), None, 3.0, 1, 1, 0, 0, 0),
        ],
        AS_OF_OPTIONS,
    ),
    # A bidder raising their own bid does not trigger a notice.
    "outbid_notices": ReportCase(
        [
            (3, 1, 2, 20, 3, 50, day(3), True, None),
            (90, 4, 2, 12, 3, 13, day(3), False, day(5)),
            (92, 4, 3, 14, 2, 15, day(5), False, None),
        ],
        AS_OF_OPTIONS,
        with_extra_bids((4, 3, 13, day(3)), (4, 3, 14, day(4)), (4, 2, 15, day(5))),
    ),
    # Item 4 closes in exactly 48 hours, item 7 later. The seller and top bidder get no reminder.
    "wishlist_ending_soon": ReportCase(
        [(3, 4, day(20), 12, 11)],
        {"as_of": day(18)},
        with_extra_bids((4, 3, 11, day(3)))
        | {"listings": [*LISTINGS, lamp(7, "Lamp", 5, 1, 20.001)]}
        | {"wishlist": [(1, 4), (2, 4), (3, 4), (3, 7), (8, 4)]},
    ),
    # Sellers without revenue tie at rank 2.
    "seller_scorecards": ReportCase(
        [
            (1, 6, 1, 2, 3, 2, 115, 2, 1, 0.6, 4.5, 1),
            (2, 1, 0, 1, 0, 0, 0, 0, 0, 0.0, None, 2),
            (3, 1, 1, 0, 0, 0, 0, 0, 0, None, None, 2),
        ],
        AS_OF_OPTIONS,
        {
            "listings": [
                *LISTINGS,
                lamp(7, "Lamp", 5, 1, 2, 2),
                lamp(8, "Lamp", 5, 1, 20, 3),
            ]
        },
    ),
    # The last sale occurs exactly at the start of February.
    "monthly_statements": ReportCase(
        [
            (1, JANUARY, 0, 0, 0, 4, 127, 127),
            (1, FEBRUARY, 1, 7, 7, 0, 0, 120),
            (2, JANUARY, 3, 77, 12, 0, 0, -77),
            (2, FEBRUARY, 0, 0, 0, 1, 7, -70),
            (3, JANUARY, 1, 50, 0, 0, 0, -50),
        ],
        {"as_of": day(40)},
        with_extra_bids((7, 1, 7, day(2)))
        | {"listings": [*LISTINGS, lamp(7, "Lamp", 5, 1, 32, 2)]},
    ),
    # The median of two prices is the lower one.
    "revenue_by_category_month": ReportCase(
        [
            ("category", 1, None, 2, 1, 2, 1, 65, 15),
            ("category", 2, None, 1, 1, 1, 1, 50, 50),
            ("category_month", 1, JANUARY, 2, 1, 2, 1, 65, 15),
            ("category_month", 2, JANUARY, 1, 1, 1, 1, 50, 50),
            ("month", None, JANUARY, 3, 2, 2, 1, 115, 50),
            ("total", None, None, 3, 2, 2, 1, 115, 50),
        ],
        AS_OF_OPTIONS,
    ),
    # Auction starts, bids, buy-now sales and one deadline all occur exactly at midnight.
    "daily_open_auctions": ReportCase(
        [
            (1, day(1).date(), 4, 0, 0),
            (1, day(2).date(), 4, 2, 32),
            (1, day(3).date(), 2, 1, 12),
        ],
        {"as_of": day(3)},
        {
            "categories": [(1, "Books")],
            "listings": [*LISTINGS, lamp(7, "Lamp", 5, 1, 2)],
        },
    ),
    # Item 3's only bid was too low. One rating is exactly at the as_of cutoff, one just after.
    "auction_funnel": ReportCase(
        [(1, JANUARY, 2, 2, 2, 2, 1, 1), (2, JANUARY, 3, 2, 1, 1, 1, 0)],
        AS_OF_OPTIONS,
        {
            "feedback": [
                (1, 1, 3, 1, "seller", 5, AS_OF),
                (2, 5, 2, 1, "seller", 4, AS_OF + TICK),
            ]
        },
    ),
    # Shipping takes 0, 48 and exactly 72 hours, none of which counts as slow.
    "fulfillment_times": ReportCase(
        [(1, 3, 24.0, 48.0, 67.2, 0)],
        AS_OF_OPTIONS,
        {
            "order_events": [
                *ORDER_EVENTS,
                (90, 2, "shipping_confirmed", day(15), day(15)),
            ]
        },
    ),
    # Order 2 has been pending exactly 168 hours. The earlier of two tied bids is the runner-up.
    "overdue_orders": ReportCase(
        [
            (1, "created", 50, day(3), 3, 2, 20),
            (5, "confirmed", 50, day(10) - TICK, 1, None, None),
        ],
        {"as_of": day(17)},
        with_extra_bids((1, 4, 20, day(2)))
        | {"users": [*USERS, (4, "dee", None, day(1))]}
        | {"order_events": [(1, 5, "order_confirmed", day(10) - TICK, day(10))]},
    ),
    "bid_timing": ReportCase(
        [
            (1, "last_minute", 1, 1, 1, 1, 1.0),
            (2, "earlier", 1, 1, 1, 0, 0.0),
            (2, "last_day", 1, 1, 0, 0, 0.0),
            (2, "last_hour", 1, 1, 1, 0, 0.0),
            (2, "last_minute", 1, 1, 0, 0, 0.0),
            (2, "last_ten_minutes", 2, 1, 2, 1, 0.5),
        ],
        AS_OF_OPTIONS,
        with_extra_bids(
            (6, 2, 11, day(9) - TICK),
            (6, 3, 11, day(9)),
            (6, 3, 12, day(10) - HOUR),
            (6, 2, 13, day(10) - 10 * MINUTE),
            (6, 2, 14, day(10) - MINUTE - TICK),
            (6, 3, 14, day(10) - MINUTE),
        ),
    ),
    # The point-in-time rating excludes feedback with the same timestamp as the sale.
    "rating_at_sale": ReportCase(
        [
            (1, 1, 3, 50, 1, 2.0, 0, None),
            (2, 1, 2, 15, 3, 11 / 3, 0, None),
            (5, 1, 2, 50, 0, None, 0, None),
        ],
        AS_OF_OPTIONS,
        {"feedback": [*FEEDBACK, (4, 9, 2, 1, "seller", 2, day(2))]},
    ),
    # The new user's January bid predates their registration and is ignored.
    "registration_cohorts": ReportCase(
        [
            (JANUARY, JANUARY, 0, 3, 3, 1, 3, 1.0),
            (JANUARY, FEBRUARY, 1, 3, 1, 0, 1, 1 / 3),
            (FEBRUARY, FEBRUARY, 0, 1, 1, 0, 1, 1.0),
        ],
        tables=with_extra_bids((9, 2, 5, day(32)), (9, 8, 5, day(32)))
        | {"users": [*USERS, (8, "eve", None, day(32))]},
    ),
    # Bids after the deadline are ignored, and item 4 is excluded because it is still open.
    "wishlist_conversion": ReportCase(
        [(1, 3, 2, 2, 1, 2 / 3, 0.5), (2, 1, 1, 0, 0, 0.0, None)],
        AS_OF_OPTIONS,
        {"wishlist": [(2, 1), (2, 1), (3, 1), (3, 2), (3, 6), (2, 4), (8, 1)]},
    ),
    # Reciprocal ratings follow after exactly 168 hours, just over 168 hours, and with no delay.
    "retaliatory_feedback": ReportCase(
        [(2, 1, 1, 2, 2, 1, 1.5, 1.0)],
        tables={
            "feedback": [
                (1, 1, 2, 1, "seller", 1, day(1)),
                (2, 1, 1, 2, "buyer", 2, day(8)),
                (3, 2, 2, 1, "seller", 1, day(1)),
                (4, 2, 1, 2, "buyer", 1, day(8) + TICK),
                (5, 3, 3, 1, "seller", 1, day(1)),
                (6, 3, 1, 3, "buyer", 1, day(1)),
            ]
        },
    ),
    # Users 1 and 3 tie. Self-reports and reports after the as_of cutoff are excluded.
    "moderation_queue": ReportCase(
        [
            (1, 1, 2, 1, 1, AS_OF, 4.5, 1),
            (2, 3, 1, 1, 0, day(9), None, 0),
            (3, 2, 1, 1, 1, day(9), 3.0, 0),
        ],
        AS_OF_OPTIONS,
        {
            "report_requests": [
                (1, 2, 1, "slow", day(9)),
                (2, 2, 1, "slow", AS_OF),
                (3, 3, 1, "slow", AS_OF + TICK),
                (4, 1, 3, "rude", day(9)),
                (5, 3, 2, "rude", day(9)),
                (6, 2, 2, "sorry", day(9)),
            ]
        },
    ),
    # Bo's failures are exactly 15 minutes before login. Ada has one too old and one at login time.
    "account_takeover_suspects": ReportCase(
        [(1, 2, day(4) - HOUR, 5, 1, 90)],
        tables={
            "login_attempts": [
                (1, "bo", "digest-2", day(4) - HOUR),
                *create_failed_logins(10, "bo", [day(4) - 75 * MINUTE] * 5) * 2,
                (2, "ada", "digest-1", day(4)),
                *create_failed_logins(
                    20,
                    "ada",
                    [day(4) - 15 * MINUTE - TICK, *[day(4) - MINUTE] * 4, day(4)],
                ),
            ]
        },
    ),
    # Exactly ten distinct usernames are tried on one day, and only nine on the next.
    "password_spraying": ReportCase(
        [(0, day(2).date(), day(2), day(3) - TICK, 11, 10, 2, 1)],
        tables={
            "login_attempts": [
                *(
                    (i, username, "digest-2", day(2))
                    for i, username in enumerate("stuvwxyz")
                ),
                (8, "ada", "digest-2", day(2)),
                (9, "bo", "digest-2", day(2)),
                (10, "bo", "digest-2", day(3) - TICK),
                *(
                    (20 + i, username, "digest-2", day(3))
                    for i, username in enumerate("rstuvwxyz")
                ),
            ]
        },
    ),
    # Each relisting opens exactly when the previous one closes. Item 14 overlaps, so is excluded.
    "relisted_items": ReportCase(
        [(12, 1, 11, 11, 2, -2, "unsold"), (13, 1, 12, 11, 3, 1, "unsold")],
        AS_OF_OPTIONS,
        {
            "listings": [
                lamp(11, "Lamp", 9, 1, 3),
                lamp(12, " LAMP ", 7, 3, 5),
                lamp(13, "lamp", 8, 5, 7),
                lamp(14, "Lamp", 8, 6.999, 9),
                lamp(15, "Lamp", 8, 10, 12, seller=2),
            ]
        },
    ),
    # Exactly half of the bidders in category 1 also bid in category 2.
    "category_affinity": ReportCase(
        [("1", 2, 2, 0.5, 1.0), ("2", 1, 2, 1.0, 1.0)],
        tables=with_extra_bids((6, 3, 1, day(2))),
    ),
    "classify_order_events": ReportCase(
        [
            (*event[:4], outcome)
            for event, outcome in zip(
                ORDER_EVENTS,
                "applied repeat applied before_confirmation applied no_order applied applied "
                "unknown_kind".split(),
                strict=True,
            )
        ]
        + [(90, 2, "order_confirmed", day(10) - TICK, "before_sale")],
        AS_OF_OPTIONS,
        {
            "order_events": [
                *ORDER_EVENTS * 2,
                (90, 2, "order_confirmed", day(10) - TICK, day(10)),
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since each is too small to use all available cores."""
    root = tmp_path_factory.mktemp("worked")

    def run_job(name):
        input_dir = write_input_tables(root / name, **TABLES | CASES[name].tables)
        return collect_sorted_rows(
            get_all_jobs()[name](spark.newSession(), input_dir, **CASES[name].options)
        )

    with ThreadPoolExecutor(4) as pool:
        job_names = (
            params["name"]
            for params in get_selected_test_params(request)
            if "name" in params
        )
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(runs, name):
    def to_approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert runs[name].result() == [to_approx_row(row) for row in CASES[name].rows]


@pytest.mark.parametrize(
    ("user", "counts"),
    [
        (
            1,
            {
                "n_bids": 1,
                "n_self_bids": 1,
                "n_listings": 6,
                "n_raters": 2,
                "n_reporters": 1,
            },
        ),
        (
            2,
            {
                "n_bids": 8,
                "n_invalid_bids": 2,
                "n_failed_logins": 1,
                "n_reports_made": 2,
            },
        ),
    ],
)
def test_account_activity_counts_events_per_user(spark, site, user, counts):
    attempts = [(1, "bo", "guess", day(2)), (2, "bo", "digest-2", day(2))]
    activity_df = account_activity(
        **site.tables(["users", "listings", "feedback"]),
        bids=site.once("bids"),
        attempts=create_table_df(spark, "login_attempts", attempts),
        reports=create_table_df(
            spark, "reports", [(1, 2, 1, "slow", day(9)), (2, 2, 1, "slow", day(9))]
        ),
    )
    assert (
        activity_df.filter(f"user_id = {user}").select(*counts).first().asDict()
        == counts
    )
