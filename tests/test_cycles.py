"""Tests for incremental site runs on shared state. Accounts and credential digests are fake."""

import pytest

from hammerlot.plain_sql import render_job_sql
from hammerlot.plans import lookups, orders, settlement
from hammerlot.plans.cycles import run_site_cycle, state_folder
from hammerlot.plans.site import STATE_STORE
from hammerlot.sources.files import Folder
from hammerlot.sources.store import Store
from tests import small_site
from tests.support import (
    assert_matches_sql,
    day,
    create_inferred_df,
    get_published_file_mtimes,
    collect_sorted_rows,
    write_input_tables,
)

DEE = (7, "dee", "digest-7", day(2))
EVE = (8, "eve", "digest-8", day(22))
TABLES = small_site.TABLES | {
    "user_requests": [DEE, EVE, (9, "dee", "digest-9", day(23))],
    "item_requests": [
        (20, 7, 1, "Globe", 5, None, day(25), day(3)),
        (21, 8, 1, "Too early", 5, None, day(25), day(3)),
        (22, 8, 2, "Drum", 5, None, day(40), day(24)),
    ],
    "bids": [
        *small_site.BIDS,
        (50, 20, 8, 9, day(23), day(23)),
        (51, 6, 3, 11, day(9), day(26)),
    ],
    "order_events": [
        *small_site.ORDER_EVENTS,
        (50, 2, "shipping_confirmed", day(27), day(27)),
    ],
}


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    """Return the output folder after runs on days 21 and 30; the second fails and is retried."""
    folder = tmp_path_factory.mktemp("cycles")
    initial_tables = {"bids": small_site.BIDS, "order_events": small_site.ORDER_EVENTS}
    run_site_cycle(
        spark,
        write_input_tables(folder / "first", **TABLES | initial_tables),
        folder,
        day(21),
    )
    input_dir = write_input_tables(folder / "second", **TABLES)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        run_site_cycle(spark, input_dir, folder, day(30))
    run_site_cycle(spark, input_dir, folder, day(30))
    return folder


def test_new_user_can_buy_item_listed_by_another_new_user(spark, state):
    seller_orders = lookups.user_orders(
        spark, state_folder(state), day(30), user_id=7, role="seller"
    )
    assert collect_sorted_rows(seller_orders, "title", "other_user_id", "price") == [
        ("Globe", 8, 9)
    ]


def test_incremental_state_matches_full_recompute(spark, state, tmp_path):
    accepted_listings = [
        (20, 7, 1, "Globe", 5, None, day(3), day(25)),
        (22, 8, 2, "Drum", 5, None, day(24), day(40)),
    ]
    full_tables = {
        "users": [*small_site.USERS, DEE, EVE],
        "listings": small_site.LISTINGS + accepted_listings,
    }
    input_dir = write_input_tables(tmp_path, **TABLES | full_tables)
    for job in (
        settlement.close_auctions,
        orders.fulfill_orders,
        settlement.classify_bids,
    ):
        actual = job(spark, state_folder(state), as_of=day(30)).toArrow()
        assert_matches_sql(actual, input_dir, render_job_sql(job.__name__, day(30)))


def test_rejections_are_final_and_rerun_is_idempotent(spark, state):
    mtimes_before = get_published_file_mtimes(state)
    result = run_site_cycle(spark, str(state / "second"), state, day(30))

    assert get_published_file_mtimes(state) == mtimes_before
    assert collect_sorted_rows(
        result.filter("buyer_id = 8"), "item_run", "buyer_run", "seller_run"
    ) == [
        (0, 2, 0),
        (1, 2, 1),
    ]
    store = Store(spark, state, STATE_STORE)
    for request_type, expected in {
        "user": (9, "username_taken"),
        "item": (21, "unknown_seller"),
    }.items():
        rejected = store.read_appended(f"{request_type}_request_outcomes").filter(
            "status != 'accepted'"
        )
        assert collect_sorted_rows(rejected, "request_id", "status") == [expected]


def test_mixed_lookup_requests_are_served_from_state(spark, state, tmp_path):
    requests = [("category", "Toys")] * 2 + [("category", "toys")]
    requests += [("wishlist", "3"), ("wishlist", None)]
    requests += [
        ("buyer_orders", "8"),
        ("seller_orders", "x"),
        ("seller_rating", "1"),
        ("other", "1"),
    ]
    create_inferred_df(spark, "lookup argument", requests).write.parquet(
        path := str(tmp_path / "calls")
    )
    assert collect_sorted_rows(lookups.answer_call_table(spark, state, path)) == [
        ("buyer_orders", "8", 4, 30, None, 1),
        ("buyer_orders", "8", 20, 9, None, 1),
        ("category", "Toys", 22, None, None, 2),
        ("category", "toys", None, None, None, 1),
        ("other", "1", None, None, None, 1),
        ("seller_orders", "x", None, None, None, 1),
        ("seller_rating", "1", None, None, 4.5, 1),
        ("wishlist", "3", 4, 30, None, 1),
        ("wishlist", None, None, None, None, 1),
    ]


def test_lookup_jobs_accept_single_key_or_key_table(spark, small_dir, tmp_path):
    create_inferred_df(spark, "who", [(3,), (3,), (99,)]).write.parquet(
        keys_path := str(tmp_path / "keys")
    )
    as_of = small_site.AS_OF
    assert collect_sorted_rows(
        lookups.bidder_rating_lookup(spark, small_dir, keys=keys_path)
    ) == [
        (3, 1, 3.0),
        (99, 0, None),
    ]
    assert collect_sorted_rows(
        lookups.seller_rating_lookup(spark, small_dir, user_id=1)
    ) == [(1, 2, 4.5)]
    assert collect_sorted_rows(
        lookups.user_wishlists(spark, small_dir, as_of, keys=keys_path), "item_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        lookups.items_by_category(spark, small_dir, as_of, "Books"), "item_id"
    ) == [(4,)]
