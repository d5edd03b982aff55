"""Tests for the tables that jobs write to storage, rather than the DataFrames they return."""

import pytest

from hammerlot.plain_sql import render_sql
from hammerlot.plans import deliveries, orders, settlement, submissions
from hammerlot.plans.site import DEFAULT_AS_OF
from hammerlot.sources.store import Store, time_label
from tests import small_site
from tests.support import (
    HOUR,
    assert_matches_sql,
    day,
    get_published_file_mtimes,
    collect_sorted_rows,
    write_input_tables,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a function that runs a job on the edge-case dataset and returns its only store."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(job, **kwargs):
        job(session, awkward_dir, tmp_path, **kwargs)
        [store_dir] = tmp_path.iterdir()
        return Store(session, tmp_path, store_dir.name)

    return run_job


@pytest.fixture
def expect(awkward_dir):
    return lambda df, sql: assert_matches_sql(
        df.toArrow(), awkward_dir, render_sql(sql)
    )


def test_settlement_stores_all_bids_and_is_idempotent(run, expect, tmp_path):
    store = run(settlement.settle_auctions)
    mtimes_before = get_published_file_mtimes(tmp_path)
    run(settlement.settle_auctions)

    assert get_published_file_mtimes(tmp_path) == mtimes_before
    expect(store.read("bid_outcomes"), "FROM {{classify_bids}}")
    expect(
        store.read("items").select(
            "item_id", "max_bid", "leader_id", "availability", "ended_at"
        ),
        "SELECT item_id, max_bid, leader_id, availability, ended_at FROM {{close_auctions}}",
    )


def test_publish_item_changes_preserves_previous_version(run, tmp_path):
    run(settlement.publish_item_changes, as_of=DEFAULT_AS_OF - 168 * HOUR)
    mtimes_before = get_published_file_mtimes(tmp_path)
    store = run(settlement.publish_item_changes)

    assert mtimes_before.items() < get_published_file_mtimes(tmp_path).items()
    assert store.latest_version() == time_label(DEFAULT_AS_OF)


def test_restated_orders_match_full_settlement(run, expect):
    stored_df = run(settlement.restate_late_bids).read("auction_orders")
    expect(stored_df.select(settlement.SALE_COLUMNS), "FROM {{settle_auctions}}")


def test_merged_highest_bids_match_full_recompute(run, expect):
    stored_df = run(deliveries.merge_highest_bids).read_upserted(
        "highest_bids", ["item_id"]
    )
    expect(stored_df.drop("price"), "FROM {{highest_bids}}")


def test_merge_reprocesses_month_with_new_bids_and_writes_only_changes(
    spark, small_dir, tmp_path
):
    deliveries.merge_highest_bids(spark, small_dir, tmp_path, day(15))
    updated_tables = {"bids": [*small_site.BIDS, (99, 4, 3, 30, day(2), day(2))]}
    input_dir = write_input_tables(
        tmp_path / "grown", **small_site.TABLES | updated_tables
    )
    changes_df = deliveries.merge_highest_bids(spark, input_dir, tmp_path, day(16))

    assert collect_sorted_rows(
        changes_df.filter("item_id = 4"), "action", "max_bid"
    ) == [("insert", 30)]
    latest_version_df = Store(spark, tmp_path, "highest_bids").read("highest_bids")
    assert collect_sorted_rows(latest_version_df, "item_id", "max_bid") == [(4, 30)]


def test_each_confirmed_order_has_one_shipment(run, expect):
    stored_df = run(orders.fulfill_orders).read("shipping_details")
    expect(stored_df.select("orderid", "created_at"), "FROM {{create_shipments}}")


def test_accepted_requests_are_appended_to_listings_unchanged(run, expect):
    expect(
        run(submissions.add_items).read_appended("listings"),
        """FROM listings UNION
        SELECT * EXCLUDE (closed_at), closed_at FROM item_requests
        WHERE request_id IN (SELECT item_id FROM {{add_items}})""",
    )
