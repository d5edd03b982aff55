import pytest

from hammerlot.operators import fulfillment
from hammerlot.plans import deliveries, maintenance
from hammerlot.sources.store import Store
from tests import small_site
from tests.support import day, collect_sorted_rows, write_input_tables


def test_status_transition_uses_first_event_after_previous_transition(site):
    assert collect_sorted_rows(
        site.fulfilled_orders, "order_id", "status", "confirmed_at", "finalized_at"
    ) == [
        (1, "finalized", day(4), day(6)),
        (2, "confirmed", day(12), None),
        (5, "finalized", day(3), day(3)),
    ]


def test_only_confirmed_orders_have_shipping_details(site):
    orders = fulfillment.fulfill_orders(site.orders, site["order_events"], day(5))
    orders_with_shipping = fulfillment.join_shipping_details(
        orders, fulfillment.shipping_details(orders)
    )
    assert collect_sorted_rows(
        orders_with_shipping, "order_id", "orderid", "shipping_confirmed_at"
    ) == [
        (1, 1, None),
        (2, None, None),
        (5, 5, day(3)),
    ]


def test_shipping_event_is_applied_when_confirmation_arrives_late(spark, tmp_path):
    events = [
        (1, 1, "shipping_confirmed", day(6), day(6)),
        (2, 1, "shipping_confirmed", day(9), day(9)),
        (3, 1, "order_confirmed", day(8), day(40)),
        (4, 1, "order_confirmed", day(4), day(70)),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", **small_site.TABLES | {"order_events": events}
    )
    changes = deliveries.merge_order_status(
        spark, input_dir, tmp_path, small_site.AS_OF
    )

    assert collect_sorted_rows(
        changes, "old_status", "confirmed_at", "finalized_at"
    ) == [
        ("created", day(8), day(9)),
        ("finalized", day(4), day(6)),
    ]
    store = Store(spark, tmp_path, "order_status")
    assert collect_sorted_rows(
        store.read_upserted("shipping_details", ["orderid"])
    ) == [(1, day(4), day(6))]


def test_incremental_run_adds_new_orders_and_applies_pending_events(
    spark, small_dir, tmp_path
):
    single_sale_dir = write_input_tables(
        tmp_path / "in", **small_site.TABLES | {"bids": small_site.BIDS[:3]}
    )
    deliveries.merge_order_status(spark, single_sale_dir, tmp_path, day(15))
    changes = deliveries.merge_order_status(spark, small_dir, tmp_path, day(16))

    assert collect_sorted_rows(changes, "order_id", "status") == [
        (1, "finalized"),
        (2, "confirmed"),
        (5, "finalized"),
    ]
    with pytest.raises(ValueError, match="already at"):
        deliveries.merge_order_status(spark, small_dir, tmp_path, day(15))


def test_rebuild_includes_new_accounts_and_listings_in_settlement(spark, tmp_path):
    # The credential digest is a dummy test value.
    request_tables = {
        "user_requests": [(8, "dee", "digest-8", day(1))],
        "item_requests": [(9, 3, 1, "Globe", 5, None, day(5), day(1))],
    }
    input_dir = write_input_tables(
        tmp_path / "in", **small_site.TABLES | request_tables
    )
    maintenance.rebuild_site_tables(spark, input_dir, tmp_path, small_site.AS_OF)

    tables = maintenance.read_site_tables(spark, tmp_path)
    changed_items = tables["items"].filter("item_id IN (4, 9)")
    assert collect_sorted_rows(changed_items, "item_id", "leader_id") == [
        (4, 8),
        (9, 2),
    ]
    assert collect_sorted_rows(tables["registration_info"], "user_id") == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]


def test_orphaned_rows_fail_referential_integrity_check(site):
    items = site.stored_items
    orders = site.fulfilled_orders
    shipping = fulfillment.shipping_details(orders)
    with pytest.raises(maintenance.InconsistentTablesError, match="no item"):
        maintenance.validate_referential_integrity(
            items.filter("item_id != 1"), orders, shipping
        )
    with pytest.raises(maintenance.InconsistentTablesError, match="no order"):
        maintenance.validate_referential_integrity(
            items, orders.filter("order_id != 1"), shipping
        )
