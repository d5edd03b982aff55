import pytest

from hammerlot.operators import catalog, fulfillment, ratings
from hammerlot.sql_interface import register_site
from tests.support import create_inferred_df, collect_sorted_rows


@pytest.fixture
def keys(spark):
    return lambda *values: create_inferred_df(
        spark, "key", [(value,) for value in values]
    )


@pytest.fixture(scope="module")
def sql(spark, site):
    inputs = site.tables(["users", "categories", "wishlist", "feedback"])
    register_site(
        spark, inputs | {"items": site.items, "auction_orders": site.fulfilled_orders}
    )
    return lambda statement: collect_sorted_rows(spark.sql(statement))


def test_wishlist_lookup_filters_by_user(site, keys):
    result = catalog.user_wishlists(site["wishlist"], site.items, keys(2, 2, 9, None))
    assert collect_sorted_rows(result, "user_id", "item_id", "availability") == [
        (2, 1, 0),
        (2, 4, 1),
    ]


def test_category_names_match_exactly(site, keys):
    def lookup_titles(*category_names):
        items = catalog.items_by_category(
            site.items, site["categories"], keys(*category_names)
        )
        return collect_sorted_rows(items, "title")

    assert lookup_titles("Books", "Books") == [("Diary",)]
    assert lookup_titles("books", "Books ", "Toys") == []


def test_rating_lookup_preserves_unmatched_keys(site, keys):
    result = ratings.lookup_ratings(site["feedback"], keys(1, 1, 3, 9), "seller")
    assert collect_sorted_rows(result) == [(1, 2, 4.5), (3, 0, None), (9, 0, None)]


def test_user_orders_defaults_to_buyer_side(site, keys):
    args = site.orders, site["listings"], keys(1, 3, 3)
    assert collect_sorted_rows(fulfillment.user_orders(*args), "user_id", "title") == [
        (3, "Atlas")
    ]
    assert collect_sorted_rows(
        fulfillment.user_orders(*args, "seller"), "order_id"
    ) == [(1,), (2,), (5,)]
    with pytest.raises(ValueError, match="buyer or seller"):
        fulfillment.user_orders(*args, "courier")


def test_views_do_not_expose_credential_digest(spark, sql):
    columns = {
        c for view in spark.catalog.listTables() for c in spark.table(view.name).columns
    }
    assert "username" in columns and "credential_digest" not in columns


# The credential digests in these statements are dummy test values.
@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT username, avg_rating FROM seller_ratings", [("ada", 4.5)]),
        ("SELECT username, avg_rating FROM bidder_ratings", [("cy", 3.0)]),
        ("SELECT title FROM available_items", [("Diary",)]),
        (
            "SELECT category_id, n_items FROM items_count_by_category",
            [(1, 1), (2, 0), (3, 0)],
        ),
        ("SELECT title FROM user_wishlist(2)", [("Atlas",), ("Diary",)]),
        ("SELECT title FROM items_by_category('Books')", [("Diary",)]),
        ("SELECT order_id FROM user_orders(2)", [(2,), (5,)]),
        ("SELECT count(*) FROM user_orders(1, side => 'seller')", [(3,)]),
        (
            "SELECT seller_rating(1), bidder_rating(3), bidder_rating(1)",
            [(4.5, 3.0, None)],
        ),
        (
            "SELECT login_is_valid('bo', 'digest-2'), login_is_valid('cy', NULL)",
            [(1, 0)],
        ),
        ("SELECT login_message('Bo', 'digest-2')", [("login_failed",)]),
        (
            "SELECT user_id, seller_rating(user_id), login_is_valid(username, 'digest-2')"
            " FROM site_users",
            [(1, 4.5, 0), (2, None, 1), (3, None, 0)],
        ),
        (
            "SELECT username, item_id FROM site_users u, LATERAL user_wishlist(u.user_id)",
            [("bo", 1), ("bo", 4), ("cy", 4)],
        ),
    ],
)
def test_sql_views_and_functions(sql, statement, expected):
    assert sql(statement) == expected
