"""Tests for sign-ups, listings, ratings, reports and logins. All credential digests are fake."""

from hammerlot.operators import intake
from hammerlot.operators.ratings import aggregate_ratings
from hammerlot.plans import submissions
from hammerlot.sources.store import Store
from tests import small_site
from tests.support import day, create_table_df, collect_sorted_rows, write_input_tables


def assert_statuses(spark, table_name, validate, cases):
    """Assert validation statuses. Each case holds a request's fields, then its expected status."""
    validated_df = validate(
        create_table_df(spark, table_name, [case[:-1] for case in cases])
    )
    assert collect_sorted_rows(validated_df, "request_id", "status") == sorted(
        (c[0], c[-1]) for c in cases
    )


def test_validate_user_requests(spark, site):
    assert_statuses(
        spark,
        "user_requests",
        lambda requests: intake.validate_user_requests(requests, site["users"]),
        [
            (1, None, None, day(1), "already_stored"),
            (10, "dee", " \t\r\n", day(1), "missing_field"),
            (13, "dee", "d", day(2), "duplicate"),
            (12, "dee", "d", day(2), "accepted"),
            (11, "dee", "d", day(3), "duplicate"),
            (14, "ada", "d", day(1), "username_taken"),
            (15, "Ada", "d", day(1), "accepted"),
            (16, "😀" * 64, "d", day(1), "accepted"),
            (17, "x" * 65, "d", day(1), "too_long"),
            (18, "trn", "d", day(1), "accepted"),
        ],
    )


def test_validate_item_requests(spark, site):
    assert_statuses(
        spark,
        "item_requests",
        lambda requests: intake.validate_item_requests(
            requests, site["listings"], site["users"], site["categories"]
        ),
        [
            (1, 1, 1, "Atlas", 10, 50, day(10), day(1), "already_stored"),
            (10, None, None, None, None, None, None, day(1), "unknown_seller"),
            (11, 1, 9, "Map", 1, None, day(2), day(1), "unknown_category"),
            (12, 1, 1, "\n", 1, None, day(2), day(1), "missing_field"),
            (13, 1, 1, "Map", None, None, day(2), day(1), "bad_price"),
            (14, 1, 1, "Map", 5, 5, day(2), day(1), "bad_price"),
            (15, 1, 1, "Map", 5, 5.01, day(1), day(1), "bad_deadline"),
            (16, 1, 1, "Map", 0.01, None, day(2), day(1), "accepted"),
        ],
    )


def test_validate_feedback_requests(spark, site):
    existing_feedback = create_table_df(
        spark, "feedback", [(20, 5, 1, 2, "buyer", 5, day(4))]
    )
    assert_statuses(
        spark,
        "feedback_requests",
        lambda requests: intake.validate_feedback_requests(
            requests, site.fulfilled_orders, existing_feedback
        ),
        [
            (1, 1, 3, 1, day(5), "not_completed"),
            (2, 1, 3, 5, day(6), "accepted"),
            (3, 1, 3, 2, day(8), "duplicate"),
            (4, 1, 1, 3, day(7), "accepted"),
            (5, 1, 2, 1, day(7), "not_a_party"),
            (6, 5, 2, 0, day(4), "bad_rating"),
            (7, 5, 2, 4, day(5), "accepted"),
            (8, 2, 2, 5, day(15), "not_completed"),
            (9, 3, 2, 5, day(15), "unknown_order"),
            (10, 5, 1, 1, day(9), "duplicate"),
            (11, 5, None, 1, day(9), "not_a_party"),
            (20, 5, 1, 5, day(4), "already_stored"),
        ],
    )


def test_validate_report_requests(spark, site):
    assert_statuses(
        spark,
        "report_requests",
        lambda requests: intake.validate_report_requests(requests, site["users"]),
        [
            (1, None, 1, "rude", day(1), "unknown_reporter"),
            (2, 1, 9, "rude", day(1), "unknown_target"),
            (3, 1, 2, " ", day(1), "missing_field"),
            (4, 1, None, "the page froze", day(1), "accepted"),
            (5, 1, 1, "my own mistake", day(1), "accepted"),
        ],
    )


def test_later_batch_is_validated_against_previously_created_accounts(spark, tmp_path):
    first_batch = [(10, "dee", "d", day(2))]
    second_batch = [*first_batch, (11, "dee", "d", day(1)), (12, "eve", "d", day(3))]
    for name, requests in [("first", first_batch), ("second", second_batch)]:
        input_dir = write_input_tables(
            tmp_path / name, users=small_site.USERS, user_requests=requests
        )
        outcomes = submissions.create_users(spark, input_dir, tmp_path)

    store = Store(spark, tmp_path, "accounts")
    assert collect_sorted_rows(outcomes, "request_id", "status") == [
        (10, "accepted"),
        (11, "username_taken"),
        (12, "accepted"),
    ]
    accounts = collect_sorted_rows(
        store.read_appended("users"), "user_id", "created_at"
    )
    assert [user_id for user_id, _ in accounts] == [1, 2, 3, 10, 12]
    assert collect_sorted_rows(store.read_appended("registration_info")) == accounts


def test_rejects_username_added_to_source_between_runs(spark, tmp_path):
    initial_dir = write_input_tables(tmp_path / "first", users=small_site.USERS[:1])
    submissions.create_users(spark, initial_dir, tmp_path)
    updated_tables = {
        "users": small_site.USERS,
        "user_requests": [(10, "bo", "d", day(2))],
    }
    outcomes = submissions.create_users(
        spark, write_input_tables(tmp_path / "later", **updated_tables), tmp_path
    )

    assert collect_sorted_rows(outcomes, "status") == [("username_taken",)]
    registrations = Store(spark, tmp_path, "accounts").read_appended(
        "registration_info"
    )
    assert collect_sorted_rows(registrations, "user_id") == [(1,), (2,), (3,)]


def test_incremental_ratings_match_full_recompute(spark, tmp_path):
    requests = [(10, 1, 3, 2, day(7)), (11, 1, 1, 3, day(9)), (12, 1, 3, 5, day(9))]
    overrides = {"feedback": small_site.FEEDBACK[2:], "feedback_requests": requests}
    input_dir = write_input_tables(tmp_path / "in", **small_site.TABLES | overrides)

    first_result = submissions.refresh_ratings(spark, input_dir, tmp_path, day(8))
    second_result = submissions.refresh_ratings(spark, input_dir, tmp_path, day(10))

    assert collect_sorted_rows(first_result) == [(1, "seller", 1, 4.0, 2, 3.0)]
    assert collect_sorted_rows(second_result) == [
        (1, "seller", 1, 4.0, 2, 3.0),
        (3, "buyer", 0, None, 1, 3.0),
    ]
    recomputed_df = aggregate_ratings(
        Store(spark, tmp_path, "feedback").read_appended("feedback")
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path, "ratings").read("ratings")
    ) == collect_sorted_rows(recomputed_df)
