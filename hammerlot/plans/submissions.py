"""Exactly-once ingestion of requests and login logs.

Each job stores the outcome of every processed request, including rejections, and validates only new
requests. A run atomically publishes the outcomes and the rows created by accepted requests, so a
replay or interruption cannot cause duplicates or partial writes. Version 0 of a store is seeded
from the site's existing table, and every run first backfills rows added to that table by other
means. For request types that depend on each other, see `cycles`.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import intake, logins, ratings
from hammerlot.operators.joins import upsert
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize_with_count
from hammerlot.sources.store import Store, format_number_label
from hammerlot.sources.uploads import read_upload

SEED_VERSION = format_number_label(0)


def _backfill_missing_rows(
    store: Store, site: Site, table: str, **transforms: Callable[[DataFrame], DataFrame]
) -> None:
    """Backfill the site's ``table`` into the store, along with rows derived by ``transforms``."""
    version, rows = SEED_VERSION, site[table]
    if store.has(SEED_VERSION):
        version = store.next_run()
        rows, n_rows = materialize_with_count(
            store.unseen(table, rows, rows.columns[0])
        )
        if n_rows == 0:
            return
    store.publish(
        version,
        **{table: rows},
        **{name: transform(rows) for name, transform in transforms.items()},
    )


def _ingest_requests(
    store: Store,
    outcome_table: str,
    requests: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    **transforms: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate unprocessed ``requests``, publish the results and return all stored outcomes.

    ``transforms`` maps each target table to a function that derives its new rows from the outcomes.
    """
    version = store.next_run()
    new_requests = store.unseen(outcome_table, requests, "request_id")
    outcomes, n_outcomes = materialize_with_count(validate(new_requests))
    if n_outcomes:
        rows_by_table = {
            table: transform(outcomes) for table, transform in transforms.items()
        }
        store.publish(version, **{outcome_table: outcomes}, **rows_by_table)
    return store.read_appended(outcome_table)


def create_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create accounts and registrations from sign-ups, recording a reason for each rejection."""
    site = Site(spark, input_dir)
    store = Store(spark, output_dir, "accounts")
    _backfill_missing_rows(store, site, "users", registration_info=intake.registrations)
    return _ingest_requests(
        store,
        "user_request_outcomes",
        site["user_requests"],
        lambda requests: intake.validate_user_requests(
            requests, store.read_appended("users")
        ),
        users=intake.new_users,
        registration_info=lambda outcomes: intake.registrations(
            intake.new_users(outcomes)
        ),
    )


def add_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate sellers' requests for new auctions and append the accepted ones to the listings."""
    site = Site(spark, input_dir)
    store = Store(spark, output_dir, "auctions")
    _backfill_missing_rows(store, site, "listings")
    outcomes = _ingest_requests(
        store,
        "item_request_outcomes",
        site["item_requests"],
        lambda requests: intake.validate_item_requests(
            requests, store.read_appended("listings"), site["users"], site["categories"]
        ),
        listings=intake.new_listings,
    )
    return outcomes.select("request_id", "seller_id", "status", "item_id", "listed_at")


def _ingest_feedback(store: Store, site: Site) -> DataFrame:
    _backfill_missing_rows(store, site, "feedback")
    return _ingest_requests(
        store,
        "feedback_request_outcomes",
        site["feedback_requests"].filter(
            col("requested_at") <= timestamp_literal(site.as_of)
        ),
        lambda requests: intake.validate_feedback_requests(
            requests, site.fulfilled_orders, store.read_appended("feedback")
        ),
        feedback=intake.new_feedback,
    )


def submit_feedback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest feedback, accepting one rating each from the buyer and seller of a finalized order."""
    store = Store(spark, output_dir, "feedback")
    return _ingest_feedback(store, Site(spark, input_dir, as_of)).drop("requested_at")


def refresh_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge newly accepted feedback into the stored ratings and return the rating changes.

    Each feedback version produces a ratings version with the same label, which ensures that every
    rating is counted exactly once. The result compares the ratings with and without the accepted
    requests from all runs, not just this one.
    """
    feedback_store = Store(spark, output_dir, "feedback")
    ratings_store = Store(spark, output_dir, "ratings")
    outcomes = _ingest_feedback(feedback_store, Site(spark, input_dir, as_of))
    for version in sorted(
        set(feedback_store.versions()) - set(ratings_store.versions())
    ):
        stored_ratings = ratings_store.read("ratings")
        merged_ratings = ratings.merge_ratings(
            stored_ratings, feedback_store.read("feedback", version)
        )
        ratings_store.publish(
            version,
            ratings=upsert(stored_ratings, merged_ratings, ratings.RATING_KEY_COLUMNS),
        )
    return ratings.get_rating_changes(
        ratings_store.read("ratings"), intake.new_feedback(outcomes)
    )


def create_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate user reports and store the accepted ones."""
    site = Site(spark, input_dir)
    return _ingest_requests(
        Store(spark, output_dir, "reports"),
        "report_request_outcomes",
        site["report_requests"],
        lambda requests: intake.validate_report_requests(requests, site["users"]),
        reports=intake.new_reports,
    )


def audit_logins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check new login attempts against the stored credentials and append the audit results."""
    site = Site(spark, input_dir)
    store = Store(spark, output_dir, "logins")
    version = store.next_run()
    new_attempts = store.unseen("login_audit", site["login_attempts"], "attempt_id")
    store.publish(version, login_audit=logins.audit_logins(new_attempts, site["users"]))
    return store.read_appended("login_audit")


def register_accounts(store: Store, users: DataFrame, version: str) -> None:
    """Append registrations for any ``users`` that have none, published under ``version``."""
    store.append_new(
        version, "registration_info", intake.registrations(users), "user_id"
    )


def record_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backlog_before: datetime = DEFAULT_AS_OF - timedelta(days=30),
) -> DataFrame:
    """Record exactly one registration date per account and return each with its run number.

    If the store is empty, run 1 first backfills the accounts created before ``backlog_before``.
    """
    users = Site(spark, input_dir)["users"]
    store = Store(spark, output_dir, "registrations")
    if store.latest_version() is None:
        backlog = users.filter(col("created_at") < timestamp_literal(backlog_before))
        register_accounts(store, backlog, store.next_run())
    register_accounts(store, users, store.next_run())
    return store.read_history("registration_info").selectExpr(
        "user_id", "registered_at", "int(version) AS run_number"
    )


def load_uploads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "item_requests",
) -> DataFrame:
    """Load a directory of CSV files into a typed request table, quarantining malformed records.

    Returns every record with its ``status`` and ``bad_field``. Business rule validation and
    deduplication are left to the downstream ingestion job.
    """
    store = Store(spark, output_dir, f"uploaded_{table}")
    records = read_upload(spark, input_dir, table)
    store.publish(
        store.next_run(),
        **{table: records.filter("status = 'loaded'")},
        upload_quarantine=records.filter("status = 'quarantined'"),
    )
    return records.drop("bad_text", "record", "source_file")
