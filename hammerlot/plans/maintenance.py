"""Integrity checks for the stored tables, and full rebuilds from the raw inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hammerlot.functions.money import MONEY_TYPE, total
from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import auctions, fulfillment, intake, integrity
from hammerlot.operators.joins import union_by_name
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize
from hammerlot.sources.schemas import INPUTS
from hammerlot.sources.store import StagedVersion, Store, time_label

# Maps each of the site's ten tables to the amount column summed in its summary, if any.
SITE_TABLES = {
    "users": None,
    "registration_info": None,
    "categories": None,
    "items": "max_bid",
    "wishlist": None,
    "bids": "amount",
    "auction_orders": "price",
    "shipping_details": None,
    "feedback": None,
    "reports": None,
}
SITE_STORE = "site"


class InconsistentTablesError(RuntimeError):
    """Raised when tables staged for the same version violate referential integrity."""


def check_integrity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check unique keys, foreign keys and the rating range, and quarantine invalid rows."""
    tables = Site(spark, input_dir).tables(integrity.CHECKED_TABLES)
    store = Store(spark, output_dir, "integrity")
    version = store.next_run()
    invalid_values = materialize(integrity.find_invalid_values(tables))
    store.publish(
        version,
        integrity_report=integrity.integrity_report(tables, invalid_values),
        integrity_quarantine=integrity.build_quarantine_rows(tables, invalid_values),
    )
    return store.read("integrity_report", version)


def _write_intake_tables(staged: StagedVersion, site: Site) -> dict[str, DataFrame]:
    """Validate all requests against the inputs, and write the tables that need no settlement."""
    user_outcomes = intake.validate_user_requests(
        site.once("user_requests"), site["users"]
    )
    users = site["users"].unionByName(intake.new_users(user_outcomes))
    feedback_requests = site.once("feedback_requests").filter(
        col("requested_at") <= timestamp_literal(site.as_of)
    )
    return staged.write_all(
        feedback_request_outcomes=intake.validate_feedback_requests(
            feedback_requests, site.fulfilled_orders, site["feedback"]
        ),
        item_request_outcomes=intake.validate_item_requests(
            site.once("item_requests"),
            site["listings"],
            site["users"],
            site["categories"],
        ),
        report_request_outcomes=intake.validate_report_requests(
            site.once("report_requests"), site["users"]
        ),
        user_request_outcomes=user_outcomes,
        users=users,
        categories=site["categories"],
        wishlist=site.once("wishlist"),
        bids=site.once("bids"),
    )


def validate_referential_integrity(
    items: DataFrame, orders: DataFrame, shipping: DataFrame
) -> None:
    """Raise `InconsistentTablesError` if an order has no item or a shipment has no order."""
    if not orders.join(items, "item_id", "left_anti").isEmpty():
        raise InconsistentTablesError("An order has no item.")
    if not shipping.join(orders, expr("orderid = order_id"), "left_anti").isEmpty():
        raise InconsistentTablesError("A shipment has no order.")


def _write_site_tables(staged: StagedVersion, site: Site) -> None:
    intake_tables = _write_intake_tables(staged, site)
    as_of = site.as_of
    users = intake_tables["users"]
    listings = site["listings"].unionByName(
        intake.new_listings(intake_tables["item_request_outcomes"])
    )
    items = staged.write(
        "items", auctions.derive_items(intake_tables["bids"], listings, users, as_of)
    )
    new_orders = auctions.create_orders(items)
    orders = staged.write(
        "auction_orders",
        fulfillment.fulfill_orders(new_orders, site["order_events"], as_of),
    )
    accepted_ratings = intake.new_feedback(intake_tables["feedback_request_outcomes"])
    remaining_tables = staged.write_all(
        shipping_details=fulfillment.shipping_details(orders),
        registration_info=intake.registrations(users),
        feedback=site["feedback"].unionByName(accepted_ratings),
        reports=intake.new_reports(intake_tables["report_request_outcomes"]),
    )
    validate_referential_integrity(items, orders, remaining_tables["shipping_details"])


def rebuild_site_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the site's ten tables from the raw inputs, and publish them as one version.

    Ingests all requests, settles auctions and fulfills orders. Request outcomes are published in the
    same version. Returns each table's row count and total amount, read back from the store.
    """
    store = Store(spark, output_dir, SITE_STORE)
    version = time_label(as_of)
    if not store.has(version):
        site = Site(spark, input_dir, as_of)
        # Loading the inputs validates their schemas, so the job fails fast on a mismatch.
        site.tables(INPUTS.keys() - {"login_attempts"})
        with store.publishing(version) as staged:
            _write_site_tables(staged, site)

    def summarize_table(table: str, amount_col: str | None) -> DataFrame:
        total_amount = total(amount_col or lit(None).cast(MONEY_TYPE))
        return store.read(table, version).agg(
            *alias_columns(
                table_name=lit(table), n_rows="count(*)", total_amount=total_amount
            )
        )

    return union_by_name(
        summarize_table(table, amount_col) for table, amount_col in SITE_TABLES.items()
    )


def read_site_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the ten tables of the latest rebuild, all from the same version."""
    store = Store(spark, output_dir, SITE_STORE)
    version = store.latest_version()
    return {table: store.read(table, version) for table in SITE_TABLES}
