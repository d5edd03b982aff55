"""Incremental updates to the site's stored state.

Each run ingests new requests, settles the items affected by them or by new log rows, and publishes
only those changes as a single version. A newly accepted account can therefore list and bid in the
same run. The state directory is also a valid input directory for every other job; see `Site`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, greatest, lit

from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import auctions, fulfillment, intake
from hammerlot.operators.joins import filter_by_keys, lookup, union_by_name, upsert
from hammerlot.plans.site import DEFAULT_AS_OF, STATE_STORE, Site
from hammerlot.session import materialize, short_lived_tables
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import StagedVersion, Store, parse_time_label, time_label

# The version that holds the accounts and listings from before the first run.
INITIAL_VERSION = "0000-start"


def state_folder(output_dir: str) -> str:
    """Return the input directory other jobs use to read the state stored in ``output_dir``."""
    return f"{output_dir}/{STATE_STORE}"


def _ingest_requests(
    store: Store, staged: StagedVersion, site: Site, requests: dict[str, DataFrame]
) -> dict:
    """Validate new requests, sign-ups first, and return the added ``users`` and ``listings``."""

    def get_pending_requests(request_type: str) -> DataFrame:
        submitted = requests[f"{request_type}_requests"].filter(
            col("requested_at") <= timestamp_literal(site.as_of)
        )
        return store.unseen(f"{request_type}_request_outcomes", submitted, "request_id")

    users = store.read_appended("users")
    listings = store.read_appended("listings")
    user_outcomes = materialize(
        intake.validate_user_requests(get_pending_requests("user"), users)
    )
    new_users = intake.new_users(user_outcomes)
    item_outcomes = intake.validate_item_requests(
        get_pending_requests("item"),
        listings,
        union_by_name([users, new_users]),
        site["categories"],
    )
    return staged.write_all(
        user_request_outcomes=user_outcomes,
        users=new_users,
        registration_info=intake.registrations(new_users),
        listings=intake.new_listings(
            staged.write("item_request_outcomes", item_outcomes)
        ),
    )


def _filter_unprocessed_rows(
    log: DataFrame, event_time_col: str, since: datetime
) -> DataFrame:
    """Return the log rows that occurred or were received after ``since``."""
    return log.filter(
        greatest(event_time_col, "received_at") > timestamp_literal(since)
    )


def _get_affected_item_ids(
    site: Site, listings: DataFrame, added: dict, since: datetime
) -> DataFrame:
    """Return the IDs of items whose state may have changed since the run at ``since``.

    Creating an account retroactively validates earlier bids under its ID, regardless of their age.
    """
    new_user_bids = filter_by_keys(
        site["bids"], "bidder_id", added["users"].select("user_id")
    )
    unexpired = listings.filter(
        greatest("listed_at", "closed_at") >= timestamp_literal(since)
    )
    new_bids = _filter_unprocessed_rows(site["bids"], "placed_at", since)
    change_sources = added["listings"], unexpired, new_user_bids, new_bids
    return materialize(
        union_by_name(df.select("item_id") for df in change_sources).distinct()
    )


def _settle_affected_items(
    store: Store, staged: StagedVersion, site: Site, added: dict, prev_version: str
) -> None:
    """Write the items, orders and shipments that may have changed since ``prev_version``."""
    users, listings = (
        union_by_name([store.read_appended(t), added[t]]) for t in ("users", "listings")
    )
    bids, events = site["bids"], site["order_events"]
    if prev_version != INITIAL_VERSION:
        affected_ids = _get_affected_item_ids(
            site, listings, added, parse_time_label(prev_version)
        )
        listings, bids = (
            filter_by_keys(df, "item_id", affected_ids) for df in (listings, bids)
        )
    items = staged.write(
        "items", auctions.derive_items(bids, listings, users, site.as_of)
    )

    orders = auctions.create_orders(items)
    if prev_version != INITIAL_VERSION:
        new_events = _filter_unprocessed_rows(
            events, "event_at", parse_time_label(prev_version)
        )
        existing_orders = store.read_upserted(
            "auction_orders", ["order_id"], only=new_events
        )
        orders = materialize(upsert(existing_orders, orders, "order_id"))
    orders = staged.write(
        "auction_orders", fulfillment.fulfill_orders(orders, events, site.as_of)
    )
    staged.write("shipping_details", fulfillment.shipping_details(orders))


def initialize_state(store: Store, users: DataFrame, listings: DataFrame) -> None:
    """Seed the store with the initial accounts and listings, unless already initialized."""
    if not store.has(INITIAL_VERSION):
        registrations = intake.registrations(users)
        store.publish(
            INITIAL_VERSION,
            users=users,
            registration_info=registrations,
            listings=listings,
        )


def advance_state(store: Store, site: Site, **requests: DataFrame) -> None:
    """Publish the run at ``site.as_of``, given ``user_requests`` and ``item_requests``.

    ``site`` supplies the categories and the logs, which must contain every row received by then.
    Rejected requests are not retried. Repeating an already published run is a no-op.
    """
    version = time_label(site.as_of)
    if not store.has(version):
        store.require_newest(version)
        prev_version = store.latest_version() or INITIAL_VERSION
        with short_lived_tables(), store.publishing(version) as staged:
            _settle_affected_items(
                store,
                staged,
                site,
                _ingest_requests(store, staged, site, requests),
                prev_version,
            )
            staged.write_note({"input_dir": site.input_dir})


def read_orders_with_lineage(store: Store) -> DataFrame:
    """Read the stored orders with the numbers of the runs that added their item, buyer and seller.

    The run number is 0 for seed data, and null for a buyer or seller missing from ``users``.
    """
    run_number = array_position(lit(store.versions()), col("version")).cast("int") - 1
    orders = store.read_upserted("auction_orders", ["order_id"])
    for entity, table in {
        "item": "listings",
        "buyer": "users",
        "seller": "users",
    }.items():
        lineage = store.read_history(table).select(SCHEMAS[table].names[0], run_number)
        orders = lookup(
            orders,
            lineage.toDF(f"{entity}_id", f"{entity}_run"),
            f"{entity}_id",
            "left",
        )
    order_cols = ["order_id", "buyer_id", "seller_id", "price", "created_at", "status"]
    return orders.select(*order_cols, "item_run", "buyer_run", "seller_run")


def run_site_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest new accounts and listings, and update the stored items, orders and shipments.

    The first run is seeded from the input directory's ``users`` and ``listings``. Returns all orders.
    """
    site = Site(spark, input_dir, as_of)
    store = Store(spark, output_dir, STATE_STORE)
    if store.latest_version() is None:
        initialize_state(store, **site.tables(["users", "listings"]))
    advance_state(store, site, **site.tables(["user_requests", "item_requests"]))
    return read_orders_with_lineage(store)
