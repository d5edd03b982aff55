"""The recurring job that expires auctions at their deadline.

Each run stores only the items it processed: those still open after the previous run and those listed
since. Its cost therefore scales with current activity rather than total history. `stored_items`
reconstructs the full table.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hammerlot.functions.times import timestamp_literal
from hammerlot.operators import auctions, catalog
from hammerlot.operators.joins import union_by_name
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.sources.store import Store, parse_time_label, time_label

EXPIRY_STORE = "expiry"


def _derive_affected_items(store: Store, site: Site, run_at: datetime) -> DataFrame:
    """Derive the state at ``run_at`` of the items that may have changed since the latest run."""
    bids, listings, users = site.tables(["bids", "listings", "users"]).values()
    prev_version = store.latest_version()
    if prev_version is None:
        return auctions.derive_items(bids, listings, users, run_at)
    since = timestamp_literal(parse_time_label(prev_version))
    open_items = catalog.available_items(store.read("items", prev_version))
    active_auctions = union_by_name(
        [open_items, listings.filter(col("listed_at") > since)]
    )
    new_bids = bids.filter((col("placed_at") > since) | (col("received_at") > since))
    return auctions.advance_auctions(active_auctions, new_bids, users, run_at)


def _run(store: Store, site: Site, run_at: datetime) -> DataFrame:
    version = time_label(run_at)
    if not store.has(version):
        store.require_newest(version)
        with store.publishing(version) as staged:
            items = staged.write("items", _derive_affected_items(store, site, run_at))
            staged.write("auction_orders", auctions.create_orders(items))
    expired = store.read("items", version).filter(
        "state IN ('sold_at_deadline', 'unsold')"
    )
    return expired.withColumn("run_at", timestamp_literal(run_at)).selectExpr(
        "item_id",
        "closed_at",
        "run_at",
        "availability",
        "state",
        "leader_id AS buyer_id",
        "max_bid AS price",
    )


def run_expiry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the expiry job once, and return the items that this run expired.

    The run ingests new listings and bids, marks ended items unavailable and creates an order for each
    sale. It is idempotent. The first run in an output directory backfills all earlier history.
    """
    return _run(Store(spark, output_dir, EXPIRY_STORE), Site(spark, input_dir), as_of)


def expire_auctions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 4,
) -> DataFrame:
    """Backfill the most recent daily runs of the expiry job, and return the items they expired."""
    store = Store(spark, output_dir, EXPIRY_STORE)
    site = Site(spark, input_dir)
    _run(store, site, as_of - timedelta(days=days))
    return union_by_name(
        _run(store, site, as_of - timedelta(days=offset))
        for offset in reversed(range(days))
    )


def stored_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the full items table as of the latest run."""
    store = Store(spark, output_dir, EXPIRY_STORE)
    latest_version = lit(store.latest_version())
    history = store.read_history("items").filter(col("version") <= latest_version)
    is_current = (col("availability") == 0) | (col("version") == latest_version)
    return history.filter(is_current).drop("version")


def stored_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the orders created across all runs."""
    return Store(spark, output_dir, EXPIRY_STORE).read_appended("auction_orders")
