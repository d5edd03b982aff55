"""Disaster recovery from the site's latest complete backup and a journal of later rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hammerlot.operators import auctions, fulfillment
from hammerlot.operators.copies import CorruptCopyError
from hammerlot.plans import backups
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import materialize, short_lived_tables
from hammerlot.sources.store import StagedVersion, Store, time_label

JOURNALED_TABLES = ["users", "listings", "bids", "order_events"]

_COMPARISON_COLUMNS = ["buyer_id", "price", "status"]


def _restore_and_verify(
    spark: SparkSession, backup_dir: str, snapshot_date: date, output_dir: str | None
) -> dict[str, DataFrame]:
    """Restore a snapshot and return its journaled tables, verified against the manifest."""
    restored = backups.restore_snapshot(spark, backup_dir, snapshot_date, output_dir)
    tables = {table: restored[table] for table in JOURNALED_TABLES}
    join_keys = ["table_name", "n_rows", "checksum"]
    mismatches = backups.compute_table_fingerprints(tables).join(
        restored["manifest"], join_keys, "left_anti"
    )
    if corrupt_tables := mismatches.collect():
        table_names = ", ".join(sorted(row.table_name for row in corrupt_tables))
        raise CorruptCopyError(
            f"The snapshot of {snapshot_date} differs from its manifest in {table_names}."
        )
    return tables


def _derive_items(tables: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    return auctions.derive_items(
        tables["bids"], tables["listings"], tables["users"], as_of
    )


def _orders(
    items: DataFrame, tables: dict[str, DataFrame], as_of: datetime
) -> DataFrame:
    return fulfillment.fulfill_orders(
        auctions.create_orders(items), tables["order_events"], as_of
    )


def _write_recovered_tables(
    staged: StagedVersion,
    restored: dict[str, DataFrame],
    journal: Site,
    snapshot_date: date,
):
    merged = {
        name: df.unionByName(journal[name]).distinct() for name, df in restored.items()
    }
    tables = staged.write_all(**merged)
    items = staged.write("items", _derive_items(tables, journal.as_of))
    orders = staged.write("auction_orders", _orders(items, tables, journal.as_of))
    staged.write("shipping_details", fulfillment.shipping_details(orders))

    snapshot_at = datetime.combine(snapshot_date, backups.SNAPSHOT_TIME)
    backup_items = materialize(_derive_items(restored, snapshot_at).drop("title"))
    staged.write("backup_orders", _orders(backup_items, restored, snapshot_at))
    staged.write_note({"snapshot_date": snapshot_date.isoformat()})


def recover_site(
    spark: SparkSession,
    input_dir: str,
    backup_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Restore the latest complete backup, replay the journal, and bring the orders up to date.

    ``input_dir`` holds the journal: the rows of `JOURNALED_TABLES`, starting some time before the
    backup. Rows are deduplicated and published together with the items, orders and shipments.
    Returns every order alongside its values derived from the backup alone.

    The job fails if there is no complete backup, or if the latest one does not match its manifest.
    """
    store = Store(spark, output_dir, "recovered")
    version = time_label(as_of)
    if not store.has(version):
        if not (snapshot_dates := backups.list_retained_snapshots(spark, backup_dir)):
            raise FileNotFoundError(f"{backup_dir} holds no complete snapshot.")
        restored = _restore_and_verify(
            spark, backup_dir, max(snapshot_dates), output_dir
        )
        with short_lived_tables(), store.publishing(version) as staged:
            _write_recovered_tables(
                staged, restored, Site(spark, input_dir, as_of), max(snapshot_dates)
            )

    snapshot_date = date.fromisoformat(store.read_note(version)["snapshot_date"])
    backup_orders = store.read("backup_orders", version).select(
        "order_id", *(col(name).alias(f"backup_{name}") for name in _COMPARISON_COLUMNS)
    )
    return (
        store.read("auction_orders", version)
        .select(
            "order_id", *_COMPARISON_COLUMNS, lit(snapshot_date).alias("snapshot_date")
        )
        .join(backup_orders, "order_id", "left")
    )
