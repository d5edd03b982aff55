"""Daily table snapshots, snapshot retention and restore testing.

A snapshot past its retention period is marked as expired: it is no longer listed and cannot be
restored. This library never deletes a backup. `list_expired_snapshots` returns the directories that
storage lifecycle rules or an administrator can safely delete.
"""

from collections.abc import Mapping
from datetime import UTC, date, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hammerlot.functions.rules import alias_columns
from hammerlot.operators import copies
from hammerlot.operators.joins import union_by_name
from hammerlot.plans.site import DEFAULT_AS_OF, Site
from hammerlot.session import run_concurrently
from hammerlot.sources.store import Store
from hammerlot.sources.tables import read_checked

BACKED_UP_TABLES = [
    "users",
    "categories",
    "listings",
    "bids",
    "wishlist",
    "order_events",
    "feedback",
]
DEFAULT_SNAPSHOT_DATE = DEFAULT_AS_OF.date() + timedelta(days=1)
SNAPSHOT_TIME = time(3, tzinfo=UTC)

# Retention covers the snapshot date plus six days, so seven daily snapshots are available at a time.
RETENTION_PERIOD = timedelta(days=6)

SNAPSHOT_STORE = "snapshots"
_EXPIRED_MARKER = "_EXPIRED"


def _list_retained_dates(store: Store) -> list[date]:
    """List unexpired snapshot dates. The manifest is written last and marks a snapshot complete."""
    complete_versions = (
        v for v in store.versions() if store.root.exists(f"version={v}/manifest")
    )
    retained_versions = (
        v
        for v in complete_versions
        if not store.root.exists(f"version={v}/{_EXPIRED_MARKER}")
    )
    return [date.fromisoformat(version) for version in retained_versions]


def list_retained_snapshots(spark: SparkSession, backup_dir: str) -> list[date]:
    """List the dates of complete snapshots that can be restored."""
    return _list_retained_dates(Store(spark, backup_dir, SNAPSHOT_STORE))


def list_expired_snapshots(spark: SparkSession, backup_dir: str) -> list[str]:
    """List the directories of expired snapshots, which are safe to delete."""
    marker_paths = Store(spark, backup_dir, SNAPSHOT_STORE).root.find(
        f"version=*/{_EXPIRED_MARKER}"
    )
    return [path.removesuffix(f"/{_EXPIRED_MARKER}") for path in marker_paths]


def _union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("table_name", lit(table)) for table, df in results.items()
    )


def compute_table_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_rows`` and ``checksum`` for each table, keyed by ``table_name``."""
    return _union_with_table_name(
        {name: copies.fingerprint(df) for name, df in tables.items()}
    )


def write_snapshot(
    store: Store, tables: Mapping[str, DataFrame], snapshot_date: date
) -> None:
    """Publish a snapshot of ``tables`` with a manifest computed from the written files."""
    date_columns = alias_columns(
        snapshot_date=lit(snapshot_date),
        keep_until=lit(snapshot_date + RETENTION_PERIOD),
    )
    with store.publishing(snapshot_date.isoformat()) as staged:
        staged.write(
            "manifest",
            compute_table_fingerprints(staged.write_all(**tables)).select(
                "*", *date_columns
            ),
        )


def export_snapshot(
    spark: SparkSession,
    input_dir: str,
    backup_dir: str | None = None,
    snapshot_date: date = DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Copy the stored tables into a dated snapshot, expire old ones, and return the manifest.

    Idempotent: a rerun for the same date keeps the existing snapshot.
    """
    store = Store(spark, backup_dir, SNAPSHOT_STORE)
    version = snapshot_date.isoformat()
    if not store.has(version):
        write_snapshot(
            store, Site(spark, input_dir).tables(BACKED_UP_TABLES), snapshot_date
        )
    for retained_date in _list_retained_dates(store):
        if retained_date + RETENTION_PERIOD < snapshot_date:
            store.root.write_text(
                f"version={retained_date}/{_EXPIRED_MARKER}", f"Expired {version}\n"
            )
    return store.read("manifest", version)


def restore_snapshot(
    spark: SparkSession,
    backup_dir: str,
    snapshot_date: date,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Restore a snapshot's tables and ``manifest`` to another directory and return the copies.

    Raises an error if a table does not match its declared schema.
    """
    snapshot_store = Store(spark, backup_dir, SNAPSHOT_STORE)
    restore_store = Store(spark, output_dir, "restores")
    if snapshot_date not in _list_retained_dates(snapshot_store):
        raise FileNotFoundError(
            f"{backup_dir} retains no complete snapshot of {snapshot_date}."
        )
    manifest_rows = snapshot_store.read("manifest", snapshot_date.isoformat()).collect()
    table_names = [*(row.table_name for row in manifest_rows), "manifest"]
    restore_version = restore_store.next_run()

    def read_tables(store: Store, version: str) -> dict[str, DataFrame]:
        read_tasks = [
            partial(read_checked, spark, store.path(name, version), name)
            for name in table_names
        ]
        return dict(zip(table_names, run_concurrently(spark, read_tasks), strict=True))

    restore_store.publish(
        restore_version, **read_tables(snapshot_store, snapshot_date.isoformat())
    )
    return read_tables(restore_store, restore_version)


def check_restore(
    source: Mapping[str, DataFrame], restored: Mapping[str, DataFrame]
) -> DataFrame:
    """Count missing and extra rows per restored table and compare its checksum to the manifest."""
    diffs = {
        table: copies.compare_copy(source[table], restored[table])
        for table in BACKED_UP_TABLES
    }
    expected_checksums = restored["manifest"].selectExpr(
        "table_name", "checksum AS promised"
    )
    return (
        _union_with_table_name(diffs)
        .join(expected_checksums, "table_name", "left")
        .selectExpr(
            "table_name",
            "n_rows",
            "n_missing",
            "n_extra",
            "checksum <=> promised AS checksum_ok",
        )
    )


def rehearse_restore(
    spark: SparkSession,
    input_dir: str,
    backup_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = DEFAULT_SNAPSHOT_DATE,
) -> DataFrame:
    """Restore a snapshot to a test directory and validate it against the source and manifest."""
    restored = restore_snapshot(spark, backup_dir, snapshot_date, output_dir)
    return check_restore(Site(spark, input_dir).tables(BACKED_UP_TABLES), restored)
