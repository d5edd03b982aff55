import shutil

import pyarrow.parquet as pq
import pytest

from hammerlot.operators.copies import CorruptCopyError
from hammerlot.plans.backups import export_snapshot
from hammerlot.plans.recovery import recover_site
from hammerlot.sources.schemas import SchemaMismatchError
from hammerlot.sources.store import Store
from tests import small_site
from tests.support import (
    create_arrow_table,
    day,
    get_published_file_mtimes,
    collect_sorted_rows,
    write_input_tables,
)

BACKUP_DATE = day(4).date()


def get_logs_ingested_between(first_day, last_day):
    logs = {table: small_site.TABLES[table] for table in ("bids", "order_events")}
    return {
        table: [row for row in rows if day(first_day) <= row[-1] <= day(last_day)]
        for table, rows in logs.items()
    }


@pytest.fixture(scope="module")
def backup_dir(spark, tmp_path_factory):
    """Create a backup directory with a complete snapshot and a later, incomplete one."""
    output_dir = tmp_path_factory.mktemp("backups")
    source_dir = write_input_tables(
        tmp_path_factory.mktemp("source"),
        **small_site.TABLES | get_logs_ingested_between(0, 4),
    )
    export_snapshot(spark, source_dir, output_dir, BACKUP_DATE)
    (output_dir / "snapshots" / "version=2024-01-05" / "users").mkdir(parents=True)
    return output_dir


@pytest.fixture(scope="module")
def journal(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("journal"), **get_logs_ingested_between(3, 99)
    )


def test_recovery_merges_backup_and_journal_without_duplicates(
    spark, backup_dir, journal, tmp_path
):
    backup_mtimes = get_published_file_mtimes(backup_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            recover_site(spark, journal, backup_dir, tmp_path, small_site.AS_OF)
        ) == [
            (1, 3, 50, "finalized", BACKUP_DATE, 3, 50, "confirmed"),
            (2, 2, 15, "confirmed", BACKUP_DATE, None, None, None),
            (5, 2, 50, "finalized", BACKUP_DATE, 2, 50, "finalized"),
        ]
    assert (
        collect_sorted_rows(Store(spark, tmp_path, "recovered").read("bids"))
        == small_site.BIDS
    )
    assert get_published_file_mtimes(backup_dir) == backup_mtimes


@pytest.mark.parametrize(
    ("dropped", "error"), [([], CorruptCopyError), (["amount"], SchemaMismatchError)]
)
def test_recovery_fails_on_corrupt_backup(
    spark, backup_dir, journal, tmp_path, dropped, error
):
    # Corrupt a copy of the backup by adding a synthetic Parquet file.
    shutil.copytree(backup_dir, corrupt_dir := tmp_path / "damaged")
    extra_bids = create_arrow_table("bids", small_site.BIDS[:1]).drop_columns(dropped)
    pq.write_table(
        extra_bids, corrupt_dir / f"snapshots/version={BACKUP_DATE}/bids/stray.parquet"
    )
    with pytest.raises(error, match="bids"):
        recover_site(spark, journal, corrupt_dir, tmp_path)
    assert Store(spark, tmp_path, "recovered").versions() == []


def test_recovery_requires_complete_backup(spark, journal, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        recover_site(spark, journal, tmp_path)
