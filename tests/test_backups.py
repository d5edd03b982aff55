import json
from datetime import date

import pytest

from hammerlot.operators import copies
from hammerlot.plans import backups, maintenance
from hammerlot.sources.store import Store
from tests import small_site
from tests.support import (
    create_table_df,
    get_published_file_mtimes,
    collect_sorted_rows,
    write_input_tables,
)

MONDAY = date(2024, 1, 22)


def test_checksum_depends_on_content_but_not_row_order(spark):
    def compute_checksum(*rows):
        return (
            copies.fingerprint(create_table_df(spark, "wishlist", rows))
            .first()
            .checksum
        )

    a, b = (1, 2), (3, None)
    assert compute_checksum(a, b) == compute_checksum(b, a)
    variants = [
        (a, b),
        (a, (None, 3)),
        ((2, 1), b),
        (a, b, b, b),
        (a, a, a, b),
        (a,),
        (),
    ]
    assert len({compute_checksum(*rows) for rows in variants}) == len(variants)


def test_restore_matches_source_and_corruption_is_detected(
    spark, site, small_dir, tmp_path
):
    backups.export_snapshot(spark, small_dir, tmp_path, MONDAY)
    mtimes_before = get_published_file_mtimes(tmp_path)
    drill_report = backups.rehearse_restore(
        spark, small_dir, tmp_path, snapshot_date=MONDAY
    )
    assert (
        collect_sorted_rows(drill_report, "n_missing", "n_extra", "checksum_ok")
        == [(0, 0, True)] * 7
    )

    # Simulate corruption by replacing one of two duplicate wishlist rows.
    restored = backups.restore_snapshot(spark, tmp_path, MONDAY)
    restored["wishlist"] = create_table_df(
        spark, "wishlist", [(1, 1), *small_site.WISHLIST[1:]]
    )
    report = backups.check_restore(site.tables(backups.BACKED_UP_TABLES), restored)
    assert collect_sorted_rows(report.filter("NOT checksum_ok")) == [
        ("wishlist", 5, 1, 1, False)
    ]
    assert get_published_file_mtimes(tmp_path) == mtimes_before


def test_snapshots_expire_after_seven_days(spark, small_dir, tmp_path):
    sunday = date(2024, 1, 28)
    next_monday = date(2024, 1, 29)
    for snapshot_date in (MONDAY, sunday, sunday):
        backups.export_snapshot(spark, small_dir, tmp_path, snapshot_date)
    assert backups.list_retained_snapshots(spark, tmp_path) == [MONDAY, sunday]

    manifest = backups.export_snapshot(spark, small_dir, tmp_path, next_monday)
    assert collect_sorted_rows(
        manifest.filter("table_name = 'bids'"), "keep_until", "n_rows"
    ) == [(date(2024, 2, 4), 20)]
    assert backups.list_retained_snapshots(spark, tmp_path) == [sunday, next_monday]
    assert [path[-10:] for path in backups.list_expired_snapshots(spark, tmp_path)] == [
        str(MONDAY)
    ]
    with pytest.raises(FileNotFoundError):
        backups.restore_snapshot(spark, tmp_path, MONDAY)


def test_interrupted_snapshot_is_not_retained_and_does_not_expire_others(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    backups.export_snapshot(spark, small_dir, tmp_path, MONDAY)
    monkeypatch.setattr(copies, "fingerprint", raise_interrupted)
    with pytest.raises(InterruptedError):
        backups.export_snapshot(spark, small_dir, tmp_path, date(2024, 3, 1))
    assert backups.list_retained_snapshots(spark, tmp_path) == [MONDAY]


def test_quarantine_contains_exactly_the_invalid_rows(spark, tmp_path):
    duplicate_categories = {"categories": [*small_site.CATEGORIES, (4, "Toys")]}
    input_dir = write_input_tables(
        tmp_path / "in", **small_site.TABLES | duplicate_categories
    )
    report = maintenance.check_integrity(spark, input_dir, tmp_path)

    quarantine = Store(spark, tmp_path, "integrity").read("integrity_quarantine")
    counts_by_check = quarantine.groupBy("table_name", "column_name").sum("n_copies")
    assert collect_sorted_rows(counts_by_check) == collect_sorted_rows(
        report.filter("n_bad > 0"), *counts_by_check.columns[:2], "n_bad"
    )
    [(record,)] = collect_sorted_rows(
        quarantine.filter("table_name = 'categories'"), "record"
    )
    assert json.loads(record) == {"category_id": 4, "category_name": "Toys"}
