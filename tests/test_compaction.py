import pytest

from hammerlot.operators.copies import CorruptCopyError, compare_copy
from hammerlot.plans import compaction
from hammerlot.plans.compaction import compact_bids
from hammerlot.plans.deliveries import BID_STORE, append_bids
from hammerlot.sources.store import Store
from tests.support import (
    day,
    create_table_df,
    get_published_file_mtimes,
    collect_sorted_rows,
)

INITIAL_BIDS = [
    (1, 7, 2, 5, day(1), day(1)),
    (2, 7, 2, 6, day(2), day(2)),
    (3, 7, 2, 7, day(3), day(3)),
]
LATE_BIDS = [(4, None, None, None, day(1), day(8)), (5, 7, 3, 8, day(3), day(8))]


@pytest.fixture
def log(spark, tmp_path):
    append_bids(
        spark,
        [create_table_df(spark, "bids", rows) for rows in (INITIAL_BIDS, LATE_BIDS)],
        tmp_path,
    )
    return Store(spark, tmp_path, BID_STORE)


def collect_bids(df):
    return collect_sorted_rows(df.drop("placed_date"))


def test_compacts_fragmented_partitions_without_affecting_readers_or_appends(
    spark, log, tmp_path
):
    pre_compaction_df = log.read_appended("bid_log")
    assert collect_sorted_rows(compact_bids(spark, tmp_path, day(3).date())) == [
        (day(1).date(), 2, True, 2, 5, 2, 1),
        (day(2).date(), 1, False, 1, 6, 1, 1),
        (day(3).date(), 2, False, 2, 15, 2, 2),
    ]
    assert (
        collect_bids(pre_compaction_df)
        == collect_bids(log.read_appended("bid_log"))
        == INITIAL_BIDS + LATE_BIDS
    )

    mtimes_before = get_published_file_mtimes(tmp_path)
    compact_bids(spark, tmp_path, day(3).date())
    assert get_published_file_mtimes(tmp_path) == mtimes_before

    new_bid = (6, 7, 3, 9, day(1), day(20))
    append_bids(
        spark, [create_table_df(spark, "bids", [*LATE_BIDS, new_bid])], tmp_path
    )
    assert collect_bids(log.read_appended("bid_log")) == [
        *INITIAL_BIDS,
        *LATE_BIDS,
        new_bid,
    ]


def test_large_partition_is_split_by_target_file_size(spark, log, tmp_path):
    large_batch = [(n, n, n, n, day(2), day(9)) for n in range(10, 20_000)]
    append_bids(spark, [create_table_df(spark, "bids", large_batch)], tmp_path)
    summary = compact_bids(spark, tmp_path, target_bytes=100_000)
    [(n_files,)] = collect_sorted_rows(summary.filter("n_bids = 19991"), "files_after")
    assert 3 <= n_files <= 5


def test_compaction_with_data_loss_is_not_published(spark, log, tmp_path, monkeypatch):
    def compare_with_missing_bid(original, copy):
        return compare_copy(original, copy.filter("bid_id != 4"))

    monkeypatch.setattr(compaction, "compare_copy", compare_with_missing_bid)
    with pytest.raises(CorruptCopyError):
        compact_bids(spark, tmp_path)
    assert len(log.versions()) == 2
