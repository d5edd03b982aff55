from datetime import timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hammerlot.plans.deliveries import append_bids
from hammerlot.plans.maintenance import rebuild_site_tables
from hammerlot.plans.settlement import settle_auctions
from hammerlot.session import (
    discard,
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from hammerlot.sources.schemas import INPUTS, SchemaMismatchError
from hammerlot.sources.store import Store, parse_time_label, time_label
from hammerlot.sources.tables import read_table
from tests import small_site
from tests.support import (
    TICK,
    create_arrow_table,
    day,
    create_table_df,
    get_published_file_mtimes,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path, "store")


@pytest.mark.parametrize(
    "columns",
    [
        {"category_id": [1]},
        {"category_id": ["1"], "category_name": ["Books"]},
        {"category_id": [1], "category_name": ["Books"], "colour": ["red"]},
    ],
)
def test_read_table_rejects_schema_mismatch(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "categories.parquet")
    with pytest.raises(SchemaMismatchError, match="categories"):
        read_table(spark, tmp_path, "categories")


@pytest.mark.parametrize(
    ("job", "n_files", "bad_file", "amount_type"),
    [
        (settle_auctions, 3, 0, None),
        (settle_auctions, 3, 1, pa.float64()),
        (rebuild_site_tables, 3, 2, None),
        (rebuild_site_tables, 150, 99, None),
    ],
)
def test_schema_mismatch_in_one_file_fails_job_before_publishing(
    spark, tmp_path, job, n_files, bad_file, amount_type
):
    input_dir = tmp_path / "odd name %20"
    (input_dir / "bids.parquet").mkdir(parents=True)
    for table in INPUTS.keys() - {"bids"}:
        pq.write_table(create_arrow_table(table, []), input_dir / f"{table}.parquet")
    valid_bids = create_arrow_table("bids", small_site.BIDS)
    invalid_bids = valid_bids.drop_columns("amount")
    invalid_bids = (
        invalid_bids.append_column("amount", valid_bids["amount"].cast(amount_type))
        if amount_type
        else invalid_bids
    )
    for i in range(n_files):
        pq.write_table(
            invalid_bids if i == bad_file else valid_bids,
            input_dir / f"bids.parquet/part-{i}",
        )

    with pytest.raises(SchemaMismatchError, match=f"part-{bad_file}: amount"):
        job(spark, str(input_dir), tmp_path)
    assert not get_published_file_mtimes(tmp_path)


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    users = create_arrow_table("users", [(1, "ada", None, day(1))])
    naive_timestamps = users["created_at"].cast(pa.timestamp("us"))
    pq.write_table(
        users.set_column(3, "created_at", naive_timestamps), tmp_path / "users.parquet"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert collect_sorted_rows(
        read_table(session, tmp_path, "users"), "created_at"
    ) == [(day(1),)]


def test_read_table_supports_partitioned_input(spark, tmp_path):
    df = create_table_df(spark, "categories", [(1, "a"), (2, "b")]).selectExpr(
        "*", "7 AS batch"
    )
    df.write.partitionBy("batch", "category_name").parquet(
        str(tmp_path / "categories.parquet")
    )
    assert collect_sorted_rows(read_table(spark, tmp_path, "categories")) == [
        (1, "a"),
        (2, "b"),
    ]


def test_store_supports_snapshot_append_and_upsert_reads(spark, store):
    assert (
        collect_sorted_rows(store.read("categories"))
        == collect_sorted_rows(store.read_appended("categories"))
        == []
    )
    store.publish(
        store.next_run(),
        categories=create_table_df(spark, "categories", [(1, "a"), (2, "b")]),
    )
    store.publish(
        store.next_run(), categories=create_table_df(spark, "categories", [(2, "B")])
    )

    assert collect_sorted_rows(store.read("categories")) == [(2, "B")]
    assert collect_sorted_rows(store.read_appended("categories")) == [
        (1, "a"),
        (2, "B"),
        (2, "b"),
    ]
    assert collect_sorted_rows(store.read_upserted("categories", ["category_id"])) == [
        (1, "a"),
        (2, "B"),
    ]


def test_publish_is_atomic(spark, store):
    with pytest.raises(SchemaMismatchError), store.publishing("1") as writer:
        writer.write("categories", create_table_df(spark, "categories", [(1, "a")]))
        assert store.versions() == []
        writer.write("wishlist", spark.sql("SELECT 'x' AS user_id, 1L AS item_id"))
    assert store.versions() == []


def test_concurrent_publish_fails_without_overwriting_first_commit(spark, store):
    with pytest.raises(FileExistsError), store.publishing("1") as slow_writer:
        slow_writer.write(
            "categories", create_table_df(spark, "categories", [(1, "slower")])
        )
        store.publish(
            "1", categories=create_table_df(spark, "categories", [(1, "faster")])
        )
    assert collect_sorted_rows(store.read_appended("categories")) == [(1, "faster")]


def test_time_labels_sort_chronologically():
    timestamps = [
        day(1),
        (day(1) + TICK).astimezone(timezone(timedelta(hours=-8))),
        day(300),
    ]
    assert [
        parse_time_label(label) for label in sorted(map(time_label, timestamps))
    ] == timestamps


def test_late_bid_is_appended_by_event_date_without_rewriting_files(spark, tmp_path):
    initial_bids = [(1, 7, 2, 5, day(1), day(1)), (2, None, None, None, day(2), day(2))]
    late_bid = (3, 7, 2, 6, day(2) - TICK, day(9))
    append_bids(spark, [create_table_df(spark, "bids", initial_bids)], tmp_path)
    mtimes_before = get_published_file_mtimes(tmp_path)

    summary_df = append_bids(
        spark,
        [create_table_df(spark, "bids", [late_bid, late_bid, initial_bids[1]])],
        tmp_path,
    )

    assert mtimes_before.items() < get_published_file_mtimes(tmp_path).items()
    assert collect_sorted_rows(summary_df) == [
        (day(1).date(), 2, 1, 11, 1),
        (day(2).date(), 1, 0, None, 0),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(
        Path(file.removeprefix("file://")).exists() for file in temp_files
    )
    assert retained_df.count() == 3


def test_discard_deletes_only_materialized_tables(spark, small_dir):
    source_df = read_table(spark, small_dir, "users")
    materialized_df = materialize(spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, materialized_df)
    ]
    discard(source_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
