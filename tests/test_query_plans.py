"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hammerlot.operators.joins import lookup
from hammerlot.operators.ordered import MIN_SLICE_ROWS_SETTING
from hammerlot.plain_sql import render_job_sql
from hammerlot.plans import business, lookups, orders, safety, settlement, shoppers
from hammerlot.plans.deliveries import append_bids
from hammerlot.plans.site import SETTLED_DIR_SETTING
from hammerlot.session import apply_runtime_defaults
from hammerlot.sources.store import Store
from tests.awkward_site import EdgeCaseSite
from tests.support import assert_matches_sql, day, create_table_df, write_input_tables


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    apply_runtime_defaults(session)
    return session


@pytest.fixture(scope="module")
def settled_site(spark, awkward_dir, tmp_path_factory):
    """Return the input directory, a copy without bids, and the settlement output directory."""
    settled_dir = tmp_path_factory.mktemp("settled")
    settlement.settle_auctions(spark, awkward_dir, settled_dir)
    no_bids_dir = write_input_tables(
        settled_dir / "in", **EdgeCaseSite(seed=1).tables() | {"bids": []}
    )
    return awkward_dir, no_bids_dir, str(settled_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [settlement.classify_bids, settlement.highest_bids])
def test_settlement_prunes_columns_pushes_filters_and_avoids_python_udfs(
    large, plan_of, small_dir, job
):
    plan = plan_of(job(large, small_dir))
    assert plan.count("bids.parquet") == 1
    assert "LessThanOrEqual(placed_at" in plan
    assert not re.search("title|received_at|credential_digest", plan)
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize("job", [settlement.classify_bids, settlement.highest_bids])
def test_settlement_shuffles_only_the_inputs_of_its_two_joins(
    large, plan_of, small_dir, job
):
    assert plan_of(job(large, small_dir)).count("Exchange") == 4


def get_shuffles_per_bid_scan(plan):
    """Yield the number of shuffles between each scan of bid amounts and its first aggregation."""
    node_stack = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        node_stack = [node for node in node_stack if node[0] < depth] + [(depth, line)]
        if re.search(r"FileScan parquet \[[^]]*amount.*bids\.parquet", line):
            path = "".join(node for _, node in node_stack).rpartition("Aggregate")[2]
            yield path.count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (settlement.classify_bids, [2]),
        (business.bid_timing, [2]),
        (safety.shill_bidding_suspects, [2]),
        (orders.overdue_orders, [2, 2]),
        (business.auction_funnel, [2, 1]),
    ],
)
def test_bid_scan_and_shuffle_counts_with_hot_keys(
    large, plan_of, awkward_dir, monkeypatch, job, shuffles
):
    """Check bid amount scans in written and returned DataFrames; slice boundaries need only keys."""
    large.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    captured_dfs.append(job(large, awkward_dir))
    assert [
        n for df in captured_dfs for n in get_shuffles_per_bid_scan(plan_of(df))
    ] == shuffles


def test_bids_are_filtered_by_item_before_bidder_validation(large, plan_of, small_dir):
    for job in (orders.overdue_orders, business.auction_funnel):
        plan_above_scan = plan_of(job(large, small_dir)).partition("bids.parquet")[0]
        assert (
            re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan)[-1]
            == "item_id"
        )


def test_top_n_applies_partial_limit_before_shuffle(large, plan_of, small_dir):
    plan = plan_of(shoppers.category_front_pages(large, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_against_aggregate_uses_skew_join(large, plan_of):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids = large.range(90_000, numPartitions=8)
    skewed_df = ids.selectExpr("if(id % 2 = 0, 0, id) AS key", "hash(id) AS value")
    totals = large.range(90_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    result = lookup(skewed_df, totals, "key").groupBy("key").sum("value", "count")
    result.collect()
    assert "skew=true" in plan_of(result)


def test_batch_deduplication_reads_only_matching_date_partitions(large, tmp_path):
    bids = create_table_df(
        large, "bids", [(n, 1, 2, 5, day(n), day(n)) for n in range(1, 6)]
    )
    append_bids(large, [bids], tmp_path)
    batch_df = bids.where("bid_id = 3").selectExpr(
        "*", "date(placed_at) AS placed_date"
    )
    [scanned_file] = (
        Store(large, tmp_path, "bids")
        .unseen("bid_log", batch_df, "bid_id")
        .inputFiles()
    )
    assert "placed_date=2024-01-03" in scanned_file


@pytest.mark.parametrize(
    "job", [shoppers.item_price_history, shoppers.feedback_due, lookups.available_items]
)
def test_reports_can_read_published_settlement_instead_of_bids(
    large, settled_site, job
):
    input_dir, no_bids_dir, settled_dir = settled_site
    large.conf.set(SETTLED_DIR_SETTING, settled_dir)
    assert_matches_sql(
        job(large, no_bids_dir).toArrow(), input_dir, render_job_sql(job.__name__)
    )


def test_runtime_defaults_do_not_override_caller_settings(spark):
    session = spark.newSession()
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(setting, "256m")
    apply_runtime_defaults(session)
    assert session.conf.get(setting) == "256m"
