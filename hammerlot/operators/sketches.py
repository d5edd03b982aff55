"""Approximate aggregations over the full bid log using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, theta_sketch_agg

from hammerlot.functions.money import MONEY_TYPE
from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import utc_date
from hammerlot.operators.ordered import count_aggregate, global_prefix_scan

# Base-2 logarithm of a distinct-count sketch's size. The standard error is about 0.8%.
DISTINCT_SKETCH_BITS = 14
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# Size of a quantile sketch. The rank error is about 0.06%.
QUANTILE_SKETCH_SIZE = 5000
PRICE_GUIDE_PERCENTILES = (10, 50, 90, 99)

# Number of counters in a frequent-items sketch. The count error is at most 0.03% of all rows.
FREQUENCY_SKETCH_SIZE = 10_000
HEAVY_HITTER_SHARE = 0.0045
SKETCHES_PER_MERGE = 256


def daily_bidder_sketches(bids: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of bidder ids per UTC day."""
    return (
        bids.filter("bidder_id IS NOT NULL")
        .groupBy(utc_date("placed_at").alias("bid_date"))
        .agg(hll_sketch_agg("bidder_id", DISTINCT_SKETCH_BITS).alias("sketch"))
    )


def estimate_active_bidders(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct bidders over trailing windows ending on each day that has a sketch."""
    estimate_template = (
        "hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL), true))"
    )
    estimate_exprs = {
        f"bidders_{days}d": estimate_template.format(days=days) for days in window_days
    }
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(*alias_columns(bid_date="date_add(bid_date, age)"))
        .agg(*alias_columns(has_bids="min(age) = 0", **estimate_exprs))
        .filter("has_bids")
        .drop("has_bids")
    )


def estimate_bid_quantiles(
    bids: DataFrame,
    listings: DataFrame,
    percentiles: Sequence[int] = PRICE_GUIDE_PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of positive bid amounts per category, with the exact count, min and max.

    The sketch stores integer cents, so every estimate is an actual bid amount.
    """
    positive_bids = (
        bids.filter("amount > 0").select("bid_id", "item_id", "amount").distinct()
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {p / 100}D) * 0.01 AS {MONEY_TYPE}) AS p{p}"
        for p in percentiles
    )
    return (
        positive_bids.join(listings, "item_id")
        .groupBy("category_id")
        .agg(
            *alias_columns(
                n_bids="count(*)",
                min_amount="min(amount)",
                max_amount="max(amount)",
                cents=f"kll_sketch_agg_bigint(bigint(amount * 100), {QUANTILE_SKETCH_SIZE})",
            )
        )
        .selectExpr(
            "category_id", "n_bids", "min_amount", *quantile_exprs, "max_amount"
        )
    )


def estimate_heavy_hitters(
    bids: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find items and bidders whose estimated share of raw bid log rows is at least ``min_share``.

    Each task sketches its own partition, so only sketches are shuffled. They are merged in two
    stages so that no single task has to fetch a sketch from every other task.
    """
    max_heavy_hitters = int(1 / min_share) + 1
    return (
        bids.selectExpr(
            "stack(2, 'item', item_id, 'bidder', bidder_id) AS (kind, key_id)"
        )
        .filter("key_id IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS task_group")
        .groupBy("kind", "task_group")
        .agg(
            *alias_columns(
                n="count(*)",
                top=f"approx_top_k_accumulate(key_id, {FREQUENCY_SKETCH_SIZE})",
            )
        )
        .groupBy("kind")
        .agg(
            *alias_columns(
                n_total="sum(n)",
                top=f"approx_top_k_combine(top, {FREQUENCY_SKETCH_SIZE})",
            )
        )
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(top, {max_heavy_hitters})) AS (key_id, est_rows)",
            "n_total",
        )
        .filter(f"est_rows >= {min_share} * n_total")
    )


def estimate_audience_overlap(wishlist: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate wishlist users per category pair: in each category, their union and intersection.

    Each category is first aggregated into one theta sketch, which avoids a user-level self-join.
    The join between sketches produces only the pairs that appear in the result.
    """
    audiences = (
        wishlist.join(listings, "item_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("audience"))
    )
    indexed_audiences = global_prefix_scan(
        audiences, ["category_id"], place=count_aggregate()
    )
    audiences_a = indexed_audiences.selectExpr(
        "category_id AS category_a", "audience AS a", "coalesce(place, 0) AS place"
    )
    audiences_b = indexed_audiences.selectExpr(
        "category_id AS category_b",
        "audience AS b",
        "explode(sequence(0, place - 1)) AS place",
    )
    sketch_exprs = {
        "users_a": "a",
        "users_b": "b",
        "users_either": f"theta_union(a, b, {DISTINCT_SKETCH_BITS})",
        "users_both": "theta_intersection(a, b)",
    }
    estimate_exprs = (
        f"bigint(round(theta_sketch_estimate({expr}))) AS {name}"
        for name, expr in sketch_exprs.items()
    )
    return audiences_b.join(audiences_a, "place").selectExpr(
        "category_a", "category_b", *estimate_exprs
    )
