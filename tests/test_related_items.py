import random

import numpy as np
import pyarrow as pa
import pytest

from hammerlot.operators.related_items import also_watched
from hammerlot.plain_sql import render_job_sql
from hammerlot.plans.site import Site
from tests.support import (
    assert_matches_sql,
    day,
    collect_sorted_rows,
    write_input_tables,
)


@pytest.mark.parametrize("short_list_length", [0, 6, 60, 200])
def test_long_wishlists_are_not_truncated(spark, tmp_path, short_list_length):
    rng = random.Random(short_list_length)
    item_ids = range(200)
    lengths = [190, 150, 120, 40, 30, 20, *(rng.randint(1, 8) for _ in range(60))]
    wishlist = [
        (user, item)
        for user, n in enumerate(lengths)
        for item in rng.sample(item_ids, n)
    ]
    wishlist += [(user, 7) for user in range(0, len(lengths), 2)]
    listings = [(item, 1, 1, "Lamp", 1, None, day(1), day(2)) for item in item_ids[3:]]
    input_dir = write_input_tables(tmp_path, wishlist=wishlist, listings=listings)
    site = Site(spark, input_dir)

    limits = short_list_length, short_list_length
    result_df = also_watched(
        site["wishlist"], site["listings"], short_list_range=limits
    )
    assert_matches_sql(result_df.toArrow(), input_dir, render_job_sql("also_watched"))


def test_related_items_are_exact_for_partially_overlapping_long_wishlists(spark):
    rng = np.random.default_rng(0)
    is_watched = np.array([rng.permutation(12_000) < 6000 for _ in range(30)])
    wishlist_df = spark.createDataFrame(
        pa.table(list(is_watched.nonzero()), ["user_id", "item_id"])
    )
    result_df = also_watched(wishlist_df, spark.range(12_000).toDF("item_id")).filter(
        "item_id % 100 = 0"
    )

    expected = []
    for item in range(0, 12_000, 100):
        n_common = is_watched[is_watched[:, item]].sum(axis=0) * (
            np.arange(12_000) != item
        )
        top_items = enumerate(np.argsort(-n_common, kind="stable")[:5], start=1)
        expected += [
            (item, rank, other_item, n_common[other_item])
            for rank, other_item in top_items
        ]
    assert collect_sorted_rows(result_df.drop("similarity")) == expected


def test_very_large_wishlists_avoid_pairwise_expansion(spark):
    items_df = spark.range(60_000).toDF("item_id")
    wishlist_df = items_df.selectExpr(
        "explode(array(1L, 2L, 3L)) AS user_id", "item_id"
    )
    counts_df = (
        also_watched(wishlist_df, items_df).groupBy("other_item_id", "n_common").count()
    )
    assert collect_sorted_rows(counts_df) == [
        *((item, 3, 59_999) for item in range(5)),
        (5, 3, 5),
    ]
