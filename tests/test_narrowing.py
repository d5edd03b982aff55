"""Tests for prefiltering large tables by a micro-batch's join keys to reduce shuffle size."""

import re

import pytest

from hammerlot.operators import joins


@pytest.mark.parametrize(
    ("n_words", "most_kept"), [(joins.KEY_SUMMARY_WORDS, 1010), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_kept
):
    monkeypatch.setattr(joins, "KEY_SUMMARY_WORDS", n_words)
    keys = spark.range(3000).selectExpr("nullif(id % 1001, 1000) * 100")
    filtered_df = joins.bloom_filter_by_keys(spark.range(100_000), "id", keys)
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() <= most_kept
