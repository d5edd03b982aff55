"""Tests that high-dimensional models use sharded training and match Spark ML's estimators."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from hammerlot.models import listing_outcomes
from hammerlot.models.hashed_features import UsedSlotSelectorModel
from hammerlot.models.training import load_or_train_model
from hammerlot.session import get_shared_folder
from hammerlot.sources.store import Store
from tests.support import day, collect_sorted_rows


def create_ended_items(spark, n_items, n_codes):
    # Each synthetic title has one shared token and n_codes tokens unique to that title.
    codes_expr = f"transform(sequence(1, {n_codes}), n -> concat('no', id, 'x', n))"
    return spark.range(n_items, numPartitions=2).selectExpr(
        "id AS item_id",
        "id % 3 AS category_id",
        f"concat_ws(' ', concat('lamp', id % 4), {codes_expr}) AS title",
        "id % 7 + 1 AS starting_price",
        "if(id % 5 = 0, 90, NULL) AS buy_now_price",
        "timestamp_seconds(0) AS listed_at",
        "timestamp_seconds(7200) AS closed_at",
        "if(id % 4 = 0, 'unsold', 'sold_at_deadline') AS state",
        "10 + 20 * (id % 4) + id % 11 AS max_bid",
    )


def test_large_vocabulary_trains_without_truncation_or_driver_side_optimizer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        LogisticRegression, "_fit", lambda *_: pytest.fail("trained centrally")
    )
    items_df = create_ended_items(spark, 1000, n_codes=100)
    pipeline = listing_outcomes.sale_pipeline(2_000_000)
    store = Store(spark, tmp_path, "model")
    model = load_or_train_model(
        store, "1", pipeline, listing_outcomes.sale_examples(items_df)
    )
    assert model.stages[-1].numFeatures > 90_000
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("metadata/part-*")) < 200_000
    )
    predictions = collect_sorted_rows(
        listing_outcomes.predict_sales(model, items_df, day(1)), "p_sale", "sold"
    )
    assert [(p_sale > 0.5) == sold for p_sale, sold in predictions] == [True] * 1000


@pytest.mark.parametrize(
    ("pipeline_for", "examples_of", "n_items", "n_steps"),
    [
        (listing_outcomes.sale_pipeline, listing_outcomes.sale_examples, 300, 18),
        (listing_outcomes.price_pipeline, listing_outcomes.price_examples, 300, 8),
        (listing_outcomes.sale_pipeline, listing_outcomes.sale_examples, 3, 3),
        (listing_outcomes.sale_pipeline, listing_outcomes.sale_examples, 1, 3),
    ],
)
def test_sharded_training_matches_spark_estimator(
    spark, monkeypatch, pipeline_for, examples_of, n_items, n_steps
):
    pipeline = pipeline_for(n_items)
    training_df = examples_of(create_ended_items(spark, n_items, n_codes=2))
    pipeline.getStages()[-1].learner.setMaxIter(n_steps)
    spark_model = pipeline.fit(training_df).stages[-1]
    dirs_before = set(Path(get_shared_folder(spark)).iterdir())

    monkeypatch.setattr("hammerlot.models.wide_regression.MAX_CENTRAL_WEIGHTS", 0)
    sharded_model = pipeline.fit(training_df).stages[-1]
    assert type(sharded_model) is type(spark_model)
    assert sharded_model.intercept == pytest.approx(spark_model.intercept, abs=1e-8)
    np.testing.assert_allclose(
        sharded_model.coefficients.toArray(),
        spark_model.coefficients.toArray(),
        rtol=0,
        atol=1e-8,
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == dirs_before


def test_slot_selector_still_supports_explicit_slot_list(spark):
    model = UsedSlotSelectorModel()
    model.set(model.inputCols, ["a", "b", "c"])
    model.set(model.slots, [0, 2])
    df = spark.range(1).selectExpr("1 AS a", "2 AS b", "3 AS c")
    assert list(model.transform(df).first().features.toArray()) == [1, 3]
