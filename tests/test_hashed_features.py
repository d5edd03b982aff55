"""Check that listing model size depends on the terms in use, not on the hash table size."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from hammerlot.models import listing_outcomes
from hammerlot.models.training import load_or_train_model
from hammerlot.sources.store import Store
from tests.support import day, collect_sorted_rows


def create_ended_items(spark, title_prefix="lamp"):
    return spark.range(60, numPartitions=2).selectExpr(
        "id AS item_id",
        "id % 3 AS category_id",
        f"if(id = 0, '?!', concat('{title_prefix}', id % 4, ' no', id % 5)) AS title",
        "id % 7 + 1 AS starting_price",
        "if(id % 5 = 0, 90, NULL) AS buy_now_price",
        "timestamp_seconds(0) AS listed_at",
        "timestamp_seconds(3600 * (id % 9)) AS closed_at",
        "if(id % 4 = 0, 'unsold', 'sold_at_deadline') AS state",
        "10 + 20 * (id % 4) AS max_bid",
    )


def test_large_site_price_model_has_weights_only_for_used_terms(spark):
    examples = listing_outcomes.price_examples(create_ended_items(spark))
    model = listing_outcomes.price_pipeline(10_000).fit(examples)
    assert model.stages[-1].numFeatures < 100
    for label, prediction in collect_sorted_rows(
        model.transform(examples), "label", "prediction"
    ):
        assert prediction == pytest.approx(label, abs=0.05)


def test_selected_features_match_full_vectors_without_unused_slots(spark):
    train_df, unseen_df = (
        listing_outcomes.with_features(create_ended_items(spark, prefix))
        for prefix in ("lamp", "kite")
    )
    *hashers, selector, _ = listing_outcomes.price_pipeline(60).getStages()
    assembler = VectorAssembler(inputCols=selector.getInputCols(), outputCol="full")
    model = Pipeline(stages=[*hashers, selector, assembler]).fit(train_df)
    used_mask = (
        sum(row.full.toArray() != 0 for row in model.transform(train_df).collect()) > 0
    )
    for row in model.transform(train_df.union(unseen_df)).collect():
        assert list(row.features.toArray()) == list(row.full.toArray()[used_mask])


def test_saved_sale_model_stays_small_at_max_hash_table_size(spark, tmp_path):
    examples = listing_outcomes.sale_examples(create_ended_items(spark))
    pipeline = listing_outcomes.sale_pipeline(2_000_000)
    model = load_or_train_model(
        Store(spark, tmp_path, "model"), "1", pipeline, examples
    )
    assert [hasher.getNumFeatures() for hasher in model.stages[:2]] == [2**20] * 2
    assert model.stages[-1].numFeatures < 100
    assert len(model.transform(examples).schema.json()) < 10_000

    unseen_predictions = listing_outcomes.predict_sales(
        model, create_ended_items(spark, "kite"), day(1)
    )
    assert [
        0 < probability < 1
        for (probability,) in collect_sorted_rows(unseen_predictions, "p_sale")
    ] == [True] * 60
