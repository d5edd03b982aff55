"""Helpers for model training, persistence and scoring."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hammerlot.session import materialize_with_count
from hammerlot.sources.store import Store


def load_or_train_model(
    store: Store, version: str, pipeline: Pipeline, examples: DataFrame
) -> PipelineModel | None:
    """Load the model published as ``version``, training and publishing it first if there is none.

    Returns None if there is no model and no training data yet; callers fall back to a baseline.
    """
    if not store.has(version):
        examples, n_examples = materialize_with_count(examples)
        if n_examples == 0:
            return None
        with store.publishing(version) as draft:
            pipeline.fit(examples).save(f"{draft.path}/model")
    return PipelineModel.load(store.path("model", version))


def with_probability(
    model: PipelineModel | None, df: DataFrame, output_column: str
) -> DataFrame:
    """Add a binary classifier's positive-class probability, or 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn(output_column, lit(0.5))
    return model.transform(df).withColumn(
        output_column, vector_to_array(col("probability"))[1]
    )
