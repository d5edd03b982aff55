"""Predict whether an auction winner will fail to confirm their order, as of the time of sale."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.times import timestamp_literal, shifted
from hammerlot.models.training import with_probability
from hammerlot.operators.fulfillment import OVERDUE_AFTER, explode_order_parties
from hammerlot.operators.joins import union_by_name
from hammerlot.operators.ordered import aggregate_as_of, sum_aggregate

# Buyer or seller history before the sale. The constants smooth short histories towards a prior.
HISTORY_FEATURES = {
    "lapse_odds": "ln((n_lapsed + 0.5) / (n_kept + 3))",
    "undecided": "(n_orders - n_lapsed - n_kept) / (n_orders + 3)",
    "experience": "log1p(n_orders)",
    "rating": "(stars + 9) / (n_ratings + 2)",
}
ROLES = ("buyer", "seller")
FEATURES = [
    "log_price",
    *(f"{role}_{name}" for role in ROLES for name in HISTORY_FEATURES),
]


def order_features(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute each order's ``lapsed`` flag, and its `FEATURES` from strictly earlier events.

    An order lapses unless it is confirmed by ``due_at``. To prevent data leakage, buyer and seller
    histories only count it as confirmed from ``confirmed_at``, or as lapsed from ``due_at``.
    """
    labeled_orders = orders.withColumn(
        "due_at", shifted("created_at", OVERDUE_AFTER)
    ).withColumn("lapsed", expr("(confirmed_at <= due_at) IS NOT TRUE"))
    parties = explode_order_parties(labeled_orders)
    party_keys = ["user_id", "role"]
    history = union_by_name(
        [
            parties.selectExpr(*party_keys, "created_at AS at", "1 AS n_orders"),
            parties.selectExpr(
                *party_keys,
                "if(lapsed, due_at, confirmed_at) AS at",
                "int(lapsed) AS n_lapsed",
                "int(NOT lapsed) AS n_kept",
            ),
            feedback.selectExpr(
                "target_id AS user_id",
                "target_role AS role",
                "created_at AS at",
                "1 AS n_ratings",
                "rating AS stars",
            ),
        ]
    )
    sum_columns = ["n_orders", "n_lapsed", "n_kept", "n_ratings", "stars"]
    order_columns = ["order_id", "buyer_id", "price", "created_at", "due_at", "lapsed"]
    sales = parties.selectExpr(*order_columns, *party_keys, "created_at AS at")
    running_totals = aggregate_as_of(
        sales,
        history,
        party_keys,
        **{name: sum_aggregate(name) for name in sum_columns},
    )
    role_features = {
        f"{role}_{name}": f"max(double({formula})) FILTER (WHERE role = '{role}')"
        for role in ROLES
        for name, formula in HISTORY_FEATURES.items()
    }
    return (
        running_totals.fillna(0, sum_columns)
        .groupBy(*order_columns)
        .agg(*alias_columns(log_price="log1p(greatest(price, 0))", **role_features))
    )


def lapse_pipeline() -> Pipeline:
    """Build a logistic regression pipeline that predicts whether an order lapses."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.01, maxIter=30)])


def lapse_examples(features: DataFrame, cutoff: datetime) -> DataFrame:
    """Return labeled training examples for the orders due before ``cutoff``."""
    due_orders = features.filter(col("due_at") < timestamp_literal(cutoff))
    return due_orders.withColumn("label", col("lapsed").cast("double"))


def predict_lapses(
    model: PipelineModel | None, features: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each order's lapse probability, and its actual outcome if it was due by ``as_of``."""
    lapsed = when(col("due_at") <= timestamp_literal(as_of), col("lapsed"))
    scored = with_probability(model, features, "p_lapse")
    return scored.select("order_id", "buyer_id", "p_lapse", lapsed.alias("lapsed"))
