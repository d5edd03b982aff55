"""Predict a new listing's sale price and sale probability from seller-provided fields."""

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.text import words
from hammerlot.functions.times import timestamp_literal
from hammerlot.models.hashed_features import UsedSlotSelector
from hammerlot.models.training import with_probability
from hammerlot.models.wide_regression import WideRegression
from hammerlot.operators.auctions import SALE_PRICE, IS_SOLD

# Terms are feature-hashed. Category and pricing terms use a separate hash space to avoid collisions
# with title words. Each hash space grows with the item count, between these powers of two.
TERM_COLUMNS = ["title_terms", "listing_terms"]
HASH_BITS = (11, 20)

SMALLEST_PRICE, LARGEST_PRICE = 0.01, 1e16

# A starting price up to this only serves to attract bids, and says nothing about the item's value.
NOMINAL_PRICE = 1

_HOURS_LISTED = "greatest(unix_seconds(closed_at) - unix_seconds(listed_at), 0) / 3600"
NUMERIC_FEATURES = {
    "log_start": f"ln(greatest(starting_price, {SMALLEST_PRICE}))",
    "log_buy_now": "coalesce(ln(buy_now_price), 0)",
    "log_start_alone": "if(buy_now_price IS NULL, log_start, 0)",
    "log_buy_now_alone": f"if(starting_price <= {NOMINAL_PRICE}, log_buy_now, 0)",
    "log_hours": f"log1p({_HOURS_LISTED})",
}


def with_features(items: DataFrame) -> DataFrame:
    """Add `NUMERIC_FEATURES` and the ``title_terms`` and ``listing_terms`` of each listing.

    Title and category matter most when the prices are uninformative, so their terms are crossed
    with the listing's pricing type to learn a separate weight for each combination.
    """
    pricing_type = f"string((starting_price <= {NOMINAL_PRICE}, buy_now_price IS NULL))"
    price_ratio_bucket = (
        "if(buy_now_price IS NULL, 0, floor(5 * (log_buy_now - log_start)))"
    )
    category_term = "concat(pricing, ':', category_id)"
    return items.select(
        "*",
        *alias_columns(
            title_words=words("title"), pricing=pricing_type, **NUMERIC_FEATURES
        ),
    ).selectExpr(
        "*",
        "transform(title_words, word -> concat(pricing, ':', word)) AS title_terms",
        f"array(pricing, {category_term}, concat('headroom=', {price_ratio_bucket})) AS listing_terms",
    )


def _build_pipeline(learner: Estimator, n_items: int) -> Pipeline:
    n_features = 2 ** min(max(n_items.bit_length(), HASH_BITS[0]), HASH_BITS[1])
    hashers = [
        HashingTF(
            inputCol=column,
            outputCol=f"{column}_flags",
            numFeatures=n_features,
            binary=True,
        )
        for column in TERM_COLUMNS
    ]
    feature_columns = [
        *(hasher.getOutputCol() for hasher in hashers),
        *NUMERIC_FEATURES,
    ]
    return Pipeline(
        stages=[*hashers, UsedSlotSelector(feature_columns), WideRegression(learner)]
    )


def _build_examples(items: DataFrame, label_expr: str) -> DataFrame:
    return with_features(items).selectExpr(
        *TERM_COLUMNS, *NUMERIC_FEATURES, f"{label_expr} AS label"
    )


def price_pipeline(n_items: int) -> Pipeline:
    """Build a ridge regression pipeline for log price, sized for ``n_items`` ended auctions."""
    return _build_pipeline(
        LinearRegression(
            regParam=1e-4, standardization=False, solver="l-bfgs", maxIter=60
        ),
        n_items,
    )


def price_examples(ended_items: DataFrame) -> DataFrame:
    """Build training examples for `price_pipeline` from the sold items in ``ended_items``."""
    return _build_examples(ended_items.filter(f"{SALE_PRICE} > 0"), f"ln({SALE_PRICE})")


def predict_prices(model: PipelineModel | None, items: DataFrame) -> DataFrame:
    """Return each item's predicted price, clamped to its allowed range, and its actual price."""
    if model is None:
        scored = with_features(items).withColumn("prediction", col("log_start"))
    else:
        scored = model.transform(with_features(items))
    clamped_price = f"least(greatest(exp(prediction), starting_price), buy_now_price, {LARGEST_PRICE})"
    return scored.selectExpr(
        "item_id",
        f"greatest({clamped_price}, {SMALLEST_PRICE}) AS predicted_price",
        f"{SALE_PRICE} AS actual_price",
    )


def sale_pipeline(n_items: int) -> Pipeline:
    """Build a logistic regression pipeline for sale probability, sized for ``n_items`` auctions."""
    return _build_pipeline(
        LogisticRegression(regParam=3e-4, standardization=False, maxIter=40), n_items
    )


def sale_examples(ended_items: DataFrame) -> DataFrame:
    """Build training examples for `sale_pipeline`."""
    return _build_examples(ended_items, f"double({IS_SOLD})")


def predict_sales(
    model: PipelineModel | None, items: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each item's sale probability, and its outcome if its deadline is before ``as_of``."""
    sold = when(col("closed_at") < timestamp_literal(as_of), expr(IS_SOLD))
    scored = with_probability(model, with_features(items), "p_sale")
    return scored.select("item_id", "p_sale", sold.alias("sold"))
