"""Naive Bayes category classification of listing titles over the full vocabulary.

The model is a table of word counts per category, and titles are scored by joining against it. The
vocabulary size is therefore unbounded, and rare words still contribute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_distinct, col, explode

from hammerlot.functions.rules import alias_columns
from hammerlot.functions.text import words
from hammerlot.operators.joins import lookup

# Pseudo-count added to each word, split across categories in proportion to their size. A serial
# number seen once thus carries little weight, while a word seen dozens of times carries a lot.
PRIOR_STRENGTH = 20

# Appended to every title, so that its counts equal the category sizes.
_BIAS_TOKEN = ""


def _title_words() -> Column:
    return array_append(array_distinct(words("title")), _BIAS_TOKEN)


def word_counts(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the model by counting ``n_titles`` per ``word`` and currently selectable category."""
    return (
        listings.join(categories, "category_id", "left_semi")
        .select("category_id", explode(_title_words()).alias("word"))
        .groupBy("word", "category_id")
        .agg(*alias_columns(n_titles="count(*)"))
    )


def _compute_word_weights(model: DataFrame) -> DataFrame:
    """Compute each word's contribution to a category's log-probability; unseen pairs add nothing.

    Weights are decimals, so identical titles get identical scores regardless of summation order.
    """
    category_sizes = model.filter(col("word") == _BIAS_TOKEN)
    prior = col("n_titles") / category_sizes.select(F.sum("n_titles")).scalar()
    category_priors = category_sizes.select("category_id", prior.alias("share"))
    weight = f"if(word = '{_BIAS_TOKEN}', ln(share), log1p(n_titles / ({PRIOR_STRENGTH} * share)))"
    return lookup(model, category_priors, "category_id").select(
        "word",
        *alias_columns(
            suggested_category_id="category_id", gain=f"CAST({weight} AS decimal(8,6))"
        ),
    )


def suggest_categories(model: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Add ``suggested_category_id`` and ``confidence`` based only on each row's ``title``.

    ``key`` must be unique. An empty model gives a null suggestion with confidence 0.
    """
    # Subtract the maximum score before exponentiating to avoid overflow.
    sum_exp = "aggregate(scores, 0D, (total, score) -> total + exp(score - best))"
    suggestions = (
        lookup(
            df.select(key, explode(_title_words()).alias("word")),
            _compute_word_weights(model),
            "word",
        )
        .groupBy(key, "suggested_category_id")
        .agg(*alias_columns(score="sum(gain)"))
        .groupBy(key)
        .agg(
            *alias_columns(
                suggestion="min_by(suggested_category_id, struct(-score, suggested_category_id))",
                best="max(score)",
                scores="sort_array(collect_list(score))",
            )
        )
        .select(
            key,
            *alias_columns(
                suggested_category_id="suggestion", confidence=f"1 / {sum_exp}"
            ),
        )
    )
    return df.join(suggestions, key, "left").fillna({"confidence": 0.0})
