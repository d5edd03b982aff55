"""Topic modeling for the free text of reports.

Reports are short and full of boilerplate, which a standard topic model mistakes for topics.
However, a greeting co-occurs with any complaint, whereas a complaint co-occurs with related ones.
Words are therefore embedded by their above-chance co-occurrence across *different clauses* of a
report, and reports are clustered by their word embeddings. Boilerplate ends up near the origin and
carries no weight. In a single-clause report, all words count as co-occurring.

The embeddings are stored in a DataFrame with one row per word. They are the leading eigenvectors of
the word co-occurrence matrix, which is never materialized: each iteration propagates embeddings
from words to their reports and back.
"""

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    avg,
    col,
    desc,
    size,
    split,
    transform,
    zip_with,
)

from hammerlot.functions.rules import collection_literal, alias_columns
from hammerlot.functions.text import words
from hammerlot.models.clustering import fit_best_k_means
from hammerlot.operators.joins import lookup
from hammerlot.operators.ordered import top_k_per_key
from hammerlot.session import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

N_TOPICS = 6
N_KEYWORDS = 6
UNASSIGNED_TOPIC = -1
ITERATIONS = 8

CLAUSE_BREAK = r"[,.;:!?\r\n]+"


def _sum_other_clauses_sql(expr: str) -> str:
    """Return SQL that sums ``expr`` over the words in the other clauses of the row's report."""
    window_prefix = f"sum({expr}) OVER (PARTITION BY report_id"
    return f"{window_prefix}) - {window_prefix}, clause)"


def _clause_words(reports: DataFrame) -> DataFrame:
    """Tokenize reports into one row per distinct word per clause, excluding stop words.

    ``n_met`` is the word's co-occurrence count, and ``weight`` normalizes each report's total to 1.
    """
    stop_words = collection_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    clauses = transform(
        split("reason", CLAUSE_BREAK),
        lambda text: array_except(words(text), stop_words),
    )
    clauses = array_distinct(F.filter(clauses, lambda tokens: size(tokens) > 0))
    return (
        reports.select("report_id", clauses.alias("clauses"))
        .withColumn("is_cut", size("clauses") > 1)
        .selectExpr("report_id", "is_cut", "posexplode(clauses) AS (clause, found)")
        .selectExpr("*", "posexplode(found) AS (place, word)")
        .selectExpr("report_id", "if(is_cut, clause, place) AS clause", "word")
        .withColumn("n_met", F.expr(_sum_other_clauses_sql("1")))
        .withColumn(
            "weight",
            F.expr("1 / greatest(sum(n_met) OVER (PARTITION BY report_id), 1)"),
        )
    )


def _project_vector(vector: str, matrix: np.ndarray, origin: np.ndarray) -> Column:
    """Return ``(vector - origin) @ matrix`` as an array column."""

    def project_onto_axis(axis: Column, offset: Column) -> Column:
        products = zip_with(vector, axis, lambda x, y: x * y)
        return aggregate(products, -offset, lambda acc, x: acc + x)

    axes = collection_literal(matrix.T.tolist(), "array<array<double>>")
    return zip_with(
        axes,
        collection_literal((origin @ matrix).tolist(), "array<double>"),
        project_onto_axis,
    )


def _sum_outer_products(
    df: DataFrame, left: str, right: str, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the outer product of two short array expressions over all rows."""
    products = f"flatten(transform({left}, x -> transform({right}, y -> x * y)))"
    entries = (
        df.selectExpr(f"posexplode({products})").groupBy("pos").sum("col").collect()
    )
    return np.reshape([value for _, value in sorted(entries)], shape)


def _with_neighbour_sums(
    tokens: DataFrame, embeddings: DataFrame, n_dims: int
) -> DataFrame:
    """Add ``pull`` to each word: the weighted sum of the embeddings of its co-occurring words."""
    other_clause_sums = ", ".join(
        _sum_other_clauses_sql(f"position[{axis}]") for axis in range(n_dims)
    )
    weighted_sums = ", ".join(f"sum(weight * others[{axis}])" for axis in range(n_dims))
    neighbour_sums = (
        lookup(tokens, embeddings.select("word", "position"), "word")
        .selectExpr("word", "weight", f"array({other_clause_sums}) AS others")
        .groupBy("word")
        .agg(*alias_columns(pull=f"array({weighted_sums})"))
    )
    return embeddings.join(neighbour_sums, "word")


def _fit_word_embeddings(tokens: DataFrame, n_dims: int) -> DataFrame | None:
    """Fit word embeddings by correspondence analysis of above-chance co-occurrence.

    Uses subspace iteration with extra dimensions, because some dominant eigenvalues are negative
    (words co-occurring less often than chance). Returns None if no two words co-occur.
    """
    masses, mass_stats = materialize_with_metrics(
        tokens.groupBy("word")
        .agg(*alias_columns(mass="sum(weight * n_met)"))
        .filter("mass > 0"),
        mean=avg("mass"),
        total=F.sum("mass"),
    )
    if not mass_stats["total"]:
        return None
    subspace_dim = 2 * n_dims + 4
    initial_vector = (
        f"transform(sequence(1, {subspace_dim}), axis -> xxhash64(word, axis) / 9e18)"
    )
    # Regularize with the mean mass so rare words that always co-occur cannot dominate a component.
    state = masses.select(
        "*",
        *alias_columns(inertia=col("mass") + mass_stats["mean"], pull=initial_vector),
    )
    for _ in range(ITERATIONS):
        scaled = state.withColumn("moved", F.expr("transform(pull, x -> x / inertia)"))
        moments = _sum_outer_products(
            scaled,
            "array_prepend(pull, mass)",
            "moved",
            (subspace_dim + 1, subspace_dim),
        )
        variances, eigenvectors = np.linalg.eigh(moments[1:])
        whitening = (
            eigenvectors
            * (variances > 1e-10 * variances.max())
            / np.sqrt(variances.clip(min=1e-30))
        )
        embedding = _project_vector(
            "moved", whitening, origin=moments[0] / mass_stats["total"]
        )
        embeddings = scaled.select(
            "word", "mass", "inertia", embedding.alias("position")
        )
        previous_state = state
        state = materialize(_with_neighbour_sums(tokens, embeddings, subspace_dim))
        discard(previous_state)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_outer_products(state, "position", "pull", (subspace_dim, subspace_dim))
    )
    top_components = eigenvectors[:, -n_dims:] * eigenvalues[-n_dims:].clip(min=0)
    embedding = _project_vector(
        "position", top_components, origin=np.zeros(subspace_dim)
    )
    return state.select("word", embedding.alias("position"))


def _embed_reports(
    tokens: DataFrame, word_embeddings: DataFrame, n_dims: int
) -> DataFrame:
    """Sum and L2-normalize each report's word embeddings, dropping reports with no nonzero sum."""
    sums = ", ".join(f"sum(position[{axis}])" for axis in range(n_dims))
    return (
        lookup(tokens, word_embeddings, "word")
        .groupBy("report_id")
        .agg(*alias_columns(point=f"array({sums})"))
        .withColumn(
            "length", F.expr("sqrt(aggregate(point, 0D, (total, x) -> total + x * x))")
        )
        .filter("length > 0")
        .withColumn(
            "features", array_to_vector(F.expr("transform(point, x -> x / length)"))
        )
        .select("report_id", "features")
    )


def _extract_topic_keywords(tokens: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each topic's keywords: words that are frequent in it and rare in other topics."""
    grouped = tokens.join(assignments, "report_id").groupBy("topic_id", "word")
    counts = grouped.agg(*alias_columns(n="count(DISTINCT report_id)"))
    scored_words = counts.withColumn(
        "weight", F.expr("n * (n / sum(n) OVER (PARTITION BY word))")
    )
    return (
        top_k_per_key(scored_words, ["topic_id"], [desc("weight"), "word"], N_KEYWORDS)
        .groupBy("topic_id")
        .agg(
            *alias_columns(
                keywords="array_join(sort_array(collect_list((position, word))).word, ' ')"
            )
        )
    )


def _assign_topics(tokens: DataFrame, k: int) -> DataFrame | None:
    """Return ``topic_id`` and ``fit`` for each report with an embedding; None if none has one."""
    if (word_embeddings := _fit_word_embeddings(tokens, k - 1)) is None:
        return None
    report_embeddings, n_reports = materialize_with_count(
        _embed_reports(tokens, word_embeddings, k - 1)
    )
    if n_reports == 0:
        return None
    model = fit_best_k_means(report_embeddings, k)
    centroids = [
        (c / (np.linalg.norm(c) or 1)).tolist() for c in model.clusterCenters()
    ]
    assignments = model.transform(report_embeddings).select(
        "report_id",
        *alias_columns(
            topic_id="prediction",
            point=vector_to_array(col("features")),
            centre=collection_literal(centroids, "array<array<double>>")[
                col("prediction")
            ],
        ),
    )
    cosine_similarity = "aggregate(zip_with(point, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    return materialize(
        assignments.selectExpr(
            "report_id",
            "topic_id",
            f"least(greatest({cosine_similarity}, 0), 1) AS fit",
        )
    )


def route_reports(reports: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """Learn ``k`` topics and assign each report a ``topic_id``, ``keywords`` and ``fit`` (0 to 1).

    Reports with no informative words get `UNASSIGNED_TOPIC` for manual review.
    """
    tokens = materialize(_clause_words(reports))
    assignments = _assign_topics(tokens, k)
    if assignments is None:
        assignments = reports.selectExpr(
            "report_id", "0 AS topic_id", "0D AS fit"
        ).limit(0)
    with_keywords = lookup(
        assignments, _extract_topic_keywords(tokens, assignments), "topic_id"
    )
    return (
        reports.select("report_id", "reported_user_id")
        .join(with_keywords, "report_id", "left")
        .fillna({"topic_id": UNASSIGNED_TOPIC, "keywords": "", "fit": 0.0})
        .select("report_id", "reported_user_id", "topic_id", "keywords", "fit")
    )
