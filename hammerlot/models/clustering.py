"""K-means with multiple restarts to reduce sensitivity to initialization."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from hammerlot.session import run_concurrently

N_STARTS = 4
MAX_ITERATIONS = 20
TOLERANCE = 0.005


def fit_best_k_means(df: DataFrame, k: int, n_starts: int = N_STARTS) -> KMeansModel:
    """Fit k-means on ``features`` with ``n_starts`` seeds and return the lowest-cost model."""
    # Unlike the default solver, the row solver handles fewer than k distinct points.
    k_means = partial(KMeans, k=k, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row")
    fit_jobs = [partial(k_means(seed=seed).fit, df) for seed in range(n_starts)]
    models = run_concurrently(df.sparkSession, fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost)
