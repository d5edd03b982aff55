import math
import random

import pytest
from pyspark.sql.functions import col

from hammerlot.llm import queries
from hammerlot.llm.top_k import quantize, top_inner_products
from tests.llm.support import table
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_ids, vectors, k):
    rows = []
    for query_id in query_ids:
        scores = (
            (
                -sum(x * y for x, y in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(rows)


@pytest.mark.parametrize(("n_lists", "largest"), [(2, 1), (3, 200), (5, 2**28)])
def test_top_k_matches_brute_force(spark, n_lists, largest):
    rng = random.Random(n_lists)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(7)] for i in range(-20, 280)
    }
    vectors |= dict.fromkeys(range(0, 280, 3), vectors[0]) | {
        1: [],
        2: [largest],
        4: [0] * 7,
    }
    vectors_df = table(spark, VECTOR_SCHEMA, list(vectors.items()))
    actual = top_inner_products(
        vectors_df.filter("vec_id < 90"), vectors_df, 4, n_lists, 70, 50
    )
    assert collect_sorted_rows(actual) == brute_force_top_k(range(-20, 90), vectors, 4)


def test_returns_exact_neighbors_for_sample_embeddings(spark, sample_dir):
    embeddings = queries.read_corpus_table(spark, sample_dir, "embeddings").collect()
    vectors = {
        row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in embeddings
    }
    expected = brute_force_top_k([i for i in vectors if i % 50 == 0], vectors, 5)
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)) == expected
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [None], [math.nan], [math.inf], [1e30], [1e9]]
    rows = [
        (1, [0.5]),
        (1, [0.5]),
        (2, [-0.001]),
        (None, [1.0]),
        *enumerate(invalid, 3),
    ]
    vectors_df = table(spark, "vec_id long, score array<float>", rows)
    vectors_df = vectors_df.withColumn("vector", quantize(col("score")))
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -128),
        (2, 1, 1, -128),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_returns_empty_result_without_other_vectors(spark, rows):
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    assert top_inner_products(vectors_df, vectors_df, 5).isEmpty()
