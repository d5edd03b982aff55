import random

import pytest
from pyspark.sql.functions import col, lit

from hammerlot.llm import queries
from hammerlot.llm.fingerprints import (
    add_fingerprints,
    estimate_similarity,
    order_minhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows


def estimate_similarities(spark, pairs, tuple_size=2, **minhash_kwargs):
    df = table(
        spark, "pair long, a string, b string", [(i, *p) for i, p in enumerate(pairs)]
    )
    signatures = (
        order_minhash(col(c), tuple_size=tuple_size, **minhash_kwargs) for c in "ab"
    )
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("pair", estimate_similarity(*signatures, tuple_size))
        )
    ]


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(0)
    text = generate_text(rng, 1000)
    candidates = [
        *(apply_random_edits(rng, text, n) for n in (0, 50, 250, 700)),
        generate_text(rng, 1000),
    ]
    scores = estimate_similarities(
        spark, [(text, candidate) for candidate in candidates], n_functions=16
    )
    assert (
        scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4]
        and scores[4] < 0.1
    )


def test_similarity_is_sensitive_to_word_order(spark):
    words = [f"w{i}" for i in range(1000)]
    permutations = [words[500:] + words[:500], words[::-1]]
    pairs = [(" ".join(words), " ".join(permutation)) for permutation in permutations]
    assert estimate_similarities(spark, pairs, tuple_size=1, k=1) == [1, 1]
    # Swapping the halves preserves the order of half of all word pairs; reversing preserves none.
    assert estimate_similarities(spark, pairs, k=1, n_functions=40) == pytest.approx(
        [0.5**0.5, 0], abs=0.05
    )


def test_similarity_is_sensitive_to_word_frequency(spark):
    words = " ".join(f"w{i}" for i in range(300)) + " "
    pairs = [(words * 4, words * n) for n in (1, 2, 3)]
    scores = estimate_similarities(spark, pairs, tuple_size=1, k=1, n_functions=40)
    assert scores == pytest.approx([0.25, 0.5, 0.75], abs=0.06)


def test_long_texts_are_not_truncated(spark):
    head, tail, other_tail = (
        generate_text(random.Random(seed), 50_000) for seed in range(3)
    )
    assert (
        0.1
        < estimate_similarities(spark, [(f"{head} {tail}", f"{head} {other_tail}")])[0]
        < 0.7
    )


def test_blank_texts_match_only_other_blank_texts(spark):
    assert estimate_similarities(spark, [(None, text) for text in EDGE_CASE_TEXTS]) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_equal_texts_get_equal_signatures_without_python_udf_or_shuffle(spark, capsys):
    docs = make_corpus(spark, EDGE_CASE_TEXTS * 2).withColumn("signature", lit("old"))
    actual = collect_by_id(add_fingerprints(docs))
    assert all(
        actual[i].signature == actual[i + len(EDGE_CASE_TEXTS)].signature
        for i in range(8)
    )
    assert {len(row.signature) for row in actual.values()} == {64}
    assert add_fingerprints(docs.limit(0)).isEmpty()
    add_fingerprints(docs).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_sample_fingerprints_have_low_collision_rate(spark, sample_dir):
    texts = queries.read_corpus_table(spark, sample_dir, "documents").select("text")
    fingerprints = queries.document_fingerprints(spark, sample_dir).select(
        "fingerprint"
    )
    assert 0.97 <= fingerprints.distinct().count() / texts.distinct().count() <= 1
