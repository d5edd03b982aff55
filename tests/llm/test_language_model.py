import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hammerlot.llm import queries
from hammerlot.llm.language_model import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    reference_tokenize,
    table,
)
from tests.support import collect_sorted_rows

START, END = object(), object()


def brute_force_scores(train_texts, texts, order, interpolation_weight):
    """Score texts token by token with an interpolated n-gram model built from in-memory counts."""

    def iter_ngrams(text):
        tokens = [START, *reference_tokenize(text), END]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    train_ngrams = [
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for text in texts:
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            p = (counts[unigram] + 0.1) / (context_counts[()] + 0.1 * (vocab_size + 1))
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in counts)
            base_score = base_score + math.log10(p)
            for ngram in higher_order_ngrams:
                if context_counts[ngram[:-1]]:
                    p = (
                        interpolation_weight
                        * counts[ngram]
                        / context_counts[ngram[:-1]]
                        + (1 - interpolation_weight) * p
                    )
            score += math.log10(p)
        yield n_tokens, n_known, context_counts[()], pytest.approx(
            base_score
        ), pytest.approx(score)


def generate_markov_text(rng, n_words):
    """Generate text from a Markov chain in which each word has three possible successors."""
    state = 0
    return " ".join(
        f"W{(state := (7 * state + rng.randrange(3)) % 101)}" for _ in range(n_words)
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_interpolated_model(spark, order):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_markov_text(rng, rng.choice([1, 2, 9, 60, 400])) for _ in range(40)),
    ]
    texts += [f"w1 unheard-{i} w7 w1 w0" for i in range(6)] + ["w1 " * 300] * 3
    docs = make_corpus(spark, texts)
    is_training = col("doc_id") % 3 > 0
    scored_df = score_texts(
        docs, is_training, order, 0.6, block_bytes=900, shard_tokens=700
    )

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    expected = enumerate(brute_force_scores(train_texts, texts, order, 0.6))
    assert collect_sorted_rows(scored_df) == [
        (doc_id, doc_id % 3 == 0, *values) for doc_id, values in expected
    ]


def test_learned_weights_approach_true_entropy_and_penalize_shuffled_text(spark):
    rng = random.Random(0)
    original_text = generate_markov_text(rng, 500)
    texts = [original_text, " ".join(rng.sample(original_text.split(), 500))]
    texts += [generate_markov_text(rng, 200) for _ in range(100)]
    actual = collect_by_id(score_texts(make_corpus(spark, texts), col("doc_id") > 1))

    assert actual[0].score / 500 == pytest.approx(-math.log10(3), abs=0.03)
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[1].score < actual[1].base_score


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_scores_each_row_with_null_ids_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a b", True, "x")] * 2 + [(None, "a c", None, "x")]
    docs = table(spark, "doc_id long, text string, learns boolean, score string", rows)
    actual = collect_sorted_rows(score_texts(docs, col("learns")))
    assert [row[:5] for row in actual] == [(1, False, 3, 3, 6)] * 2 + [
        (None, True, 3, 2, 6)
    ]


def test_scores_are_zero_without_training_rows(spark):
    assert collect_sorted_rows(score_texts(make_corpus(spark, [""]), lit(False))) == [
        (0, True, 1, 0, 0, 0, 0)
    ]
    assert score_texts(make_corpus(spark, []), lit(True)).isEmpty()
