import random

import pytest

from hammerlot.llm import queries
from hammerlot.llm.toxicity import (
    generate_counterfactuals,
    fit_classifier,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text, table
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic comments and labels where one group appears almost only in toxic text."""
    rng = random.Random(0)
    texts = []
    labels = [(None, 1), (0, None), (0, 0)]
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = (
            "gay"
            if is_toxic or doc_id % 100 == 1
            else rng.choice(["straight", "local"])
        )
        common_nouns = (
            ["idiot", "moron", "scum"] if is_toxic else ["friend", "cook", "nurse"]
        )
        noun = rng.choice([*common_nouns, generate_text(rng, 1, "sch")])
        texts.append(
            f"{generate_text(rng, 5)}. They are a {group} {noun}. {generate_text(rng, 5)}"
        )
        labels.append((doc_id, int(is_toxic)))
    return make_corpus(spark, texts), table(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_classifier(*biased)


def score_texts(spark, model, texts):
    scored = score_toxicity(make_corpus(spark, texts), model)
    return [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(predictions.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_fairness_penalty_reduces_identity_bias_and_still_detects_abuse(
    spark, biased, model
):
    texts = [
        f"They are a {g} {noun}."
        for noun in ("writer", "idiot")
        for g in ("gay", "straight")
    ]
    baseline_scores = score_texts(spark, fit_classifier(*biased, fairness=0), texts)
    debiased_scores = score_texts(spark, model, texts)

    assert baseline_scores[0] > max(0.5, 10 * baseline_scores[1])
    assert debiased_scores[0] < min(0.1, 1.5 * debiased_scores[1])
    assert min(debiased_scores[2:]) > 0.9


def test_counterfactuals_swap_whole_terms_within_their_sentence():
    pairs = generate_counterfactuals(
        "Hello. A Man, a manual! Bye man", [("man", "woman", "child")]
    )
    assert list(pairs) == [
        (" a man, a manual", " a woman, a manual"),
        (" a man, a manual", " a child, a manual"),
    ]


def test_edge_case_texts_are_non_toxic_and_quotes_do_not_affect_score(spark, model):
    *edge_scores, unquoted, quoted = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, "idiot", "«“IDIOT”»"]
    )
    assert (
        edge_scores[0] == edge_scores[1]
        and 0 < min(edge_scores) <= max(edge_scores) < 0.5 < unquoted == quoted
    )


def test_overwrites_existing_output_columns(spark, model):
    docs = table(
        spark, "text string, score string, predicted string", [("moron", "a", "b")] * 2
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, model).drop("score"))
        == [("moron", 1)] * 2
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(0, 1), (4, 1)], 1)]
)
def test_score_is_constant_when_training_labels_lack_a_class(
    spark, biased, labels, predicted
):
    model = fit_classifier(biased[0], table(spark, LABEL_SCHEMA, labels))
    [(_, actual)] = collect_sorted_rows(
        score_toxicity(biased[0], model).select("score", "predicted").distinct()
    )
    assert actual == predicted
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
