import random

import pytest

from hammerlot.llm import queries
from hammerlot.llm.languages import (
    UNDETERMINED,
    fit_profiles,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_corpus,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, 200, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    invalid_rows = [
        (None, "ka ki"),
        ("ka", None),
        ("mute", "123"),
        (UNDETERMINED, "ka"),
    ]
    return fit_profiles(table(spark, "lang string, text string", rows + invalid_rows))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    n_docs, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_docs > 200 and accuracy > 0.99


def test_estimates_language_proportions_in_multilingual_text(spark, profiles):
    rng = random.Random(1)
    word_counts = [
        {"ka": 300},
        {"sch": 210, "ka": 120},
        {"бра": 150, "sch": 100, "ka": 50},
    ]
    doc_segments = [
        {lang: generate_text(rng, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]
    actual = collect_by_id(identify_languages(make_corpus(spark, texts), profiles))

    for doc_id, segments in enumerate(doc_segments):
        proportions = {
            k: len(v.encode()) / len(texts[doc_id].encode())
            for k, v in segments.items()
        }
        assert [entry.lang for entry in actual[doc_id].mixture] == list(segments)
        assert dict(actual[doc_id].mixture) == pytest.approx(proportions, abs=0.03)
        assert actual[doc_id].score == pytest.approx(
            max(proportions.values()), abs=0.03
        )


def test_penalty_controls_detection_of_short_foreign_segments(spark, profiles):
    rng = random.Random(2)
    docs = make_corpus(
        spark, [f"{generate_text(rng, 400)} {generate_text(rng, 8, 'sch')}"]
    )
    mixture_sizes = [
        len(identify_languages(docs, profiles, penalty).first().mixture)
        for penalty in (1, 100)
    ]
    assert mixture_sizes == [2, 1]


def test_texts_without_letters_are_undetermined(spark, profiles):
    actual = collect_by_id(
        identify_languages(make_corpus(spark, EDGE_CASE_TEXTS), profiles)
    )
    assert profiles.languages == sorted(SYLLABLES)
    assert [i for i in sorted(actual) if actual[i].lang_pred == UNDETERMINED] == [
        0,
        1,
        2,
        3,
        6,
    ]
    assert (actual[0].score, actual[0].mixture) == (0, [])
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark, profiles):
    rng = random.Random(3)
    text = generate_text(rng, 50)
    evenly_mixed = " ".join(generate_text(rng, 99, k)[:300] for k in SYLLABLES)
    rows = [(text, None, "mine")] * 2 + [(None, "ka", ""), (evenly_mixed, "ka", "")]
    docs = table(spark, "text string, lang string, score string", rows)
    assert (
        filter_by_language(docs, profiles, min_score=0.6).collect()
        == [(text, "ka", "mine")] * 2
    )
    assert filter_by_language(docs, profiles, languages=["sch"]).isEmpty()
    assert dict(identify_languages(docs, profiles).dtypes)["score"] == "double"


def test_language_ties_are_broken_alphabetically(spark):
    docs = table(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    prediction = identify_languages(docs, fit_profiles(docs)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = table(spark, "lang string, text string", [])
    profiles = fit_profiles(empty_df)
    assert identify_languages(empty_df, profiles).isEmpty()
    assert (
        identify_languages(make_corpus(spark, ["kaki"]), profiles).first().lang_pred
        == UNDETERMINED
    )
