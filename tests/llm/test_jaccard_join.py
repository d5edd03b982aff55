import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hammerlot.llm import queries, signature_trees
from hammerlot.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    reference_tokenize,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts, shingle_size=5, threshold_pct=80):
    def make_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingles = {
        doc_id: make_shingles(reference_tokenize(text))
        for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        sizes = len(shingles_a), len(shingles_b)
        if 100 * min(sizes) >= threshold_pct * max(sizes) > 0:
            if (100 + threshold_pct) * len(
                shingles_a & shingles_b
            ) >= threshold_pct * sum(sizes):
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicate_texts(seed):
    """Generate near-threshold clusters, edit chains, exact duplicates and a shared passage."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\tTWO", "two one"]
    passage = generate_text(rng, 40)
    for n_words in (6, 9, 30, 60, 200, 700):
        base = edited = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, n_words // 25 + 1))
            for _ in range(25)
        ]
        texts += [
            edited := apply_random_edits(rng, edited, n_words // 50 + 1)
            for _ in range(12)
        ]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 12))}" for _ in range(90)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JoinSettings(),
        JoinSettings(counter_bits=2, tree_sets=5),
        JoinSettings(shingle_words=2, percent=50, tree_shingles=900),
    ],
)
def test_degrees_and_components_match_brute_force(spark, join):
    texts = generate_near_duplicate_texts(join.tree_sets + join.percent)
    expected = brute_force_clusters(
        dict(enumerate(texts)), join.shingle_words, join.percent
    )
    assert (
        collect_sorted_rows(jaccard_components(make_corpus(spark, texts), join))
        == expected
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = brute_force_clusters(dict(collect_sorted_rows(docs, "doc_id", "text")))
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{k}{i}" for i in range(n + 4))
        for k, n in zip("aabb", (100, 80, 100, 79))
    ]
    assert collect_sorted_rows(jaccard_components(make_corpus(spark, texts))) == [
        (0, 100, 0, 1),
        (1, 80, 0, 1),
        (2, 100, 2, 0),
        (3, 79, 3, 0),
    ]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(0), 100)
    expected = [
        (1, text, "a"),
        (4, None, "b"),
        (5, None, "c"),
        (6, "x", "d"),
        (6, "y", "e"),
    ]
    expected += [(None, text, "f")]
    duplicates = [(1, text, "a"), (2, text.upper(), "g"), (3, f"{text} more", "h")]
    docs = table(
        spark, "doc_id long, text string, component_id string", expected + duplicates
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == expected


def test_empty_input_has_no_components(spark):
    assert jaccard_components(make_corpus(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40), st.data()
)
def test_tree_traversal_matches_brute_force(sets, data):
    n_left = data.draw(st.integers(1, len(sets)))
    threshold_pct = data.draw(st.integers(1, 100))
    actual = signature_trees.find_similar_pairs(
        [np.array([*s]) for s in sets], n_left, threshold_pct
    )
    assert sorted(map(sorted, zip(*actual, strict=True))) == [
        [i, j]
        for i, j in combinations(range(len(sets)), 2)
        if (n_left == len(sets) or i < n_left <= j)
        and 100 * len(sets[i] & sets[j]) >= threshold_pct * len(sets[i] | sets[j])
    ]


def test_tree_traversal_prunes_unrelated_clusters(monkeypatch):
    sets = [np.append(np.arange(50) + 100 * (i % 40), 10_000 + i) for i in range(800)]
    comparison_counts = []
    original_may_link = signature_trees._may_link

    def may_link_spy(left, right, i, j, threshold_pct):
        comparison_counts.append(len(i))
        return original_may_link(left, right, i, j, threshold_pct)

    monkeypatch.setattr(signature_trees, "_may_link", may_link_spy)
    assert len(signature_trees.find_similar_pairs(sets, 800, 80)[0]) == 40 * 190
    assert sum(comparison_counts) < 0.05 * 800 * 799 / 2
