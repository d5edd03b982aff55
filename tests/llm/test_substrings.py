import random
from itertools import accumulate

import numpy as np
import pytest

from hammerlot.llm import queries, substrings
from hammerlot.llm.substrings import chunks, gear_hashes, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows


def brute_force_deduplicate_passages(texts, min_words=50):
    first_seen, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = text.split(), set()
        for start in range(len(words) - min_words + 1):
            if (
                first_seen.setdefault(
                    hash(tuple(words[start : start + min_words])), doc_id
                )
                != doc_id
            ):
                duplicate_positions.update(range(start, start + min_words))
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def test_vectorized_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    expected = accumulate(
        substrings._GEAR_TABLE[data].tolist(), lambda h, gear: (2 * h + gear) % 2**16
    )
    assert gear_hashes(data).tolist() == list(expected)


def test_chunks_cover_text_contiguously_and_are_stable_under_insertion(spark):
    text = generate_text(random.Random(0), 2000)
    chunk_rows = collect_sorted_rows(
        chunks(make_corpus(spark, [text, f"{text[:500]}shifted{text[500:]}"]))
    )
    before, after = (
        [row[1:] for row in chunk_rows if row[0] == doc_id] for doc_id in (0, 1)
    )
    assert [*(start for start, _, _ in before), len(text)] == [
        0,
        *accumulate(c[1] for c in before),
    ]
    assert (
        len(before) > 300 and len({c[2] for c in before} - {c[2] for c in after}) <= 3
    )


def test_removes_whole_duplicate_passages_from_all_but_first_document(spark):
    rng = random.Random(1)
    passages = [
        generate_text(rng, n, lang)
        for n in (20, 49, 50, 51, 400)
        for lang in ("ka", "бра")
    ]

    def make_filler(doc_id):
        return [f"é{doc_id}-{rng.random()}" for _ in range(rng.randint(0, 30))]

    texts = [
        " ".join(
            [
                *make_filler(doc_id),
                rng.choice(passages),
                f"<{doc_id}>",
                *make_filler(doc_id),
                passages[doc_id % 3],
            ]
        )
        for doc_id in range(90)
    ]
    actual = collect_by_id(remove_repeated_passages(make_corpus(spark, texts)))

    expected = brute_force_deduplicate_passages(dict(enumerate(texts)))
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected
    for doc_id, row in actual.items():
        restored = row.text
        for start, length, source_id in row.removed:
            passage = texts[doc_id][start : start + length]
            assert source_id < doc_id and passage in texts[source_id]
            restored = restored[:start] + passage + restored[start:]
        assert restored == texts[doc_id]


def test_sample_document_deduplication_matches_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = brute_force_deduplicate_passages(
        dict(collect_sorted_rows(docs, "doc_id", "text"))
    )
    actual = collect_by_id(queries.deduplicated_texts(spark, sample_dir))
    assert [
        doc_id for doc_id, row in actual.items() if row.text.split() != expected[doc_id]
    ] == []


def test_deduplicates_long_runs_of_a_single_word(spark):
    texts = ["one " + "spam, " * 200 + "two", "three " + "spam, " * 120 + "four"]
    actual = collect_by_id(remove_repeated_passages(make_corpus(spark, texts)))
    assert (actual[0].text, actual[1].text.split()) == (texts[0], ["three", "four"])


@pytest.mark.parametrize("min_words", [1, 7, 50])
def test_overlapping_duplicate_removal_matches_brute_force(spark, min_words):
    rng = random.Random(4)
    original = generate_text(rng, 600)
    line = generate_text(rng, 12)
    letters = " ".join(rng.choices("abcdefgh", k=70))
    # The original's chunks first appear in edited copies that share only short spans with it.
    texts = [
        *(apply_random_edits(rng, original, n) for n in (25, 25, 25, 10, 3)),
        original,
        original,
    ]
    texts += [f"{generate_text(rng, 9)} " + f"{line}\n" * n for n in (30, 20, 40)]
    texts += [
        f"{generate_text(rng, n)} {'a ' * (45 + n)}{generate_text(rng, 3)}"
        for n in range(0, 90, 5)
    ]
    texts += [
        f"{generate_text(rng, n)} {letters} {generate_text(rng, n)}" for n in (0, 5, 20)
    ]
    texts += [
        "".join(word + rng.choice([" ", "\r\n", " \t "]) for word in original.split())
    ]

    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, texts), min_words)
    )
    expected = brute_force_deduplicate_passages(dict(enumerate(texts)), min_words)
    assert {doc_id: row.text.split() for doc_id, row in actual.items()} == expected
    assert actual[len(texts) - 1].text == ""


def test_preserves_columns_that_conflict_with_internal_names(spark):
    names = ["version", "starts", "digest", "word", "passages", "places", "source_id"]
    docs = make_corpus(spark, [generate_text(random.Random(5), 60)] * 2)
    deduplicated = remove_repeated_passages(
        docs.selectExpr("*", *(f"7 AS {name}" for name in names))
    )
    assert collect_sorted_rows(deduplicated.filter("text = ''").drop("removed")) == [
        (1, "", *[7] * len(names))
    ]


def test_edge_case_rows_are_unchanged_and_exact_duplicate_becomes_empty(spark):
    text, other_text = (generate_text(random.Random(seed), 80) for seed in (2, 3))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, other_text * 3),
        (None, text),
    ]
    rows = [(*row, "mine", "old") for row in [*unchanged, (22, text), (22, "unlike")]]
    docs = table(spark, "doc_id long, text string, start string, removed string", rows)
    deduplicated = remove_repeated_passages(docs)

    modified = deduplicated.filter("size(removed) > 0")
    assert collect_sorted_rows(modified, "doc_id", "text", "start") == [
        (22, "", "mine")
    ]
    assert (
        collect_sorted_rows(deduplicated.filter("NOT doc_id <=> 22"), "doc_id", "text")
        == unchanged
    )
    assert remove_repeated_passages(docs.limit(0)).isEmpty()
