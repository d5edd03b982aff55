import random

import pytest

import corpus_pipeline
from hammerlot.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    table,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "mixture",
    "component_id",
    "removed",
    "probability",
    "tokens",
    "offset",
]


def run_all_stages(spark, docs):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, "unused"))
    return outputs


@pytest.fixture(scope="module")
def planted():
    """Return 60 clean texts followed by duplicates, repeated passages and texts without letters."""
    rng = random.Random(0)
    texts = [generate_text(rng, 120, "sch" if i % 4 == 3 else "ka") for i in range(60)]
    texts += [texts[0], apply_random_edits(rng, texts[1], 1)]
    texts += [
        f"{texts[2]} {generate_text(rng, 100)}",
        " ".join(texts[4].split()[:60]),
        "12 34",
        None,
    ]
    return texts


@pytest.fixture(scope="module")
def stages(spark, planted):
    rows = [
        (
            i,
            text,
            "sch" if i % 4 == 3 and i < 60 else "ka",
            "web" if i % 5 else "wiki",
            0,
        )
        for i, text in enumerate(planted)
    ]
    docs = table(spark, CORPUS_SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS {c}" for c in CONFLICTING_COLUMNS)
    )
    return {"input": docs} | run_all_stages(spark, docs)


def test_stages_remove_expected_content_and_keep_clean_documents(stages, planted):
    assert set(collect_by_id(stages["language_id"])) == set(range(64))
    assert set(collect_by_id(stages["jaccard_join"])) == {*range(60), 62, 63}
    deduped = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(stages["substring_dedup"]).items()
    }
    expected = dict(enumerate(planted[:60])) | {
        62: planted[62].removeprefix(planted[2])
    }
    assert deduped == {doc_id: (text, len(text)) for doc_id, text in expected.items()}

    mixed = collect_by_id(stages["source_mixing"])
    assert set(mixed) < set(deduped)
    assert sum(row.source == "wiki" for row in mixed.values()) / len(mixed) > 12 / 61
    assert set(collect_by_id(stages["packing"])) == set(mixed)


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert stages[name].select(CONFLICTING_COLUMNS).distinct().collect() == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 6),
        ("jaccard_join", 10),
        ("substring_dedup", 11),
        ("source_mixing", None),
    ],
)
def test_stage_handles_nulls_edge_case_texts_and_duplicates(spark, name, n_rows):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "kaki tamo", "ka", "web", 9)] * 2 + [(None, "kuno", "ka", "web", 4)]
    docs = table(spark, CORPUS_SCHEMA, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused").select(
        "doc_id", "text"
    )
    assert set(result_df.collect()) <= {row[:2] for row in rows}
    assert n_rows is None or result_df.count() == n_rows


def test_all_stages_handle_empty_input(spark):
    outputs = run_all_stages(spark, table(spark, CORPUS_SCHEMA, []))
    assert all(df.isEmpty() for df in outputs.values())


def test_pipeline_packs_sample_documents_into_sequences(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assert 50 < packed_df.select("doc_id").distinct().count() < 150
    assert packed_df.filter(
        "octet_length(ids) != 4 * length OR offset + length > context"
    ).isEmpty()
