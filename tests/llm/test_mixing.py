import pytest
from pyspark.sql.functions import col

from hammerlot.llm import mixing
from hammerlot.llm.mixing import (
    TemperatureTarget,
    keyword_topic,
    sample_to_targets,
    word_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, table
from tests.support import collect_sorted_rows

TARGETS = {
    "source": {"web": 5, "books": 3, "wiki": 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus skewed toward one source, where language and length depend on the source."""
    return spark.range(60_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'wiki' END AS source",
        "if(pmod(hash(id), 10) < if(source = 'web', 8, 5), 'en', 'de') AS lang",
        "string(pmod(hash(id, 1), 3)) AS topic",
        "if(source = 'books', 200, 100) + id % 7 AS tokens",
    )


def mix_documents(docs, targets, fraction, **options):
    dimensions = [(col(name), target) for name, target in targets.items()]
    return sample_to_targets(docs, dimensions, col("tokens"), fraction, **options)


def compute_token_shares(pdf, column):
    return (pdf.groupby(column).tokens.sum() / pdf.tokens.sum()).to_dict()


@pytest.mark.parametrize("max_small_cells", [0, 100])
def test_probabilities_match_reference_raking_and_sample_meets_targets(
    docs, monkeypatch, max_small_cells
):
    monkeypatch.setattr(mixing, "MAX_SMALL_CELLS", max_small_cells)
    sampled = mix_documents(docs, TARGETS, 0.2).toPandas()
    cell_tokens = docs.toPandas().groupby(list(TARGETS)).tokens.sum()
    raked = cell_tokens.astype(float)
    for name, weights in [*TARGETS.items()] * 50:
        target_share = raked.index.get_level_values(name).map(weights) / sum(
            weights.values()
        )
        raked *= (
            0.2
            * cell_tokens.sum()
            * target_share
            / raked.groupby(name).transform("sum")
        )

    actual = sampled.groupby(list(TARGETS)).probability.max()
    assert actual.to_dict() == pytest.approx((raked / cell_tokens).to_dict(), rel=1e-3)
    for name, weights in TARGETS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_token_shares(sampled, name) == pytest.approx(expected, abs=0.015)


def test_scarce_value_is_fully_sampled_and_unlisted_value_is_excluded(docs):
    sampled = mix_documents(
        docs, {"source": {"wiki": 1, "web": 1}, "lang": TemperatureTarget(0)}, 0.4
    ).toPandas()
    assert (
        set(sampled.source) == {"wiki", "web"}
        and (sampled.source == "wiki").sum() == 6000
    )
    assert sampled.doc_id.is_unique
    assert compute_token_shares(sampled, "lang") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=0.015
    )


def test_raises_when_weights_do_not_converge(docs):
    with pytest.raises(RuntimeError, match="settle"):
        mix_documents(docs, TARGETS, 0.2, max_sweeps=1)


def test_full_sample_preserves_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "a b", None, "x", "y")] * 2 + [
        (2, None, None, "x", "y"),
        (None, "c", "s", "", ""),
    ]
    docs = table(
        spark,
        "doc_id long, text string, source string, cell string, chance string",
        rows,
    )
    args = [(col("source"), TemperatureTarget(1))], word_count(col("text")), 1.0
    assert (
        collect_sorted_rows(sample_to_targets(docs, *args).drop("probability")) == rows
    )
    assert sample_to_targets(docs.limit(0), *args).isEmpty()


def test_topic_and_word_count_use_full_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 50_000 + "COPYRIGHT",
        "price court",
        "http token, court",
    ]
    text_col = col("text")
    actual = collect_sorted_rows(
        make_corpus(spark, texts).select(
            "doc_id", keyword_topic(text_col), word_count(text_col)
        )
    )
    assert [row[1] for row in actual] == ["general"] * 8 + [
        "legal",
        "commerce",
        "software",
    ]
    assert [row[2] for row in actual] == [0, 0, 0, 2, 1, 1, 1, 1, 50_001, 2, 3]
