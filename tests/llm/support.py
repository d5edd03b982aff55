"""Synthetic corpora and reference implementations for testing the text operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

EDGE_CASE_TEXTS = [None, "", " \t\n", "?! 42", "x", "É😀 漢字", "\0", "a" * 300_000]

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu mo no".split(),
    "sch": "sch ung ein ver keit lich ö ü".split(),
    "бра": "бра до ми ны ост ель ра чи".split(),
}


def table(
    spark: SparkSession, schema_ddl: str, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        n_partitions
    )


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(rng: random.Random, n_words: int, language: str = "ka") -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)
