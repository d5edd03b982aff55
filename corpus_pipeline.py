"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input directory. Its result is
materialized as Parquet in shared storage, so losing an executor recomputes at most part of one
stage. All stages except the last preserve their input columns, and every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hammerlot.llm.jaccard_join import drop_near_duplicates
from hammerlot.llm.languages import fit_profiles, filter_by_language
from hammerlot.llm.packing import tokenize_and_split, pack_pieces
from hammerlot.llm.queries import draw_training_mix, read_corpus_table, with_char_count
from hammerlot.llm.steps import apply_preserving_columns, stored_steps
from hammerlot.llm.substrings import remove_repeated_passages
from hammerlot.session import discard, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a labelled language, and set ``lang`` to that language.

    Drops documents whose text is null or has no letters. If none is labelled, all are dropped.
    """
    return filter_by_language(docs, fit_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document in each group of exact or near duplicates.

    Documents with no id or no words are not grouped and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in earlier documents, and recompute ``n_chars``.

    A document is dropped only if the removal leaves it blank; null or blank input passes through.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter(
            r"size(removed) = 0 OR text RLIKE '\\S'"
        )

    return with_char_count(apply_preserving_columns("removed", docs, remove_passages))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions of sources, languages and topics.

    A null source or language is treated as its own category.
    """
    return apply_preserving_columns("probability", docs, draw_training_mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Null text is treated as an empty string.
    """
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to ``<sf_dir>/documents.parquet``, and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with stored_steps(spark):
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
