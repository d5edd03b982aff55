"""Queries that run the text operators with production settings on an input directory.

The directory contains the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Training
jobs select a holdout set by a checksum of the id, so the model can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from hammerlot.llm.extraction import extract_main_text, fit_weights
from hammerlot.llm.fingerprints import add_fingerprints, to_hex
from hammerlot.llm.jaccard_join import jaccard_components
from hammerlot.llm.language_model import score_texts
from hammerlot.llm.languages import fit_profiles, identify_languages
from hammerlot.llm.mixing import (
    TemperatureTarget,
    keyword_topic,
    sample_to_targets,
    word_count,
)
from hammerlot.llm.packing import tokenize_and_split, pack_pieces
from hammerlot.llm.substrings import remove_repeated_passages
from hammerlot.llm.top_k import quantize, top_inner_products
from hammerlot.llm.toxicity import fit_classifier, score_toxicity
from hammerlot.session import apply_runtime_defaults

MIXED_FRACTION = 0.6


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet`` without enforcing a schema."""
    apply_runtime_defaults(spark)
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def with_char_count(df: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the number of code points in ``text``."""
    return df.withColumn("n_chars", length("text").cast("long"))


def draw_training_mix(docs: DataFrame) -> DataFrame:
    """Sample `MIXED_FRACTION` of the words, downweighting large sources most and topics least."""
    dimensions = [
        (col("source"), TemperatureTarget(0.5)),
        (col("lang"), TemperatureTarget(0.7)),
        (keyword_topic(col("text")), TemperatureTarget(0.9)),
    ]
    return sample_to_targets(docs, dimensions, word_count(col("text")), MIXED_FRACTION)


def plan_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(docs).withColumn("ids", crc32("ids"))
    return pack_pieces(pieces.withColumnRenamed("ids", "ids_crc32"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict every document's languages using profiles trained on 75% of the documents."""
    docs = read_corpus_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions = identify_languages(docs, fit_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "mixture")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_corpus_table(spark, input_dir, "documents"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity using a classifier trained on 80% of the labels."""
    docs = read_corpus_table(spark, input_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_classifier(
        docs, read_corpus_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def training_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a training mix that is more balanced across sources, languages and topics."""
    return draw_training_mix(read_corpus_table(spark, input_dir, "documents"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other embeddings by inner product."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def deduplicated_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text after removing long passages found in earlier documents."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, input_dir, "documents"))
    removed_chars = expr(
        "aggregate(removed.length, 0L, (sum, n) -> sum + n) AS removed_chars"
    )
    return with_char_count(cleaned).select(
        "doc_id", "text", "n_chars", removed_chars, "removed"
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an order-sensitive fingerprint for each document."""
    docs = add_fingerprints(read_corpus_table(spark, input_dir, "documents"))
    return docs.select("doc_id", to_hex(col("signature")).alias("fingerprint"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document using a trigram model trained on 90% of the documents."""
    return score_texts(
        read_corpus_table(spark, input_dir, "documents"), learns=~in_fold(0, 10)
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512, 1,024 or 2,048 tokens."""
    return plan_sequences(read_corpus_table(spark, input_dir, "documents"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with main-content markup."""
    pages = read_corpus_table(spark, input_dir, "pages")
    extracted = with_char_count(extract_main_text(pages, fit_weights(pages)))
    return extracted.select("page_id", "url", "text", "n_chars")
