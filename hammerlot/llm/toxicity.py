"""A toxicity classifier trained to be invariant to the identity group a text mentions.

The model is a logistic regression on length-normalized counts of hashed words and stems. Abuse
often targets a few groups, so a naive classifier learns to flag the group names themselves. To
counter this, each labelled sentence with an identity term is paired with counterfactuals that
substitute other terms, and score differences within a pair are penalised (Garg et al.,
"Counterfactual fairness in text classification through robustness", 2019).

The penalty needs no custom optimizer. A pair's feature difference is added to the training rows
twice, once with each sign; the two losses sum to ``2 * log(2 * cosh(d / 2))``, a smooth absolute
value of the difference ``d`` between the pair's logits.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hammerlot.llm.arrays import (
    to_list_array,
    mix64,
    get_bytes_and_offsets,
    row_indices,
    find_true_runs,
    slice_batches,
    hash_spans,
    run_start_mask,
)
from hammerlot.llm.steps import Batches, count_slots, stored_steps
from hammerlot.session import discard, materialize, materialize_with_metrics

# Groups of terms that are interchangeable without affecting a sentence's toxicity.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("mexican", "chinese", "indian", "american", "nigerian", "german"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "elderly", "young"),
    ("woman", "man"),
    ("women", "men"),
)

_SLOT_BITS = 21
_N_SLOTS = 1 << _SLOT_BITS
_STEM_BYTES = (5, 7)
# Term frequencies are per this many words. Also added to each text's length to smooth short texts.
_SPAN_WORDS = 100
# Feature selection threshold: association with the toxic class, in standard deviations.
_MIN_EVIDENCE = 2.3
_PRIOR_TEXTS = 4
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_SENTENCE_END = re.compile(r"[.!?\n]")
_MAX_SENTENCE_REACH = 500

_EXAMPLES_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", "double")
    .add("weight", "double")
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fixed-size hashed feature weights (8 MB) and the bias, which is the logit of empty text."""

    weights: np.ndarray
    bias: float


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash slot of each word and stem, and each text's length norm."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    is_letter = _IS_LETTER[data]
    # These UTF-8 lead bytes start Latin-1 symbols and typographic quotes, dashes and spaces.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = (
            False
        )
    starts, ends = find_true_runs(is_letter, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    text_idx = [row_indices(word_offsets)]
    hashes = [hash_spans(data, starts, ends)]
    for length in _STEM_BYTES:
        stem_idx = np.flatnonzero(ends - starts >= length)
        text_idx.append(text_idx[0][stem_idx])
        hashes.append(
            mix64(hash_spans(data, starts[stem_idx], starts[stem_idx] + length))
        )
    slots = (np.concatenate(hashes) >> (64 - _SLOT_BITS)).view(np.int64)
    return (
        np.concatenate(text_idx),
        slots,
        _SPAN_WORDS / (np.diff(word_offsets) + _SPAN_WORDS),
    )


def _feature_scales(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's association with the toxic class, or 0 if it is not significant.

    Scaling features by this lets a few hundred labels identify the informative words (based on
    Wang and Manning, "Baselines and bigrams", 2012).
    """

    def extract_class_slots(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            text_idx, slots, _ = _extract_features(batch["text"])
            flat_idx = np.sort(text_idx * _N_SLOTS + slots)
            text_idx, slots = np.divmod(flat_idx[run_start_mask(flat_idx)], _N_SLOTS)
            yield batch["label"].to_numpy().astype(np.int64)[
                text_idx
            ] * _N_SLOTS + slots

    counts = count_slots(labelled, 2 * _N_SLOTS, extract_class_slots).reshape(2, -1)
    scales = np.zeros(_N_SLOTS, np.float32)
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    toxic_slots = np.flatnonzero(counts[1] > priors[1] * counts.sum(axis=0))
    counts = counts[:, toxic_slots]
    g_test_terms = counts * np.log(
        np.maximum(counts, 1) / (priors * counts.sum(axis=0))
    )
    z_scores = np.sqrt(np.abs(2 * g_test_terms.sum(axis=0)))
    log_clean, log_toxic = np.log(counts / priors + _PRIOR_TEXTS)
    scales[toxic_slots] = np.sqrt(np.maximum(z_scores - _MIN_EVIDENCE, 0)) * (
        log_toxic - log_clean
    )
    return scales


def _term_pattern(groups: Sequence[Sequence[str]]) -> str:
    return rf"\b(?:{'|'.join(re.escape(term) for group in groups for term in group)})\b"


def generate_counterfactuals(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (original, counterfactual) sentence pairs for each identity term in ``text``.

    A substitution changes the same features wherever it occurs, so only the first mention is used.
    """
    text, seen = text.lower(), set()
    for mention in re.finditer(_term_pattern(groups), text):
        if (term := mention[0]) not in seen:
            seen.add(term)
            start, end = mention.span()
            prefix = _SENTENCE_END.split(
                text[max(start - _MAX_SENTENCE_REACH, 0) : start]
            )[-1]
            suffix = _SENTENCE_END.split(text[end : end + _MAX_SENTENCE_REACH])[0]
            substitutes = (
                other for group in groups if term in group for other in group
            )
            yield from (
                (prefix + term + suffix, prefix + s + suffix)
                for s in substitutes
                if s != term
            )


def _to_sparse_vectors(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, shape: tuple
) -> pa.Array:
    """Build Spark ML sparse vectors from coordinate (COO) entries, summing duplicates."""
    n_rows, n_cols = shape
    flat_idx, inverse = np.unique(row_idx * n_cols + col_idx, return_inverse=True)
    offsets = np.searchsorted(flat_idx, np.arange(n_rows + 1) * n_cols)
    fields = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_cols, np.int32),
        to_list_array((flat_idx % n_cols).astype(np.int32), offsets),
        to_list_array(np.bincount(inverse, values).astype(float), offsets),
    ]
    vector_type = to_arrow_schema(_EXAMPLES_SCHEMA).field("features").type
    return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)


def _build_examples(
    labelled: DataFrame,
    scales: np.ndarray,
    groups: Sequence[Sequence[str]],
    fairness: float,
) -> DataFrame:
    """Build the training rows. Feature 0 is the bias, which cancels out in a pair's difference.

    Spark ignores a constant feature, so non-toxic texts are negated and given label 1, which
    yields the same loss.
    """
    broadcast_scales = labelled.sparkSession.sparkContext.broadcast(
        (scales, np.flatnonzero(scales))
    )
    n_features = np.count_nonzero(scales) + 1
    schema = to_arrow_schema(_EXAMPLES_SCHEMA)

    def build_entries(texts: pa.Array, signs: np.ndarray) -> list[np.ndarray]:
        slot_scales, used_slots = broadcast_scales.value
        text_idx, slots, length_norms = _extract_features(texts)
        text_idx = text_idx[slot_scales[slots] > 0]
        slots = slots[slot_scales[slots] > 0]
        return [
            np.concatenate([np.arange(len(texts)), text_idx]),
            np.concatenate(
                [np.zeros(len(texts), int), used_slots.searchsorted(slots) + 1]
            ),
            np.concatenate(
                [signs, (signs * length_norms)[text_idx] * slot_scales[slots]]
            ),
        ]

    def build_batch(
        weight: float, *terms: tuple[pa.Array, np.ndarray]
    ) -> pa.RecordBatch:
        n_rows = len(terms[0][0])
        parts = zip(*(build_entries(*term) for term in terms), strict=True)
        vectors = _to_sparse_vectors(*map(np.concatenate, parts), (n_rows, n_features))
        return pa.record_batch(
            [vectors, np.ones(n_rows), np.full(n_rows, weight, float)], schema
        )

    def generate_examples(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = batch["text"]
            yield build_batch(1, (texts, 2 * batch["label"].to_numpy() - 1))
            if not (fairness and groups):
                continue
            has_identity_term = pc.match_substring_regex(
                texts, _term_pattern(groups), ignore_case=True
            )
            matched_texts = texts.filter(has_identity_term).to_pylist()
            if pairs := [
                pair
                for text in matched_texts
                for pair in generate_counterfactuals(text, groups)
            ]:
                originals, counterfactuals = map(
                    pa.array, zip(*pairs, *pairs, strict=True)
                )
                signs = np.repeat([1, -1], len(pairs))
                yield build_batch(
                    fairness, (originals, signs), (counterfactuals, -signs)
                )

    return labelled.mapInArrow(generate_examples, _EXAMPLES_SCHEMA)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    fairness: float = 2.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    ridge: float = 0.2,
    iterations: int = 50,
) -> ToxicityModel:
    """Fit ``labels.toxic`` (0 or 1) on the full ``text`` of ``docs``, joined on ``doc_id``.

    At most ``max_labelled`` labels are sampled by id hash. This bounds the broadcast size, so the
    texts are never shuffled. ``fairness`` is the weight of a counterfactual pair relative to a
    labelled text; 0 disables the pairs.

    Null labels and ids are ignored, conflicting labels resolve to toxic, ``docs`` is not
    deduplicated and null texts are treated as empty. If either class has no examples, the model
    scores every text at the smoothed toxic rate, which is below 0.5 if no label is toxic.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    with stored_steps(docs.sparkSession):
        labelled, counts = materialize_with_metrics(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .drop("doc_id"),
            texts=count("*"),
            toxic=count_if(col("label") == 1),
        )
    weights = np.zeros(_N_SLOTS, np.float32)
    if counts["toxic"] in (0, counts["texts"]):
        discard(labelled)
        return ToxicityModel(
            weights,
            np.log((counts["toxic"] + 0.5) / (counts["texts"] - counts["toxic"] + 1)),
        )

    scales = _feature_scales(labelled)
    examples = materialize(_build_examples(labelled, scales, identity_terms, fairness))
    regression = LogisticRegression(
        weightCol="weight",
        regParam=ridge / examples.agg(F.sum("weight")).first()[0],
        maxIter=iterations,
        fitIntercept=False,
        standardization=False,
    )
    coefficients = regression.fit(examples).coefficients.toArray()
    discard(labelled, examples)
    weights[scales > 0] = coefficients[1:] * scales[scales > 0]
    return ToxicityModel(weights, coefficients[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` (0 to 1) for each full ``text`` and ``predicted`` (1 if >= 0.5, else 0).

    Existing columns with these names are overwritten. Rows are scored independently, without a
    shuffle. Null or empty texts are scored from the model's bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_logits(texts: pa.Array) -> np.ndarray:
        text_idx, slots, length_norms = _extract_features(texts)
        return broadcast_model.value.bias + length_norms * np.bincount(
            text_idx, broadcast_model.value.weights[slots], len(texts)
        )

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        logits = [
            compute_logits(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

    scored = docs.withColumn("score", predict_toxicity("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
