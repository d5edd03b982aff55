"""Language identification for texts that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams. A text is split into short
segments, each assumed to be monolingual, and expectation-maximisation (EM) estimates the mixture
proportions. Languages are added to a text's mixture greedily while the gain in log-likelihood
exceeds a penalty (based on Lui, Lau and Baldwin, "Automatic detection and language identification
of multilingual documents", 2014).
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.functions import arrow_udf

from hammerlot.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_in_row,
    get_bytes_and_offsets,
    row_indices,
    slice_batches,
)
from hammerlot.llm.steps import Batches, count_slots

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PENALTY = 6.0
ITERATIONS = 12

_SLOT_BITS = 17
_NGRAM_LENGTHS = (1, 2, 4)
_SEGMENT_BYTES = 32
_SEGMENTS_PER_STEP = 1 << 13
_PADDING = " " * (max(_NGRAM_LENGTHS) - 1)
# Weight of the cross-language mean in each profile, so no single n-gram can rule out a language.
_SMOOTHING = 0.02
# Digits, punctuation and control characters carry no language signal, so map them to spaces.
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_FOUR_BLANKS = np.array([0x20202020], np.uint32)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)
_PREDICTION_FIELDS = ["lang_pred", "score", "mixture"]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log-likelihood ratios of each n-gram slot against the cross-language mean."""

    languages: list[str]
    log_ratios: np.ndarray


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte window ending at each byte, and text offsets. Spaces separate the texts."""
    lowered = pc.utf8_lower(texts.cast(pa.string())).fill_null("")
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(lowered, _PADDING, "")
    )
    letters = np.concatenate([np.full(3, 32, np.uint8), _LETTERS_ONLY[data]])
    return np.ndarray(len(data), ">u4", letters, strides=(1,)), offsets


def _ngram_slots(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hash slot of every window's trailing n-gram."""
    windows = windows.astype(np.uint32)
    for length in _NGRAM_LENGTHS:
        hashed = (windows & np.uint32((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1)
        yield (hashed >> (32 - _SLOT_BITS)).astype(np.intp)


def fit_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows where either column is null or the label is `UNDETERMINED` are ignored. Duplicate rows are
    counted each time. Profiles take half a megabyte per language. Raises `ValueError` if there are
    more than `MAX_LANGUAGES` distinct labels.
    """
    train_df = labelled_docs.where(col("lang") != UNDETERMINED).select("lang", "text")
    label_rows = (
        train_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    labels = [row.lang for row in label_rows]

    def iter_profile_slots(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            windows, offsets = _byte_windows(batch["text"])
            lang_indices = pc.index_in(batch["lang"], pa.array(labels)).to_numpy()
            base_slot = np.repeat(lang_indices << _SLOT_BITS, np.diff(offsets))
            yield from (base_slot + slot for slot in _ngram_slots(windows))

    counts = count_slots(
        train_df, len(labels) << _SLOT_BITS, iter_profile_slots
    ).reshape(-1, 1 << _SLOT_BITS)
    counts[:, np.concatenate(list(_ngram_slots(_FOUR_BLANKS)))] = 0
    observed_langs = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_langs] / counts[observed_langs].sum(
        axis=1, keepdims=True
    )
    mean = frequencies.sum(axis=0) / max(len(observed_langs), 1)
    ratios = np.divide(frequencies, mean, out=np.ones_like(frequencies), where=mean > 0)
    log_ratios = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING).astype(np.float32)
    return LanguageProfiles([labels[i] for i in observed_langs], log_ratios)


def _segment_likelihoods(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihoods by language and segment, and the segment count of each text."""
    windows, offsets = _byte_windows(texts)
    n_segments = np.maximum(np.diff(offsets) // _SEGMENT_BYTES, 1)
    segment_offsets = lengths_to_offsets(n_segments)
    bounds = offsets[row_indices(segment_offsets)] + _SEGMENT_BYTES * positions_in_row(
        segment_offsets
    )
    bounds = np.append(bounds, len(windows))
    scores = np.zeros((len(log_ratios), segment_offsets[-1]))
    for start in range(0, segment_offsets[-1], _SEGMENTS_PER_STEP):
        chunk_bounds = bounds[start : start + _SEGMENTS_PER_STEP + 1]
        slots = list(_ngram_slots(windows[chunk_bounds[0] : chunk_bounds[-1]]))
        for lang_scores, profile in zip(scores, log_ratios, strict=True):
            byte_scores = sum(profile.take(slot) for slot in slots)
            lang_scores[start : start + len(chunk_bounds) - 1] = np.add.reduceat(
                byte_scores, chunk_bounds[:-1] - chunk_bounds[0]
            )
    # Each byte ends one n-gram of every length, so average over lengths to avoid overcounting.
    return (scores - scores.max(axis=0)) / len(_NGRAM_LENGTHS), n_segments


def _fit_proportions(
    likelihoods: np.ndarray,
    n_segments: np.ndarray,
    lang_mask: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``lang_mask`` languages; return per-text proportions and log-likelihoods."""
    starts = lengths_to_offsets(n_segments)[:-1]
    proportions = lang_mask / lang_mask.sum(axis=0)
    for _ in range(iterations):
        joint = likelihoods * np.repeat(proportions, n_segments, axis=1)
        proportions = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / n_segments
        )
    evidence = (likelihoods * np.repeat(proportions, n_segments, axis=1)).sum(axis=0)
    return proportions, np.add.reduceat(np.log(evidence), starts)


def _infer_mixtures(
    log_likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions by language and text, and each text's primary language confidence."""
    likelihoods = np.exp(log_likelihoods)
    monolingual_loglik = np.add.reduceat(
        log_likelihoods, lengths_to_offsets(n_segments)[:-1], axis=1
    )
    full_mixture, _ = _fit_proportions(
        likelihoods, n_segments, np.ones(monolingual_loglik.shape), iterations
    )
    rank = (-full_mixture).argsort(axis=0, kind="stable").argsort(axis=0)

    proportions = (rank == 0).astype(float)
    best_loglik = (monolingual_loglik * proportions).sum(axis=0)
    is_active = np.ones(len(n_segments), bool)
    for n_langs in range(2, len(rank) + 1):
        if not len(active := np.flatnonzero(is_active)):
            break
        active_likelihoods = likelihoods[:, np.repeat(is_active, n_segments)]
        candidate, loglik = _fit_proportions(
            active_likelihoods,
            n_segments[active],
            rank[:, active] < n_langs,
            iterations,
        )
        accepted = loglik - best_loglik[active] > penalty * np.log1p(n_segments[active])
        proportions[:, active[accepted]], best_loglik[active[accepted]] = (
            candidate[:, accepted],
            loglik[accepted],
        )
        is_active[active] = accepted

    primary_loglik = np.take_along_axis(
        monolingual_loglik, proportions.argmax(axis=0)[None], axis=0
    )
    alternative_odds = np.exp(np.minimum(monolingual_loglik - primary_loglik, 0)).sum(
        axis=0, where=proportions == 0
    )
    return proportions, np.minimum(proportions.max(axis=0), 1) / (1 + alternative_odds)


def _predict_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float, iterations: int
) -> pa.StructArray:
    proportions = np.zeros((1 + len(profiles.languages), len(texts)))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    valid_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    if profiles.languages and len(valid_indices):
        segments = _segment_likelihoods(texts.take(valid_indices), profiles.log_ratios)
        proportions[1:, valid_indices], scores[valid_indices] = _infer_mixtures(
            *segments, penalty, iterations
        )

    labels = pa.array([UNDETERMINED, *profiles.languages])
    text_indices, lang_indices = np.nonzero(proportions.T)
    lang_indices = lang_indices[
        np.lexsort((-proportions[lang_indices, text_indices], text_indices))
    ]
    components = pc.make_struct(
        labels.take(lang_indices),
        proportions[lang_indices, text_indices],
        field_names=["lang", "share"],
    )
    return pc.make_struct(
        labels.take(proportions.argmax(axis=0)),
        scores,
        to_list_array(
            components, lengths_to_offsets(np.count_nonzero(proportions, axis=0))
        ),
        field_names=_PREDICTION_FIELDS,
    )


def _prediction_column(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float, iterations: int
) -> Column:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf(_PREDICTION_SCHEMA)
    def language_mixture(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _predict_batch(
                    batch["text"], broadcast_profiles.value, penalty, iterations
                )
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and evaluate it twice.
    return language_mixture.asNondeterministic()("text")


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = PENALTY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Add language predictions for each row's full ``text``, overwriting same-named columns.

    ``mixture`` lists the detected languages by descending proportion, with ties broken
    alphabetically, and ``lang_pred`` is the first of them. ``score`` is its proportion, discounted
    when a language outside the mixture fits the text nearly as well. Each additional language must
    raise the log-likelihood by ``penalty`` times the logarithm of the text's length in segments.

    A text that is null or has no letters is `UNDETERMINED`, with score 0 and an empty mixture, as
    is every text if the profiles are empty. Rows are classified independently, without a shuffle.
    """
    predictions = docs.withColumn(
        "mixture", _prediction_column(docs, profiles, penalty, iterations)
    )
    return predictions.withColumns(
        {name: col("mixture")[name] for name in _PREDICTION_FIELDS}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with at least ``min_score``, and set ``lang``.

    Defaults to all languages in ``profiles``. Undetermined texts are dropped, and other columns
    are unchanged.
    """
    allowed_langs = profiles.languages if languages is None else list(languages)
    return (
        docs.withColumn("lang", _prediction_column(docs, profiles, PENALTY, ITERATIONS))
        .where(
            col("lang.lang_pred").isin(allowed_langs) & (col("lang.score") >= min_score)
        )
        .withColumn("lang", col("lang.lang_pred"))
    )
