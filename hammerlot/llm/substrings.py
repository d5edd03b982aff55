"""Cross-document passage deduplication using content-defined chunking.

1. Compute a rolling gear hash over each text's bytes and place chunk boundaries at its local
   minima. Boundaries depend only on nearby content, so a passage produces the same chunks
   regardless of its position or any text inserted before it.
2. Group chunks by digest. A passage can only be a duplicate if every chunk inside it also occurs in
   another document, which filters out most of the corpus.
3. Verify the remaining candidates at word level, since passages rarely align with chunk boundaries
   and their chunks may match different documents. Chunks that start the same passages are
   deduplicated first, so a large group of copies is verified only once.

Comparing chunks and passages by their 64-bit digests is the only approximation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hammerlot.functions.rules import alias_columns
from hammerlot.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    non_whitespace_mask,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    get_bytes_and_offsets,
    row_indices,
    find_true_runs,
    slice_batches,
    hash_spans,
    run_start_mask,
)
from hammerlot.llm.steps import Batches, hint_shuffle_hash, stored_steps
from hammerlot.operators.joins import lookup
from hammerlot.session import discard, materialize

MIN_WORDS = 50

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
# A boundary is the minimum hash within this many bytes on either side. Chunks average twice this.
_RADIUS = 16
# Number of preceding bytes that affect a boundary. Each hash also covers the previous 15 bytes.
_LOOK_BACK = _RADIUS + 15
# Force a boundary at this length, since a continuously repeated word has no local minimum. At most
# 64 words can start in a chunk, so their positions fit in a 64-bit mask.
_MAX_CHUNK_BYTES = 127

_CANDIDATES_SCHEMA = "doc_id long, version long, word int, passages array<long>"
_CLEANED_SCHEMA = (
    "text string, removed array<struct<start: long, length: long, source_id: long>>"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``hash = 2 * hash + GEAR[byte]`` at each byte.

    The hash is 16 bits wide, so older bytes are shifted out.
    """
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundary offsets for all texts in ``data``."""
    hashes = gear_hashes(data)
    window_min, width = hashes, 1
    while width < _RADIUS:
        window_min = np.minimum(window_min[width:], window_min[:-width])
        width = 2 * width
    interior = hashes[_RADIUS:-_RADIUS]
    is_local_min = (interior < window_min[: len(interior)]) & (
        interior <= window_min[_RADIUS + 1 :]
    )
    cut_points = np.flatnonzero(is_local_min) + _RADIUS
    # Skip cut points near either end of a text, since they depend on adjacent texts in the batch.
    doc_idx = np.searchsorted(offsets, cut_points, side="right") - 1
    is_valid = (cut_points - offsets[doc_idx] >= _LOOK_BACK) & (
        offsets[doc_idx + 1] - cut_points > _RADIUS
    )
    bounds = np.sort(np.concatenate([cut_points[is_valid], offsets]))
    split_offsets = lengths_to_offsets(-(-np.diff(bounds) // _MAX_CHUNK_BYTES))
    return np.append(
        bounds[row_indices(split_offsets)]
        + _MAX_CHUNK_BYTES * positions_in_row(split_offsets),
        len(data),
    )


def _collapse_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with each whitespace run collapsed to one space."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = ~non_whitespace_mask(data)
    extra_spaces = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    data = np.where(is_space, np.uint8(ord(" ")), data)
    return np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)


def chunks(docs: DataFrame, with_repeats: bool = True) -> DataFrame:
    """Split each text into chunks and return their ``start``, ``length`` and ``digest``.

    Offsets and lengths are in UTF-8 bytes after collapsing each whitespace run to one space. If
    ``with_repeats`` is false, only a chunk's first occurrence within each text is returned.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            data, offsets = _collapse_whitespace(batch["text"])
            bounds = chunk_bounds(data, offsets)
            doc_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
            digests = hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64)
            result = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": (bounds[:-1] - offsets[doc_idx]).astype(np.int32),
                    "length": np.diff(bounds).astype(np.int32),
                    "digest": digests,
                }
            )
            yield (
                result
                if with_repeats
                else result.take(np.unique_all(digests + doc_idx).indices)
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, start int, length int, digest long"
    )


def _find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return the ``starts`` of each document's chunks that also occur in another row."""
    digest_counts = chunks(docs, with_repeats=False).groupBy("digest").count()
    duplicate_digests = materialize(digest_counts.where("count > 1").select("digest"))
    duplicate_chunks = materialize(
        chunks(docs)
        .join(hint_shuffle_hash(duplicate_digests), "digest", "left_semi")
        .groupBy("doc_id")
        .agg(*alias_columns(starts="collect_set(start)"))
    )
    discard(duplicate_digests)
    return duplicate_chunks


def _passage_digests(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a digest for each sliding window of ``n_words`` word hashes."""
    width = 1
    while step := min(width, n_words - width):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width = width + step
    return hashes


def _unique_chunk_mask(
    bounds: np.ndarray, offsets: np.ndarray, duplicate_starts: pa.Array
) -> np.ndarray:
    """Return a mask of the chunks that prove their surrounding text is in no other document."""
    doc_idx = row_indices(
        lengths_to_offsets(duplicate_starts.value_lengths().fill_null(0).to_numpy())
    )
    starts = offsets[doc_idx] + duplicate_starts.flatten().to_numpy()
    is_unique = np.isin(bounds[:-1], starts, invert=True)
    # After a boundary forced by the length limit, other documents may chunk this text differently.
    is_unique[1:] &= np.diff(bounds)[:-1] < _MAX_CHUNK_BYTES
    return is_unique


def _find_candidate_passages(
    docs: DataFrame, duplicate_chunks: DataFrame, n_words: int
) -> DataFrame:
    """Return the passages of ``n_words`` that contain no unique chunk, grouped by starting chunk.

    In each row, ``passages`` holds the digests of the passages that start at consecutive words from
    index ``word``. ``version`` distinguishes different texts with the same id.
    """

    def generate_candidates(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            data, offsets = _collapse_whitespace(batch["text"])
            starts, ends = find_true_runs(non_whitespace_mask(data), offsets)
            word_offsets = starts.searchsorted(offsets)
            doc_idx = row_indices(word_offsets)
            digests = _passage_digests(hash_spans(data, starts, ends), n_words).view(
                np.int64
            )
            word_idx = np.flatnonzero(doc_idx[: len(digests)] == doc_idx[n_words - 1 :])

            # A passage contains a chunk only if it covers every byte that affects its boundaries.
            bounds = chunk_bounds(data, offsets)
            is_unique = _unique_chunk_mask(bounds, offsets, batch["starts"])
            next_unique_idx = bounds[:-1][is_unique].searchsorted(
                starts[word_idx] + _LOOK_BACK
            )
            max_end = (
                np.append(bounds[1:][is_unique], len(data))[next_unique_idx] + _RADIUS
            )
            word_idx = word_idx[max_end >= ends[word_idx + n_words - 1]]

            chunk_idx = bounds.searchsorted(starts[word_idx], side="right")
            run_starts = np.flatnonzero(
                run_start_mask(chunk_idx)
                | run_start_mask(word_idx - np.arange(len(word_idx)))
            )
            row_idx = doc_idx[word_idx[run_starts]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "version": batch["version"].take(row_idx),
                    "word": (word_idx[run_starts] - word_offsets[row_idx]).astype(
                        np.int32
                    ),
                    "passages": to_list_array(
                        digests[word_idx], np.append(run_starts, len(word_idx))
                    ),
                }
            )

    joined = docs.join(hint_shuffle_hash(duplicate_chunks), "doc_id", "left")
    candidates = joined.withColumn("version", xxhash64("text")).mapInArrow(
        generate_candidates, _CANDIDATES_SCHEMA
    )
    return candidates.withColumn("digest", xxhash64("passages"))


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Find the first document that contains each candidate passage.

    Returns one row per ``digest`` and ``source_id``, where ``places`` is a bitmask of the passages
    that first occur in that source. Passages found in only one document are excluded.
    """
    distinct_candidates = materialize(
        candidates.groupBy("digest").agg(
            *alias_columns(
                earliest="min(doc_id)",
                latest="max(doc_id)",
                passages="any_value(passages)",
            )
        )
    )
    passages = distinct_candidates.selectExpr(
        "*", "posexplode(passages) AS (place, passage)"
    )
    duplicate_passages = (
        passages.groupBy("passage")
        .agg(*alias_columns(source_id="min(earliest)", last_id="max(latest)"))
        .where("source_id < last_id")
    )
    first_occurrences = materialize(
        lookup(passages, hint_shuffle_hash(duplicate_passages), "passage")
        .groupBy("digest", "source_id")
        .agg(*alias_columns(places="bit_or(shiftleft(1L, place))"))
    )
    discard(distinct_candidates)
    return first_occurrences


def _find_repeated_passages(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Collect each text's passages that also occur in an earlier document.

    The size of each collected set is bounded by the text's word count.
    """
    return (
        candidates.join(hint_shuffle_hash(first_occurrences), "digest")
        .where("source_id < doc_id")
        .groupBy("doc_id", "version")
        .agg(*alias_columns(removed="collect_set(struct(word, places, source_id))"))
    )


def _merge_spans(text: bytes, duplicates: pa.StructArray, n_words: int) -> np.ndarray:
    """Merge overlapping or adjacent passages into (start byte, end byte, first source id) spans."""
    first_word, bitmasks, source_ids = (
        field.to_numpy() for field in duplicates.flatten()
    )
    bits = np.unpackbits(bitmasks.view(np.uint8), bitorder="little")
    entry_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    word_idx, order = np.unique(first_word[entry_idx] + bit_idx, return_index=True)
    run_starts = np.flatnonzero(np.diff(word_idx, prepend=-n_words - 1) > n_words)
    last_words = word_idx[np.roll(run_starts, -1) - 1] + n_words - 1

    starts, ends = find_true_runs(
        non_whitespace_mask(np.frombuffer(text, np.uint8)), np.array([0, len(text)])
    )
    starts[0], ends[-1] = 0, len(text)
    return np.column_stack(
        [
            starts[word_idx[run_starts]],
            ends[last_words],
            source_ids[entry_idx[order[run_starts]]],
        ]
    )


def _remove_spans(text: bytes, duplicates: pa.StructArray, n_words: int) -> dict:
    """Return ``text`` without its ``duplicates``, along with the removed spans in code points."""
    segments = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end, source_id in _merge_spans(text, duplicates, n_words).tolist():
        segments.append(text[byte_offset:start].decode(errors="replace"))
        length = len(text[start:end].decode(errors="replace"))
        byte_offset = end
        char_offset = char_offset + len(segments[-1]) + length
        removed.append(
            {"start": char_offset - length, "length": length, "source_id": source_id}
        )
    return {
        "text": "".join([*segments, text[byte_offset:].decode(errors="replace")]),
        "removed": removed,
    }


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from ``text`` all passages of ``min_words`` or more that occur in an earlier document.

    Documents are ordered by ``doc_id``, so the first occurrence is always kept. Spans are removed
    at word boundaries. Matching is case-sensitive but ignores the type and amount of whitespace.

    Returns all input rows and columns plus ``removed``, which overwrites any existing column of
    that name. It lists each removed span's ``start`` and ``length`` in code points, and the
    ``source_id`` of the first document containing the start of the span. A fully duplicated text
    becomes empty. Null texts, rows with a null id and texts with only internal repetition are
    unchanged. Rows that share an id count as one document and are not deduplicated against each
    other.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    docs_with_id = docs.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    with stored_steps(docs.sparkSession):
        duplicate_chunks = _find_duplicate_chunks(docs_with_id)
        candidates = materialize(
            _find_candidate_passages(docs_with_id, duplicate_chunks, min_words)
        )
        discard(duplicate_chunks)
        first_occurrences = _find_first_occurrences(candidates)
        duplicates = materialize(_find_repeated_passages(candidates, first_occurrences))
        discard(candidates, first_occurrences)
    cleaned_type = to_arrow_type(DataType.fromDDL(_CLEANED_SCHEMA))

    @arrow_udf(_CLEANED_SCHEMA)
    def remove_passages(texts: pa.Array, passage_lists: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            (passages.values for passages in passage_lists),
            strict=True,
        )
        unchanged = {"text": None, "removed": []}
        cleaned = [
            _remove_spans(text, passages, min_words) if text else unchanged
            for text, passages in rows
        ]
        return pa.array(cleaned, cleaned_type)

    text_to_clean = when(col("removed").isNotNull(), col("text").cast("binary"))
    # Mark the UDF nondeterministic, or Spark would copy it into a filter on its result and
    # evaluate it twice.
    cleaned = remove_passages.asNondeterministic()(text_to_clean, "removed")
    docs = docs.drop("removed")
    join_condition = [
        docs["doc_id"] == duplicates["doc_id"],
        xxhash64(docs["text"]) == duplicates["version"],
    ]
    return (
        docs.join(hint_shuffle_hash(duplicates), join_condition, "left")
        .drop(duplicates["doc_id"], duplicates["version"])
        .withColumn("removed", cleaned)
        .withColumns(
            {
                "text": coalesce("removed.text", "text"),
                "removed": col("removed.removed"),
            }
        )
    )
