"""Score texts with a distributed n-gram language model that is never loaded into one process.

Texts are stored in blocks of a few megabytes. For each n-gram length, a block's distinct n-grams
and their training counts are shuffled to shards by hash range, and the corpus-wide counts are
joined back to the block. A frequent word therefore costs one entry per block, and no n-gram is
pruned. Each block uses those counts to build and traverse its part of the automaton (see
`backoff_automaton`).

The model uses Jelinek-Mercer smoothing, with interpolation weights fitted by leave-one-out
likelihood on the training tokens.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from hammerlot.functions.rules import alias_columns
from hammerlot.llm.arrays import (
    to_binary_array,
    factorize_hashes,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_batches,
    run_start_mask,
    hash_words,
)
from hammerlot.llm.backoff_automaton import (
    END,
    N_BUCKETS,
    BackoffAutomaton,
    TokenBlock,
    CorpusSize,
    Ngrams,
    count_bucket,
    link_ngrams,
)
from hammerlot.llm.steps import Batches, count_slots, stored_steps
from hammerlot.operators.joins import union_by_name
from hammerlot.session import discard, materialize, shuffle_partitions

# Quantization grid for the gain: a token's likelihood ratio between a longer and a shorter context.
_GAIN_GRID = np.concatenate([[0], 2 ** np.arange(-16, 47.5, 0.5)])
_INTERPOLATION_WEIGHT_GRID = np.linspace(0, 0.99, 100)
_COUNT_OVERFLOW = 255

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, learns array<boolean>, lengths array<long>, "
    "vocabulary binary, tokens binary"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize and dictionary-encode the texts, returning one row per ``block``."""

    def tokenize_with_end_tokens(texts: pa.Array) -> np.ndarray:
        word_hashes, offsets = hash_words(texts)
        return np.insert(np.maximum(word_hashes, END + 1), offsets[1:], END)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, block_bytes):
            token_hashes = np.concatenate(
                [
                    tokenize_with_end_tokens(chunk["text"])
                    for chunk in slice_batches([batch])
                ]
            )
            vocabulary, tokens = factorize_hashes(token_hashes)
            list_offsets = [0, batch.num_rows]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                    "learns": pa.ListArray.from_arrays(list_offsets, batch["learns"]),
                    "lengths": [np.diff(np.flatnonzero(tokens == END), prepend=-1)],
                    "vocabulary": [vocabulary.tobytes()],
                    "tokens": [tokens.tobytes()],
                }
            )

    return docs.mapInArrow(encode_batches, _BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _decode_blocks(
    batches: Batches,
) -> Iterator[tuple[dict[str, pa.Scalar], TokenBlock]]:
    for batch in batches:
        for values in zip(*batch.columns, strict=True):
            row = dict(zip(batch.column_names, values, strict=True))
            is_training = row["learns"].values.to_numpy(zero_copy_only=False)
            vocabulary = np.frombuffer(row["vocabulary"].as_py(), np.uint64)
            tokens = np.frombuffer(row["tokens"].as_py(), np.int32)
            yield row, TokenBlock(
                vocabulary, tokens, np.repeat(is_training, row["lengths"].values)
            )


def _count_ngrams(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return corpus-wide n-gram ``counts`` per ``block`` and ``shard``, ordered by n-gram key.

    Each count takes one byte; counts that overflow are stored in ``large``. ``n_types`` sums to
    the number of distinct n-grams in the training data.
    """

    def emit_partial_counts(batches: Batches) -> Batches:
        for row, block in _decode_blocks(batches):
            if n == 1:
                keys = block.vocabulary
                train_indices = block.tokens[block.is_training]
            else:
                ngram_hashes, is_valid = next(islice(block.ngrams(), n - 1, None))
                keys, key_indices = factorize_hashes(ngram_hashes[is_valid])
                train_indices = key_indices[block.is_training[is_valid]]
            counts = np.bincount(train_indices, minlength=len(keys)).astype(np.int32)
            shard = ((keys >> 32) * n_shards >> 32).astype(np.int32)
            offsets = np.append(np.flatnonzero(run_start_mask(shard)), len(keys))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"], len(offsets) - 1),
                    "shard": shard[offsets[:-1]],
                    "keys": to_binary_array(keys, offsets),
                    "counts": to_binary_array(counts, offsets),
                }
            )

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        keys, offsets = get_bytes_and_offsets(partial_counts["keys"].combine_chunks())
        counts, _ = get_bytes_and_offsets(partial_counts["counts"].combine_chunks())
        _, key_indices = factorize_hashes(keys.view(np.uint64))
        totals = np.bincount(key_indices, counts.view(np.int32)).astype(np.int64)
        n_types = np.zeros(partial_counts.num_rows, np.int64)
        n_types[0] = np.count_nonzero(totals)
        capped_counts = np.minimum(totals, _COUNT_OVERFLOW).astype(np.uint8)[
            key_indices
        ]
        overflow_indices = np.flatnonzero(capped_counts == _COUNT_OVERFLOW)
        count_columns = {
            "counts": to_binary_array(capped_counts, offsets // 8),
            "large": to_binary_array(
                totals[key_indices[overflow_indices]],
                overflow_indices.searchsorted(offsets // 8),
            ),
            "n_types": n_types,
        }
        return pa.table(
            {name: partial_counts[name] for name in ("block", "shard")} | count_columns
        )

    return (
        blocks.mapInArrow(
            emit_partial_counts, "block long, shard int, keys binary, counts binary"
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            merge_partial_counts,
            "block long, shard int, counts binary, large binary, n_types long",
        )
        .withColumn("n", lit(n))
    )


def _with_counts(blocks: DataFrame, counts: list[DataFrame]) -> DataFrame:
    """Join each block to its counts as ``answers``: at most one per token and n-gram length."""
    n_partitions = shuffle_partitions(blocks.sparkSession)
    counts_by_block = (
        union_by_name(counts)
        .repartition(n_partitions, "block")
        .groupBy("block")
        .agg(
            *alias_columns(
                answers="sort_array(collect_list(struct(n, shard, counts, large)))"
            )
        )
    )
    return blocks.repartition(n_partitions, "block").join(
        counts_by_block.hint("merge"), "block"
    )


def _levels(row: dict[str, pa.Scalar], block: TokenBlock, order: int) -> list[Ngrams]:
    shard_counts = row["answers"].values
    capped_counts, offsets = get_bytes_and_offsets(shard_counts.field("counts"))
    counts = capped_counts.astype(np.int64)
    counts[capped_counts == _COUNT_OVERFLOW] = get_bytes_and_offsets(
        shard_counts.field("large")
    )[0].view(np.int64)
    split_points = offsets[
        shard_counts.field("n").to_numpy().searchsorted(np.arange(2, order + 1))
    ]
    return link_ngrams(block, np.split(counts, split_points))


def _fit_interpolation_weights(
    blocks_with_counts: DataFrame, corpus: CorpusSize, order: int
) -> np.ndarray:
    """Fit the weights that maximise the leave-one-out likelihood of the training tokens.

    Tokens are aggregated into a histogram by n-gram length, context count and gain from that
    context, which are sufficient statistics for the likelihood.
    """

    def iter_histogram_slots(batches: Batches) -> Iterator[np.ndarray]:
        for row, block in _decode_blocks(batches):
            levels = _levels(row, block, order)
            leave_one_out_counts = [
                np.maximum(level.counts - 1, 0).astype(np.float32) for level in levels
            ]
            probability = corpus.word_probability(leave_one_out_counts[0])
            for step, ngrams in enumerate(levels[1:]):
                context_counts = leave_one_out_counts[step][ngrams.context]
                backoff_prob = probability[ngrams.suffix]
                frequency = leave_one_out_counts[step + 1] / np.maximum(
                    context_counts, 1
                )
                gain = (
                    np.clip(frequency / backoff_prob, _GAIN_GRID[1], _GAIN_GRID[-1])
                    / _GAIN_GRID[1]
                )
                gain_bin = np.where(frequency > 0, 1.5 + 2 * np.log2(gain), 0).astype(
                    np.int32
                )
                slot = (step * N_BUCKETS + count_bucket(context_counts)) * len(
                    _GAIN_GRID
                ) + gain_bin
                yield slot[ngrams.trained]
                # Weights are not fitted yet, so the baseline for longer contexts uses equal ones.
                probability = (frequency + backoff_prob) / 2

    shape = (order - 1, N_BUCKETS, len(_GAIN_GRID))
    histogram = count_slots(
        blocks_with_counts, int(np.prod(shape)), iter_histogram_slots
    ).reshape(shape)
    log_likelihoods = histogram @ np.log1p(
        np.outer(_GAIN_GRID - 1, _INTERPOLATION_WEIGHT_GRID)
    )
    return _INTERPOLATION_WEIGHT_GRID[log_likelihoods.argmax(axis=2)]


def _score_blocks(
    blocks_with_counts: DataFrame, corpus: CorpusSize, weights: np.ndarray
) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        for row, block in _decode_blocks(batches):
            levels = _levels(row, block, len(weights) + 1)
            automaton = BackoffAutomaton(levels, corpus, weights)
            tokens = block.tokens
            starts = lengths_to_offsets(row["lengths"].values.to_numpy())[:-1]
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "held_out": ~block.is_training[starts],
                    "n_tokens": row["lengths"].values,
                    "n_known": np.add.reduceat(
                        (levels[0].counts > 0)[tokens], starts, dtype=int
                    ),
                    "train_tokens": np.full(len(starts), corpus.n_tokens),
                    "base_score": np.add.reduceat(
                        automaton.word_log_probabilities(tokens), starts
                    ),
                    "score": np.add.reduceat(
                        automaton.log_probabilities(tokens), starts
                    ),
                }
            )

    return blocks_with_counts.mapInArrow(score_batches, _SCORES_SCHEMA)


def score_texts(
    docs: DataFrame,
    learns: Column,
    order: int = 3,
    trust: float | None = None,
    block_bytes: int = 1 << 21,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Train an n-gram model of ``order`` on the rows where ``learns`` is true, and score every row.

    Each text is tokenized into words, with A-Z lowercased, followed by an end token. Each output
    row contains ``doc_id``; ``held_out``, the negation of ``learns``; ``n_tokens``; ``n_known``,
    the number of its tokens seen in training; ``train_tokens``, the total number of training
    tokens; and its log10 probability under the unigram model (``base_score``) and the full model
    (``score``).

    ``trust``, in [0, 1), sets a fixed interpolation weight for every context instead of fitting
    the weights. ``block_bytes`` and ``shard_tokens`` limit per-task memory and do not affect the
    result. Words and n-grams are identified by 64-bit hashes.

    A null text is treated as empty and a null ``learns`` as false. Duplicate rows are counted and
    scored separately. Ids are only passed through, and other columns are ignored. Without training
    rows all scores are 0, because every token maps to the unknown token.
    """
    if order < 1 or not 0 <= (trust or 0) < 1:
        raise ValueError("order must be positive, and trust from 0 to below 1.")
    spark = docs.sparkSession
    input_df = docs.select(
        col("doc_id").cast("long"), "text", coalesce(learns, lit(False)).alias("learns")
    )
    with stored_steps(spark):
        blocks = materialize(_encode_blocks(input_df, block_bytes), "zstd")
        n_tokens, n_train_tokens = (
            blocks.selectExpr("inline(arrays_zip(learns, lengths))")
            .selectExpr("nvl(sum(lengths), 0)", "nvl(sum(if(learns, lengths, 0)), 0)")
            .first()
        )
        n_shards = max(-(-n_tokens // shard_tokens), shuffle_partitions(spark))
        counts = [
            materialize(_count_ngrams(blocks, n, n_shards), "zstd")
            for n in range(order, 0, -1)
        ]
        corpus = CorpusSize(
            n_train_tokens, counts[-1].selectExpr("nvl(sum(n_types), 0)").first()[0]
        )
        if trust is None:
            weights = _fit_interpolation_weights(
                _with_counts(blocks, counts), corpus, order
            )
        else:
            weights = np.tile(trust * (np.arange(N_BUCKETS) > 0), (order - 1, 1))
        scores = materialize(
            _score_blocks(_with_counts(blocks, counts), corpus, weights)
        )
        discard(blocks, *counts)
        return scores
