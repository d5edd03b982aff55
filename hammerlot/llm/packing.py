"""Hierarchical packing of documents into training sequences of several context sizes.

Each document piece is assigned to the smallest context tier that fits it. Tiers are packed from
longest to shortest, and gaps in long windows are filled with pieces from shorter tiers. Sequences
within a tier are then grouped by attention cost to balance the load across the devices in a
training step (Yao et al., "Hierarchical balance packing", 2025).

Pieces are randomly partitioned into shards of bounded size, and each task packs one shard at a
time. A shard has enough pieces of every length to fill nearly all windows exactly.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from hammerlot.functions.rules import alias_columns
from hammerlot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
    slice_batches,
)
from hammerlot.llm.steps import Batches, stored_steps
from hammerlot.llm.tokens import shared_encoder
from hammerlot.session import (
    apply_runtime_defaults,
    materialize_with_count,
    shuffle_partitions,
)

TIERS = (512, 1024, 2048)
END_OF_TEXT = 1
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PLACEMENT_COLUMNS = ["sequence_id", "offset", "context", "step_group"]
# Sequence and step group ids hold the shard id in the high bits and a local index in the low bits.
_SHARD_SHIFT = 24


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = TIERS[-1],
    eos_token_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and split every ``max_tokens``.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` in tokens, its token
    ``ids`` as little-endian uint32 values, and the document's token count ``doc_tokens``. Null or
    empty text yields a single piece containing only ``eos_token_id``. Document ids are passed
    through, rows are not deduplicated, and other columns are ignored.

    ``tokenizer_file`` is read on the driver. It defaults to `DEFAULT_TOKENIZER` in the directory
    given by the ``TOKENIZER_DIR`` environment variable.
    """
    apply_runtime_defaults(docs.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in slice_batches(batches, 1 << 22):
            token_ids, offsets = shared_encoder(tokenizer_json.value).encode(
                batch["text"]
            )
            doc_tokens = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_tokens // max_tokens))
            doc_idx = row_indices(piece_offsets)
            starts = max_tokens * positions_in_row(piece_offsets)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(lengths),
                    ),
                    "doc_tokens": doc_tokens[doc_idx],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


class _PiecePool:
    """A shard's unassigned pieces, indexed by length."""

    def __init__(self, lengths: np.ndarray, max_length: int):
        self._counts = np.bincount(lengths, minlength=max_length + 1)
        self._pieces, self._first = lengths.argsort(kind="stable"), lengths_to_offsets(
            self._counts
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        return self._pieces[self._first[length] + self._counts[length]]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(self._counts[: limit + 1].nonzero()[0][-1:].sum())

    def exact_fill(self, gap: int) -> list[int] | None:
        """Return the lengths of at most two available pieces that sum to ``gap``, or None."""
        if gap == 0 or self._counts[gap]:
            return [gap] if gap else []
        pair_counts = np.minimum(self._counts[: gap + 1], self._counts[gap::-1])[
            : gap // 2 + 1
        ]
        if gap % 2 == 0:
            pair_counts[-1] //= 2
        # Prefer the most balanced pair to save very short pieces, as only they can fill small gaps.
        shorter_lengths = pair_counts.nonzero()[0]
        return (
            [int(gap - shorter_lengths[-1]), int(shorter_lengths[-1])]
            if len(shorter_lengths)
            else None
        )


def _pack_windows(
    lengths: np.ndarray, tiers: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the context size and piece indices of each packed sequence.

    A window that cannot be filled exactly moves up a tier, so only the longest context is padded.
    """
    pool = _PiecePool(lengths, tiers[-1])
    while used_tokens := pool.longest(tiers[-1]):
        pieces = [pool.take(used_tokens)]
        while True:
            fills = (
                (size, pool.exact_fill(size - used_tokens))
                for size in tiers
                if size >= used_tokens
            )
            context, fill = next(
                (f for f in fills if f[1] is not None), (tiers[-1], None)
            )
            if fill is not None or not (length := pool.longest(context - used_tokens)):
                break
            pieces.append(pool.take(length))
            used_tokens += length
        yield context, [*pieces, *map(pool.take, fill or [])]


def _assign_step_groups(
    contexts: np.ndarray, costs: np.ndarray, group_size: int
) -> np.ndarray:
    """Assign ids to groups of up to ``group_size`` sequences of equal context and similar cost."""
    order = np.lexsort((costs, contexts))
    rank_in_tier = positions_in_row(
        lengths_to_offsets(np.unique(contexts, return_counts=True)[1])
    )
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(rank_in_tier % group_size == 0) - 1
    return group_ids


def pack_pieces(
    pieces: DataFrame,
    tiers: Sequence[int] = TIERS,
    group_size: int = 8,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Bin-pack pieces by ``length`` into sequences with the context sizes in ``tiers``.

    Keeps all input columns and adds or overwrites four: ``sequence_id``; the piece's ``offset`` in
    the sequence, contiguous from 0; the sequence's ``context`` size; and its ``step_group``. A step
    group has ``group_size`` sequences of the same context size, with at most one partial group per
    shard and tier. Only sequences in the longest tier can be underfilled. Duplicate pieces are all
    packed, and a length below 1 or above the longest context raises an error.
    """
    tiers, pieces = sorted(tiers), pieces.drop(*_PLACEMENT_COLUMNS)
    if not 0 < shard_pieces <= 1 << _SHARD_SHIFT - 2 or group_size < 1:
        raise ValueError(
            "shard_pieces must be from 1 to four million, and group_size positive."
        )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(shard.sort_by("draw")["piece"])
        lengths = table["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > tiers[-1]:
            raise ValueError(f"Pieces must hold from 1 to {tiers[-1]} tokens.")
        contexts, sequences = zip(*_pack_windows(lengths, tiers), strict=True)
        contexts = np.array(contexts)
        order = np.concatenate(sequences)
        offsets = lengths_to_offsets([*map(len, sequences)])
        lengths = lengths[order].astype(np.int64)
        sequence_idx = row_indices(offsets)
        token_offsets = lengths_to_offsets(lengths)
        group_ids = _assign_step_groups(
            contexts, np.add.reduceat(lengths**2, offsets[:-1]), group_size
        )
        base_id = key[0].as_py() << _SHARD_SHIFT
        placement = [
            base_id + sequence_idx,
            token_offsets[:-1] - token_offsets[offsets[sequence_idx]],
            contexts[sequence_idx],
            base_id + group_ids[sequence_idx],
        ]
        return pa.table(
            [*table.take(order).columns, *placement],
            [*table.column_names, *_PLACEMENT_COLUMNS],
        )

    # Materialize the random key so that retried tasks see the same shard. The key is independent
    # of the piece's content, so duplicates are spread across all shards.
    with stored_steps(pieces.sparkSession):
        keyed_pieces, n_pieces = materialize_with_count(
            pieces.select(
                *alias_columns(
                    piece="struct(*)", draw="xxhash64(monotonically_increasing_id())"
                )
            )
        )
    n_shards = max(-(-n_pieces // shard_pieces), 1)
    fields = [
        *keyed_pieces.schema["piece"].dataType,
        *(StructField(n, LongType()) for n in _PLACEMENT_COLUMNS),
    ]
    return (
        keyed_pieces.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        .repartitionById(
            min(n_shards, shuffle_partitions(pieces.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, StructType(fields))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and the pieces' start ``offsets``."""
    return (
        packed.groupBy("step_group", "sequence_id", "context")
        .agg(*alias_columns(pieces="sort_array(collect_list(struct(offset, ids)))"))
        .withColumn("offsets", col("pieces.offset"))
        .withColumn(
            "ids", expr("aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))")
        )
        .drop("pieces")
    )
