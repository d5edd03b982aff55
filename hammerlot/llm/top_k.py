"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices, each of which ranks the candidates by partial score in
a local list (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004):

1. Score the heads of all local lists. The k-th highest score is a safe cutoff.
2. Send the cutoff to every list. A candidate that meets it must score at least ``cutoff / m`` in
   some list, so collect only those entries. They give upper bounds on scores and raise the cutoff.
3. Compute exact scores for the candidates whose upper bound meets the new cutoff.

Queries and candidates are partitioned into blocks, and a task holds the lists of one pair of
blocks, a *tile*. Neither side has to fit in the memory of a single process.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, transform, when

from hammerlot.functions.rules import alias_columns
from hammerlot.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    positions_in_row,
    row_indices,
)
from hammerlot.llm.steps import Batches, stored_steps
from hammerlot.session import (
    discard,
    materialize,
    materialize_with_count,
    shuffle_partitions,
)

# Below this squared norm, scores and bounds cannot overflow 64 bits.
MAX_SQUARED_NORM = 2.0**60
_NO_CUTOFF = -(1 << 62)
_QUERIES_PER_STEP = 64
_PAIRS_PER_STEP = 1 << 12
_TILE_KEYS = ["query_block", "candidate_block"]
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if null, non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = _flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _first_k_per_query(query_idx: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices per query from ``order``, which must sort by query."""
    return order[positions_in_row(lengths_to_offsets(np.bincount(query_idx))) < k]


@dataclass(frozen=True)
class _Tile:
    """A block of queries and a block of candidates, each sorted by id."""

    query_ids: np.ndarray
    queries: np.ndarray
    candidate_ids: np.ndarray
    candidates: np.ndarray

    @classmethod
    def of(cls, row: dict[str, pa.Scalar]) -> "_Tile":
        blocks = row["queries"].values, row["candidates"].values
        width = max(
            int(b.field("vector").value_lengths().to_numpy().max()) for b in blocks
        )
        parts = (
            (b.field("vec_id").to_numpy(), _to_matrix(b.field("vector"), width))
            for b in blocks
        )
        return cls(*(array for part in parts for array in part))

    def local_lists(
        self, n_lists: int
    ) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
        """Yield the start index, partial scores and self-match mask for each chunk of queries."""
        max_product = float(abs(self.queries).max(initial=0)) * abs(
            self.candidates
        ).max(initial=0)
        # Doubles multiply much faster, and are exact for integers below 2 ** 53.
        dtype = float if max_product * self.queries.shape[1] < 2**52 else np.int64
        candidate_parts = np.array_split(self.candidates.T.astype(dtype), n_lists)
        for start in range(0, len(self.queries), _QUERIES_PER_STEP):
            chunk = slice(start, start + _QUERIES_PER_STEP)
            query_parts = np.array_split(
                self.queries[chunk].astype(dtype), n_lists, axis=1
            )
            partials = [
                (q @ c).astype(np.int64)
                for q, c in zip(query_parts, candidate_parts, strict=True)
            ]
            yield start, partials, self.query_ids[chunk, None] == self.candidate_ids

    def best(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Compute exact scores for the given pairs and return the top ``k`` per query."""
        scores = np.empty(len(query_idx), np.int64)
        for start in range(0, len(query_idx), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            scores[chunk] = np.vecdot(
                self.queries[query_idx[chunk]], self.candidates[candidate_idx[chunk]]
            )
        top = _first_k_per_query(
            query_idx, np.lexsort((candidate_idx, -scores, query_idx)), k
        )
        return {
            "query_id": self.query_ids[query_idx[top]],
            "vec_id": self.candidate_ids[candidate_idx[top]],
            "score": scores[top],
        }


def _map_tiles(
    tiles: DataFrame, func: Callable[[_Tile, dict], Iterator[dict]], schema: str
):
    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                row = dict(zip(batch.column_names, values, strict=True))
                yield from map(pa.record_batch, func(_Tile.of(row), row))

    return tiles.mapInArrow(process_batches, schema)


def _blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Hash valid vectors into blocks of about ``block_rows``; return the blocks and their count."""
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_vectors, n_rows = materialize_with_count(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(*alias_columns(vector="min(vector)"))
    )
    n_blocks = max(-(-n_rows // block_rows), 1)
    blocks = materialize(
        valid_vectors.groupBy(
            *alias_columns(block=f"int(pmod(xxhash64(vec_id), {n_blocks}))")
        ).agg(
            *alias_columns(members="sort_array(collect_list(struct(vec_id, vector)))")
        )
    )
    discard(valid_vectors)
    return blocks, n_blocks


def _keep_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _compute_cutoffs(top_scores: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest known score, a lower bound for its true top ``k``."""
    return top_scores.groupBy("query_id").agg(
        *alias_columns(cutoff=f"if(count(*) = {k}, min(score), {_NO_CUTOFF})")
    )


def _score_list_heads(tiles: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Phase 1: compute exact scores for the head of each local list.

    Partial scores can be negative, so only full scores give a safe lower bound.
    """

    def score_heads(tile: _Tile, _: dict) -> Iterator[dict]:
        depth = min(k, len(tile.candidates))
        for start, partials, is_self_match in tile.local_lists(n_lists):
            is_head = np.zeros_like(is_self_match)
            for partial in partials:
                partial[is_self_match] = _NO_CUTOFF
                np.put_along_axis(
                    is_head, partial.argpartition(-depth)[:, -depth:], True, axis=1
                )
            query_idx, candidate_idx = np.nonzero(is_head & ~is_self_match)
            yield tile.best(start + query_idx, candidate_idx, k)

    return _keep_top_k(_map_tiles(tiles, score_heads, _SCORES_SCHEMA), k)


def _collect_entries(tiles: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Phase 2: collect candidate indices (``places``) and upper ``bounds`` per query and tile.

    The bound is exact for candidates that meet the threshold in every list; ``known`` holds the
    top ``k`` of those.
    """

    def collect_tile_entries(tile: _Tile, row: dict) -> Iterator[dict]:
        cutoffs = dict(row["cutoffs"].as_py())
        for start, partials, is_self_match in tile.local_lists(n_lists):
            ids = tile.query_ids[start : start + len(is_self_match)]
            cutoff = np.array(
                [cutoffs.get(query_id, _NO_CUTOFF) for query_id in ids.tolist()]
            )
            threshold = -(-cutoff // n_lists)
            meets_threshold = np.any(
                [partial >= threshold[:, None] for partial in partials], axis=0
            )
            query_idx, candidate_idx = np.nonzero(meets_threshold & ~is_self_match)
            # A partial score that misses the uniform threshold is at most threshold - 1.
            partial_bounds = np.maximum(
                [partial[query_idx, candidate_idx] for partial in partials],
                threshold[query_idx] - 1,
            )
            bounds = partial_bounds.sum(axis=0)
            exact_idx = np.flatnonzero(
                (partial_bounds >= threshold[query_idx]).all(axis=0)
            )
            top = exact_idx[
                _first_k_per_query(
                    query_idx[exact_idx],
                    np.lexsort((-bounds[exact_idx], query_idx[exact_idx])),
                    k,
                )
            ]
            known_scores = pa.StructArray.from_arrays(
                [tile.candidate_ids[candidate_idx[top]], bounds[top]],
                ["vec_id", "score"],
            )
            offsets = query_idx.searchsorted(np.arange(len(ids) + 1))
            yield {
                name: np.full(len(ids), row[name].as_py(), np.int32)
                for name in _TILE_KEYS
            } | {
                "query_id": ids,
                "places": to_list_array(candidate_idx.astype(np.int32), offsets),
                "bounds": to_list_array(bounds, offsets),
                "known": to_list_array(
                    known_scores, query_idx[top].searchsorted(np.arange(len(ids) + 1))
                ),
            }

    return _map_tiles(
        tiles,
        collect_tile_entries,
        "query_block int, candidate_block int, query_id long, places array<int>, "
        "bounds array<long>, known array<struct<vec_id: long, score: long>>",
    )


def _resolve(tiles: DataFrame, k: int) -> DataFrame:
    """Phase 3: compute the exact top ``k`` from the ``remaining`` candidates of each tile."""

    def score_remaining(tile: _Tile, row: dict) -> Iterator[dict]:
        remaining = row["remaining"].values
        candidate_idx, offsets = _flatten_lists(remaining.field("places"))
        query_idx = tile.query_ids.searchsorted(remaining.field("query_id").to_numpy())
        yield tile.best(query_idx[row_indices(offsets)], candidate_idx, k)

    return _keep_top_k(_map_tiles(tiles, score_remaining, _SCORES_SCHEMA), k)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    query_block_rows: int = 2048,
    candidate_block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector`` (see `quantize`); other columns are
    ignored. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to
    the smaller id, and a query never matches the candidate with the same id.

    Rows are dropped if their id, vector or any component is null, or if their squared norm is at
    least `MAX_SQUARED_NORM`. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the smallest vector.
    """
    if min(k, n_lists, query_block_rows, candidate_block_rows) < 1:
        raise ValueError("k, n_lists and the block sizes must be positive.")
    with stored_steps(queries.sparkSession):
        query_blocks, n_query_blocks = _blocks(queries, query_block_rows)
        candidate_blocks, n_candidate_blocks = _blocks(candidates, candidate_block_rows)
        n_partitions = min(
            n_query_blocks * n_candidate_blocks,
            shuffle_partitions(queries.sparkSession),
        )

        def replicate_blocks(
            blocks: DataFrame, other_block_col: str, n_copies: int
        ) -> DataFrame:
            copies = blocks.withColumn(
                other_block_col, expr(f"explode(sequence(0, {n_copies - 1}))")
            )
            return copies.repartition(n_partitions, *_TILE_KEYS)

        def build_tiles(query_side: DataFrame) -> DataFrame:
            candidate_side = candidate_blocks.toDF("candidate_block", "candidates")
            return replicate_blocks(
                query_side, "candidate_block", n_candidate_blocks
            ).join(
                replicate_blocks(candidate_side, "query_block", n_query_blocks).hint(
                    "merge"
                ),
                _TILE_KEYS,
            )

        query_side = query_blocks.toDF("query_block", "queries")
        head_scores = materialize(
            _score_list_heads(build_tiles(query_side), k, n_lists).drop("rank")
        )

        cutoffs_by_block = (
            _compute_cutoffs(head_scores, k)
            .groupBy(
                *alias_columns(
                    query_block=f"int(pmod(xxhash64(query_id), {n_query_blocks}))"
                )
            )
            .agg(
                *alias_columns(
                    cutoffs="map_from_entries(collect_list(struct(query_id, cutoff)))"
                )
            )
        )
        tiles_with_cutoffs = build_tiles(
            query_side.join(cutoffs_by_block, "query_block")
        )
        entries = materialize(_collect_entries(tiles_with_cutoffs, k, n_lists))

        known_scores = head_scores.union(
            entries.selectExpr("query_id", "inline(known)")
        ).distinct()
        remaining = (
            entries.join(_compute_cutoffs(_keep_top_k(known_scores, k), k), "query_id")
            .withColumn(
                "places", expr("filter(places, (place, i) -> bounds[i] >= cutoff)")
            )
            .groupBy(*_TILE_KEYS)
            .agg(*alias_columns(remaining="collect_list(struct(query_id, places))"))
        )
        top_scores = _resolve(build_tiles(query_side).join(remaining, _TILE_KEYS), k)
        result = materialize(top_scores.select("query_id", "rank", "vec_id", "score"))
        discard(query_blocks, candidate_blocks, head_scores, entries)
        return result
