"""Top-k item co-occurrence across lists, computed without shuffling every item pair.

Each list's items are split into blocks, and a task compares two blocks (a tile) using bitmaps of
all lists containing their items. Each task emits only the top candidates per item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from hammerlot.functions.rules import alias_columns
from hammerlot.operators.joins import lookup
from hammerlot.operators.ordered import top_k_per_key
from hammerlot.session import materialize, shuffle_partitions

BLOCK_ITEMS = 2048
MIN_COMMON_LISTS = 2

_PARTNER_BATCH_SIZE = 256
_LIST_BATCH_SIZE = 1024
_TILE_KEY_COLUMNS = ["user_id", "block", "other_block"]


def _flatten_block(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a block into parallel arrays of item indices and list ids, one entry per membership."""
    lists = block.field("lists")
    return (
        np.repeat(np.arange(len(block)), lists.value_lengths()),
        lists.flatten().to_numpy(),
    )


def _count_common_lists(
    items: pa.StructArray, candidates: pa.StructArray
) -> np.ndarray:
    """Return the matrix of shared list counts between ``items`` and ``candidates``."""
    memberships = [_flatten_block(items), _flatten_block(candidates)]
    shared_list_ids = np.intersect1d(memberships[0][1], memberships[1][1])
    counts = np.zeros((len(items), len(candidates)), np.int64)
    for start in range(0, len(shared_list_ids), _LIST_BATCH_SIZE):
        batch_ids = shared_list_ids[start : start + _LIST_BATCH_SIZE]
        bitmaps = [
            np.zeros((n_rows, len(batch_ids)), np.float32) for n_rows in counts.shape
        ]
        for bitmap, (item_idx, list_ids) in zip(bitmaps, memberships, strict=True):
            in_batch = np.isin(list_ids, batch_ids)
            bitmap[item_idx[in_batch], batch_ids.searchsorted(list_ids[in_batch])] = 1
        counts += (bitmaps[0] @ bitmaps[1].T).astype(np.int64)
    return counts


def _top_k_in_tile(
    items: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each item's top ``k`` matches among ``candidates``, which must be sorted by id.

    Candidates are processed in descending order of list count. An item's search stops early once
    its k-th highest overlap exceeds the list count of every remaining candidate.
    """
    n_lists = candidates.field("lists").value_lengths().to_numpy()
    sorted_idx = np.argsort(-n_lists, kind="stable")
    n_candidates = len(candidates)
    # Each score packs an overlap count and a candidate index; on ties, the smaller id scores higher.
    top_scores = np.zeros((len(items), k), np.int64)
    for start in range(0, n_candidates, _PARTNER_BATCH_SIZE):
        batch_idx = sorted_idx[start : start + _PARTNER_BATCH_SIZE]
        active_idx = np.flatnonzero(
            top_scores[:, 0] // n_candidates <= n_lists[batch_idx[0]]
        )
        scores = _count_common_lists(
            items.take(active_idx), candidates.take(batch_idx)
        ) * n_candidates + (n_candidates - 1 - batch_idx)
        top_scores[active_idx] = np.partition(
            np.hstack([top_scores[active_idx], scores]), -k
        )[:, -k:]
    item_idx, score_idx = np.nonzero(top_scores >= MIN_COMMON_LISTS * n_candidates)
    n_common, reversed_idx = np.divmod(top_scores[item_idx, score_idx], n_candidates)
    return pa.record_batch(
        {
            "item_id": items.field("item_id").take(item_idx),
            "other_item_id": candidates.field("item_id").take(
                n_candidates - 1 - reversed_idx
            ),
            "n_common": n_common,
        }
    )


def top_k_overlaps(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items per ``item_id`` by shared lists (at least two), including itself.

    ``entries`` has a row for each ``user_id`` whose list contains the item; ``longest`` identifies
    the longest of those lists. An item can skip that list, since any qualifying pair also shares
    another. Ties are broken by the smallest ``other_item_id``.
    """
    memberships = materialize(
        entries.groupBy("item_id", "longest").agg(
            *alias_columns(lists="collect_list(user_id)")
        )
    ).withColumn("user_id", explode("lists"))
    block_counts = memberships.groupBy("user_id").agg(
        *alias_columns(n_blocks=f"ceil(count(*) / {BLOCK_ITEMS})")
    )
    blocks = materialize(
        lookup(memberships, block_counts, "user_id")
        .groupBy(
            "user_id",
            "n_blocks",
            *alias_columns(number="pmod(xxhash64(item_id), n_blocks)"),
        )
        .agg(
            *alias_columns(
                members="sort_array(collect_list(struct(item_id, longest, lists)))"
            )
        )
    )

    def replicate_blocks(
        block_column: str, other_block_column: str, members_sql: str
    ) -> DataFrame:
        other_blocks_sql = (
            f"explode(sequence(0L, n_blocks - 1)) AS {other_block_column}"
        )
        replicated = blocks.selectExpr(
            "user_id", f"number AS {block_column}", other_blocks_sql, members_sql
        )
        return replicated.repartition(
            shuffle_partitions(entries.sparkSession), *_TILE_KEY_COLUMNS
        )

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, candidates in zip(*batch.columns, strict=True):
                yield _top_k_in_tile(items.values, candidates.values, k)

    query_blocks = replicate_blocks(
        "block", "other_block", "filter(members, m -> m.longest != user_id) AS items"
    )
    tiles = query_blocks.join(
        replicate_blocks("other_block", "block", "members AS partners").hint("merge"),
        _TILE_KEY_COLUMNS,
    )
    candidate_pairs = tiles.select("items", "partners").mapInArrow(
        score_tiles, "item_id long, other_item_id long, n_common long"
    )
    top_pairs = top_k_per_key(
        candidate_pairs.distinct(), ["item_id"], [desc("n_common"), "other_item_id"], k
    )
    return top_pairs.drop("position")
