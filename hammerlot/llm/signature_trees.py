"""Signature trees for the task-local part of the Jaccard join.

Each leaf encodes a set as a bitmap, with one bit per token that it could share with another set.
An internal node stores the OR of its descendants' bitmaps and the range of their set sizes, which
give an upper bound on the overlap between leaves under any two nodes. Two trees are traversed
together level by level, pruning node pairs whose bound is below the threshold. For a pair of leaves
the bound is the exact overlap.
"""

from dataclasses import dataclass

import numpy as np

from hammerlot.llm.arrays import lengths_to_offsets, row_indices

FAN_OUT = 4
_WORDS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class Level:
    """One tree level. Node ``i`` has up to `FAN_OUT` children, starting at ``i * FAN_OUT``."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_bits: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        first_child = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, first_child),
            np.minimum.reduceat(self.min_size, first_child),
            np.maximum.reduceat(self.max_size, first_child),
            np.maximum.reduceat(self.max_bits, first_child),
        )


def _build_bitmaps(
    sets: list[np.ndarray], n_left: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and its lowest set bit, a sort key that clusters similar sets.

    Tokens that no compared pair can share are not assigned a bit.
    """
    set_idx = row_indices(lengths_to_offsets([len(tokens) for tokens in sets]))
    _, token_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    left_counts = np.bincount(token_idx[set_idx < n_left], minlength=len(counts))
    is_shared = (
        counts > 1
        if n_left == len(sets)
        else (0 < left_counts) & (left_counts < counts)
    )
    set_idx = set_idx[is_shared[token_idx]]
    bit_idx = (is_shared.cumsum() - 1)[token_idx[is_shared[token_idx]]]

    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    np.add.at(bitmaps.ravel(), set_idx * bitmaps.shape[1] + bit_idx // 64, masks)
    lowest_bit = np.full(len(sets), len(counts))
    np.minimum.at(lowest_bit, set_idx, bit_idx)
    return bitmaps, lowest_bit


def _may_link(
    left: Level, right: Level, i: np.ndarray, j: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the node pairs whose leaves could meet the similarity threshold."""
    overlap = np.minimum(left.max_bits[i], right.max_bits[j])
    batch_size = max(_WORDS_PER_STEP // left.bitmaps.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = np.bitwise_count(left.bitmaps[i[batch]] & right.bitmaps[j[batch]])
        overlap[batch] = np.minimum(
            overlap[batch], shared_bits.sum(axis=1, dtype=np.int64)
        )
    left_min = left.min_size[i]
    right_min = right.min_size[j]
    union = np.maximum(left_min, overlap) + np.maximum(right_min, overlap) - overlap
    smaller_max = np.minimum(left.max_size[i], right.max_size[j])
    return (100 * overlap >= percent * union) & (
        100 * smaller_max >= percent * np.maximum(left_min, right_min)
    )


def find_similar_pairs(
    sets: list[np.ndarray], n_left: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of ``sets`` with a Jaccard similarity of at least ``percent``.

    The first ``n_left`` sets form the left tree and the rest form the right tree. If there are no
    right sets, the left tree is self-joined and each pair is returned once.
    """
    bitmaps, lowest_bit = _build_bitmaps(sets, n_left)
    sizes = np.array([len(tokens) for tokens in sets])
    n_bits = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    order = np.lexsort((sizes, lowest_bit))
    order = order[100 * n_bits[order] >= percent * sizes[order]]
    is_self_join = n_left == len(sets)
    sides = (
        (order, order)
        if is_self_join
        else (order[order < n_left], order[order >= n_left])
    )

    levels = [
        [Level(bitmaps[side], sizes[side], sizes[side], n_bits[side]) for side in sides]
    ]
    while max(map(len, levels[-1])) > FAN_OUT:
        levels.append([level.parents() for level in levels[-1]])

    child_i, child_j = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    i = j = np.zeros(1, np.int64)
    for left, right in reversed(levels):
        i = (i[:, None] * FAN_OUT + child_i).ravel()
        j = (j[:, None] * FAN_OUT + child_j).ravel()
        is_valid = (i < len(left)) & (j < len(right)) & ((i <= j) | (not is_self_join))
        i, j = i[is_valid], j[is_valid]
        is_candidate = _may_link(left, right, i, j, percent)
        i, j = i[is_candidate], j[is_candidate]
    left_idx, right_idx = sides[0][i], sides[1][j]
    return left_idx[left_idx != right_idx], right_idx[left_idx != right_idx]


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
